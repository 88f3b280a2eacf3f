"""What the training-data operators share: intermediate tables, code on executors, column names."""

from __future__ import annotations

import ctypes
import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airloom.config import new_run_dir, prepare_session


_SMALL = 2 << 20


class Scratch:
    """Intermediate tables of one run, as Parquet under the cluster's shared checkpoint folder.

    A written table cuts the lineage: executors lost later cost only the tasks
    they were running.  ``drop`` removes a table this object wrote.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_run_dir(spark, job)
        self._written: set[str] = set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def gather(self, df: DataFrame, name: str) -> DataFrame:
        """Like ``write``, for tables of ids: one of at most _SMALL bytes comes back as one partition.

        Steps that join and group such tables then need no shuffles, whose
        many tasks would take much longer than the work in them.
        """
        table = self.write(df, name)
        path, conf = self._path(name)
        return table.coalesce(1) if path.getFileSystem(conf).getContentSummary(path).getLength() <= _SMALL else table

    def _path(self, name: str) -> tuple[Any, Any]:
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}"), self.spark._jsc.hadoopConfiguration()

    def drop(self, name: str) -> None:
        if name in self._written:
            self._written.remove(name)
            path, conf = self._path(name)
            path.getFileSystem(conf).delete(path, True)


def start(spark: SparkSession) -> SparkSession:
    """Set the session options the operators rely on and make this package importable on executors."""
    prepare_session(spark)
    sc = spark.sparkContext
    if not any(f.startswith("airloom-code-") for f in map(os.path.basename, sc._python_includes)):
        package = Path(__file__).resolve().parents[1]
        handle, archive = tempfile.mkstemp(prefix="airloom-code-", suffix=".zip")
        os.close(handle)
        with zipfile.ZipFile(archive, "w") as z:
            for source in sorted(package.rglob("*.py")):
                z.write(source, source.relative_to(package.parent))
        sc.addPyFile(archive)
    return spark


_kept: dict[Any, Any] = {}


def kept(key: Any, make: Callable[[], Any]) -> Any:
    """What ``make`` returned for ``key``, kept in this Python worker between tasks until another key is asked for.

    Workers outlive a job; with one place for all operators, memory that one
    fills is free again when the next begins.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def make_room() -> None:
    """Forget what ``kept`` holds and give free memory of this Python worker back to the system.

    Workers wait for their next task with all memory they ever needed at once,
    which the executor then lacks in stages that run without Python.
    """
    _kept.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in glibc
    if trim:
        trim(0)


def own_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


# Bits that ``among`` keeps for a set of values (4 MB), in blocks of the size of Spark's bitmaps.
_BITS, _BLOCK = 1 << 25, 1 << 15


def among(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """``df`` without most rows whose ``column`` isn't in ``values`` (one column), and without NULLs.

    Keeps wide rows that a join will drop out of its shuffle.  The values
    travel as a bitmap of their hashes, whose size doesn't depend on their
    number; the more values, the more other rows stay.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(_BITS))
    block, at, bits = (own_name(df, n) for n in ("block", "at", "bits"))
    places = values.select(place(F.col(values.columns[0])).alias(at))
    maps = places.groupBy(F.floor(F.col(at) / _BLOCK).alias(block)).agg(F.bitmap_construct_agg(F.col(at) % _BLOCK).alias(bits))
    placed = df.where(F.col(column).isNotNull()).withColumn(at, place(F.col(column))).withColumn(block, F.floor(F.col(at) / _BLOCK))
    inside = F.col(at) % _BLOCK
    byte = F.conv(F.hex(F.substring(F.col(bits), F.floor(inside / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("shiftright", byte, (inside % 8).cast("int")) % 2 == 1
    return placed.join(F.broadcast(maps), block).where(is_set).select(*df.columns)


def _runs(batch: pa.RecordBatch, lengths: pa.Array, limit: int) -> Iterator[pa.RecordBatch]:
    ends = np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    row = 0
    while row < batch.num_rows:
        done = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(row, stop - row)
        row = stop


def by_size(batch: pa.RecordBatch, column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose ``column`` (string or binary) holds at most ``limit`` bytes; a longer row runs alone."""
    return _runs(batch, pc.binary_length(batch.column(column)), limit)


def by_length(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose ``column`` (lists) holds at most ``limit`` elements; a longer row runs alone."""
    return _runs(batch, pc.list_value_length(batch.column(column)), limit)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder`` (default: the folder TOKENIZER_DIR names), read where the job starts.

    A few MB at most; it travels to the executors with the functions that use it.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def add_columns(df: DataFrame, text: str, columns: str, values: Callable[[list[str | None]], list[pa.Array]]) -> DataFrame:
    """``df`` with more ``columns`` (DDL), which ``values`` computes from runs of ``text`` values.

    Columns of ``df`` with the same names are replaced.
    """
    new = StructType.fromDDL(columns)
    df = df.drop(*new.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in by_size(whole, text, 2 << 20)):
            yield pa.RecordBatch.from_arrays([*batch.columns, *values(batch.column(text).to_pylist())], [*batch.schema.names, *new.names])

    return df.mapInArrow(run, StructType([*df.schema.fields, *new.fields]))
