"""The raw history as it stands after a stream of call-log documents, however they were batched.

A revision is judged against the stored history alone, never against other
streamed ones, so batch limits, arrival order and replays don't change the
outcome.  Each batch stores its new revisions; versions and closing times
follow from all of them when the stream has been drained.

To know a revision again, a batch reads the keys of earlier ones.  Their files
are merged in blocks of 16 batches, 256 batches and so on, so the number of
files a batch reads grows with the logarithm of the batches before it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airloom.config import prepare_session
from airloom.operators.history import is_open, open_end, to_raw_rows
from airloom.operators.keys import assign_sequence, latest_per_key, sized_keys
from airloom.plans.common import DEFAULT_RUN_TIME
from airloom.sources.documents import read_history
from airloom.sources.schemas import HISTORY_COLUMNS, RAW_HISTORY_SCHEMA
from airloom.sources.tables import RunTables
from airloom.streaming import jobs
from airloom.streaming.sinks import write_epoch

KEY = jobs.KEY
REVISION = [KEY, "update_at"]
# Batches merged at a time.
MERGED = 16
_FIELDS = T.StructType([T.StructField(f.name, f.dataType) for f in RAW_HISTORY_SCHEMA.fields if f.name not in ("id", "valid_from_dttm", "valid_to_dttm")])
_SEEN = T.StructType([*(f for f in _FIELDS.fields if f.name in REVISION), jobs.BUCKET])


def blocks_before(batch: int) -> list[tuple[int, int]]:
    """(level, first batch) of the fewest aligned blocks of ``MERGED ** level`` batches that cover all before ``batch``."""
    out, level = [], 0
    while MERGED**level <= batch:
        size = MERGED**level
        end = batch // size * size
        out += [(level, end - n * size) for n in range(batch // size % MERGED, 0, -1)]
        level += 1
    return out


class RevisionStore:
    """New revisions of a streamed load, and the index that tells which ones are stored."""

    def __init__(self, spark: SparkSession, tables: RunTables):
        self.spark, self.tables = spark, tables

    def _block(self, level: int, first: int) -> str:
        return self.tables.path(f"seen/level={level}/first={first}")

    def seen(self, blocks: list[tuple[int, int]]) -> DataFrame:
        """Key, update_at and bucket of the revisions stored by the batches of ``blocks``."""
        if not blocks:
            return self.spark.createDataFrame([], _SEEN)
        parts = [self.spark.read.schema(_SEEN).parquet(self._block(*b)) for b in blocks]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def merge_before(self, batch: int) -> None:
        """Merge every block that the batches before ``batch`` complete; doing so again gives the same files."""
        level = 1
        while batch and batch % MERGED**level == 0:
            size = MERGED ** (level - 1)
            parts = [(level - 1, batch - n * size) for n in range(MERGED, 0, -1)]
            self._write_seen(self.seen(parts), level, batch - MERGED * size)
            level += 1

    def _write_seen(self, rows: DataFrame, level: int, first: int) -> None:
        rows.repartition("_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(self._block(level, first))

    def add(self, revisions: DataFrame, batch: int) -> None:
        """Store the revisions of a batch; a replay replaces them."""
        write_epoch(revisions.select(*_FIELDS.names), self.tables.path("revisions"), batch)
        stored = self.spark.read.schema(_FIELDS).parquet(f"{self.tables.path('revisions')}/epoch={batch}")
        self._write_seen(stored.select(*REVISION).withColumn("_bucket", jobs.key_bucket(buckets=self.buckets)), 0, batch)

    def all(self) -> DataFrame:
        return jobs.read_epochs(self.spark, self.tables.path("revisions"), _FIELDS).select(*_FIELDS.names)

    def load(self, stream: DataFrame, history: DataFrame, buckets: int = jobs.KEY_BUCKETS) -> int:
        """Store every revision of ``stream`` that ``history`` lacks; returns the largest id of the history.

        New are revisions of unknown keys, and those later than their key's
        newest open version.  A key that has only closed versions gains none.
        """
        top, self.buckets = jobs.build_open_index(history, self.tables, buckets)
        index = T.StructType([*(T.StructField(f.name, f.dataType) for f in RAW_HISTORY_SCHEMA.fields if f.name in jobs.INDEX_COLUMNS), jobs.BUCKET])

        def batch(df: DataFrame, epoch: int) -> None:
            self.merge_before(epoch)
            rows = to_raw_rows(df).dropDuplicates(REVISION).withColumn("_bucket", jobs.key_bucket(buckets=self.buckets))
            # Used twice; a lost cached block is computed again from the batch's files.
            rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
            touched = F.col("_bucket").isin([r[0] for r in rows.select("_bucket").distinct().collect()])
            opened = self.spark.read.schema(index).parquet(self.tables.path("open_index")).where(touched)
            newest = latest_per_key(opened.select(*jobs.INDEX_COLUMNS), [KEY], ["valid_from_dttm", "id"])
            newest = newest.select(KEY, F.col("update_at").alias("_open"), F.lit(True).alias("_known"))
            new = rows.join(newest, KEY, "left").where(F.col("_known").isNull() | (F.col("update_at") > F.col("_open")))
            self.add(new.join(self.seen(blocks_before(epoch)).where(touched).select(*REVISION), REVISION, "left_anti"), epoch)
            rows.unpersist()

        writer = stream.writeStream.foreachBatch(batch).option("checkpointLocation", self.tables.path("_checkpoint"))
        jobs.run_stream(writer)
        return top


def with_revisions(history: DataFrame, revisions: DataFrame, now: datetime, top_id: int) -> DataFrame:
    """``history`` after a load of ``revisions`` at ``now``.

    The latest revision of each key is its open version; earlier ones, and
    what was open before, end at ``now``.  Ids follow ``top_id`` in the order
    of update_at, then key.
    """
    time = F.lit(now).cast("timestamp_ntz")
    gained = sized_keys(revisions.groupBy(KEY).agg(F.max("update_at").alias("_latest")))
    end = F.when(F.col("update_at") == F.col("_latest"), open_end()).otherwise(time)
    added = revisions.join(gained, KEY).withColumns({"valid_from_dttm": time, "valid_to_dttm": end})
    closes = is_open() & F.col("_latest").isNotNull()
    kept = history.join(gained, KEY, "left").withColumn("valid_to_dttm", F.when(closes, time).otherwise(F.col("valid_to_dttm")))
    return kept.select(*HISTORY_COLUMNS).unionByName(assign_sequence(added, ["update_at", KEY], top_id).select(*HISTORY_COLUMNS))


def stream_extract_load_history(spark: SparkSession, base_dir: str, root: str | None = None, now: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Stream the call log into the raw history and return the complete new history."""
    prepare_session(spark)
    tables = RunTables(spark, "stream_extract_load_history", root)
    history, store = read_history(spark, base_dir), RevisionStore(spark, tables)
    top = store.load(jobs._call_log_files(spark, base_dir), history)
    return tables.write(with_revisions(history, store.all(), now, top), "air_quality_history")


# Jobs of this module by name, for the command line.
JOB_NAMES = {"stream_extract_load_history": "stream_extract_load_history"}
