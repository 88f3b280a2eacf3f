"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by sign flips and fast Hadamard transforms; the axis it
then lies closest to is its hash.  Near-duplicates share most axes.  Each
table joins two hashes into a bucket, and a vector also visits the buckets
that its second-closest axes give.  Vectors that meet are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.llm.common import Scratch, start
from airloom.llm.components import component_roots
from airloom.sources.documents import read_table

TABLES = 4
# Buckets with more vectors are compared in pairs of blocks of about this size.
BLOCK = 1024
_PAIRS = 1 << 15


@cache
def _signs(width: int) -> np.ndarray:
    return np.random.default_rng(20).choice([-1.0, 1.0], (TABLES, 2, 3, width))


def rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """``x`` (rows padded to a power of two) after three rounds of sign flips and Hadamard transforms."""
    for flips in signs:
        x, half = x * flips, 1
        while half < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(x.shape)
            half *= 2
    return x


def buckets(x: np.ndarray) -> np.ndarray:
    """The buckets of each row of ``x``: in every table its own and two neighbours."""
    width = 2
    while width < x.shape[1]:
        width *= 2
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    row, out = np.arange(len(x)), []
    for table, both in enumerate(_signs(width)):
        near = []
        for signs in both:
            turned = rotate(x, signs)
            two = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            size = np.abs(turned[row[:, None], two])
            two = np.where((size[:, :1] >= size[:, 1:]), two, two[:, ::-1])
            near.append(2 * two + (turned[row[:, None], two] < 0))
        (a, a2), (b, b2) = near[0].T, near[1].T
        out += [(table * 2 * width + p) * 2 * width + q for p, q in ((a, b), (a2, b), (a, b2))]
    return np.stack(out, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _linked(ids: np.ndarray, copies: np.ndarray, part: np.ndarray, x: np.ndarray, codes: np.ndarray, code: int, least: float):
    """Links inside one bucket: per vector the links first met here, each counted once per copy, and the smallest id it reaches."""
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    a, b = np.nonzero(np.triu(x @ x.T >= least, 1))
    if part[0] != part[-1] or (part != part[0]).any():
        a, b = a[part[a] != part[b]], b[part[a] != part[b]]
    a, b = a[ids[a] != ids[b]], b[ids[a] != ids[b]]
    count = np.zeros(len(ids), np.int64)
    for i in range(0, len(a), _PAIRS):
        p, q = a[i : i + _PAIRS], b[i : i + _PAIRS]
        common = np.where((codes[p][:, :, None] == codes[q][:, None, :]).any(axis=2), codes[p], np.iinfo(np.int64).max)
        first = common.min(axis=1) == code
        np.add.at(count, p[first], copies[q[first]])
        np.add.at(count, q[first], copies[p[first]])
    reach, before = ids.copy(), None
    while before is None or (reach != before).any():
        before = reach.copy()
        np.minimum.at(reach, a, before[b])
        np.minimum.at(reach, b, before[a])
    return count, reach


def near_duplicates(vectors: DataFrame, least: float, scratch: Scratch) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    ``vectors`` has vec_id, embedding and label; other columns are ignored.
    Vectors link when their labels are equal and their cosine is at least
    ``least``.  Vectors without label, and those that are NULL, zero or hold
    NULL or non-finite components, link with nothing.  Repeated rows are one
    vector.  Of equal vectors only one is compared with others, and its links
    count for all.  Hashing finds nearly all links at cosines of 0.98 and more; it
    never reports one below ``least``.
    """
    vectors = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding")).distinct()
    number = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    sound = "label is not null and vec_id is not null and size(embedding) > 0"
    valid = vectors.where(sound).where(F.forall("embedding", number) & F.exists("embedding", lambda v: v != 0))
    same = ["label", "width", "hash", "check"]
    hashed_vector = {"width": F.size("embedding"), "hash": F.xxhash64("embedding"), "check": F.xxhash64(F.lit(1), "embedding")}
    valid = valid.withColumns(hashed_vector)
    classes = valid.groupBy(*same).agg(F.min(F.struct("vec_id", "embedding")).alias("first"), F.count("*").alias("copies"))
    classes = scratch.write(classes.select(*same, "first.*", "copies"), "classes")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("embedding").offsets.to_numpy())
            for size in np.unique(sizes):
                some = batch.filter(pa.array(sizes == size))
                codes = buckets(_matrix(some.column("embedding")))
                offsets = pa.array(np.arange(len(codes) + 1, dtype=np.int32) * codes.shape[1])
                yield pa.RecordBatch.from_arrays([*some.columns, pa.ListArray.from_arrays(offsets, pa.array(codes.ravel()))], [*batch.schema.names, "codes"])

    kind = valid.schema["label"].dataType.simpleString()
    coded = classes.select("vec_id", "copies", "label", "width", "embedding")
    coded = coded.mapInArrow(hashed, f"vec_id long, copies long, label {kind}, width int, embedding array<double>, codes array<long>")
    coded = scratch.write(coded, "coded")
    visits = coded.withColumn("code", F.explode(F.array_distinct("codes")))
    sizes = visits.groupBy("label", "width", "code").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("vec_id"), blocks).cast("int")
    placed = visits.join(sizes, ["label", "width", "code"]).withColumns({"blocks": blocks, "part": own})
    placed = placed.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    met = (
        placed.groupBy("label", "width", "code", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .agg(F.collect_list(F.struct("vec_id", "copies", "part", "embedding", "codes")).alias("met"))
        .where("size(met) > 1")
        .select("code", "low", "high", "met")
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [], [], []
            for code, low, high, members in zip(*batch.columns, strict=True):
                rows = members.values
                ids, copies, part = (rows.field(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "copies", "part"))
                if low.as_py() != high.as_py() and (part == part[0]).all():
                    continue
                count, reach = _linked(ids, copies, part, _matrix(rows.field("embedding")), _matrix(rows.field("codes")).astype(np.int64), code.as_py(), least)
                found = (count > 0) | (reach != ids)
                for column, values in zip(out, (ids, count, reach), strict=True):
                    column.append(values[found])
            if out[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], ["vec_id", "links", "reach"])

    found = scratch.write(met.mapInArrow(compared, "vec_id long, links long, reach long"), "found")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    roots = component_roots(found.select(F.col("vec_id").alias("a"), F.col("reach").alias("b")), scratch)
    reached = classes.join(links, "vec_id", "left").join(roots.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    reached = reached.select(*same, (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("root", "vec_id").alias("component"))
    # Few bytes a vector; a class of very many equal vectors is a skewed key that adaptive execution splits.
    own = valid.select("vec_id", *same).join(reached, same)
    other = vectors.join(valid.select("vec_id"), "vec_id", "left_anti").select("vec_id", F.lit(0).cast("long").alias("links"), F.col("vec_id").alias("component"))
    found = own.select("vec_id", "links", "component").unionByName(other)
    found = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"), F.min("component").alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)))


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings at a cosine of 0.98; the smallest vec_id of each component is kept."""
    scratch = Scratch(start(spark), "vectors")
    return near_duplicates(read_table(spark, sf_dir, "embeddings"), 0.98, scratch)
