"""Exact top-k search by inner product over quantised vectors (MaxScore).

A query's dimensions are its terms.  The shard's largest and smallest values
bound what each term can add to a score.  Terms with wide bounds are
essential: their postings are read for every vector.  The others are probed
only for vectors that could still reach the k-th best score.  Each shard
reports its k best, and these are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airloom.llm.common import start
from airloom.sources.documents import read_table

# Vectors and queries that one task holds.
SHARD = 1 << 14
QUERIES = 1 << 12
# Share of the summed bounds that essential terms cover, and terms probed between two checks.
_ESSENTIAL = 0.6
_PROBES = 8


def max_score(query: np.ndarray, data: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``data`` that can be among the k best for ``query``, ties included, and their exact scores.

    ``low`` and ``high`` are the smallest and largest values of each dimension.
    """
    most = np.maximum(query * low, query * high)
    spread = most - np.minimum(query * low, query * high)
    order = np.argsort(-spread, kind="stable")
    cut = 1 + int(np.searchsorted(np.cumsum(spread[order]), _ESSENTIAL * spread.sum()))
    score = data[:, order[:cut]] @ query[order[:cut]]
    rows = np.arange(len(data))
    if len(data) > 4 * k:
        best = np.argpartition(-score, 4 * k - 1)[: 4 * k]
        needed = np.partition(data[best] @ query, -k)[-k]
        for at in range(cut, len(query) + _PROBES, _PROBES):
            alive = score + most[order[at:]].sum() >= needed
            rows, score = rows[alive], score[alive]
            probed = order[at : at + _PROBES]
            score = score + data[np.ix_(rows, probed)] @ query[probed]
    else:
        score = data @ query
    return rows, score


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the k best vectors for each query.

    Both tables have vec_id (long) and terms (array<long>).  A query meets the
    vectors of its own length.  Scores are exact up to 2**53.  A vector with the query's own vec_id is no candidate.  Ties go to the
    smaller vec_id.  Repeated rows count once.  Every block of queries meets
    every shard of vectors in a task of its own.
    """
    vectors, queries = (t.select("vec_id", "terms").distinct() for t in (vectors, queries))
    shards, blocks = (-(-max(t.count(), 1) // size) for t, size in ((vectors, SHARD), (queries, QUERIES)))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = vectors.select("vec_id", "terms", F.lit(False).alias("asks"), place(shards).alias("shard"), everywhere(blocks).alias("block"))
    asked = queries.select("vec_id", "terms", F.lit(True).alias("asks"), everywhere(shards).alias("shard"), place(blocks).alias("block"))

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks = table["asks"].to_numpy()
        ids = table["vec_id"].to_numpy()
        terms = table["terms"].combine_chunks().flatten().to_numpy().astype(float).reshape(len(ids), -1)
        own, data = ids[~asks], terms[~asks]
        out = [], [], []
        if len(own):
            low, high = data.min(axis=0), data.max(axis=0)
            for query_id, query in zip(ids[asks], terms[asks], strict=True):
                rows, score = max_score(query, data, low, high, k + 1)
                rows, score = rows[own[rows] != query_id], score[own[rows] != query_id]
                best = np.lexsort((own[rows], -score))[:k]
                for column, values in zip(out, (np.full(len(best), query_id), own[rows[best]], score[best]), strict=True):
                    column.append(values.astype(np.int64))
        return pa.table({n: np.concatenate([np.zeros(0, np.int64), *c]) for n, c in zip(("query_id", "vec_id", "score"), out, strict=True)})

    found = data.union(asked).groupBy(F.size("terms"), "shard", "block").applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised(vectors: DataFrame, levels: int = 256) -> DataFrame:
    """vec_id and terms, floor(levels * x) of each component; vectors that are NULL or hold NULL or non-finite values are left out."""
    x = F.col("embedding").cast("array<double>")
    number = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    sound = vectors.where("vec_id is not null and size(embedding) > 0").where(F.forall(x, number))
    return sound.select("vec_id", F.transform(x, lambda v: F.floor(v * levels)).alias("terms"))


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 best matches among all embeddings for every one whose vec_id is divisible by 50."""
    vectors = quantised(read_table(start(spark), sf_dir, "embeddings"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)
