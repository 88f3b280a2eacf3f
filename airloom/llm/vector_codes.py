"""Short codes for vectors: each vector is cut into parts, and each part named by the closest entry of a codebook.

All arithmetic is on integers, so results don't depend on how rows are split.
The distances between parts and a few fixed pivots are computed once.  In each
round the distances between pivots and entries then bound from below how far a
part is from an entry (LAESA); entries are tried in the order of these bounds,
and those that can't be closest are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.llm.common import Scratch, by_length, start
from airloom.operators.keys import sized_keys
from airloom.sources.documents import read_table

PARTS = 4
ENTRIES = 256
PIVOTS = 8
# Larger components would not leave room for sums of squares in 64 bits.
LARGEST = 1 << 27
# Components of the vectors compared at a time.
_COMPONENTS = 1 << 19
# Entries compared at a time with each part.
_TRIED = 4


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and ``b``, exact in 64-bit integers."""
    return np.square(a - b).sum(axis=-1)


def closest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the index of the closest of ``entries`` (the smaller one of equals) and its squared distance.

    ``to_pivots`` are the distances between ``parts`` and ``pivots``.
    """
    between = np.sqrt(squares(entries[:, None], pivots[None]))
    least = np.zeros((len(parts), len(entries)))
    for p in range(len(pivots)):
        np.maximum(least, np.abs(to_pivots[:, p, None] - between[None, :, p]), out=least)
    order = np.argsort(least, axis=1, kind="stable")
    least = np.take_along_axis(least, order, axis=1)
    index, best = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
    open_ = np.arange(len(parts))
    for at in range(0, len(entries), _TRIED):
        # Roots are rounded, so a bound must exceed the best distance clearly to rule an entry out.
        open_ = open_[least[open_, at] * (1 - 1e-9) - 1e-6 <= np.sqrt(best[open_])]
        if not len(open_):
            break
        tried = np.sort(order[open_, at : at + _TRIED], axis=1)
        distance = squares(parts[open_, None], entries[tried])
        nearest = distance.argmin(axis=1)
        tried, distance = tried[np.arange(len(open_)), nearest], distance[np.arange(len(open_)), nearest]
        better = (distance < best[open_]) | ((distance == best[open_]) & (tried < index[open_]))
        index[open_[better]], best[open_[better]] = tried[better], distance[better]
    return index, best


class Codebooks(NamedTuple):
    """Entries per part position, and the pivots, which stay as they are while entries move."""

    entries: np.ndarray
    pivots: np.ndarray


def _matrix(column: pa.ListArray, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), PARTS, width)


def whole_numbers(vectors: DataFrame, levels: int) -> DataFrame:
    """vec_id, label and terms, floor(levels * x) of each component, padded with zeros to one length that divides into parts.

    Vectors that are NULL or hold NULL or non-finite components are left out;
    components of ``LARGEST`` / ``levels`` and more raise an error.
    """
    x = F.col("embedding").cast("array<double>")
    sound = vectors.where(F.col("embedding").isNotNull()).where(F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    number = lambda v: F.when(F.abs(v * levels) < LARGEST, F.floor(v * levels).cast("int")).otherwise(F.raise_error(F.lit("vector component too large")).cast("int"))
    longest = sound.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = -(-longest // PARTS) * PARTS
    return sound.select("vec_id", "label", F.concat(F.transform(x, number), F.array_repeat(F.lit(0), F.lit(width) - F.size(x))).alias("terms"))


def encode_vectors(vectors: DataFrame, scratch: Scratch, levels: int = 1024, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``codes`` (binary, one index per part) and ``error`` of every vector, and the codebooks.

    ``vectors`` has vec_id, embedding and label; other columns are ignored.
    Each part position has a codebook of up to 256 entries, at first that part
    of the smallest vec_ids.  Each round assigns every part to the closest
    entry and moves each entry to the floor of its parts' mean; entries that
    no part uses stay.  ``error`` sums the squared distances to the final
    entries.  Repeated rows take part each, but give the codebooks one entry.
    A vector without vec_id gives none.  Without any vector to start from, codebooks
    and codes are empty.
    """
    data = scratch.write(whole_numbers(vectors, levels), "terms")
    ids = data.select("vec_id").where("vec_id is not null").distinct().orderBy("vec_id").limit(ENTRIES).agg(F.max("vec_id")).first()[0]
    first = data.where(F.col("vec_id") <= F.lit(ids)).groupBy("vec_id").agg(F.min("terms").alias("terms")).orderBy("vec_id").collect()
    if not first:
        return data.select("vec_id", "label", F.lit(b"").alias("codes"), F.lit(0).cast("long").alias("error")), np.zeros((PARTS, 0, 0), np.int64)
    entries = np.array([r["terms"] for r in first], np.int64).reshape(len(first), PARTS, -1).swapaxes(0, 1)
    width = entries.shape[2]
    books = Codebooks(entries, entries[:, np.unique(np.linspace(0, len(first) - 1, PIVOTS).astype(int))])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in by_length(whole, "terms", _COMPONENTS)):
            parts = _matrix(batch.column("terms"), width, np.int64)
            distance = np.sqrt(squares(parts[:, :, None], books.pivots[None])).reshape(len(parts), -1)
            offsets = np.arange(len(parts) + 1, dtype=np.int32) * distance.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(distance.ravel()))], [*batch.schema.names, "pivots"])

    kinds = [f"{c} {data.schema[c].dataType.simpleString()}" for c in ("vec_id", "label")]
    data = scratch.write(data.mapInArrow(measured, f"{', '.join(kinds)}, terms array<int>, pivots array<double>"), "measured")
    scratch.drop("terms")

    def assigned(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in (part for whole in batches for part in by_length(whole, "terms", _COMPONENTS)):
            parts = _matrix(batch.column("terms"), width, np.int64)
            known = batch.column("pivots").flatten().to_numpy().reshape(len(parts), PARTS, -1)
            found = [closest(parts[:, p], known[:, p], books.entries[p], books.pivots[p]) for p in range(PARTS)]
            yield batch, parts, np.stack([i for i, _ in found], axis=1), np.stack([d for _, d in found], axis=1)

    def moved(books: Codebooks) -> np.ndarray:
        """The entries after one round."""

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros(books.entries.shape, np.int64), np.zeros(books.entries.shape[:2], np.int64)
            for _, parts, index, _ in assigned(batches, books):
                for p in range(PARTS):
                    np.add.at(total[p], index[:, p], parts[:, p])
                    count[p] += np.bincount(index[:, p], minlength=count.shape[1])
            used = np.argwhere(count.repeat(width).reshape(total.shape))
            slot = np.ravel_multi_index(used.T, total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total.ravel()[slot]), pa.array(count.ravel()[slot // width])], ["slot", "total", "uses"])

        # One row per component of an entry, whatever the number of vectors.
        rows = data.select("terms", "pivots").mapInArrow(sums, "slot long, total long, uses long").groupBy("slot").agg(F.sum("total"), F.sum("uses")).collect()
        after = books.entries.copy().ravel()
        for slot, total, uses in rows:
            after[slot] = total // uses
        return after.reshape(books.entries.shape)

    for _ in range(rounds if width else 0):
        books = books._replace(entries=moved(books))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, index, distance in assigned(batches, books):
            codes = pa.array([row.tobytes() for row in index.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), codes, pa.array(distance.sum(axis=1))], ["vec_id", "label", "codes", "error"])

    return scratch.write(data.mapInArrow(coded, f"{', '.join(kinds)}, codes binary, error long"), "codes"), books.entries


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with the error of each and of its label."""
    codes, entries = encode_vectors(read_table(start(spark), sf_dir, "embeddings"), Scratch(spark, "vector-codes"))
    known = F.col("label").isNull().alias("unlabelled"), F.coalesce("label", F.lit(0)).alias("group")
    codes = codes.select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", *known)
    labels = codes.groupBy("unlabelled", "group").agg(F.sum("error").alias("label_error"))
    digest = F.sha2(F.lit(",".join(map(str, entries.ravel().tolist()))), 256)
    joined = codes.join(sized_keys(labels), ["unlabelled", "group"])
    return joined.select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))
