"""Exact similarity join of documents by the Jaccard distance of their shingle sets.

The distance is a metric, so distances to a third set bound those between two
documents.  The join works from the outside in:

1. The empty set is the first pivot.  A document's distance to it is its
   size; size rings keep apart what cannot be similar.  Inside a ring, similar
   documents agree in a whole part of their shingles, and each such part spans
   a region.
2. In a large region a few central documents become pivots.  Each member
   belongs to its nearest pivot, and to others that are farther by at most
   twice the radius: no similar pair is parted.
3. In such a cell a document is described by what it differs in from the
   pivot.  Similar documents share rare differences, which span smaller
   regions, and these are joined in the same way.

First, every document of a region is compared with the region's most central
one.  Only components are asked for, so documents that links found so far
already connect are never paired: a group of near copies costs about one
comparison per copy.  Where few pairs are left, they are compared directly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.llm.common import Scratch, among, by_size, make_room, start
from airloom.llm.components import component_roots
from airloom.llm.shingles import mix, shingle_sets
from airloom.sources.documents import read_table

# Regions with up to this many unconnected pairs a member are compared pair by pair; at each further level, with up to
# four times as many.  Regions shrink by more than that, and the growing limit ends the descent in any case.
SMALL = 100
# Pivots of a larger region, at most.
PIVOTS = 3
# Shingle counts are kept in this many classes of hashes, in blocks of _BLOCK.
_COUNTED, _BLOCK = 1 << 20, 1 << 12
# Reference sets: each holds the shingles of one class of hashes.
_REFERENCES = 64


def signatures(found: np.ndarray, size: np.ndarray, rarity: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which similar documents share at least one: document numbers, ascending, and keys.

    ``found`` has the sorted shingles of all documents, ``size`` of each, and
    ``rarity`` is a number above 0 for each shingle.

    A document's shingles are dealt by their hashes into more parts than
    similar documents may have differences, so some part is the same in both.
    Each document gives its rarest parts, one more than may differ.  A part
    has several shingles as a rule, so only documents that are alike share
    one, however many there are.  The number of parts depends on the size
    ring; documents near a ring's lower edge also take part in the ring below.
    """
    step = max(2.0, 100 / percent)
    edges = np.ceil(step ** np.arange(64 / math.log2(step)))
    own = np.searchsorted(edges, size, side="right") - 1
    owner = np.repeat(np.arange(len(size)), size)
    out = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]

    def give(use: np.ndarray, ring: np.ndarray, differ: np.ndarray, whole: bool) -> None:
        inside = use[owner]
        mine, of, rare = found[inside], owner[inside], rarity[inside]
        if not len(mine):
            return
        parts = np.ceil(1.5 * edges[ring + 1] * (100 - percent) / percent).astype(np.uint64) + np.uint64(2)
        part = (mine >> np.uint64(32)) * parts[of] >> np.uint64(32) if whole else np.arange(len(mine))
        begin = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (of[1:] != of[:-1])]))
        of = of[begin]
        keys = mix(np.add.reduceat(mix(mine), begin) + ring[of].astype(np.uint64))
        count = np.bincount(of, minlength=len(size))
        order = np.lexsort((keys, -np.add.reduceat(rare, begin), of))
        chosen = order[np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count) <= differ[of]]
        out.append((of[chosen], keys[chosen]))
        if whole:
            # With so few parts, all may differ; two such documents share a rare shingle.
            give(use & (count <= differ), ring, differ, False)

    give(size > 0, own, size * (100 - percent) // percent, True)
    below = edges[own].astype(np.int64) - 1
    give((size > 0) & (size * percent <= 100 * below), np.maximum(own - 1, 0), (size + below) * (100 - percent) // (100 + percent), True)
    of, keys = (np.concatenate(x) for x in zip(*out, strict=True))
    order = np.argsort(of, kind="stable")
    return of[order], keys[order].view(np.int64)


def _unconnected(members: DataFrame) -> DataFrame:
    """Size, most central member and number of pairs ``across`` groups of each region that has such pairs."""
    groups = members.groupBy("region", "group").agg(F.count("*").alias("n"), F.min(F.struct("off_centre", "id")).alias("centre"))
    across = (F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2
    return groups.groupBy("region").agg(F.sum("n").alias("members"), across.alias("across"), F.min("centre")["id"].alias("centre")).where("across > 0")


class Join:
    """Links documents whose shingle sets have intersection / union >= percent / 100."""

    def __init__(self, docs: DataFrame, scratch: Scratch, percent: int = 90, words: int = 3, key: str = "doc_id", text: str = "text"):
        self.docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
        self.scratch, self.percent, self.words = scratch, percent, words

    def _similar(self, both: Column, one: Column, other: Column) -> Column:
        return 100 * both >= self.percent * (one + other - both)

    def _most_apart(self, size: Column) -> Column:
        """The most elements in which a document of ``size`` shingles may differ from a similar one."""
        return F.floor(size * (100 - self.percent) / self.percent)

    def _frequencies(self) -> bytes:
        """For every class of shingle hashes, the logarithm of how often it occurs in all documents (1 MB)."""
        words = self.words

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = np.zeros(_COUNTED, np.int64)
            for batch in (part for whole in batches for part in by_size(whole, "text", 1 << 20)):
                found, _ = shingle_sets(batch.column("text").to_pylist(), words)
                seen += np.bincount((found >> np.uint64(44)).astype(np.int64), minlength=_COUNTED)
            rows = [block.astype(np.int64).tobytes() for block in seen.reshape(-1, _BLOCK)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array(rows)], ["block", "counts"])
            make_room()

        def add(block: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(np.frombuffer(c.as_buffer(), np.int64) for batch in batches for c in batch.column("counts"))
            yield pa.RecordBatch.from_arrays([pa.array([block[0].as_py()], pa.int32()), pa.array([total.tobytes()])], ["block", "counts"])

        schema = "block int, counts binary"
        counts = self.docs.select("text").mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema)
        total = {r["block"]: r["counts"] for r in counts.collect()}
        joined = b"".join(total[b] for b in sorted(total)) or bytes(8 * _COUNTED)
        return (4 * np.log2(1 + np.frombuffer(joined, np.int64))).astype(np.uint8).tobytes()

    def _profiles(self) -> DataFrame:
        """Size, set hash, region keys and what else is known of each document without its partners."""
        words, percent, frequencies = self.words, self.percent, self.frequencies

        def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            common = np.frombuffer(frequencies, np.uint8)
            rarest = int(common.max()) + 4
            for batch in (part for whole in batches for part in by_size(whole, "text", 1 << 20)):
                found, cuts = shingle_sets(batch.column("text").to_pylist(), words)
                size = np.diff(cuts)
                owner = np.repeat(np.arange(len(size)), size)
                total = lambda values: np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
                summed = lambda values: (t := total(values))[cuts[1:]] - t[cuts[:-1]]
                often = common[(found >> np.uint64(44)).astype(np.int64)]
                of, keys = signatures(found, size, rarest - often.astype(np.int64), percent)
                ends = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(size)))])
                shares = np.bincount(owner * _REFERENCES + (found % np.uint64(_REFERENCES)).astype(np.int64), minlength=len(size) * _REFERENCES)
                first = np.zeros(len(size), np.uint64)
                first[size > 0] = found[cuts[:-1][size > 0]]
                columns = {
                    "id": batch.column("id"),
                    "size": pa.array(size.astype(np.int64)),
                    "hash": pa.array(summed(found).view(np.int64)),
                    "check": pa.array(summed(mix(found)).view(np.int64)),
                    "family": pa.array((first % np.uint64(PIVOTS)).astype(np.int32)),
                    "off_centre": pa.array(-summed(often.astype(float)) / np.maximum(size, 1)),
                    "shares": pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1, dtype=np.int32) * _REFERENCES), pa.array(shares.astype(np.int32))),
                    "keys": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(keys)),
                }
                yield pa.RecordBatch.from_pydict(columns)
            make_room()

        schema = "id long, size long, hash long, check long, family int, off_centre double, shares array<int>, keys array<long>"
        return self.docs.mapInArrow(profile, schema)

    def _may_link(self) -> Column:
        """Whether a pair with both sizes and shares can be similar.

        What two documents differ in is at least the summed differences of
        their distances to the reference sets, by the triangle inequality.
        """
        apart = F.aggregate(F.zip_with("a_shares", "b_shares", lambda x, y: F.abs(x - y)), F.lit(0), lambda s, x: s + x)
        return self._similar((F.col("a_size") + F.col("b_size") - apart) / 2, F.col("a_size"), F.col("b_size"))

    def _near(self, pairs: DataFrame, known: DataFrame) -> DataFrame:
        """``pairs`` (a, b) without those that are connected already (same ``group``) or that can't be similar."""
        side = lambda name: known.select(F.col("id").alias(name), F.col("size").alias(f"{name}_size"), F.col("shares").alias(f"{name}_shares"), F.col("group").alias(f"{name}_group"))
        pairs = pairs.distinct().join(side("a"), "a").join(side("b"), "b").where("a_group <> b_group")
        return pairs.where(self._may_link()).select("a", "b")

    def _compared(self, pairs: DataFrame, differences: bool = False) -> DataFrame:
        """``pairs`` with both sizes, the size of the intersection and, if asked for, the elements of only one set.

        These are in an order that depends on b alone: first what b lacks, the
        rarest of all documents first, then b's own, the most frequent first.
        So what few documents have in common with each other, but not with b,
        comes early.
        """
        words, frequencies = self.words, self.frequencies

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            common = np.frombuffer(frequencies, np.uint8)
            for batch in (part for whole in batches for part in by_size(whole, "a_text", 1 << 20)):
                out = {name: [] for name in ("a_size", "b_size", "both", "apart")}
                seen: dict[int, int] = {}
                texts = []
                for side in "ab":
                    for i, text in zip(batch.column(side).to_pylist(), batch.column(f"{side}_text"), strict=True):
                        if i not in seen:
                            seen[i] = len(texts)
                            texts.append(text.as_py())
                found, cuts = shingle_sets(texts, words)
                for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
                    x, y = (found[cuts[seen[i]] : cuts[seen[i] + 1]] for i in (a, b))
                    apart = np.setxor1d(x, y, assume_unique=True)
                    both = (len(x) + len(y) - len(apart)) // 2
                    if differences:
                        often = common[(apart >> np.uint64(44)).astype(np.int64)].astype(np.int64)
                        apart = apart[np.lexsort((apart, np.where(np.isin(apart, y, assume_unique=True), 511 - often, often)))]
                    values = len(x), len(y), both, apart.view(np.int64) if differences else None
                    for column, value in zip(out.values(), values, strict=True):
                        column.append(value)
                types = pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())
                columns = [pa.array(c, t) for c, t in zip(out.values(), types, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), *columns], ["a", "b", *out])
            make_room()

        side = lambda name: among(self.docs, "id", pairs.select(name)).select(F.col("id").alias(name), F.col("text").alias(f"{name}_text"))
        texts = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_text", "b_text")
        return texts.mapInArrow(compare, "a long, b long, a_size long, b_size long, both long, apart array<long>")

    def _links(self, pairs: DataFrame) -> DataFrame:
        """The similar ones of ``pairs``."""
        return self._compared(pairs).where(self._similar(F.col("both"), F.col("a_size"), F.col("b_size"))).select("a", "b")

    def _united(self, members: DataFrame) -> DataFrame:
        """``members`` of regions with unconnected pairs; regions of a cell around the same document are one where that leaves fewer pairs.

        Near copies have most of their regions in common.  Apart, these would
        bring the same pairs together once for each region.
        """
        members = members.join(_unconnected(members).select("region", "across", "centre"), "region").withColumn("around", F.xxhash64("cell", "centre"))
        whole = _unconnected(members.drop("region", "across", "centre").withColumnRenamed("around", "region").distinct()).select(F.col("region").alias("around"), F.col("across").alias("whole"))
        apart = members.select("around", "region", "across").distinct().groupBy("around").agg(F.sum("across").alias("apart"))
        fewer = whole.join(apart, "around").where("whole <= apart").select("around", F.lit(True).alias("one"))
        region = F.when(F.col("one"), F.col("around")).otherwise(F.col("region"))
        return members.join(fewer, "around", "left").withColumn("region", region).drop("around", "across", "centre", "one").distinct()

    def _cells(self, members: DataFrame, level: int) -> tuple[DataFrame, DataFrame]:
        """Links of large regions to their pivots, and the smaller regions that the differences from pivots span."""
        place = F.struct("off_centre", "id")
        pivots = members.groupBy("region", "family").agg(F.min(place).alias("centre"))
        pivots = pivots.groupBy("region").agg(F.sort_array(F.collect_list("centre"))["id"].alias("pivots"))
        # Regions with the same pivots become one: many near copies share nearly all their regions.
        visits = members.join(pivots, "region").select(F.xxhash64("pivots").alias("region"), "id", "family", "pivots").distinct()
        visits = visits.withColumn("own", F.array_position("pivots", F.col("id"))).select("region", "id", "family", "own", F.posexplode("pivots").alias("at", "pivot"))
        visits = self.scratch.gather(visits.where("id <> pivot"), f"visits-{level}")
        compared = self._compared(visits.select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct(), differences=True)
        compared = self.scratch.write(compared.withColumn("near", self._similar(F.col("both"), F.col("a_size"), F.col("b_size"))), f"distances-{level}")
        differs = F.col("a_size") + F.col("b_size") - 2 * F.col("both")
        far = compared.select(F.col("a").alias("id"), F.col("b").alias("pivot"), F.col("a_size").alias("size"), "near", differs.alias("differs"), (differs / (differs + F.col("both"))).alias("distance"))
        far = self.scratch.gather(far, f"far-{level}")
        # A pivot near a more central one of its region adds nothing to it.
        spare = visits.where("own > at + 1").join(far.where("near"), ["id", "pivot"]).select("region", F.col("id").alias("pivot")).distinct()
        placed = visits.join(spare, ["region", "pivot"], "left_anti").join(far, ["id", "pivot"])
        nearest = placed.groupBy("region", "id").agg(F.min("distance").alias("nearest"))
        window = 2 * (1 - self.percent / 100) + 1e-9
        placed = placed.join(nearest, ["region", "id"]).where(F.col("distance") <= F.col("nearest") + window)
        own = placed.select(F.col("pivot").alias("cell"), "id", "pivot", "family", "size", "near", "differs", self._most_apart(F.col("size")).alias("most")).distinct()
        # Two documents near the pivot are linked through it; cells without others are done.
        outside = own.groupBy("cell").agg(F.min(F.when(~F.col("near"), F.col("differs"))).alias("least"), F.count("*").alias("together")).where("least is not null")
        own = own.join(outside, "cell")
        # A similar pair shares at least so many differences, so one of them is among each one's first.
        shared = F.when(F.col("near"), F.ceil((F.col("differs") + F.col("least") - F.col("most")) / 2)).otherwise(F.col("differs") - F.col("most"))
        reach = F.greatest(F.col("differs") - F.greatest(shared, F.lit(1)) + 1, F.lit(0)).cast("int")
        own = self.scratch.gather(own.withColumn("reach", reach), f"cells-{level}")
        apart = compared.select(F.col("a").alias("id"), F.col("b").alias("pivot"), "apart")
        # A cell that is small itself is one region, in which each pair meets once.
        spanned = F.when(F.col("together") <= SMALL * 4 ** (level + 1), F.array(F.lit(0).cast("long"))).otherwise(F.slice("apart", 1, F.col("reach")))
        inner = own.join(apart, ["id", "pivot"]).select("id", "size", "family", "differs", "cell", F.explode(spanned).alias("element"))
        inner = inner.withColumn("region", F.xxhash64("cell", "element"))
        return compared.where("near").select("a", "b"), inner.select("cell", "region", "id", "size", "family", F.col("differs").cast("double").alias("off_centre"), F.col("differs").cast("long").alias("differs"))

    def run(self) -> DataFrame:
        """``id``, ``size`` and ``component`` of every document.

        The component is the smallest id that links lead to.  Documents
        without words, and those without id, are linked with nothing.
        """
        write, gather = self.scratch.write, self.scratch.gather
        self.frequencies = self._frequencies()
        known = write(self._profiles(), "profiles")
        same = ["size", "hash", "check"]
        # One document stands for all with the same set.
        alike = known.where("size > 0 and id is not null").groupBy(same)
        ones = write(alike.agg(F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("family", "off_centre", "shares", "keys"))), "ones")
        spread = ones.select("id", F.explode("keys").alias("region"))
        regions = gather(spread.groupBy("region").agg(F.count("*").alias("members"), F.min("id").alias("a"), F.max("id").alias("b")).where("a <> b"), "regions")
        pairs = regions.where("members = 2").select("a", "b").distinct()
        # Most keys occur in one or two documents; they stay out of the shuffle.
        wide = regions.where("members > 2").select("region")
        members = gather(among(spread, "region", wide).join(wide, "region").select("region", "id"), "shared")
        # Of regions with the same members, one is enough.
        sets = members.groupBy("region").agg(F.count("*").alias("members"), F.min("id").alias("a"), F.max("id").alias("b"), F.bit_xor(F.xxhash64("id")).alias("set"))
        kept = sets.groupBy("members", "a", "b", "set").agg(F.min("region").alias("region")).select("region")
        members = gather(members.join(kept, "region"), "kept")
        # The first pivot is the empty set, from which a document differs in all its shingles.
        members = gather(members.join(ones.select("id", "size", "family", "off_centre", F.col("size").alias("differs")), "id").withColumn("cell", F.lit(0).cast("long")), "placed")
        centres = members.groupBy("region").agg(F.min(F.struct("off_centre", "id"))["id"].alias("b"))
        to_centre = members.join(centres, "region").where("id <> b").select(F.col("id").alias("a"), "b")
        links = gather(self._links(gather(self._near(to_centre, ones.withColumn("group", F.col("id"))), "to-centre")), "central")
        level = 0
        while True:
            # Where the links found so far lead: documents of one group needn't be compared with each other.
            groups = component_roots(links, self.scratch, f"groups-{level}").withColumnRenamed("root", "group")
            grouped = lambda df: df.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
            members = gather(self._united(gather(grouped(members), f"members-{level}")), f"united-{level}")
            if level:
                for name in ("large", "visits", "distances", "far", "cells"):
                    self.scratch.drop(f"{name}-{level - 1}")
            sizes = _unconnected(members)
            few = F.col("across") <= F.col("members") * SMALL * 4**level
            small = members.join(sizes.where(few).select("region"), "region").join(ones.select("id", "shares"), "id")
            side = lambda name: small.select("region", *(F.col(c).alias(name if c == "id" else f"{name}_{c}") for c in ("id", "size", "differs", "group", "shares")))
            # Similar documents differ from the pivot in similarly many elements, by the triangle inequality.
            window = F.abs(F.col("a_differs") - F.col("b_differs")) * (100 + self.percent) <= (F.col("a_size") + F.col("b_size")) * (100 - self.percent)
            found = side("a").join(side("b"), "region").where("a < b and a_group <> b_group").where(window).where(self._may_link())
            pairs = pairs.union(gather(found.select("a", "b").distinct(), f"pairs-{level}"))
            large = gather(members.join(sizes.where(~few).select("region"), "region"), f"large-{level}")
            if large.isEmpty():
                break
            found, members = self._cells(large, level)
            found = gather(found, f"near-{level}")
            links = found.union(groups.select("id", "group"))
            level += 1
        found = self._links(gather(self._near(pairs, grouped(ones)), "pairs"))
        roots = component_roots(found.union(groups.select("id", "group")), self.scratch)
        reached = ones.select("id", *same).join(roots, "id", "left").select(*same, F.coalesce("root", "id").alias("component"))
        component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
        return known.select("id", *same).join(reached, same, "left").select("id", "size", component.alias("component"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shingle count and component of every document; links need 90 % common shingles of three words."""
    docs = read_table(start(spark), sf_dir, "documents")
    return Join(docs, Scratch(spark, "jaccard")).run().select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id")
    )
