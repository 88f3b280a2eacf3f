"""Passages of benchmark items in training documents.

Each shard of documents gets an FM-index over its words.  Every phrase of a
fixed number of consecutive item words is searched in it from its last word
to its first, and the spans found are merged.  Words that no item has can't
lie in a phrase; they only separate runs in the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airloom.llm.common import Scratch, by_size, start
from airloom.llm.phrase_index import PhraseIndex
from airloom.llm.shingles import word_hashes
from airloom.sources.documents import read_table

WORDS = 10
# Item text held at a time, and document text in a shard; a longer one is a block or shard of its own.
BLOCK_BYTES = 4 << 20
_SHARD_BYTES = 8 << 20
_FOUND = "found struct<n_words: long, n_hit: long, items: array<string>, spans: array<struct<start: int, end: int>>>"
# ASCII characters except digits and letters separate words.
_BETWEEN = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


class Phrases(NamedTuple):
    """Distinct phrases of a block of items, as word numbers (from 1) into a vocabulary of sorted hashes."""

    vocabulary: np.ndarray
    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    names: np.ndarray
    first: np.ndarray
    owner: np.ndarray


def split(texts: list[str]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All ``texts`` as UTF-8 with a line break after each, where each begins, and of every word its start, end, hash and text number."""
    encoded = [t.encode() for t in texts]
    data = b"\n".join([*encoded, b""])
    begin, end, word = word_hashes(data, _BETWEEN) if data else (np.zeros(0, np.int64),) * 3
    borders = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    return data, borders[:-1], begin, end, word, np.searchsorted(borders, begin, side="right") - 1


def phrases(names: list[str | None], texts: list[str], words: int = WORDS) -> Phrases:
    """All runs of ``words`` words of the items; an item of fewer words, but not none, is one phrase."""
    *_, word, item = split(texts)
    vocabulary, number = np.unique(word, return_inverse=True)
    number = number + 1
    count = np.bincount(item, minlength=len(texts))
    last = np.cumsum(count)[item]
    at = np.arange(len(word))
    length = np.minimum(count[item], words)
    at = at[at + length <= last]
    length, item = length[at], item[at]
    # Equal phrases are searched once, for all items that have them.
    content = np.zeros((len(at), words), np.int64)
    for i in range(words):
        inside = i < length
        content[inside, i] = number[at[inside] + i]
    _, some, same = np.unique(content, axis=0, return_index=True, return_inverse=True)
    order = np.argsort(same, kind="stable")
    named = np.array(["" if n is None else n for n in names], object)
    owner = np.where([n is None for n in names], -1, np.unique(named, return_inverse=True)[1]) if names else np.zeros(0, int)
    first = np.concatenate([[0], np.cumsum(np.bincount(same, minlength=len(some)))])
    return Phrases(vocabulary, number, at[some], length[some], np.unique(named), first, owner[item[order]])


def occurrences(word: np.ndarray, text: np.ndarray, wanted: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Phrase number and first word of every occurrence in texts of hashed words; ``text`` numbers each word's text."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(wanted.vocabulary) or not len(word):
        return none
    number = np.minimum(np.searchsorted(wanted.vocabulary, word), len(wanted.vocabulary) - 1)
    at = np.flatnonzero(wanted.vocabulary[number] == word)
    if not len(at):
        return none
    # A run goes on while words follow each other in one text; runs too short for any phrase stay out.
    new = np.append(True, (np.diff(at) > 1) | (text[at[1:]] != text[at[:-1]]))
    run = np.cumsum(new) - 1
    fits = np.bincount(run)[run] >= wanted.length.min()
    at, new, run = at[fits], new[fits], np.cumsum(new[fits]) - 1
    if not len(at):
        return none
    place = np.arange(len(at)) + run
    indexed = np.zeros(len(at) + run[-1] + 1, np.int64)
    indexed[place] = number[at] + 1
    origin = np.zeros(len(indexed), np.int64)
    origin[place] = at
    phrase, begin = PhraseIndex(indexed, len(wanted.vocabulary) + 1).search(wanted.words, wanted.start, wanted.length)
    return phrase, origin[begin]


def _merged(hit: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last word of every run of hit words inside a text."""
    apart = np.append(True, text[1:] != text[:-1]) if len(text) else np.zeros(0, bool)
    before, after = np.append(False, hit[:-1])[: len(hit)], np.append(hit[1:], False)[: len(hit)]
    return np.flatnonzero(hit & (apart | ~before)), np.flatnonzero(hit & (np.append(apart[1:], True)[: len(hit)] | ~after))


def _search(batch: pa.RecordBatch, text: str, found: str, wanted: Phrases) -> pa.Array:
    """What ``find_phrases`` adds for each row, joined with what earlier blocks of items gave (column ``found``)."""
    texts = [t or "" for t in batch.column(text).to_pylist()]
    data, borders, begin, end, word, owner = split(texts)
    phrase, at = occurrences(word, owner, wanted)
    edges = np.bincount(at, minlength=len(word) + 1) - np.bincount(at + wanted.length[phrase], minlength=len(word) + 1)
    hit = np.cumsum(edges)[: len(word)] > 0
    letters = np.frombuffer(data, np.uint8) & 0xC0 != 0x80
    points = np.concatenate([[0], np.cumsum(letters)])
    borders = points[borders]
    items: list[set[str]] = [set() for _ in texts]
    pairs = np.unique(owner[at] * len(wanted.length) + phrase)
    for d, p in zip((pairs // max(len(wanted.length), 1)).tolist(), (pairs % max(len(wanted.length), 1)).tolist(), strict=True):
        items[d].update(wanted.names[o] for o in wanted.owner[wanted.first[p] : wanted.first[p + 1]] if o >= 0)
    earlier = batch.column(found).to_pylist() if found in batch.schema.names else []
    for d, old in enumerate(earlier):
        items[d].update(old["items"])
        for span in old["spans"]:
            inside = slice(*np.searchsorted(points[begin], [borders[d] + span["start"], borders[d] + span["end"]]))
            hit[inside] = True
    first, last = _merged(hit, owner)
    spans: list[list[dict[str, int]]] = [[] for _ in texts]
    for d, a, b in zip(owner[first].tolist(), points[begin[first]].tolist(), points[end[last]].tolist(), strict=True):
        spans[d].append({"start": a - int(borders[d]), "end": b - int(borders[d])})
    columns = np.bincount(owner, minlength=len(texts)), np.bincount(owner[hit], minlength=len(texts)), [sorted(i) for i in items], spans
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    types = pa.int64(), pa.int64(), pa.list_(pa.string()), kind
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["n_words", "n_hit", "items", "spans"])


def find_phrases(docs: DataFrame, items: DataFrame, scratch: Scratch, words: int = WORDS, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``found``: n_words, n_hit, items and spans.

    ``items`` has item_id and text.  Words are runs of digits, letters and
    non-ASCII characters; A-Z count as a-z.  A document word is hit if it lies
    in an occurrence of ``words`` consecutive words of an item, or of a
    shorter item as a whole.  ``items`` are the sorted item_ids, as strings,
    with such an occurrence; items without id hit words but aren't named.
    ``spans`` are the merged runs of hit words, as code points from 0 with
    exclusive ends.  NULL and empty texts have no words; a column ``found`` is
    replaced.  Items of more than ``BLOCK_BYTES`` are searched block by block.
    """
    items = items.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES))
    docs = docs.drop("found")
    schema = StructType([*docs.schema.fields, *StructType.fromDDL(_FOUND).fields])
    for block in range(blocks):
        held = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        wanted = phrases([r["item_id"] for r in held], [r["text"] for r in held], words)

        def run(batches: Iterator[pa.RecordBatch], wanted: Phrases = wanted) -> Iterator[pa.RecordBatch]:
            for batch in (part for whole in batches for part in by_size(whole, text, _SHARD_BYTES)):
                columns = [c for n, c in zip(batch.schema.names, batch.columns, strict=True) if n != "found"]
                yield pa.RecordBatch.from_arrays([*columns, _search(batch, text, "found", wanted)], schema.names)

        if block:
            docs = scratch.write(docs, f"block-{block}")
            scratch.drop(f"block-{block - 1}")
        docs = docs.mapInArrow(run, schema)
    return docs


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats ten or more consecutive words of a benchmark item."""
    scratch = Scratch(start(spark), "decontamination")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_phrases(docs, read_table(spark, sf_dir, "benchmark"), scratch).select("doc_id", "found.*")
    names = F.sha2(F.concat_ws(",", "items"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), names.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")
