"""Packing tokenised documents into fixed-length sequences by non-negative least squares.

Lengths are counted in a histogram of coarse classes.  All ways to fill a
sequence with one, two or three pieces are listed once; least squares with
non-negative solutions says how often to use each so that the histogram is
used up.  The counts are rounded and filled with actual pieces, and the few
pieces left over are packed greedily.  Each task packs the documents of its
own input split, so nothing is shuffled.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.llm.common import by_size, kept, start, tokenizer_file
from airloom.sources.documents import read_table

# Length classes in a full sequence.
_CLASSES = 128
# Tokens packed together: a task holds that many at 4 bytes each, plus one document.
_WINDOW = 16 << 20
# Distinct words remembered per worker, about 50 MB, and characters of the longest of them.
_REMEMBERED, _LONG = 300_000, 64
_OUT_BYTES = 8 << 20
# Text of which every character is one of its own, in any surroundings, and its words: contractions, runs of
# letters, single digits, runs of symbols.
_LATIN = re.compile(r"[\t-\r -~À-ÖØ-öø-ÿ]*").fullmatch
_LATIN_WORDS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+").findall


def _is_latin(text: str) -> bool:
    # Special tokens are found before anything is cut.
    return "<|" not in text and _LATIN(text) is not None


@cache
def fillings() -> tuple[np.ndarray, np.ndarray]:
    """Every way to fill a sequence with up to three classes: as class numbers (0: none) and as a matrix of counts."""
    full = _CLASSES
    ways = [(full, 0, 0)] + [(full - b - c, b, c) for c in range(full) for b in range(max(c, 1), full) if full - b - c >= b]
    ways = np.array(ways)
    counts = np.zeros((full + 1, len(ways)))
    for part in ways.T:
        np.add.at(counts, (part, np.arange(len(ways))), 1)
    return ways, counts[1:]


@cache
def _products() -> np.ndarray:
    counts = fillings()[1]
    return counts.T @ counts


def repeats(histogram: np.ndarray) -> np.ndarray:
    """How often to use each filling: the non-negative x that minimises |counts x - histogram| (active sets)."""
    squares, goal = _products(), fillings()[1].T @ histogram
    x, used = np.zeros(len(goal)), np.zeros(len(goal), bool)
    for _ in range(4 * _CLASSES):
        slope = np.where(used, -np.inf, goal - squares[:, used] @ x[used])
        best = int(np.argmax(slope))
        if slope[best] < 1e-6 * max(1.0, histogram.max()):
            break
        used[best] = True
        while used.any():
            own = np.flatnonzero(used)
            y = np.linalg.solve(squares[np.ix_(own, own)] + 1e-9 * np.eye(len(own)), goal[own])
            if y.min() > 0:
                x[own] = y
                break
            falls = y <= 0
            step = np.min(x[own][falls] / np.maximum(x[own][falls] - y[falls], 1e-300))
            x[own] += step * (y - x[own])
            gone = own[falls & (x[own] <= 1e-9)]
            gone = gone if len(gone) else own[np.argmin(y)]
            used[gone], x[gone] = False, 0.0
    return x


def pack(lengths: np.ndarray, size: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) that hold each document of ``lengths`` tokens once, at most ``size`` in a sequence.

    A document longer than ``size`` is cut into full sequences and a rest.
    Only pieces that no filling takes may be cut once more.
    """
    whole, rest = np.divmod(lengths, size)
    out = [[(d, k * size, size)] for d in np.flatnonzero(whole).tolist() for k in range(int(whole[d]))]
    open_ = np.flatnonzero(rest)
    kind = -(-rest[open_] * _CLASSES // size)
    stacks = [[] for _ in range(_CLASSES + 1)]
    for i in np.argsort(rest[open_], kind="stable").tolist():
        stacks[kind[i]].append(int(open_[i]))
    piece = lambda d: (d, int(whole[d]) * size, int(rest[d]))
    ways, _ = fillings()
    times = np.rint(repeats(np.bincount(kind, minlength=_CLASSES + 1)[1:].astype(float))).astype(int)
    for w in np.flatnonzero(times)[np.argsort(-times[times > 0], kind="stable")].tolist():
        parts = [c for c in ways[w].tolist() if c]
        for _ in range(times[w]):
            if any(len(stacks[c]) < parts.count(c) for c in parts):
                break
            out.append([piece(stacks[c].pop()) for c in parts])
    room = 0
    for d in (d for stack in reversed(stacks) for d in reversed(stack)):
        _, at, left = piece(d)
        while left:
            if not room:
                out.append([])
                room = size
            took = min(left, room)
            out[-1].append((d, at, took))
            at, left, room = at + took, left - took, room - took
    return out


class Words(dict):
    """Token ids (little-endian unsigned 32-bit) of words, as the tokenizer cuts them out of texts."""

    def __init__(self, file: bytes):
        from tokenizers import Tokenizer

        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(file.decode())

    def _cut(self, text: str) -> list[str]:
        """Parts of ``text`` whose ids make up those of the whole.

        ASCII and the letters of Latin-1 never join into other characters, so
        they are cut as the tokenizer does.  Other text is cut at white space,
        which the tokenizer never joins across.  str.split also splits at the
        separators U+001C to U+001F, which the tokenizer keeps as symbols:
        texts with these stay whole.
        """
        if _is_latin(text):
            return _LATIN_WORDS(text.lower())
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return [text]
        return [part for word in text.split() for part in (_LATIN_WORDS(word.lower()) if _is_latin(word) else [word])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts."""
        parts = [self._cut(t) for t in texts]
        new = list(set().union(*parts).difference(self))
        latin, other = [], []
        for word in new:
            (latin if _is_latin(word) else other).append(word)
        for i in range(0, len(latin), 500):
            # Many words go through the tokenizer as one text; it numbers them in the result.
            some = latin[i : i + 500]
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            ids, word = np.array(found.ids, "<u4"), np.array(found.word_ids)
            ends = (4 * np.append(np.flatnonzero(np.diff(word)) + 1, len(ids))).tolist()
            data = ids.tobytes()
            self.update((w, data[a:b]) for w, a, b in zip(some, [0, *ends], ends, strict=False))
        for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True):
            self[word] = struct.pack(f"<{len(found.ids)}I", *found.ids)
        out = [b"".join(map(self.__getitem__, p)) for p in parts]
        full = len(self) > _REMEMBERED  # what came first recurs most
        for word in new:
            if full or len(word) > _LONG:
                del self[word]
        return out


def pack_documents(docs: DataFrame, tokenizer: bytes, end_id: int, size: int = 4096, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of all documents, each with its tokens and its place in a sequence.

    ``tokenizer`` is the content of a tokenizer file that puts texts in lower
    case, drops white space and cuts words as ``_LATIN_WORDS`` does; ``end_id``
    follows each document.  A NULL or empty text
    is that id alone.  Columns: ``key``, start (the document's tokens before
    the piece), length, tokens (binary, little-endian unsigned 32-bit),
    doc_tokens, sequence_id and offset (place of the piece's first token).
    Other columns of ``docs`` are left out.  Repeated rows are packed each.
    """
    end = np.array([end_id], "<u4").tobytes()
    kind = docs.schema[key].dataType.simpleString()
    names = [key, "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]

    def packed(keys: list, held: list[bytes], first: int) -> Iterator[pa.RecordBatch]:
        rows, pending = [], 0
        for sequence, pieces in enumerate(pack(np.array([len(t) // 4 for t in held], np.int64), size), first):
            offset = 0
            for d, at, length in pieces:
                rows.append((keys[d], at, length, held[d][4 * at : 4 * (at + length)], len(held[d]) // 4, sequence, offset))
                offset += length
            pending += 4 * offset
            if pending > _OUT_BYTES:
                yield batch_of(rows)
                rows, pending = [], 0
        if rows:
            yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = [key_type[0], pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    key_type: list[pa.DataType] = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, keys, held, tokens = kept((Words, tokenizer), lambda: Words(tokenizer)), [], [], 0
        sequence = TaskContext.get().partitionId() << 32
        for batch in (part for whole in batches for part in by_size(whole, text)):
            key_type[:] = [batch.column(key).type]
            keys += batch.column(key).to_pylist()
            held += [t + end for t in words.encode([t or "" for t in batch.column(text).to_pylist()])]
            tokens = sum(map(len, held)) // 4
            if tokens >= _WINDOW:
                yield from packed(keys, held, sequence)
                sequence += tokens
                keys, held = [], []
        yield from packed(keys, held, sequence)

    schema = f"`{key}` {kind}, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(key, text).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document packed into sequences of 4096 tokens, with a checksum of each piece."""
    start(spark)
    tokenizer = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer, end_id=2).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
