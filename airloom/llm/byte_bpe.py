"""Byte-level BPE encoding and decoding, with the split into words done by array scans.

A text is split the way this pattern splits it, without running a regex:
's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each code point becomes a symbol (letter, number, space before a word, ...),
each symbol a function from the splitter's state before it to the state after
it.  Composing such functions is associative, so blocks of text are scanned
side by side and joined afterwards.  The resulting slices are merged by rank,
and merges are remembered, as most slices recur.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.llm.common import by_length, by_size, kept, start, tokenizer_file
from airloom.sources.documents import read_table

# Between texts that are scanned together; Spark strings can't hold a surrogate.
_BREAK = "\ud800"

# Symbols. An apostrophe that could open a contraction is followed by one or two more letters.
LETTER, NUMBER, OTHER, SPACING, BREAK, LEAD, LAST_SPACE, SHORT, LONG = range(9)
# States: what the character just read belongs to. DONE: the next one starts a slice.
DONE, IN_LETTERS, IN_NUMBERS, IN_OTHER, AFTER_LEAD, IN_SPACING, ONE_MORE, TWO_MORE = range(8)

# Distinct slices remembered per worker.
_REMEMBERED = 300_000
# Text that is scanned at once, and ids that are decoded at once; one document may hold more.
_TEXT_BYTES = 2 << 20
_IDS = 1 << 19


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after a character and whether the character starts a slice."""
    if symbol == BREAK:
        return DONE, True
    if symbol in (LEAD, LAST_SPACE):  # a space joins the word after it; other white space there stands alone
        return (AFTER_LEAD if symbol == LEAD else DONE), True
    if symbol == SPACING:
        return IN_SPACING, state != IN_SPACING
    if state in (ONE_MORE, TWO_MORE):
        return (DONE if state == ONE_MORE else ONE_MORE), False
    if symbol in (SHORT, LONG) and state not in (IN_OTHER, AFTER_LEAD):
        return (ONE_MORE if symbol == SHORT else TWO_MORE), True
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS}.get(symbol, IN_OTHER)
    return run, state not in (run, AFTER_LEAD)


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All compositions of the symbols' functions (by number: a row of states), their products, the numbers of the symbols, and the starts."""
    single = [tuple(_step(q, s)[0] for q in range(8)) for s in range(9)]
    known = {tuple(range(8)): 0}
    todo = [tuple(range(8))]
    for f in todo:
        for g in single:
            h = tuple(g[q] for q in f)
            if h not in known:
                known[h] = len(known)
                todo.append(h)
    functions = np.array(todo, np.uint8)
    product = np.array([[known[tuple(g[q] for q in f)] for g in todo] for f in todo], np.uint8)
    starts = np.array([[_step(q, s)[1] for s in range(9)] for q in range(8)])
    return functions, product, np.array([known[f] for f in single], np.uint8), starts


def _compose(x: np.ndarray) -> np.ndarray:
    """Number of the composition of all functions up to each place."""
    product = _automaton()[1]
    if len(x) <= 32:
        out = x.copy()
        for i in range(1, len(x)):
            out[i] = product[out[i - 1], x[i]]
        return out
    width = 32 if len(x) < 1 << 15 else 256
    blocks = -(-len(x) // width)
    grid = np.zeros(blocks * width, np.uint8)
    grid[: len(x)] = x
    grid = np.ascontiguousarray(grid.reshape(blocks, width).T)
    for i in range(1, width):
        grid[i] = product[grid[i - 1], grid[i]]
    before = np.zeros(blocks, np.uint8)
    before[1:] = _compose(grid[-1])[:-1]
    return product[before, grid].T.reshape(-1)[: len(x)]


@cache
def _classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER, SPACING or BREAK for every code point."""
    table = np.full(0x110000, OTHER, np.uint8)
    points = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    for symbol, kind in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACING, r"\p{White_Space}+")):
        for run in regex.findall(kind, points):
            table[np.frombuffer(run.encode("utf-32-le"), np.uint32)] = symbol
    table[ord(_BREAK)] = BREAK
    return table


def slice_starts(text: str) -> np.ndarray:
    """Where the slices of ``text`` start; ``_BREAK`` characters are slices of their own that end a text."""
    points = np.frombuffer((text + _BREAK).encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = _classes()[points]
    spaces = np.flatnonzero(symbols == SPACING)
    last = spaces[symbols[spaces + 1] <= OTHER]
    marks = np.flatnonzero(points[:-1] == ord("'"))
    one = points[marks + 1]
    two = points[np.minimum(marks + 2, len(points) - 1)]
    letter = {c: ord(c) for c in "stmdrevl"}
    symbols[marks[np.isin(one, [letter[c] for c in "stmd"])]] = SHORT
    symbols[marks[((one == letter["r"]) | (one == letter["v"])) & (two == letter["e"]) | (one == letter["l"]) & (two == letter["l"])]] = LONG
    symbols[last] = np.where(points[last] == ord(" "), LEAD, LAST_SPACE)
    functions, _, numbers, starts = _automaton()
    state = np.zeros(len(points), np.uint8)
    state[1:] = functions[_compose(numbers[symbols]), DONE][:-1]
    return np.flatnonzero(starts[state, symbols][:-1])


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of ``piece``: neighbours whose union has the lowest rank join first, leftmost on ties."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    end, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(r, i, i + 1, i + 2) for i in range(size - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, a, b, c = heapq.heappop(heap)
        if end[a] != b or end[b] != c:
            continue
        end[a], end[b] = c, 0
        if c < size:
            before[c] = a
            if (r := ranks.get(piece[a : end[c]])) is not None:
                heapq.heappush(heap, (r, a, c, end[c]))
        if (p := before[a]) >= 0 and (r := ranks.get(piece[p:c])) is not None:
            heapq.heappush(heap, (r, p, a, c))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return ids


class Vocabulary(dict):
    """Ids of slices (little-endian 32-bit), merged when first asked for, and the bytes of ids."""

    def __init__(self, file: bytes):
        super().__init__({_BREAK: b""})
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(merge(piece.encode(), self.ranks), "<i4").tobytes()
        if len(self) < _REMEMBERED:
            self[piece] = ids
        return ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts, and where each text's ids begin and the last one's end."""
        joined = _BREAK.join([*texts, ""])
        bounds = slice_starts(joined)
        cuts = [*bounds.tolist(), len(joined)]
        found = [self[joined[a:b]] for a, b in zip(cuts, cuts[1:], strict=False)]
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4)
        breaks = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)[bounds] == ord(_BREAK)
        return np.frombuffer(b"".join(found), "<i4"), np.concatenate([[0], ends[breaks]])

    def decode(self, ids: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        """``size`` bytes with each id's bytes placed at its start."""
        out = np.empty(size, np.uint8)
        for i in range(0, len(ids), 1 << 18):
            some, at = ids[i : i + (1 << 18)], starts[i : i + (1 << 18)]
            length = self.lengths[some]
            inside = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            out[np.repeat(at, length) + inside] = self.letters[np.repeat(self.begins[some], length) + inside]
        return out


def encode(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` with ``ids`` and ``starts`` (array<int>) of every text; other columns are left out.

    ``ranks`` is the content of a rank file.  starts[k] is the byte of the
    UTF-8 text at which id k begins.  NULL and empty texts have empty arrays.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = kept((Vocabulary, ranks), lambda: Vocabulary(ranks))
        for batch in (part for whole in batches for part in by_size(whole, text, _TEXT_BYTES)):
            ids, cuts = vocabulary.encode([t or "" for t in batch.column(text).to_pylist()])
            ends = np.cumsum(vocabulary.lengths[ids])
            begins = ends - vocabulary.lengths[ids]
            of_text = np.concatenate([[0], ends])[cuts[:-1]]
            starts = (begins - np.repeat(of_text, np.diff(cuts))).astype(np.int32)
            offsets = pa.array(cuts, pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (ids, starts)]
            yield pa.RecordBatch.from_arrays([batch.column(key), *lists], [key, "ids", "starts"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, ids array<int>, starts array<int>")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """The other columns of ``encoded`` with ``decoded`` (binary) in place of ``ids`` and ``starts``."""
    keep = [c for c in encoded.columns if c not in ("ids", "starts", "decoded")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = kept((Vocabulary, ranks), lambda: Vocabulary(ranks))
        for batch in (part for whole in batches for part in by_length(whole, "ids", _IDS)):
            cuts = np.concatenate([[0], np.cumsum(pc.list_value_length(batch.column("ids")).to_numpy())])
            ids, starts = (batch.column(c).flatten().to_numpy() for c in ("ids", "starts"))
            ends = np.concatenate([[0], np.cumsum(vocabulary.lengths[ids])])
            text = np.repeat(ends[cuts[:-1]], np.diff(cuts))
            joined = vocabulary.decode(ids, text + starts, int(ends[-1]))
            offsets = pa.array(ends[cuts].astype(np.int32))
            out = pa.BinaryArray.from_buffers(pa.binary(), batch.num_rows, [None, offsets.buffers()[1], pa.py_buffer(joined)])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), out], [*keep, "decoded"])

    schema = ", ".join(f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in keep)
    return encoded.select(*keep, "ids", "starts").mapInArrow(run, f"{schema}, decoded binary")


def encode_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and report both as digests."""
    start(spark)
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    encoded = encode(read_table(spark, sf_dir, "documents"), ranks)
    listed = encoded.withColumns(
        {"n_tokens": F.size("ids").cast("long"), "ids_sha256": F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256)}
    )
    return decode(listed, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
