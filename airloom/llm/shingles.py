"""Sets of word shingles as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from functools import cache

import numpy as np

_CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C13
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _letters() -> np.ndarray:
    """A random number for each byte, equal for A-Z and a-z."""
    numbers = mix(np.arange(1, 257, dtype=np.uint64))
    numbers[65:91] = numbers[97:123]
    return numbers


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def word_hashes(data: bytes, between: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word of ``data``; ``between`` says for each byte whether it separates words.

    ``data`` ends with such a byte.  A-Z count as a-z.
    """
    letters = np.frombuffer(data, np.uint8)
    space = between[letters]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], space])))
    begin, end = edge[::2], edge[1::2]
    size = _CHUNK
    while size < len(data):
        size *= 2
    power, inverse = _powers(size)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_letters()[letters] * power[: len(data)], dtype=np.uint64)])
    return begin, end, mix((sums[end] - sums[begin]) * inverse[begin] + (end - begin).astype(np.uint64))


def shingle_sets(texts: list[str | None], words: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, in one array, and where each text's begin and the last one's end.

    Words are split at ASCII white space and A-Z count as a-z.  A text with
    fewer words than a shingle has its whole sequence as one; one without
    words has none.
    """
    encoded = [(t or "").encode() for t in texts]
    borders = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    data = b" ".join([*encoded, b""])
    begins, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(data):
        stop = data.find(b" ", at + _CHUNK) + 1 or len(data)
        begin, _, word = word_hashes(data[at:stop])
        begins.append(begin + at)
        hashes.append(word)
        at = stop
    word = np.concatenate(hashes)
    text = np.searchsorted(borders, np.concatenate(begins), side="right") - 1
    count = np.bincount(text, minlength=len(texts))
    first = np.cumsum(count) - count
    join = lambda parts: mix(sum((p * np.uint64(2 * i + 3) ** np.uint64(9) for i, p in enumerate(parts)), np.uint64(len(parts))))
    found, owner = [], []
    if len(word) >= words:
        whole = text[: len(text) - words + 1] == text[words - 1 :]
        found.append(join([word[i : len(word) - words + 1 + i] for i in range(words)])[whole])
        owner.append(text[: len(text) - words + 1][whole])
    for size in range(1, words):
        short = np.flatnonzero(count == size)
        found.append(join([word[first[short] + i] for i in range(size)]))
        owner.append(short)
    found, owner = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(texts)))])
