"""Language of a text from unigram piece models, summed over all ways to cut its words.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum, over all ways to cut it into pieces, of the
product of their probabilities; a forward pass over the word's positions adds
them up without listing them.  Expectation maximisation fits the pieces to
word counts of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterable
from copy import copy

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.llm.common import add_columns, kept, start, tokenizer_file
from airloom.sources.documents import read_table

UNDETERMINED = "und"
LETTERS = regex.compile(r"\p{L}+")
# Marks the start of a word in the vocabulary.
_START = "▁"
# Longer runs of letters count as several words.
_LONGEST_WORD = 40
# Distinct words remembered per worker.
_REMEMBERED = 150_000
# Words scored at a time.
_BLOCK = 10_000


def letter_pieces(model: bytes) -> list[str]:
    """Lower-case pieces of a sentencepiece vocabulary that consist of letters."""
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_proto=model)
    pieces = (vocabulary.id_to_piece(i) for i in range(vocabulary.get_piece_size()))
    return sorted({p for p in pieces if LETTERS.fullmatch(p.removeprefix(_START)) and p == p.lower()})


def words_of(text: str) -> list[str]:
    """Lower-case runs of letters."""
    found = LETTERS.findall(text.lower())
    if any(len(w) > _LONGEST_WORD for w in found):
        return [w[i : i + _LONGEST_WORD] for w in found for i in range(0, len(w), _LONGEST_WORD)]
    return found


class PieceModel:
    """Piece probabilities by language: ``chances`` has a row per piece, then one for any other character."""

    def __init__(self, pieces: list[str], languages: list[str]):
        self.languages = languages
        self.row = {p: i for i, p in enumerate(pieces)}
        # Also the beginnings of pieces, so that a search ends where no piece goes on: -1, or the last row for one character.
        self.begun = {p[:n]: len(pieces) if n == 1 else -1 for p in pieces for n in range(1, len(p))} | self.row
        self.chances = np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1))
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(languages)))

    def __getstate__(self):
        return self.__dict__ | {"known": {}, "scores": self.scores[:0]}

    def _cuts(self, words: list[str]) -> list[tuple[np.ndarray, ...]]:
        """For each end position, the (word, start, piece) of all pieces that end there."""
        by_end: list[list[int]] = [[] for _ in range(_LONGEST_WORD + 2)]
        find, other = self.begun.get, len(self.row)
        for w, word in enumerate(words):
            word = _START + word
            for begin in range(len(word)):
                if word[begin] not in self.begun:
                    by_end[begin + 1] += (w, begin, other)
                    continue
                for end in range(begin + 1, len(word) + 1):
                    piece = find(word[begin:end])
                    if piece is None:
                        break
                    if piece >= 0:
                        by_end[end] += (w, begin, piece)
        return [tuple(np.array(cuts, np.int32).reshape(-1, 3).T) for cuts in by_end]

    def _forward(self, count: int, cuts: list[tuple[np.ndarray, ...]]) -> np.ndarray:
        """Summed probability of all cuts of each word's first characters: position by word by language."""
        total = np.zeros((len(cuts), count, len(self.languages)))
        total[0] = 1
        for end, (word, begin, piece) in enumerate(cuts):
            if len(word):
                part = total[begin, word] * self.chances[piece]
                for k in range(part.shape[1]):
                    total[end, :, k] = np.bincount(word, part[:, k], count)
        return total

    def log_chances(self, words: list[str]) -> np.ndarray:
        sums = self._forward(len(words), self._cuts(words))
        return np.log(sums[[len(w) + 1 for w in words], range(len(words))])

    def fit(self, words: list[str], counts: np.ndarray, rounds: int = 4, smoothing: float = 0.1) -> None:
        """Expectation maximisation on ``counts`` of each word in each language."""
        blocks = [slice(i, i + _BLOCK) for i in range(0, len(words), _BLOCK)]
        cuts = [self._cuts(words[b]) for b in blocks]
        for _ in range(rounds):
            used = np.full_like(self.chances, smoothing)
            for block, own in zip(blocks, cuts, strict=True):
                self._count_uses(words[block], counts[block], own, used)
            self.chances = used / used.sum(axis=0)

    def _count_uses(self, words: list[str], counts: np.ndarray, cuts: list[tuple[np.ndarray, ...]], used: np.ndarray) -> None:
        """Add to ``used`` how often each piece is expected in ``words``."""
        ahead = self._forward(len(words), cuts)
        last = [len(w) + 1 for w in words], range(len(words))
        behind = np.zeros_like(ahead)
        behind[last] = counts / ahead[last]
        for end in range(len(cuts) - 1, 0, -1):
            word, begin, piece = cuts[end]
            if len(word):
                back = behind[end, word] * self.chances[piece]
                np.add.at(behind, (begin, word), back)
                np.add.at(used, piece, back * ahead[begin, word])

    def predict(self, texts: Iterable[str | None]) -> tuple[list[str], np.ndarray]:
        """The most likely language of each text and its posterior probability (equal priors, ties to the first by name)."""
        words = [words_of(t or "") for t in texts]
        new = list(set().union(*words).difference(self.known))
        before = len(self.known)
        self.known.update(zip(new, range(before, before + len(new)), strict=True))
        fresh = [self.log_chances(new[i : i + _BLOCK]) for i in range(0, len(new), _BLOCK)]
        self.scores = np.concatenate([self.scores, *fresh])
        index = np.fromiter((self.known[w] for own in words for w in own), np.int64)
        text = np.repeat(np.arange(len(words)), list(map(len, words)))
        sums = np.stack([np.bincount(text, s[index], len(words)) for s in self.scores.T], axis=1)
        if len(self.known) > _REMEMBERED:  # what came first recurs most
            for word in new:
                del self.known[word]
            self.scores = self.scores[:before]
        best = sums.argmax(axis=1)
        chance = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        spoken = [bool(w) for w in words]
        return [self.languages[b] if s else UNDETERMINED for b, s in zip(best, spoken, strict=True)], np.where(spoken, chance, 0.0)


def hash_place(text: Column) -> Column:
    """A fixed random number from 0 to 1 for each text; those up to x are a share x of all texts, exact to 2**-53."""
    return F.xxhash64(text) / F.lit(2.0**64) + 0.5


def train(labelled: DataFrame, pieces: list[str], sample: int = 2000) -> PieceModel:
    """Fit a model on ``text`` and non-null ``lang`` of ``labelled``.

    Each language is learned from all words of about ``sample`` of its texts,
    picked by a hash; at least one.  So a rare language is learned as well as
    in a small table.  Without any labelled word the model has no languages.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    place = hash_place(F.col("text"))
    shares = labelled.groupBy("lang").agg(F.greatest(F.lit(sample) / F.count("*"), F.min(place)).alias("share"))
    picked = labelled.join(F.broadcast(shares), "lang").where(place <= F.col("share"))
    split = picked.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(rf"(\p{{L}}{{1,{_LONGEST_WORD}}})"), 1)).alias("word"))
    counted = split.groupBy("lang", "word").count()
    # One language at a time reaches this process and is fitted: they don't depend on each other.
    fitted = {}
    for r in counted.groupBy("lang").agg(F.collect_list("word").alias("words"), F.collect_list("count").alias("counts")).toLocalIterator():
        own = PieceModel(pieces, [r["lang"]])
        own.fit(r["words"], np.array(r["counts"], float)[:, None])
        fitted[r["lang"]] = own.chances
    model = PieceModel(pieces, sorted(fitted))
    if fitted:
        model.chances = np.concatenate([fitted[language] for language in model.languages], axis=1)
    return model


def identify(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1).

    A text that is NULL or has no letter, or any text when the model has no
    languages, is ``und`` with score 0.  Columns of those names are replaced.
    """
    key = model.chances.tobytes()[:4096] + repr(model.languages).encode()
    # Sent once to each executor.  A task works on a copy, so that words remembered with it can be forgotten.
    shared = docs.sparkSession.sparkContext.broadcast(model)
    languages = model.languages

    def values(texts: list[str | None]) -> list[pa.Array]:
        if not languages:
            return [pa.array([UNDETERMINED] * len(texts)), pa.array([0.0] * len(texts))]
        best, scores = kept(key, lambda: copy(shared.value)).predict(texts)
        return [pa.array(best, pa.string()), pa.array(scores, pa.float64())]

    return add_columns(docs, text, "lang_pred string, score double", values)


def held_out() -> Column:
    """Whether a document is kept from training: one in three, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` (doc_id, text, lang, ...) with the predictions of a model trained on their own labels."""
    pieces = letter_pieces(tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    return identify(docs, train(docs.where(~held_out()), pieces))


def document_languages(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Predicted language of every document, with a mark on those that training never saw."""
    docs = read_table(start(spark), sf_dir, "documents").select("doc_id", "text", "lang")
    return identify_documents(docs, tokenizer_dir).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
