import math
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from airloom.llm.language import PieceModel, document_languages, hash_place, train, words_of
from tests.conftest import data_dir


def all_cuts(word, chance, other):
    """Summed probability over every way to cut ``word``, by brute force."""
    if not word:
        return 1.0
    total = 0.0
    for n in range(1, len(word) + 1):
        p = chance.get(word[:n], other if n == 1 else 0.0)
        total += p * all_cuts(word[n:], chance, other)
    return total


def test_forward_pass_sums_all_cuts():
    model = PieceModel(["▁", "▁a", "a", "ab", "b", "ba", "▁ababbabbaab", "cab"], ["x", "y"])
    model.chances = np.random.default_rng(1).dirichlet(np.ones(9), 2).T
    words = ["abab", "a", "bzba", "ß", "ababbabbaab", "ababbabbaaba", "cabcac"]
    for word, got in zip(words, model.log_chances(words), strict=True):
        for k in range(2):
            chance = {p: model.chances[i, k] for p, i in model.row.items()}
            assert got[k] == pytest.approx(math.log(all_cuts("▁" + word, chance, model.chances[-1, k])))


def test_fitting_raises_the_likelihood():
    model = PieceModel(["▁", "th", "e", "the", "d", "er", "de"], ["de", "en"])
    words, counts = ["the", "der", "ed"], np.array([[0, 9], [7, 0], [1, 1]], float)
    before = (model.log_chances(words) * counts).sum()
    model.fit(words, counts)
    assert (model.log_chances(words) * counts).sum() > before
    assert model.predict(["The the!", "der", None, "12 + ½", ""])[0] == ["en", "de", "und", "und", "und"]


def test_long_runs_of_letters_are_cut():
    assert list(map(len, words_of("x" * 100 + " y"))) == [40, 40, 20, 1]


def test_every_word_of_the_sampled_texts_teaches(spark):
    # One run of 90 letters: training cuts it as prediction does.
    table = spark.createDataFrame([("x" * 90, "xx"), ("yz " * 3, "yy")], "text string, lang string")
    model = train(table, ["x", "xx", "y", "z"])
    assert model.chances[model.row["xx"]].argmax() == model.languages.index("xx")
    assert model.predict(["x" * 90, "yz"])[0] == ["xx", "yy"]


def test_fitting_in_blocks_changes_nothing(monkeypatch):
    words, counts = ["the", "der", "ed", "these"], np.array([[0, 9], [7, 0], [1, 1], [0, 2]], float)
    fitted = []
    for block in (1, 100):
        monkeypatch.setattr("airloom.llm.language._BLOCK", block)
        fitted.append(PieceModel(["▁", "th", "e", "the", "d", "er", "de"], ["de", "en"]))
        fitted[-1].fit(words, counts)
    assert np.allclose(fitted[0].chances, fitted[1].chances)


def test_held_out_accuracy(spark):
    got = document_languages(spark, data_dir("sf0.01")).collect()
    lang = {r["doc_id"]: r["lang"] for r in spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "lang").collect()}
    assert len(got) == 1000 and all(0 <= r["score"] <= 1 for r in got)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in got)
    judged = [r["lang_pred"] == lang[r["doc_id"]] for r in got if r["held_out"] and lang[r["doc_id"]] and r["lang_pred"] != "und"]
    assert len(judged) > 200 and sum(judged) > 0.97 * len(judged)


def test_tiny_shares_are_not_rounded_to_nothing(spark):
    texts = spark.range(2_000_000).select(F.col("id").cast("string").alias("text"))
    place = hash_place(F.col("text"))
    for share in (1e-5, 0.25):
        expected = 2_000_000 * share
        assert abs(texts.where(place <= share).count() - expected) < 5 * expected**0.5
    least = texts.select(F.min(place)).first()[0]
    assert least < 1e-5 and texts.where(place <= least).count() == 1


def test_rare_languages_are_learned(spark):
    common = spark.range(5000).select(F.lit("en").alias("lang"), F.concat(F.lit("the weather was good on day "), F.col("id").cast("string")).alias("text"))
    rare = spark.createDataFrame([("fi", "sää oli hyvä koko päivän")], "lang string, text string")
    model = train(common.union(rare), ["▁", "▁the", "▁sää", "hyvä", "good", "w", "e", "a", "ä", "o"], sample=20)
    assert model.languages == ["en", "fi"]
    assert model.predict(["the good weather", "hyvä sää"])[0] == ["en", "fi"]


def test_no_labels_and_no_documents(spark, tmp_path):
    schema = "doc_id long, text string, lang string, score string"
    spark.createDataFrame([(1, "some words", None, "clash"), (None, None, "en", None)], schema).write.parquet(str(tmp_path / "a/documents.parquet"))
    assert {r["lang_pred"] for r in document_languages(spark, str(tmp_path / "a")).collect()} == {"und"}
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "b/documents.parquet"))
    assert document_languages(spark, str(tmp_path / "b"), os.environ["TOKENIZER_DIR"]).count() == 0
