import re

import numpy as np
import pytest

from airloom.llm import jaccard
from airloom.llm.common import Scratch, start
from airloom.llm.shingles import shingle_sets
from tests.conftest import data_dir
from tests.llm.test_vectors import roots


def shingles(text, words=3):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def expected(rows, percent, words):
    sets = [(i, shingles(t, words)) for i, t in rows if i is not None]
    links = []
    for n, (i, x) in enumerate(sets):
        for j, y in sets[:n]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                links.append((i, j))
    return links


def check(spark, rows, percent=90, words=3):
    start(spark)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, id string")
    got = jaccard.Join(docs, Scratch(spark, "test"), percent, words).run().collect()
    reached = roots(expected(rows, percent, words))
    want = sorted((-1 if i is None else i, len(shingles(t, words)), -1 if i is None else reached.get(i, i)) for i, t in rows)
    assert sorted((-1 if r["id"] is None else r["id"], r["size"], -1 if r["component"] is None else r["component"]) for r in got) == want


def test_shingle_sets_of_odd_texts():
    texts = ["A b\tc a B\x0bC a b c", None, "", " \n", "one", "Two words", "é É\xa0x \x1f y", "z" * 3_000_000 + " a b c d", "Äb äb Äb " * 3]
    _, cuts = shingle_sets(texts)
    assert np.diff(cuts).tolist() == [len(shingles(t)) for t in texts]


def words_of(rng, n, vocabulary=4000):
    return [f"w{i}" for i in rng.integers(0, vocabulary, n)]


def edited(rng, text, edits):
    text = list(text)
    for at in rng.integers(0, len(text), edits):
        text[at] = f"new{rng.integers(0, 60)}"
    return text


@pytest.mark.parametrize("percent,words", [(90, 3), (80, 5)])
def test_join_matches_brute_force(spark, percent, words):
    rng = np.random.default_rng(percent)
    passage = words_of(rng, 60)
    texts = [words_of(rng, int(n)) for n in rng.integers(3, 300, 150)]
    texts += [words_of(rng, 20) + passage for _ in range(40)]  # a passage that many share
    for size, copies in ((150, 130), (90, 30), (400, 10)):  # groups of near copies around, and beyond, the radius
        centre = words_of(rng, size)
        texts += [edited(rng, centre, int(rng.integers(0, 9))) for _ in range(copies)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(900, None), (901, ""), (902, "one"), (903, "ONE"), (904, "one two"), (None, "one"), (905, rows[3][1].upper()), (3, rows[3][1])]
    check(spark, rows, percent, words)


def test_large_regions_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SMALL", 1)
    rng = np.random.default_rng(8)
    centre = words_of(rng, 120)
    check(spark, [(i, " ".join(edited(rng, centre, int(rng.integers(0, 12))))) for i in range(90)])


def test_unlike_texts_of_few_words_share_hardly_any_key(spark):
    rng = np.random.default_rng(9)
    rows = [(i, " ".join(words_of(rng, 200, 12))) for i in range(200)]
    join = jaccard.Join(spark.createDataFrame(rows, "doc_id long, text string"), Scratch(start(spark), "test"))
    join.frequencies = join._frequencies()
    keys = [k for r in join._profiles().select("keys").collect() for k in r["keys"]]
    assert len(set(keys)) > 0.98 * len(keys)


def test_near_copies_are_compared_about_once(spark, monkeypatch):
    compared, counts = jaccard.Join._compared, []

    def counted(self, pairs, differences=False):
        counts.append(pairs.count())
        return compared(self, pairs, differences)

    monkeypatch.setattr(jaccard.Join, "_compared", counted)
    rng = np.random.default_rng(5)
    centres = [words_of(rng, 150) for _ in range(40)]
    check(spark, [(i, " ".join(edited(rng, centres[i % 40], 1))) for i in range(400)])
    assert sum(counts) < 800  # of 1800 pairs within the groups


def test_near_copies_meet_once_and_not_in_each_common_region(spark):
    # Regions 0 to 29 each lack one of 20 near copies; 100 to 129 have only their most central document in common.
    regions = {r: [i for i in range(20) if i != 1 + r % 19] for r in range(30)} | {100 + r: [500, 501 + 2 * r, 502 + 2 * r] for r in range(30)}
    rows = [(0, r, i, 100, 0, float(i), 100, i) for r, ids in regions.items() for i in ids]
    members = spark.createDataFrame(rows, "cell long, region long, id long, size long, family int, off_centre double, differs long, group long")
    join = jaccard.Join(spark.createDataFrame([], "doc_id long, text string"), Scratch(start(spark), "test"))
    met = {}
    for r in join._united(members).collect():
        met.setdefault(r["region"], set()).add(r["id"])
    pairs = lambda groups: [(a, b) for ids in groups for a in ids for b in ids if a < b]
    assert set(pairs(met.values())) >= set(pairs(regions.values()))
    assert len(pairs(met.values())) == 20 * 19 / 2 + 30 * 3


def test_documents_of_the_small_table(spark):
    stored = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text").collect()
    rows = [(r["doc_id"], r["text"]) for r in stored]
    got = {r["doc_id"]: r["component_id"] for r in jaccard.similar_documents(spark, data_dir("sf0.001")).collect()}
    reached = roots(expected(rows, 90, 3))
    assert got == {i: reached.get(i, i) for i, _ in rows}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert jaccard.similar_documents(spark, str(tmp_path)).count() == 0
