import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from airloom.llm import decontamination
from airloom.llm.common import Scratch
from airloom.llm.phrase_index import PhraseIndex, suffix_order


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(1, 3), max_size=30), min_size=1, max_size=6), st.lists(st.lists(st.integers(1, 4), min_size=1, max_size=5), min_size=1, max_size=8))
def test_index_finds_every_occurrence(runs, wanted):
    text = np.array([s for run in runs for s in [*run, 0]])
    lengths = np.array([len(w) for w in wanted])
    words = np.array([s for w in wanted for s in w])
    phrase, at = PhraseIndex(text, 5).search(words, np.cumsum(lengths) - lengths, lengths)
    want = {(p, i) for p, w in enumerate(wanted) for i in range(len(text)) if text[i : i + len(w)].tolist() == w}
    assert sorted(zip(phrase.tolist(), at.tolist(), strict=True)) == sorted(want)


def test_suffixes_of_a_repeating_text():
    text = np.array([2, 1] * 200 + [0])
    assert suffix_order(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def words_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute(text, items):
    words = words_of(text)
    hit, found = set(), set()
    for name, item in items:
        own = words_of(item)
        size = min(10, len(own))
        for a in range(len(own) - size + 1 if own else 0):
            for b in range(len(words) - size + 1):
                if own[a : a + size] == words[b : b + size]:
                    hit.update(range(b, b + size))
                    found |= {str(name)} - {"None"}
    return len(words), len(hit), sorted(found)


def test_documents_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vocabulary = ["Alpha", "beta", "Ñu", "x1", "42", "été", "ZETA", "\U0001f600", "end"]
    some = lambda n: " ".join(rng.choice(vocabulary, n))
    items = [(i, some(n)) for i, n in enumerate([30, 12, 10, 9, 3, 40])] + [(7, None), (8, ""), (9, "?!"), (None, some(15)), (1, some(11))]
    items += [(10, items[0][1]), items[0]]
    texts = [None, "", "  ", some(400), some(5), f"Before, {items[0][1]} after", f"a {items[9][1].upper()}?b", items[3][1], items[1][1] + "\n" + items[1][1], items[2][1].replace(" ", "-_-"), "z " * 50_000 + items[5][1]]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate([*texts, texts[5]])], "doc_id long, text string, found int")
    table = spark.createDataFrame(items, "item_id long, text string")
    for limit in (1 << 20, 200):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", limit)
        got = {r["doc_id"]: r for r in decontamination.find_phrases(docs, table, Scratch(spark, "test")).collect()}
        assert len(got) == len(texts) + 1
        for i, text in enumerate([*texts, texts[5]]):
            found = got[i]["found"]
            assert (found["n_words"], found["n_hit"], found["items"]) == brute(text, items), i
            assert sum(len(words_of(text[s["start"] : s["end"]])) for s in found["spans"]) == found["n_hit"]
    assert got[5]["found"]["spans"][0]["start"] == len("Before, ")


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_phrases(docs, items, Scratch(spark, "test")).first()["found"]["n_hit"] == 0
    assert decontamination.find_phrases(docs.limit(0), items, Scratch(spark, "test")).count() == 0
