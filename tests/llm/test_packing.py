import zlib
from collections import defaultdict
from functools import cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airloom.llm.common import tokenizer_file
from airloom.llm.packing import Words, fillings, pack, packed_documents, repeats


def test_repeats_solve_a_histogram_that_fillings_can_use_up():
    _, counts = fillings()
    x = np.zeros(counts.shape[1])
    x[[3, 90, 700, 1200]] = [5, 8, 2, 30]
    found = repeats(counts @ x)
    assert found.min() >= 0 and np.abs(counts @ (found - x)).max() < 1e-3
    assert not repeats(np.zeros(counts.shape[0])).any()


def test_every_token_is_packed_once_with_little_padding():
    rng = np.random.default_rng(1)
    for lengths in (np.minimum(rng.lognormal(6.5, 1.2, 6000), 90_000).astype(int) + 1, np.array([4096, 1, 8192, 5000]), np.array([], int), np.full(900, 700)):
        sequences = pack(lengths, 4096)
        held = defaultdict(list)
        for pieces in sequences:
            assert 0 < sum(n for _, _, n in pieces) <= 4096
            for d, at, n in pieces:
                held[d].append((at, n))
        for d, length in enumerate(lengths):
            at = 0
            for begin, n in sorted(held[d]):
                assert begin == at and n > 0
                at += n
            assert at == length
        if len(lengths) > 100:
            assert lengths.sum() > 0.97 * 4096 * len(sequences)


def test_query_packs_the_library_s_ids(spark, tmp_path):
    texts = ["Hello, World!", None, "", "a\x1cb c", "It's  Ünïcode é ́x 日本 १२ 🙂", "<|endoftext|> x<|endoftext|>y", "ΑΣ ΑΣ Σ\x85b", "word " * 9000, "Hello, World!"]
    rows = [(i if i else None, t, "clash") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, start string").write.parquet(str(tmp_path / "documents.parquet"))
    pieces, places = defaultdict(dict), defaultdict(list)
    for r in packed_documents(spark, str(tmp_path)).collect():
        pieces[r["doc_id"] or 0][r["start"]] = r
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    library = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json").decode())
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        while at < len(ids):
            r = pieces[i][at]
            assert r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes()) and r["doc_tokens"] == len(ids)
            at += r["length"]
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 4096


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("abSTl'’ \t\n.,-<|>09éÉÿßÿ\u0301\u0338=İıàΣя\xa0\x85\x1c×ªﬁ日") | st.characters(codec="utf-8"), max_size=30), max_size=6))
def test_words_make_up_the_ids_of_whole_texts(texts):
    got = words().encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [e.ids for e in words().tokenizer.encode_batch(texts, add_special_tokens=False)]


@cache
def words():
    return Words(tokenizer_file("word_bpe_49k.json"))


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert packed_documents(spark, str(tmp_path)).count() == 0
