import base64
import hashlib
import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from airloom.llm.byte_bpe import Vocabulary, encode_documents
from airloom.llm.common import tokenizer_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [
    "", " ", "  ", "a", "it's they'll we've I'd 'sabc ''s !'s 's", "x\n\n y \n", "tail  ", "\t\tx", "a b 　 c",
    "日本語 ١٢٣ ½ é 🙂🙂", "'re'll'", "don''t 'l 'r", "a" * 3000, " " * 500 + "b", "\x00\x1c\x1d x", "'", "a '", "<|endoftext|>",
]


@pytest.fixture(scope="module")
def both():
    file = tokenizer_file("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file.splitlines())}
    return Vocabulary(file), tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def same(both, texts):
    own, known = both
    ids, cuts = own.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(cuts, cuts[1:], strict=False)] == [known.encode_ordinary(t) for t in texts]


def test_odd_texts_have_the_library_s_ids(both):
    same(both, ODD)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from(" '\nstmdrevl1!"), st.characters(exclude_categories=["Cs", "Cn"])), max_size=60), max_size=4))
def test_any_text_has_the_library_s_ids(both, texts):
    same(both, texts)


def test_query_round_trip(spark, tmp_path, both):
    texts = [*ODD, None, ODD[4]]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, ids string").write.parquet(str(tmp_path / "documents.parquet"))
    for r in encode_documents(spark, str(tmp_path), os.environ["TOKENIZER_DIR"]).collect():
        text = texts[r["doc_id"]] or ""
        ids = both[1].encode_ordinary(text)
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert encode_documents(spark, str(tmp_path)).count() == 0
