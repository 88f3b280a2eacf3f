import hashlib
import random
import string

import pytest

from airloom.llm.secrets import ENCODINGS, document_secrets, encoding, find_secrets, language_bits, redacted

# All credentials here are made up for the test.
KEY = "AKIA" + "MADEUP0FORTEST00"
HEX = "0123456789abcdef" * 2


def made_up(rng, n, alphabet=string.ascii_letters + string.digits + "+/"):
    return "".join(rng.choices(alphabet, k=n))


def test_battery_tells_random_strings_from_words():
    rng = random.Random(3)
    assert sum(language_bits(made_up(rng, 40)) >= 12 for _ in range(300)) > 280
    for text in ("internationalizationandlocalization", "getUserAccountSettingsFromTheDatabaseConnection", "a" * 40, "abcdefghijklmnopqrstuvwxyz0123456789", "12345678901234567890123"):
        assert language_bits(text) < 8
    assert (encoding("00ff"), encoding("XYZ2"), encoding("a b")) == ("hex", "base32", None)


def test_known_forms_are_leftmost_and_whole(spark, tmp_path):
    texts = [
        f"é Password = \"abc123\" token=abc api_key:'x.y-z=1' {KEY} AKIASHORT {HEX} {HEX[:23]}",
        "token=token:abcdefgh", "paſſword=abcdefgh", None, "", f"secret={HEX}", f"{KEY}{KEY}",
    ]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, secrets string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in document_secrets(spark, str(tmp_path)).collect()}
    parts = [("assign", 'Password = "abc123'), ("assign", "api_key:'x.y-z=1"), ("access", KEY), ("hex", HEX)]
    known = ",".join(f"{kind}:{texts[0].index(part)}:{texts[0].index(part) + len(part)}" for kind, part in parts)
    assert (got[0]["n_assign"], got[0]["n_access"], got[0]["n_hex"], got[0]["spans"]) == (2, 1, 1, known)
    assert got[0]["base_sha256"] == hashlib.sha256(known.encode()).hexdigest()
    assert [got[i]["spans"] for i in (1, 2, 3, 4)] == [""] * 4
    assert got[5]["spans"] == "assign:0:39,hex:7:39" and got[6]["spans"] == "access:0:40"


def test_random_strings_are_added_and_redacted(spark):
    rng = random.Random(5)
    hidden = [made_up(rng, 44) for _ in range(40)]
    words = ["plain words only", "donaudampfschifffahrtsgesellschaft", "see src/main/resources/templates/index"] * 60
    rows = [(f"é key {s} end secret={HEX}",) for s in hidden] + [(w,) for w in words] + [(None,)]
    found = find_secrets(spark.createDataFrame(rows, "text string")).select("text", redacted().alias("clean")).collect()
    clean = [r["clean"] for r in found]
    assert sum(c == "é key [secret] end [secret]" for c in clean if c) >= 37
    assert [r["clean"] for r in found if r["text"] in words] == words and clean[-1] is None


@pytest.mark.parametrize("length", [20, 32, 40])
def test_bare_keys_of_every_encoding_are_found_among_words(spark, length):
    rng = random.Random(length)
    keys = [made_up(rng, length, alphabet) for name, alphabet in ENCODINGS.items() if name != "decimal" for _ in range(20)]
    words = ["donaudampfschifffahrtsgesellschaft", "INTERNATIONALIZATIONS", "src/main/resources/templates/index", "CUSTOMER_ACCOUNT_SETTINGS_TABLE", "2021-07-15-report-final-v2", "3141592653589793238462"]
    rows = [(f"the key {k} was used in 2019",) for k in keys] + [(f"see {w} there",) for w in words * 100]
    found = [r["secrets"] for r in find_secrets(spark.createDataFrame(rows, "text string")).collect()]
    by_encoding = [sum(map(bool, found[i : i + 20])) for i in range(0, len(keys), 20)]
    assert min(by_encoding) >= 16 and sum(by_encoding) >= 0.93 * len(keys)
    assert not any(found[len(keys) :])


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert document_secrets(spark, str(tmp_path)).count() == 0
