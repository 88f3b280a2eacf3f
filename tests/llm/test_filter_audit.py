from fractions import Fraction
from itertools import permutations

from airloom.llm import filter_audit
from airloom.llm.common import Scratch

FIELDS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def fails(rows):
    """The filters that each row (doc_id, text, source) fails, as the definition reads."""
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
        found = {"A"} if len(words) < 50 else set()
        found |= {"B"} if 100 * len(set(words)) < 65 * len(words) else set()
        found |= {"C"} if 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text) else set()
        found |= {"D"} if set(text) & set("#$%&*|") else set()
        found |= {"E"} if any(i < doc_id and (t or "") == text for i, t, _ in rows) else set()
        out.append(found)
    return out


def brute(rows, good, toxic):
    failed, out = fails(rows), {}
    for part in {s or "" for _, _, s in rows}:
        own = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        sums = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(own)
            for step, f in enumerate(order, 1):
                all_failing = {i for i in own if f in failed[i]}
                gone = left & all_failing
                left -= gone
                sums[f] += len(gone)
                lost = lambda ids: sum(rows[i][0] in ids for i in gone)
                out[part, "".join(order), step] = [len(left), len(gone), len(all_failing) - len(gone), sum(failed[i] == {f} for i in own), lost(good), lost(toxic)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(sums[order[step - 1]])
    return out


def test_matches_brute_force(spark):
    plain = " ".join(f"word{i}" for i in range(60))
    texts = [plain, plain, plain + " $", "Short", "Short", None, "", "SHOUTING " * 60, "same word " * 40, plain.upper(), plain + "\n\tmore", "ß" * 99 + "ABCDE", "é" * 96 + "ABCDE", "#" + plain, "x " * 70_000]
    rows = [(3 * i % 31, t, ("a", "b", None, "")[i % 4]) for i, t in enumerate(texts * 2)]
    docs = spark.createDataFrame([(*r, "other") for r in [*rows, rows[0]]], "doc_id long, text string, source string, part string")
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(0, 40, 3)] + [(0, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = filter_audit.steps(filter_audit.failures(docs, labels, Scratch(spark, "test"))).collect()
    ids = {i for i in range(0, 40, 3)}
    want = brute(rows, {i for i in ids if i % 2}, {i for i in ids if i % 5 == 0})
    assert {(r["part"], r["filter_order"], r["step"]): [*(r[f] for f in FIELDS), r["shapley"]] for r in got} == want
    assert len(got) == len(want)


def test_documents_without_id_come_after_the_others(spark):
    docs = spark.createDataFrame([(None, "a", "s"), (5, "a", "s"), (None, "b", "s")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    last = {r["filter_order"]: r for r in filter_audit.steps(filter_audit.failures(docs, labels, Scratch(spark, "test"))).where("step = 1").collect()}
    assert last["EABCD"]["removed"] == 1 and last["ABCDE"]["removed"] == 3


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.steps(filter_audit.failures(docs, labels, Scratch(spark, "test"))).count() == 0


def test_shapley_weights_equal_the_average_over_orders():
    weights = filter_audit.shapley_weights(3)
    for player in range(3):
        want = [Fraction(0)] * 8
        for order in permutations(range(3)):
            before = sum(1 << p for p in order[: order.index(player)])
            want[before | 1 << player] += Fraction(1, 6)
            want[before] -= Fraction(1, 6)
        want[0] = weights[player][0]  # the empty coalition is worth nothing
        assert weights[player] == want
