import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from airloom.llm import vector_codes
from airloom.llm.common import Scratch


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 10_000), st.integers(1, 40), st.integers(1, 5), st.integers(1, 6))
def test_closest_entry_equals_trying_all(seed, entries, width, spread):
    rng = np.random.default_rng(seed)
    books = rng.integers(-spread, spread + 1, (entries, width))
    parts = rng.integers(-spread, spread + 1, (50, width))
    pivots = books[: min(3, entries)]
    distances = np.sqrt(vector_codes.squares(parts[:, None], pivots[None]))
    index, best = vector_codes.closest(parts, distances, books, pivots)
    every = vector_codes.squares(parts[:, None], books[None])
    assert index.tolist() == every.argmin(axis=1).tolist()
    assert best.tolist() == every.min(axis=1).tolist()


def brute(rows, levels=1024, rounds=4):
    """Codes and errors by vec_id and the digest of the codebooks, with plain loops."""
    kept = sorted((i, [int(np.floor(levels * float(x))) for x in v]) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v))
    width = len(kept[0][1]) // 4
    parts = {i: [v[p * width : (p + 1) * width] for p in range(4)] for i, v in kept}
    books = [[parts[i][p] for i, _ in kept[:256]] for p in range(4)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda part, book: min((apart(part, entry), n) for n, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for part in parts.values():
                own[nearest(part[p], book)[1]].append(part[p])
            books[p] = [[sum(c) // len(used) for c in zip(*used, strict=True)] if used else entry for used, entry in zip(own, book, strict=True)]
    found = {i: [nearest(part[p], books[p]) for p in range(4)] for i, part in parts.items()}
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    return {i: ("".join(f"{n:02x}" for _, n in f), sum(d for d, _ in f)) for i, f in found.items()}, digest


def test_embeddings_match_brute_force(spark, tmp_path):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(7 * i % 401, (centres[i % 6] + rng.normal(size=8) * 0.2).astype(np.float32).tolist(), i % 3) for i in range(400)]
    rows = [(i, v if i % 50 else centres[0].tolist(), None if label == 2 else label) for i, v, label in rows]
    rows += [(1000, None, 1), (1001, [1.0] * 7 + [None], 1), (1002, [float("nan")] * 8, 1), (1003, [float("inf")] + [0.0] * 7, None), (1004, [0.0] * 8, 0)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], "vec_id long, embedding array<float>, label int, codes string, terms string")
    table.repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {r["vec_id"]: r for r in vector_codes.embedding_codes(spark, str(tmp_path)).collect()}
    want, digest = brute([(i, v) for i, v, _ in rows])
    assert {i: (r["code"], r["error"]) for i, r in got.items()} == want
    assert {r["codebooks_sha256"] for r in got.values()} == {digest}
    label = {i: k for i, _, k in rows}
    for i, r in got.items():
        assert r["label_error"] == sum(e for j, (_, e) in want.items() if label[j] == label[i])


def test_vectors_of_other_lengths_repeated_rows_and_missing_ids(spark):
    rows = [(1, [1.0, 2.0, 3.0], 1), (2, [1.0] * 5, 1), (2, [1.0] * 5, 1), (None, [9.0], None), (3, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    codes, entries = vector_codes.encode_vectors(table, Scratch(spark, "test"))
    assert entries.shape == (4, 3, 2)
    assert codes.count() == 5


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<double>, label int")
    codes, entries = vector_codes.encode_vectors(table, Scratch(spark, "test"))
    assert codes.count() == 0 and entries.size == 0
