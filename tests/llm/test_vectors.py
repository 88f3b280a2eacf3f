from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

from airloom.llm import top_k as search
from airloom.llm import vectors
from airloom.llm.common import Scratch
from airloom.llm.components import component_roots
from tests.conftest import data_dir


def roots(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_components_of_chains_stars_and_loops(spark):
    rng = np.random.default_rng(2)
    links = [(i, i + 1) for i in range(60)] + [(500, i) for i in range(501, 560)] + [(7, 7), (900, 901), (901, 900)]
    links += [tuple(map(int, p)) for p in rng.integers(1000, 1400, (300, 2))]
    got = component_roots(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "test"))
    want = {x: r for x, r in roots(links).items() if x != r}
    assert {r["id"]: r["root"] for r in got.collect()} == want


def brute(rows, least):
    good = [(i, lab, np.array(v, float)) for i, v, lab in rows if v and lab is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    return {(a[0], b[0]) for n, a in enumerate(good) for b in good[:n] if a[1] == b[1] and len(a[2]) == len(b[2]) and a[2] @ b[2] / np.linalg.norm(a[2]) / np.linalg.norm(b[2]) >= least}


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 16)
    rng = np.random.default_rng(4)
    rows = []
    for group, size in enumerate([1] * 60 + [2] * 40 + [70]):
        centre = rng.normal(size=24)
        rows += [(len(rows) + i, (centre + 0.05 * rng.normal(size=24)).tolist(), group % 3) for i in range(size)]
    n = len(rows)
    rows += [(n, None, 1), (n + 1, [0.0] * 24, 1), (n + 2, [float("nan")] * 24, 1), (n + 3, rows[0][1], None), (n + 4, [None] * 24, 0), (n + 5, [], 0), rows[1]]
    got = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.98, Scratch(spark, "test")).collect()
    want = brute(rows[:-1], 0.98)
    count = defaultdict(int)
    for a, b in want:
        count[a] += 1
        count[b] += 1
    assert sorted(r["vec_id"] for r in got) == list(range(n + 6))
    assert all(r["n_links"] <= count[r["vec_id"]] for r in got)
    assert sum(r["n_links"] for r in got) >= 0.97 * 2 * len(want)
    reached = roots(want)
    assert sum(r["component_id"] == reached.get(r["vec_id"], r["vec_id"]) for r in got) >= 0.98 * len(got)
    assert all(r["kept"] == (r["component_id"] == r["vec_id"]) for r in got)


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD", 200)
    monkeypatch.setattr(search, "QUERIES", 4)
    table = pq.read_table(data_dir("sf0.01") + "/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    x = np.floor(256 * np.array(table["embedding"].to_pylist(), float))
    got = defaultdict(list)
    for r in search.similar_embeddings(spark, data_dir("sf0.01")).collect():
        got[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    assert set(got) == {int(i) for i in ids if i % 50 == 0}
    for query, found in got.items():
        score = x @ x[ids == query][0]
        best = sorted((-s, i) for s, i in zip(score, ids, strict=True) if i != query)[:5]
        assert sorted(found) == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]


def test_many_equal_vectors(spark):
    near = [1.0, 0.0, 0.01, 0.0]
    equal = spark.range(100_000).selectExpr("id + 5 as vec_id", "array(1D, 0D, 0D, 0D) as embedding", "1 as label")
    few = spark.createDataFrame([(1, near, 1), (2, near, 2), (3, [0.0, 1.0, 0.0, 0.0], 1), (200_000, near, 1)], "vec_id long, embedding array<double>, label int")
    got = vectors.near_duplicates(equal.union(few), 0.98, Scratch(spark, "test"))
    counts = {tuple(r)[:-1]: r["count"] for r in got.groupBy("n_links", "component_id", "kept").count().collect()}
    assert counts == {(100_001, 1, False): 100_001, (100_001, 1, True): 1, (0, 2, True): 1, (0, 3, True): 1}


def test_vectors_meet_only_those_of_their_length(spark):
    rows = spark.createDataFrame([(1, [1, 2, 3]), (2, [5]), (3, [4, 4]), (4, [1, 1, 1]), (5, [2])], "vec_id long, terms array<long>")
    got = search.top_k(rows, rows, 3).collect()
    assert sorted((r["query_id"], r["vec_id"], r["score"]) for r in got) == [(1, 4, 6), (2, 5, 10), (4, 1, 6), (5, 2, 10)]


def test_few_ties_and_no_vectors(spark, tmp_path):
    rows = [(0, [1.0, 1.0]), (50, [1.0, 1.0]), (3, [1.0, 1.0]), (4, None), (5, [None, 1.0]), (3, [1.0, 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "a/embeddings.parquet"))
    got = search.similar_embeddings(spark, str(tmp_path / "a")).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in got] == [(0, 3), (0, 50), (50, 0), (50, 3)]
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "b/embeddings.parquet"))
    assert search.similar_embeddings(spark, str(tmp_path / "b")).count() == 0
    assert vectors.embedding_duplicates(spark, str(tmp_path / "b")).count() == 0
