"""Data tests and anomaly scoring against brute-force Python."""

import statistics
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from airloom.operators import anomalies as A
from airloom.operators import checks as C


def test_checks_count_failures(spark):
    df = spark.createDataFrame([(1, "es"), (1, "ES"), (2, None), (None, "fr"), (3, "ES")], "id int, region string")
    assert sorted(tuple(r) for r in C.unique(df, "id").collect()) == [(1, 2)]
    assert C.not_null(df, "id").count() == 1
    assert sorted(tuple(r) for r in C.accepted_values(df, "region", ["es", "fr"]).collect()) == [("ES", 2)]
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    assert [r["id"] for r in C.relationships(df, "id", parent, "id").collect()] == [3]
    assert C.expect(df, F.col("id") < 2).count() == 2  # id 2 and 3; NULL passes
    report = C.run_checks([
        C.Check("u", "unique", df, "id", "error", ("t",)),
        C.Check("n", "not_null", df, "region", "warn", ("t",)),
        C.Check("a", "accepted_values", df, "region", values=["es", "fr", "ES"], tags=("x",)),
    ], tags=["t"])
    got = {r["check_name"]: (r["failures"], r["status"]) for r in report.collect()}
    assert got == {"u": (1, "error"), "n": (1, "warn")}


def test_all_checks_of_a_table_share_one_scan(spark, tmp_path):
    rows = [(1, "es"), (1, "ES"), (2, None), (None, "fr"), (3, "ES"), (None, None)]
    spark.createDataFrame(rows, "id int, region string").write.parquet(str(tmp_path / "t"))
    df = spark.read.parquet(str(tmp_path / "t"))
    checks = [
        C.Check("unique", "unique", df, "id"),
        C.Check("no_id", "not_null", df, "id", "warn", ("t",)),
        C.Check("regions", "accepted_values", df, "region", values=["es", "fr"]),
        C.Check("small", "expect", df, predicate="id < 2"),
        C.Check("known", "expect", df, predicate=F.lit(True)),
    ]
    report = C.run_checks(checks)
    got = [tuple(r) for r in report.collect()]
    assert sorted(got) == [
        ("known", None, None, "error", 0, "pass"), ("no_id", "id", "t", "warn", 2, "warn"), ("regions", "region", None, "error", 1, "error"),
        ("small", None, None, "error", 2, "error"), ("unique", "id", None, "error", 1, "error"),
    ]
    assert report._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
    kept = {}
    stored = C.run_checks(checks, store=lambda name, failing: kept.setdefault(name, failing))
    assert sorted(tuple(r) for r in stored.collect()) == sorted(got) and len(kept) == 5


def test_freshness_boundaries(spark):
    now = datetime(2026, 11, 30, 12)
    for age, status in [(timedelta(days=1), "pass"), (timedelta(days=2), "warn"), (timedelta(days=2, seconds=1), "error")]:
        df = spark.createDataFrame([(now - age,)], "t timestamp_ntz")
        assert C.freshness(df, "t", now).first()["status"] == status
    empty = spark.createDataFrame([], "t timestamp_ntz")
    assert C.freshness(empty, "t", now).first()["status"] == "error"


def _brute_score(values, history=14, minimum=7):
    out = []
    for i, v in enumerate(values):
        prev = [x for x in values[max(0, i - history):i] if x is not None]
        mean = statistics.fmean(prev) if prev else None
        sd = statistics.stdev(prev) if len(prev) > 1 else None
        flag = v is not None and len(prev) >= minimum and sd is not None and abs(v - mean) > 3 * sd
        out.append((len(prev), mean, sd, flag))
    return out


def test_volume_anomalies_match_brute_force(spark):
    # Made-up daily volumes with an empty day and a spike.
    counts = [5, 6, 5, 7, 6, 5, 6, 0, 6, 5, 40, 6, 5, 6, 7, 5, 6]
    rows = [(datetime(2026, 9, 1) + timedelta(days=d, minutes=m),) for d, n in enumerate(counts) for m in range(n)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = sorted(A.volume(df, "t").collect(), key=lambda r: r["bucket_date"])
    assert [r["bucket_date"] for r in got] == [date(2026, 9, 1) + timedelta(days=i) for i in range(len(counts))]
    for r, (n, mean, sd, flag) in zip(got, _brute_score([float(c) for c in counts])):
        assert r["history_n"] == n and r["is_anomaly"] == flag
        assert (r["history_mean"] is None and mean is None) or abs(r["history_mean"] - mean) < 1e-9
        assert (r["history_stddev"] is None and sd is None) or abs(r["history_stddev"] - sd) < 1e-9
    # The empty day and the spike stand out from the steady days before them.
    assert [r["bucket_date"] for r in got if r["is_anomaly"]] == [date(2026, 9, 8), date(2026, 9, 11)]


def test_freshness_anomalies_use_gaps_between_distinct_values(spark):
    ts = [datetime(2026, 9, 1, 0), datetime(2026, 9, 1, 2), datetime(2026, 9, 1, 2), datetime(2026, 9, 3, 1)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    got = {r["bucket_date"]: r["value"] for r in A.freshness(df, "t").collect()}
    assert got == {date(2026, 9, 1): 2.0, date(2026, 9, 2): None, date(2026, 9, 3): 47.0}


def test_dimension_grid_is_zero_filled(spark):
    rows = [("a", datetime(2026, 9, 1)), ("b", datetime(2026, 9, 3))]
    df = spark.createDataFrame(rows, "u string, t timestamp_ntz")
    got = sorted((r["u"], r["bucket_date"].day, r["value"]) for r in A.dimension(df, "t", ["u"]).collect())
    assert got == [("a", 1, 1.0), ("a", 2, 0.0), ("a", 3, 0.0), ("b", 1, 0.0), ("b", 2, 0.0), ("b", 3, 1.0)]
