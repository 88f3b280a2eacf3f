"""Approximate reports against exact values computed by brute force, and appended call documents."""

import math
import re
from collections import defaultdict

import duckdb

from airloom.plans import reporting
from tests.conftest import data_dir

FORECAST = "https://airquality.example.com/v1/forecast:lookup"
CURRENT = "https://airquality.example.com/v1/currentConditions:lookup"


def call_log_rows(base):
    return duckdb.sql(f"SELECT * FROM read_parquet('{base}/call_log.parquet')").fetchall()


def route(url):
    return "forecast" if url == FORECAST else "current" if url == CURRENT else "other"


def test_latency_percentiles_are_within_one_percent_of_exact_rank(spark):
    base = data_dir("sf0.01")
    groups = defaultdict(list)
    for r in set(call_log_rows(base)):  # distinct rows
        _id, url, req, resp, status, created, updated = r
        groups[(created.date(), route(url))].append((updated - created).total_seconds() * 1000.0)
    got = {(r["call_date"], r["route"]): r for r in reporting.endpoint_latency_percentiles(spark, base).collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        values.sort()
        n = len(values)
        assert got[g]["calls"] == n
        for q, col in [(0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")]:
            v = got[g][col]
            exact = math.ceil(q * n)
            lo_rank = sum(1 for x in values if x < v - 1e-6) + 1
            hi_rank = sum(1 for x in values if x <= v + 1e-6)
            slack = max(1.0, 0.01 * n)
            assert lo_rank - slack <= exact <= hi_rank + slack, (g, col, v, exact, lo_rank, hi_rank)


def test_distinct_locations_are_within_five_percent(spark):
    base = data_dir("sf0.01")
    exact = duckdb.sql(f"""
        SELECT CAST(created_at AS DATE) AS d, url, count(*) AS calls,
               count(DISTINCT CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN (lat, lon) END) AS locations
        FROM (SELECT *, TRY_CAST(json_extract_string(request, '$.location.latitude') AS DOUBLE) AS lat,
                        TRY_CAST(json_extract_string(request, '$.location.longitude') AS DOUBLE) AS lon
              FROM read_parquet('{base}/call_log.parquet'))
        GROUP BY ALL""").fetchall()
    got = {(r["call_date"], r["url"]): r for r in reporting.distinct_locations_approx(spark, base).collect()}
    assert len(got) == len(exact)
    for d, url, calls, locations in exact:
        r = got[(d, url)]
        assert r["calls"] == calls
        assert abs(r["locations"] - locations) <= max(1, 0.05 * locations)
