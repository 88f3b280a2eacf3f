"""Model layers and mart reconciliation on a small made-up history."""

import tempfile
from datetime import datetime

import pytest

from airloom.config import CURRENT_URL, FORECAST_URL, OPEN_END
from airloom.operators.upsert import DuplicateKeyError
from airloom.plans import layers as L
from airloom.plans import modeling as M
from airloom.sources.schemas import RAW_HISTORY_SCHEMA
from airloom.sources.tables import RunTables

C = datetime(2026, 11, 15)
NOW = datetime(2026, 11, 30)


def body(aqi):
    # Made-up forecast response with one reading.
    return '{"regionCode": "es", "hourlyForecasts": [{"indexes": [{"aqi": %d}]}]}' % aqi


REQ = '{"location": {"latitude": 1.0, "longitude": 2.0}, "dateTime": "2026-11-02T10:00:00Z"}'


def v(i, key, vf, vt=OPEN_END, aqi=10, url=FORECAST_URL):
    return (i, key, vf, REQ, body(aqi), 200, vf, url, vf, vt)


def history(spark):
    d = datetime
    return spark.createDataFrame([
        v(1, "A", d(2026, 11, 1)),
        v(2, "B", d(2026, 11, 1), d(2026, 11, 20)),               # closed later, nothing newer
        v(3, "D", d(2026, 11, 1), d(2026, 11, 16)),
        v(4, "D", d(2026, 11, 16), aqi=99),                        # revised after the cutoff
        v(5, "E", d(2026, 11, 20)),
        v(6, "F", d(2026, 11, 1), d(2026, 11, 18)),
        v(7, "F", d(2026, 11, 18), url=CURRENT_URL),               # moved to another route
    ], RAW_HISTORY_SCHEMA)


def test_reconciliation_finds_keys_only_the_incremental_mart_keeps(spark):
    run = RunTables(spark, "recon", tempfile.mkdtemp(prefix="recon-"))
    raw = history(spark)
    inc = M._incremental_mart(run, raw, C, NOW)
    full = M.build_mart(run, raw)
    diff = M.compare_tables(inc, full, "air_quality_id", [c for c in L.MART_COLUMNS if c != "air_quality_id"])
    assert sorted(tuple(r) for r in diff.collect()) == [("B", "incremental_only"), ("F", "incremental_only")]
    assert {r["air_quality_id"]: r["aqi"] for r in inc.collect()}["D"] == 99


def test_forecast_staging_rejects_a_batch_with_a_key_twice(spark):
    d = datetime
    raw = spark.createDataFrame([v(1, "A", d(2026, 11, 1)), v(2, "A", d(2026, 11, 2))], RAW_HISTORY_SCHEMA)
    with pytest.raises(DuplicateKeyError):
        L.stg_forecast(raw, None, NOW)


def test_ods_and_hourly_layers_type_the_first_reading(spark):
    stg = L.stg_forecast(history(spark), None, NOW)
    ods = L.ods_forecast(stg, None, datetime(2026, 11, 30, 1))
    rows = {r["air_quality_id"]: r for r in ods.collect()}
    assert rows["A"]["response__region_code"] == "es" and rows["A"]["request__location_latitude"] == 1.0
    assert rows["A"]["request__forecast_datetime"] == datetime(2026, 11, 2, 10)
    assert rows["A"]["response__hourly_forecasts"] == '[{"indexes":[{"aqi":10}]}]'
    assert rows["A"]["processed_src_dttm"] == NOW
    hourly = {r["air_quality_id"]: r["forecast__indexes_aqi"] for r in L.ods_hourly(ods).collect()}
    assert hourly == {"A": 10, "D": 99, "E": 10}


def test_compare_tables_compares_rows_as_multisets(spark):
    left = spark.createDataFrame([("A", 1), ("A", 1), ("B", None), ("C", 3)], "k string, v int")
    right = spark.createDataFrame([("A", 1), ("B", None), ("D", 4)], "k string, v int")
    got = sorted(tuple(r) for r in M.compare_tables(left, right, "k", ["v"]).collect())
    assert got == [("A", "different"), ("C", "incremental_only"), ("D", "full_only")]


def test_failed_calls_reach_the_mart_without_region_or_reading(spark):
    run = RunTables(spark, "failed", tempfile.mkdtemp(prefix="failed-"))
    # Made-up failed call: the response is the body text as a JSON string.
    failed = (9, "X", datetime(2026, 11, 1), REQ, '"<html>Bad Gateway</html>"', 502, datetime(2026, 11, 1), FORECAST_URL, datetime(2026, 11, 1), OPEN_END)
    raw = spark.createDataFrame([v(1, "A", datetime(2026, 11, 1)), failed], RAW_HISTORY_SCHEMA)
    rows = {r["air_quality_id"]: r for r in M.build_mart(run, raw).collect()}
    assert rows["X"]["region_code"] is None and rows["X"]["aqi"] is None and rows["X"]["hourly_forecasts_row_number"] is None
    assert rows["X"]["location_latitude"] == 1.0 and rows["A"]["aqi"] == 10
