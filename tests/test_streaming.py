"""Streaming jobs over made-up call-log files arriving in several batches, with a restart."""

import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from airloom.config import FORECAST_URL, OPEN_END
from airloom.sources.schemas import CALL_LOG_SCHEMA, RAW_HISTORY_SCHEMA
from airloom.sources.tables import RunTables
from airloom.streaming import jobs as S
from airloom.streaming.sinks import read_epochs

T0 = datetime(2026, 11, 1)
# Made-up forecast response bodies.
BODY = '{"regionCode": "es", "hourlyForecasts": [{"indexes": []}, {"indexes": [{"aqi": 42, "category": "Good"}]}]}'
FAILED = '"Service Unavailable"'


def doc(i, minutes, status=200, body=BODY, url=FORECAST_URL):
    return (f"{i:024x}", url, '{"location": {"latitude": 1.0, "longitude": 2.0}, "dateTime": "2026-11-02T10:00:00Z"}', body, status, T0 + timedelta(minutes=minutes), T0 + timedelta(minutes=minutes, seconds=1))


def land(spark, folder, rows, name):
    spark.createDataFrame(rows, CALL_LOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def files_stream(spark, folder):
    return spark.readStream.schema(CALL_LOG_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def test_ingest_dedupes_across_batches_and_restarts(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    tables = RunTables(spark, "test_ingest", tempfile.mkdtemp(prefix="tables-"))
    ckpt = tables.path("_ckpt")
    land(spark, landing, [doc(1, 0), doc(2, 5), doc(2, 5)], "b1")
    S.ingest_documents(files_stream(spark, landing), tables, ckpt)
    # A repeat of an earlier row, a new revision and an incomplete document arrive later.
    bad = list(doc(4, 9))
    bad[2] = None
    land(spark, landing, [doc(1, 0), doc(3, 7), tuple(bad)], "b2")
    S.ingest_documents(files_stream(spark, landing), tables, ckpt)
    S.ingest_documents(files_stream(spark, landing), tables, ckpt)  # restart with nothing new
    got = S.stored_documents(spark, tables).select("_id", "update_at").collect()
    assert sorted(r["_id"][-1] for r in got) == ["1", "2", "3"]
    assert read_epochs(spark, tables.path("quarantine"), CALL_LOG_SCHEMA).count() == 1


def test_stream_load_adds_only_changes(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    tables = RunTables(spark, "test_load", tempfile.mkdtemp(prefix="tables-"))
    key = f"{1:024x}"
    base = spark.createDataFrame(
        [(1, key, T0, "{}", BODY, 200, T0 + timedelta(minutes=0, seconds=1), FORECAST_URL, T0, OPEN_END)], RAW_HISTORY_SCHEMA
    )
    ticks = iter([datetime(2026, 12, 1, h) for h in range(10)])
    def clock():
        return next(ticks)
    land(spark, landing, [doc(1, 0), doc(2, 3)], "b1")  # key 1 unchanged, key 2 new
    S.load_stream(files_stream(spark, landing), base, tables, tables.path("_ckpt"), clock)
    land(spark, landing, [doc(1, 30), doc(2, 3)], "b2")  # key 1 revised, key 2 replayed
    S.load_stream(files_stream(spark, landing), base, tables, tables.path("_ckpt"), clock)
    delta = S.appended_versions(spark, tables)
    assert delta.count() == 2
    full = S.fold_history(base, delta)
    opened = {r["air_quality_id"][-1]: r["update_at"] for r in full.where(F.col("valid_to_dttm") == OPEN_END).collect()}
    assert opened == {"1": T0 + timedelta(minutes=30, seconds=1), "2": T0 + timedelta(minutes=3, seconds=1)}
    assert full.count() == 3


def test_first_readings_and_hourly_volume(spark):
    rows = [doc(1, 0), doc(2, 70, 503, FAILED), doc(3, 75, None, FAILED)]
    df = spark.createDataFrame(rows, CALL_LOG_SCHEMA)
    got = {r["_id"][-1]: (r["region_code"], r["aqi"], r["category"]) for r in S.first_readings(df).collect()}
    assert got == {"1": ("es", 42, "Good"), "2": (None, None, None), "3": (None, None, None)}
    counts = sorted((r["window_start"].hour, r["outcome"], r["calls"]) for r in S.hourly_volume(df).collect())
    assert counts == [(0, "ok", 1), (1, "failed", 1), (1, "timeout", 1)]


def test_late_rows_against_newest_seen(spark):
    df = spark.createDataFrame([doc(1, 0), doc(2, 60 * 30)], CALL_LOG_SCHEMA)
    late = S.late_rows(df, T0 + timedelta(days=2)).collect()
    assert [r["_id"][-1] for r in late] == ["1"] and abs(late[0]["behind_hours"] - (48 - 1 / 3600)) < 1e-9


def test_jobs_resume_from_their_run_folder(spark):
    from tests.conftest import data_dir

    base = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="resume-")
    first = sorted(tuple(r) for r in S.stream_forecast_readings(spark, base, root).collect())
    again = sorted(tuple(r) for r in S.stream_forecast_readings(spark, base, root).collect())
    assert first and again == first
    root2 = tempfile.mkdtemp(prefix="resume-")
    loaded = sorted(tuple(r) for r in S.stream_extract_load(spark, base, root2).collect())
    assert sorted(tuple(r) for r in S.stream_extract_load(spark, base, root2).collect()) == loaded
