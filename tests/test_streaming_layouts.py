"""Streaming jobs over a call log stored as one file or as a folder of files."""

import shutil
from datetime import datetime, timedelta

import pytest

from airloom.config import FORECAST_URL
from airloom.sources.schemas import CALL_LOG_SCHEMA, RAW_HISTORY_SCHEMA
from airloom.sources.tables import RunTables
from airloom.streaming import jobs
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder_tables(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("tables")
    shutil.copy(data_dir("sf0.001") + "/air_quality_history.parquet", base)
    spark.read.parquet(data_dir("sf0.001") + "/call_log.parquet").repartition(3).write.parquet(str(base / "call_log.parquet"))
    return str(base)


@pytest.mark.parametrize("name", sorted(jobs.JOB_NAMES))
def test_both_layouts_give_equal_results(spark, folder_tables, name):
    job = getattr(jobs, jobs.JOB_NAMES[name])
    rows = lambda base: sorted(map(str, job(spark, base).collect()))
    got = rows(folder_tables)
    assert got == rows(data_dir("sf0.001"))
    assert got or name == "stream_late_data_monitor"


def test_a_file_added_to_the_folder_arrives_on_the_next_run(spark, folder_tables, tmp_path):
    base = tmp_path / "tables"
    shutil.copytree(folder_tables, base)
    run = lambda: jobs.stream_call_log_ingest(spark, str(base), root=str(tmp_path / "run")).count()
    before, at = run(), datetime(2026, 11, 30)
    # A made-up call that arrives later.
    added = [("f" * 24, FORECAST_URL, "{}", "{}", 200, at, at)]
    spark.createDataFrame(added, CALL_LOG_SCHEMA).write.mode("append").parquet(str(base / "call_log.parquet"))
    assert run() == before + 1


def test_a_key_with_closed_versions_only_gains_none(spark, tmp_path):
    at = datetime(2026, 11, 1)
    base = spark.createDataFrame([(1, "a", at, "{}", "{}", 200, at, "u", at, at + timedelta(days=1))], RAW_HISTORY_SCHEMA)
    spark.createDataFrame([("a", "u", "{}", "{}", 200, at, at), ("b", "u", "{}", "{}", 200, at, at)], CALL_LOG_SCHEMA).write.parquet(str(tmp_path / "log"))
    tables = RunTables(spark, "closed", str(tmp_path / "run"))
    jobs.load_stream(jobs.read_call_log_stream(spark, str(tmp_path / "log")), base, tables, tables.path("_checkpoint"))
    assert [r[0] for r in jobs.appended_versions(spark, tables).select("air_quality_id").collect()] == ["b"]
