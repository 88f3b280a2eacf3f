"""Views, tables that outlive a run, and keys with several open versions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airloom.functions.json import json_source_text
from airloom.plans import loading, modeling, quality
from airloom.sources.documents import read_call_log, read_history
from airloom.sources.partitioned import DayPartitionedTable
from tests.conftest import data_dir


@pytest.fixture
def tables(spark, tmp_path):
    """Copies of the history and the call log as folders that a test may add to."""
    read_history(spark, data_dir("sf0.001")).write.parquet(f"{tmp_path}/air_quality_history.parquet")
    read_call_log(spark, data_dir("sf0.001")).write.parquet(f"{tmp_path}/call_log.parquet")
    return str(tmp_path)


def test_view_shows_appended_calls(spark, tables):
    before = quality.failed_calls_view(spark, tables, "failing").count()
    failed = read_call_log(spark, tables).where("status_code = 503").limit(1).withColumn("_id", F.lit("appended"))
    failed.write.mode("append").parquet(f"{tables}/call_log.parquet")
    assert spark.sql("SELECT * FROM failing").count() == before + 1


def test_rebuilds_keep_every_open_version_of_a_key(spark, tables):
    history = read_history(spark, tables)
    forecast = modeling.mart_full_refresh(spark, tables).where("aqi is not null").first()
    again = history.where(F.col("id") == forecast["id"]).withColumn("id", F.lit(10**9).cast("long"))
    again.write.mode("append").parquet(f"{tables}/air_quality_history.parquet")
    key = F.col("air_quality_id") == forecast["air_quality_id"]
    for job in (modeling.ods_forecast, modeling.ods_hourly, modeling.mart_full_refresh):
        assert job(spark, tables).where(key).count() == 2, job.__name__


def test_scheduled_runs_build_on_each_other(spark, tables, tmp_path):
    root = str(tmp_path / "warehouse")
    first, second = datetime(2026, 11, 30), datetime(2026, 12, 1)
    loading.scheduled_refresh(spark, tables, first, root)
    # The second run needs nothing but the call log and what the first one left.
    (tmp_path / "air_quality_history.parquet").rename(tmp_path / "elsewhere")
    mart = loading.scheduled_refresh(spark, tables, second, root)
    expected = loading.incremental_refresh(spark, data_dir("sf0.001")).collect()
    assert sorted(map(str, mart.select(*expected[0].asDict()).collect())) == sorted(map(str, expected))
    repeated = loading.scheduled_refresh(spark, tables, second, root)
    assert repeated.inputFiles() == mart.inputFiles()


def test_tables_of_different_folders_are_described_apart(spark, tables):
    loading.raw_table_bootstrap(spark, data_dir("sf0.001"))
    databases = {d.name for d in spark.catalog.listDatabases()}
    loading.raw_table_bootstrap(spark, tables)
    assert {d.name for d in spark.catalog.listDatabases()} - databases


def test_number_text_is_that_of_the_source(spark):
    texts = ['{"a": {"b": 41.0}}', '{"a": {"b": 1.50}}', '{"a": {"b": 1e3}}', '{"a": {"b": "x"}}', '{"a": {"b": null}}', '{"a": 1}', '"text"', None]
    rows = spark.createDataFrame([(t,) for t in texts], "doc string").coalesce(1).select(json_source_text("doc", "a.b")).collect()
    assert [r[0] for r in rows] == ["41.0", "1.50", "1e3", "x", None, None, None, None]


def test_merge_leaves_no_row_on_a_day_that_it_empties(spark, tmp_path):
    schema = T.StructType.fromDDL("key string, created_at timestamp_ntz")
    table = DayPartitionedTable(spark, str(tmp_path / "table"), schema, "key")
    table.write_all(spark.createDataFrame([("a", datetime(2026, 1, 1)), ("b", datetime(2026, 1, 3))], schema))
    moved = [("a", datetime(2026, 1, 2))]
    table.merge(spark.createDataFrame(moved, schema))
    assert sorted(map(tuple, table.read().collect())) == [*moved, ("b", datetime(2026, 1, 3))]
