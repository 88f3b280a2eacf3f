"""Physical plans: pushed filters, no Python stages on the main path, shuffle-free joins."""

import tempfile
from datetime import datetime

from airloom.operators.extract import extract_since, load_batch
from airloom.operators.history import scd2_load
from airloom.plans import modeling as M
from airloom.sources.documents import read_call_log, read_history
from airloom.sources.tables import RunTables
from tests.conftest import data_dir


def plan_of(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_watermark_filter_reaches_the_scan(spark, capsys):
    docs = read_call_log(spark, data_dir("sf0.001"))
    plan = plan_of(extract_since(docs, "update_at", datetime(2026, 11, 28)), capsys)
    assert "PushedFilters: [IsNotNull(update_at), GreaterThan(update_at," in plan


def test_flagship_path_has_no_python_stage(spark, capsys):
    plan = plan_of(M.forecast_calls(read_history(spark, data_dir("sf0.001"))), capsys)
    assert "EvalPython" not in plan and "MapInPandas" not in plan
    assert "EqualTo(url,https://airquality.example.com/v1/forecast:lookup)" in plan


def test_closing_versions_broadcasts_the_key_set(spark, capsys):
    base = data_dir("sf0.001")
    history = read_history(spark, base)
    batch = load_batch(read_call_log(spark, base), datetime(2026, 11, 28))
    plan = plan_of(scd2_load(history, batch, datetime(2026, 11, 30), assign_ids=False), capsys)
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan


def test_mart_join_on_bucketed_calls_needs_no_exchange(spark, capsys):
    run = RunTables(spark, "plan", tempfile.mkdtemp(prefix="plan-"))
    calls = run.write_bucketed(M.forecast_calls(read_history(spark, data_dir("sf0.001"))), "calls", "air_quality_id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(M.mart_from_calls(calls), capsys)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        run.forget_catalog_tables()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
