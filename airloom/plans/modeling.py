"""Jobs that build and test the forecast mart and its layers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.config import FORECAST_URL
from airloom.functions.json import parse
from airloom.operators import checks as C
from airloom.operators.forecast import first_reading, forecast_header, reading_columns
from airloom.operators.history import current_versions, state_as_of
from airloom.plans import layers as L
from airloom.operators.keys import sized_keys
from airloom.plans.common import DEFAULT_FIRST_RUN_TIME, DEFAULT_RUN_TIME, inputs, spread, start
from airloom.sources.tables import RunTables

KEY = "air_quality_id"
HEADER_COLUMNS = ["request_datetime", "location_latitude", "location_longitude", "region_code"]


def forecast_calls(history: DataFrame) -> DataFrame:
    """Open forecast versions with typed header and first reading, parsed once per row.

    This is the ODS header and hourly first reading of each call in a single
    pass over the history, without the unnest-and-number of the layered
    models: the first reading is picked with array functions inside the row.
    """
    calls = spread(current_versions(history).where(F.col("url") == F.lit(FORECAST_URL)))
    # Parse each payload once; later projections read the parsed values.
    parsed = calls.select("id", KEY, parse("request").alias("_req"), parse("response").alias("_resp"))
    header = forecast_header(F.col("_req"), F.col("_resp"))
    with_reading = parsed.select("id", KEY, *[v.alias(k) for k, v in header.items()], first_reading(F.col("_resp")).alias("_reading"))
    return with_reading.select(
        "id", KEY, *HEADER_COLUMNS, *reading_columns(F.col("_reading")),
        F.when(F.col("_reading").isNotNull(), F.lit(1).cast("bigint")).alias("hourly_forecasts_row_number"),
    )


def mart_from_calls(calls: DataFrame, key: str = KEY) -> DataFrame:
    """Pair every header with every first reading of its key (left join)."""
    ids = ["id"] if key == "id" else []
    headers = calls.select(*ids, KEY, *HEADER_COLUMNS)
    readings = calls.where(F.col("hourly_forecasts_row_number").isNotNull()).select(key, *L.MART_READING_COLUMNS)
    return headers.join(readings, key, "left").select(*ids, *L.MART_COLUMNS)


def mart_checks(mart: DataFrame, key: str = KEY) -> list:
    """The mart's declared tests."""
    return [
        C.Check(f"unique_{key}", "unique", mart, key, "error"),
        C.Check(f"not_null_{key}", "not_null", mart, key, "error"),
        C.Check("not_null_aqi", "not_null", mart, "aqi", "warn"),
        C.Check("accepted_values_region_code", "accepted_values", mart, "region_code", "warn", values=["es"]),
    ]


def build_mart(run: RunTables, history: DataFrame) -> DataFrame:
    """Write the call table and the mart of a run; returns the stored mart.

    The call table is bucketed by document key, so pairing headers with the
    readings of their key is a co-located join: neither side is shuffled
    (or the readings are broadcast when they are measured small).
    """
    calls = run.write_bucketed(forecast_calls(history), "forecast_calls", KEY)
    try:
        return run.write(mart_from_calls(calls), "dm_air_quality")
    finally:
        run.forget_catalog_tables()


def check_mart(run: RunTables, mart: DataFrame, key: str = KEY, fail: bool = True, keep_failures: bool = True) -> DataFrame:
    """Run the mart tests and write their report; raise on a failed error test if ``fail``.

    With ``keep_failures`` each test's failing rows are written too.
    """
    store = (lambda name, rows: run.write(rows, f"failures/{name}")) if keep_failures else None
    report = C.run_checks(mart_checks(mart, key), store=store)
    report = run.write(report, "check_report")
    if fail:
        C.enforce(report.collect())
    return report


def air_quality_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship mart: one row per open forecast call with its first predicted reading.

    The mart table is replaced in full, then its tests run.
    """
    run = start(spark, "air_quality_mart")
    mart = build_mart(run, inputs(spark, base_dir).history)
    check_mart(run, mart, fail=False, keep_failures=False)
    return mart


def mart_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure count and status of each of the mart's declared tests."""
    run = start(spark, "mart_quality_report")
    mart = build_mart(run, inputs(spark, base_dir).history)
    return check_mart(run, mart).select("check_name", "column_name", "severity", "failures", "status")


def mart_full_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every layer rebuilt from the raw history; the mart joins on the surrogate id.

    Staging, ODS, hourly and mart tables are replaced in full, without
    processing stamps, and the mart's id is tested for uniqueness and presence.
    """
    run = start(spark, "mart_full_refresh")
    raw = inputs(spark, base_dir).history
    stg = run.write(L.stg_route_batch(raw, None, None, FORECAST_URL, stamped=False), "stg_air_quality_forecast")
    ods = run.write(L.ods_forecast(stg, None, None, stamped=False), "ods_air_quality_forecast")
    hourly = run.write(L.ods_hourly(ods), "ods_air_quality_forecast_hourly_forecasts")
    mart = run.write(L.mart(ods, hourly, key="id"), "dm_air_quality")
    report = C.run_checks([C.Check("unique_id", "unique", mart, "id"), C.Check("not_null_id", "not_null", mart, "id")])
    C.enforce(report.collect())
    return mart


def _two_runs(spark: SparkSession, base_dir: str, job: str, layer, now1: datetime = DEFAULT_FIRST_RUN_TIME, now2: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    run = start(spark, job)
    raw = inputs(spark, base_dir).history
    first = run.write(layer(state_as_of(raw, now1), None, now1), "run1")
    return run.write(layer(raw, first, now2), "run2")


def stg_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging of every open version, as left by a run at the cutoff and a later run."""
    return _two_runs(spark, base_dir, "stg_all", L.stg_all)


def stg_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast staging after a run at the cutoff and a later merge run."""
    return _two_runs(spark, base_dir, "stg_forecast", L.stg_forecast)


def stg_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-conditions staging after a run at the cutoff and a later merge run."""
    return _two_runs(spark, base_dir, "stg_current", L.stg_current)


def ods_forecast(spark: SparkSession, base_dir: str, staged_at: datetime = DEFAULT_RUN_TIME, now: datetime = datetime(2026, 11, 30, 1)) -> DataFrame:
    """Typed forecast headers from staged open forecast calls, on an empty ODS table."""
    run = start(spark, "ods_forecast")
    stg = run.write(L.stg_route_batch(inputs(spark, base_dir).history, None, staged_at, FORECAST_URL), "stg_air_quality_forecast")
    return run.write(L.ods_forecast(stg, None, now, source_numbers=True), "ods_air_quality_forecast")


def ods_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """First reading of every open forecast call, rebuilt in full."""
    run = start(spark, "ods_hourly")
    raw = inputs(spark, base_dir).history
    stg = L.stg_route_batch(raw, None, None, FORECAST_URL, stamped=False)
    ods = run.write(L.ods_forecast(stg, None, None, stamped=False), "ods_air_quality_forecast")
    return run.write(L.ods_hourly(ods), "ods_air_quality_forecast_hourly_forecasts")


def partitioned_stg_forecast(spark: SparkSession, base_dir: str, now1: datetime = DEFAULT_FIRST_RUN_TIME, now2: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Forecast staging kept in a table partitioned by creation day, over the same two runs.

    The second run merges its batch by rewriting only the creation days that
    hold the batch's documents; the result equals ``stg_forecast``.
    """
    from pyspark.sql import types as T

    from airloom.config import FORECAST_URL
    from airloom.sources.partitioned import DayPartitionedTable
    from airloom.sources.schemas import RAW_HISTORY_SCHEMA

    run = start(spark, "partitioned_stg_forecast")
    raw = inputs(spark, base_dir).history
    schema = T.StructType(list(RAW_HISTORY_SCHEMA.fields) + [T.StructField("processed_dttm", T.TimestampNTZType())])
    table = DayPartitionedTable(spark, run.path("stg_air_quality_forecast"), schema, KEY)
    table.write_all(L.stg_forecast(state_as_of(raw, now1), None, now1))
    table.merge(L.stg_route_batch(raw, table.read(), now2, FORECAST_URL))
    return table.read()


def partitioned_stg_all(spark: SparkSession, base_dir: str, now1: datetime = DEFAULT_FIRST_RUN_TIME, now2: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Staging of every open version kept in a table partitioned by creation day, over the same two runs.

    The second run deletes and inserts by rewriting only the creation days
    that hold the batch's documents; the result equals ``stg_all``.
    """
    from pyspark.sql import types as T

    from airloom.operators.history import current_versions
    from airloom.operators.upsert import since_max, stamp
    from airloom.sources.partitioned import DayPartitionedTable
    from airloom.sources.schemas import RAW_HISTORY_SCHEMA

    run = start(spark, "partitioned_stg_all")
    raw = inputs(spark, base_dir).history
    schema = T.StructType(list(RAW_HISTORY_SCHEMA.fields) + [T.StructField("processed_dttm", T.TimestampNTZType())])
    table = DayPartitionedTable(spark, run.path("stg_airquality"), schema, KEY)
    table.write_all(L.stg_all(state_as_of(raw, now1), None, now1))
    batch = since_max(current_versions(raw), "valid_from_dttm", table.read(), "valid_from_dttm")
    table.delete_insert(stamp(batch, now2))
    return table.read()


def _incremental_mart(run: RunTables, raw: DataFrame, now1: datetime, now2: datetime) -> DataFrame:
    before = state_as_of(raw, now1)
    stg1 = run.write(L.stg_forecast(before, None, now1), "inc/stg1")
    ods1 = run.write(L.ods_forecast(stg1, None, now1), "inc/ods1")
    stg2 = run.write(L.stg_forecast(raw, stg1, now2), "inc/stg2")
    ods2 = run.write(L.ods_forecast(stg2, ods1, now2), "inc/ods2")
    hourly = run.write(L.ods_hourly(ods2), "inc/hourly")
    return run.write(L.mart(ods2, hourly), "inc/mart")


def mart_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys on which a two-run incremental mart and a full rebuild disagree."""
    run = start(spark, "mart_reconciliation")
    raw = inputs(spark, base_dir).history
    inc = _incremental_mart(run, raw, DEFAULT_FIRST_RUN_TIME, DEFAULT_RUN_TIME)
    full = build_mart(run, raw)
    return compare_tables(inc, full, KEY, [c for c in L.MART_COLUMNS if c != KEY])


def compare_tables(left: DataFrame, right: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keys present on one side only (``incremental_only`` / ``full_only``) or whose rows differ.

    Each side is reduced to distinct (key, row) with a row count and the two
    are matched on the whole row, NULL equal to NULL, so a key with many rows
    is compared as a multiset without pairing every row with every other.
    """
    cols = [key, *columns]
    lt = left.groupBy(*cols).agg(F.count(F.lit(1)).alias("_nl")).alias("l")
    rt = right.groupBy(*cols).agg(F.count(F.lit(1)).alias("_nr")).alias("r")
    matched = lt.join(rt, [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in cols], "full_outer")
    mismatched = matched.where(~F.coalesce(F.col("l._nl") == F.col("r._nr"), F.lit(False))).select(
        F.coalesce(F.col(f"l.{key}"), F.col(f"r.{key}")).alias(key)
    ).distinct()
    in_left = left.select(key).distinct().withColumn("_in_l", F.lit(True))
    in_right = right.select(key).distinct().withColumn("_in_r", F.lit(True))
    flagged = mismatched.join(in_left, key, "left").join(in_right, key, "left")
    side = F.when(F.col("_in_r").isNull(), F.lit("incremental_only")).when(F.col("_in_l").isNull(), F.lit("full_only")).otherwise(F.lit("different"))
    return flagged.select(key, side.alias("side"))


def region_aqi_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region and forecast day: calls, calls with a reading, mean and max first-reading AQI."""
    run = start(spark, "region_aqi_daily")
    mart = build_mart(run, inputs(spark, base_dir).history)
    out = mart.groupBy("region_code", F.to_date("request_datetime").alias("forecast_date")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count("aqi").alias("with_reading"),
        F.avg("aqi").alias("mean_aqi"),
        F.max("aqi").alias("max_aqi"),
    )
    return run.write(out, "region_aqi_daily")


def site_forecast_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per monitored site: open forecast calls for its coordinates and how many had a reading."""
    run = start(spark, "site_forecast_coverage")
    src = inputs(spark, base_dir)
    calls = run.write(forecast_calls(src.history), "forecast_calls")
    sites = src.sites.select("site_id", "active", "latitude", "longitude")
    matched = calls.where(F.col("location_latitude").isNotNull() & F.col("location_longitude").isNotNull()).join(
        sized_keys(sites),
        (F.col("location_latitude") == F.col("latitude")) & (F.col("location_longitude") == F.col("longitude")),
    )
    per_site = matched.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count("hourly_forecasts_row_number").alias("with_reading"),
        F.max("request_datetime").alias("last_request"),
    )
    out = sites.select("site_id", "active").join(per_site, "site_id", "left").select(
        "site_id",
        "active",
        F.coalesce("calls", F.lit(0)).alias("calls"),
        F.coalesce("with_reading", F.lit(0)).alias("with_reading"),
        "last_request",
    )
    return run.write(out, "site_forecast_coverage")


# Jobs of this module by name, for the command line.
JOB_NAMES = {
    "air_quality_mart": "air_quality_mart",
    "mart_full_refresh": "mart_full_refresh",
    "mart_quality_report": "mart_quality_report",
    "mart_reconciliation": "mart_reconciliation",
    "stg_all": "stg_all",
    "stg_forecast": "stg_forecast",
    "stg_current": "stg_current",
    "ods_forecast": "ods_forecast",
    "ods_hourly": "ods_hourly",
    "partitioned_stg_forecast": "partitioned_stg_forecast",
    "partitioned_stg_all": "partitioned_stg_all",
    "region_aqi_daily": "region_aqi_daily",
    "site_forecast_coverage": "site_forecast_coverage",
}
