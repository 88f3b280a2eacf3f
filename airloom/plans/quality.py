"""Jobs that test the call log, the sites and the requests, and watch them for anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions.text import seconds_between
from airloom.operators import anomalies as A
from airloom.operators import checks as C
from airloom.plans.common import inputs, start
from airloom.sources.documents import table_path

# Region codes the monitored sites may carry.
ACCEPTED_REGIONS = ["es", "fr", "pt", "it", "de", "nl", "pl", "gr", "se", "ie"]
# Longest a call may take from start to log, in seconds.
MAX_CALL_SECONDS = 120


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Document ids of the call log that occur in more than one row."""
    start(spark, "check_unique")
    return C.unique(inputs(spark, base_dir).call_log, "_id")


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Call-log rows without a status code."""
    start(spark, "check_not_null")
    return C.not_null(inputs(spark, base_dir).call_log, "status_code").select("_id", "update_at")


def check_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site region codes outside the accepted list (exact text)."""
    start(spark, "check_accepted_values")
    return C.accepted_values(inputs(spark, base_dir).sites, "region_code", ACCEPTED_REGIONS)


def check_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests naming a site that is not monitored."""
    start(spark, "check_relationships")
    src = inputs(spark, base_dir)
    return C.relationships(src.requests, "site_id", src.sites, "site_id").select("request_id", "site_id")


def call_duration_ok():
    """A call ends after it starts and within the allowed time."""
    return (F.col("update_at") >= F.col("created_at")) & (
        F.col("update_at") <= F.col("created_at") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(MAX_CALL_SECONDS))
    )


def check_custom(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls whose duration is negative or longer than allowed."""
    start(spark, "check_custom")
    bad = C.expect(inputs(spark, base_dir).call_log, call_duration_ok())
    return bad.select("_id", "created_at", "update_at", seconds_between("update_at", "created_at").alias("duration_seconds"))


def declared_checks(call_log: DataFrame, sites: DataFrame) -> list:
    return [
        C.Check("call_log_id_unique", "unique", call_log, "_id", "error", ("raw",)),
        C.Check("call_log_status_not_null", "not_null", call_log, "status_code", "warn", ("raw",)),
        C.Check("call_log_url_not_null", "not_null", call_log, "url", tags=("raw",)),
        C.Check("sites_region_accepted", "accepted_values", sites, "region_code", "warn", ("dim",), values=ACCEPTED_REGIONS),
    ]


def check_report(spark: SparkSession, base_dir: str, tags: tuple[str, ...] | None = None, fail_on_error: bool = False) -> DataFrame:
    """Failure count and status of the declared raw and dimension checks.

    Failing rows are stored per check.  With ``fail_on_error`` a failed
    error-severity check raises after the report is written.
    """
    run = start(spark, "check_report")
    src = inputs(spark, base_dir)
    report = C.run_checks(declared_checks(src.call_log, src.sites), tags, store=lambda name, rows: run.write(rows, f"failures/{name}"))
    report = run.write(report, "check_report").select("check_name", "tag", "severity", "failures", "status")
    if fail_on_error:
        C.enforce(report.collect())
    return report


def failed_calls_view(spark: SparkSession, base_dir: str, name: str = "failed_calls") -> DataFrame:
    """Register a view of the calls that did not succeed and return it.

    The view stores nothing: each read scans the call log again, so rows
    appended to it show up without a rebuild.
    """
    start(spark, "failed_calls_view")
    # The view keeps the folder's name, not the list of its files.
    folder = table_path(base_dir, "call_log").replace("`", "``")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW `{name}` AS
        SELECT _id, substring_index(url, '?', 1) AS url, status_code, created_at,
               CASE WHEN schema_of_variant(parse_json(response)) = 'STRING'
                    THEN variant_get(parse_json(response), '$', 'string') END AS error_text
        FROM parquet.`{folder}`
        WHERE status_code IS NULL OR status_code <> 200
    """)
    return spark.table(name)


OUT = ["bucket_date", "value", "history_n", "history_mean", "history_stddev", "is_anomaly"]


def volume_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days whose call count departs from the preceding days."""
    start(spark, "volume_anomalies")
    return A.volume(inputs(spark, base_dir).call_log, "created_at").select(*OUT)


def freshness_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days whose longest gap between successive updates is unusual."""
    start(spark, "freshness_anomalies")
    return A.freshness(inputs(spark, base_dir).call_log, "update_at").select(*OUT)


def event_freshness_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days whose longest delay from call start to log time is unusual."""
    start(spark, "event_freshness_anomalies")
    return A.event_freshness(inputs(spark, base_dir).call_log, "created_at", "update_at").select(*OUT)


def dimension_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which the call count of one endpoint URL is unusual."""
    start(spark, "dimension_anomalies")
    return A.dimension(inputs(spark, base_dir).call_log, "created_at", ["url"]).select("url", *OUT)


def route_volume_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which the call count of a route (forecast, current or other) is unusual.

    Unlike the per-URL job, the grid has three series whatever the URLs look
    like, so it stays bounded as the log grows.
    """
    from airloom.operators.routing import route_label

    start(spark, "route_volume_anomalies")
    log = inputs(spark, base_dir).call_log.withColumn("route", route_label("url", other="other"))
    return A.dimension(log, "created_at", ["route"]).select("route", *OUT)


def column_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days with an unusual null rate, minimum, maximum or mean status code."""
    start(spark, "column_anomalies")
    out = A.columns_profile(inputs(spark, base_dir).call_log, "created_at", {"status_code": "numeric"})
    return out.select("metric", *OUT)


def all_columns_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column anomalies for every column of the lookup requests, metrics chosen by type."""
    start(spark, "all_columns_anomalies")
    req = inputs(spark, base_dir).requests
    out = A.columns_profile(req, "received_at", A.column_kinds(req, exclude=["received_at"]))
    return out.select("column_name", "metric", *OUT)


# Jobs of this module by name, for the command line.
JOB_NAMES = {
    "check_unique": "check_unique",
    "check_not_null": "check_not_null",
    "check_accepted_values": "check_accepted_values",
    "check_relationships": "check_relationships",
    "check_custom": "check_custom",
    "check_report": "check_report",
    "failed_calls_view": "failed_calls_view",
    "volume_anomalies": "volume_anomalies",
    "freshness_anomalies": "freshness_anomalies",
    "event_freshness_anomalies": "event_freshness_anomalies",
    "dimension_anomalies": "dimension_anomalies",
    "route_volume_anomalies": "route_volume_anomalies",
    "column_anomalies": "column_anomalies",
    "all_columns_anomalies": "all_columns_anomalies",
}
