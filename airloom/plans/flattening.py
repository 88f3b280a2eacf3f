"""Jobs that read JSON payloads of the call log and the history as typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.config import FORECAST_URL
from airloom.functions.json import json_double, json_int, json_kind, json_source_text, json_subdocument_text, json_text, json_timestamp, parse
from airloom.functions.text import mask_url
from airloom.operators.forecast import hourly_elements, index_readings
from airloom.operators.history import current_versions
from airloom.operators.routing import route_label
from airloom.plans.common import inputs, start

KEY = "air_quality_id"


def json_path_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text values at fixed key paths of each call's request and response."""
    start(spark, "json_path_extract")
    docs = inputs(spark, base_dir).call_log
    req, resp = parse("request"), parse("response")
    return docs.select(
        "_id", "update_at",
        json_text(resp, "regionCode").alias("region_code"),
        json_source_text("request", "location.latitude").alias("latitude_text"),
        json_text(req, "dateTime").alias("date_time_text"),
        json_text(resp, "$.hourlyForecasts[0].dateTime").alias("first_hour_text"),
    )


def json_typed_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast calls' request time, coordinates and region as typed columns (strict casts)."""
    start(spark, "json_typed_columns")
    docs = inputs(spark, base_dir).call_log.where(F.col("url") == F.lit(FORECAST_URL))
    req, resp = parse("request"), parse("response")
    return docs.select(
        "_id", "update_at",
        json_timestamp(req, "dateTime").alias("forecast_datetime"),
        json_double(req, "location.latitude").alias("latitude"),
        json_double(req, "location.longitude").alias("longitude"),
        json_text(resp, "regionCode").alias("region_code"),
    )


def json_subdocument(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly forecast array of each object response as its own JSON column."""
    start(spark, "json_subdocument")
    docs = inputs(spark, base_dir).call_log
    objects = docs.where(json_kind(parse("response")) == F.lit("object"))
    sub = json_subdocument_text("response", "hourlyForecasts")
    return objects.select("_id", "update_at", sub.alias("hourly_forecasts")).withColumn(
        "hours", F.json_array_length("hourly_forecasts")
    )


def _open_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    h = inputs(spark, base_dir).history
    return current_versions(h).where(F.col("url") == F.lit(FORECAST_URL)).select("id", KEY, "response")


def hourly_unnest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per hourly element of each open forecast call."""
    start(spark, "hourly_unnest")
    hours = hourly_elements(_open_forecasts(spark, base_dir))
    idx = F.try_variant_get(F.col("hour"), "$.indexes", "array<variant>")
    return hours.select(
        "id", KEY, "hour_pos",
        json_timestamp(F.col("hour"), "dateTime").alias("forecast_datetime"),
        F.when(idx.isNull(), F.lit(0)).otherwise(F.size(idx)).alias("index_count"),
    )


def forecast_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every index reading of every open forecast call, typed, with both array positions."""
    start(spark, "forecast_readings")
    readings = index_readings(hourly_elements(_open_forecasts(spark, base_dir)))
    r = F.col("reading")
    return readings.select(
        "id", KEY, "hour_pos", "index_pos",
        json_timestamp(F.col("hour"), "dateTime").alias("forecast_datetime"),
        json_int(r, "aqi").alias("aqi"),
        json_text(r, "code").alias("code"),
        json_text(r, "category").alias("category"),
        json_text(r, "dominantPollutant").alias("dominant_pollutant"),
        json_double(r, "color.red").alias("color_red"),
        json_double(r, "color.green").alias("color_green"),
        json_double(r, "color.blue").alias("color_blue"),
    )


def route_by_endpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and documents per route: forecast, current or unrouted (exact URL match)."""
    start(spark, "route_by_endpoint")
    docs = inputs(spark, base_dir).call_log
    return docs.groupBy(route_label("url").alias("route")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("_id").alias("documents")
    )


def body_text(response: str = "response"):
    """The body as received: a string payload's content, or the JSON text of any other payload."""
    v = parse(response)
    return F.when(json_kind(v) == F.lit("string"), F.variant_get(v, "$", "string")).otherwise(F.col(response))


def normalize_response(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store a body as parsed JSON for status 200, otherwise as a plain string."""
    start(spark, "normalize_response")
    docs = inputs(spark, base_dir).call_log.select("_id", "update_at", "status_code", body_text().alias("body"))
    ok = F.coalesce(F.col("status_code") == 200, F.lit(False))
    return docs.select(
        "_id", "update_at", "status_code",
        F.when(ok, json_kind(parse("body"))).otherwise(F.lit("string")).alias("stored_kind"),
        # Python functions run on every row, so only bodies of successful calls are handed over.
        F.when(ok, json_subdocument_text(F.when(ok, F.col("body")), keep_null=True)).otherwise(F.col("body")).alias("stored_text"),
    )


def mask_url_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each logged URL with its query string (and any API key) removed."""
    start(spark, "mask_url")
    docs = inputs(spark, base_dir).call_log
    return docs.groupBy("url").agg(F.count(F.lit(1)).alias("rows")).select(
        "url", mask_url("url").alias("masked_url"), F.col("url").contains("?").alias("had_query"), "rows"
    )


# Jobs of this module by name, for the command line.
JOB_NAMES = {
    "json_path_extract": "json_path_extract",
    "json_typed_columns": "json_typed_columns",
    "json_subdocument": "json_subdocument",
    "hourly_unnest": "hourly_unnest",
    "forecast_readings": "forecast_readings",
    "route_by_endpoint": "route_by_endpoint",
    "normalize_response": "normalize_response",
    "mask_url": "mask_url_job",
}
