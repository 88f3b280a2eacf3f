"""Operational reports over the call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.config import CURRENT_URL, FORECAST_URL
from airloom.functions.json import json_array, json_double, json_int, json_text, json_timestamp, parse
from airloom.operators.history import current_versions
from airloom.operators.routing import route_label
from airloom.plans.common import inputs, start

# Relative standard deviation of the distinct-count sketch: two of them stay within 5%.
DISTINCT_RSD = 0.02
# Percentile sketch accuracy; rank error is at most calls / accuracy.
PERCENTILE_ACCURACY = 10_000


def oldest_successful_calls(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` oldest successful calls (a top-k sort, not a full one)."""
    start(spark, "oldest_successful_calls")
    log = inputs(spark, base_dir).call_log
    return log.where(F.col("status_code") == 200).orderBy("created_at", "_id", "update_at").limit(k).select(
        "_id", "url", "status_code", "created_at", "update_at"
    )


def failed_calls_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed and timed-out calls per day, route and status, with the most frequent error text."""
    start(spark, "failed_calls_daily")
    log = inputs(spark, base_dir).call_log
    failed = log.where(F.col("status_code").isNull() | (F.col("status_code") != 200))
    # Rows equal in (_id, update_at) are copies, so distinct rows are distinct over these columns.
    failed = failed.select("_id", "update_at", "created_at", "url", "status_code", "response").distinct()
    labelled = failed.select(
        F.to_date("created_at").alias("call_date"), route_label("url", other="other").alias("route"), "status_code", "response"
    )
    return top_text_per_group(labelled, ["call_date", "route", "status_code"], "response", "calls", "top_error")


def top_text_per_group(df: DataFrame, group: list[str], text: str, count_out: str, text_out: str) -> DataFrame:
    """Rows per group and the group's most frequent ``text`` (smallest text on ties).

    Texts are counted per (group, text) first, so a large group is spread over
    many tasks instead of holding all its distinct texts in one buffer; the
    top count and the smallest text reaching it are then found per group.
    NULL group values form their own groups.
    """
    per_text = df.groupBy(*group, text).agg(F.count(F.lit(1)).alias("_n"))
    best = per_text.groupBy(*group).agg(F.sum("_n").alias(count_out), F.max("_n").alias("_top"))
    t, b = per_text.alias("t"), best.alias("b")
    cond = [F.col(f"t.{c}").eqNullSafe(F.col(f"b.{c}")) for c in group] + [F.col("t._n") == F.col("b._top")]
    winners = t.join(b, cond).select(*[F.col(f"t.{c}").alias(c) for c in group], F.col(f"t.{text}").alias(text))
    top = winners.groupBy(*group).agg(F.min(text).alias(text_out)).alias("w")
    cond = [F.col(f"b.{c}").eqNullSafe(F.col(f"w.{c}")) for c in group]
    return b.join(top, cond).select(*[F.col(f"b.{c}").alias(c) for c in group], F.col(f"b.{count_out}"), F.col(f"w.{text_out}"))


def endpoint_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate daily median, 95th and 99th percentile latency per route."""
    start(spark, "endpoint_latency_percentiles")
    # Rows equal in (_id, update_at) are copies: distinct over the columns used is distinct rows.
    log = inputs(spark, base_dir).call_log.select("_id", "update_at", "created_at", "url").distinct()
    ms = (F.unix_micros(F.col("update_at").cast("timestamp")) - F.unix_micros(F.col("created_at").cast("timestamp"))) / F.lit(1000.0)
    q = F.percentile_approx(ms, [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    out = log.groupBy(F.to_date("created_at").alias("call_date"), route_label("url", other="other").alias("route")).agg(
        F.count(F.lit(1)).alias("calls"), q.alias("_q")
    )
    return out.select("call_date", "route", "calls", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms"))


def distinct_locations_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct requested locations per day and URL."""
    start(spark, "distinct_locations_approx")
    log = inputs(spark, base_dir).call_log
    req = parse("request")
    # A report should not stop on one odd request: coordinates that do not read as numbers count as missing.
    lat = json_text(req, "location.latitude").try_cast("double")
    lon = json_text(req, "location.longitude").try_cast("double")
    loc = F.when(lat.isNotNull() & lon.isNotNull(), F.struct(lat.alias("lat"), lon.alias("lon")))
    return log.groupBy(F.to_date("created_at").alias("call_date"), "url").agg(
        F.count(F.lit(1)).alias("calls"), F.approx_count_distinct(loc, DISTINCT_RSD).alias("locations")
    )


def forecast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast index against the index later observed at the same place and hour, by days ahead."""
    start(spark, "forecast_accuracy")
    calls = current_versions(inputs(spark, base_dir).history).select("url", "created_at", parse("request").alias("asked"), parse("response").alias("got"))
    place = [json_double(F.col("asked"), f"location.{c}").alias(c) for c in ("latitude", "longitude")]
    first_aqi = lambda value: json_double(F.get(json_array(value, "indexes"), 0), "aqi").alias("aqi")
    complete = ["latitude", "longitude", "time", "aqi"]

    observed = calls.where(F.col("url") == CURRENT_URL).select(*place, json_timestamp(F.col("got"), "dateTime").alias("time"), first_aqi(F.col("got")))
    same = ["latitude", "longitude", "hour"]
    hour = F.date_trunc("hour", "time").cast("timestamp_ntz")
    actual = observed.dropna(subset=complete).withColumn("hour", hour).groupBy(*same).agg(F.avg("aqi").alias("actual"))

    hours = calls.where(F.col("url") == FORECAST_URL).select("created_at", *place, F.explode(json_array(F.col("got"), "hourlyForecasts")).alias("ahead"))
    forecasts = hours.select("created_at", "latitude", "longitude", json_timestamp(F.col("ahead"), "dateTime").alias("time"), first_aqi(F.col("ahead")))
    forecasts = forecasts.dropna(subset=[*complete, "created_at"]).withColumn("hour", hour)
    compared = F.col("actual").isNotNull()
    return forecasts.join(actual, same, "left").groupBy(F.date_diff("time", "created_at").alias("lead_days")).agg(
        F.count("*").alias("forecasts"),
        F.count("actual").alias("compared"),
        F.avg(F.when(compared, F.col("aqi"))).alias("mean_forecast"),
        F.avg("actual").alias("mean_actual"),
        F.avg(F.abs(F.col("aqi") - F.col("actual"))).alias("mean_abs_error"),
    )


def site_current_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest observed air quality at every monitored site, and how many observations there are."""
    start(spark, "site_current_conditions")
    src = inputs(spark, base_dir)
    calls = current_versions(src.history).where(F.col("url") == CURRENT_URL)
    calls = calls.select("id", parse("request").alias("asked"), parse("response").alias("got"))
    calls = calls.withColumn("first", F.get(json_array(F.col("got"), "indexes"), 0))
    seen = calls.where(F.col("first").isNotNull()).select(
        json_double(F.col("asked"), "location.latitude").alias("latitude"),
        json_double(F.col("asked"), "location.longitude").alias("longitude"),
        json_timestamp(F.col("got"), "dateTime").alias("observed_at"),
        "id",
        json_text(F.col("got"), "regionCode").alias("region_code"),
        json_int(F.col("first"), "aqi").alias("aqi"),
        json_text(F.col("first"), "category").alias("category"),
        json_text(F.col("first"), "dominantPollutant").alias("dominant_pollutant"),
    )
    # One row a place reaches the join, however many observations it has.
    latest = F.max(F.struct("observed_at", "id", "region_code", "aqi", "category", "dominant_pollutant")).alias("latest")
    places = seen.where("observed_at is not null").groupBy("latitude", "longitude").agg(latest, F.count("*").alias("observations"))
    return src.sites.join(places, ["latitude", "longitude"], "left").select(
        "site_id", "site_name", "active", "latest.observed_at", "latest.region_code", "latest.aqi", "latest.category",
        "latest.dominant_pollutant", F.coalesce("observations", F.lit(0)).alias("observations"),
    )


# Jobs of this module by name, for the command line.
JOB_NAMES = {
    "oldest_successful_calls": "oldest_successful_calls",
    "failed_calls_daily": "failed_calls_daily",
    "endpoint_latency_percentiles": "endpoint_latency_percentiles",
    "distinct_locations_approx": "distinct_locations_approx",
    "forecast_accuracy": "forecast_accuracy",
    "site_current_conditions": "site_current_conditions",
}
