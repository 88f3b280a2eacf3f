"""The model layers of the forecast pipeline, from raw history to mart.

raw history -> staging (all / forecast / current) -> ODS forecast headers
-> hourly first readings -> mart.  Each layer is a function of its input and
its own previous table (``previous=None`` on a first run or a full rebuild),
and returns the layer's next table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.config import CURRENT_URL, FAR_PAST, FORECAST_URL
from airloom.functions.json import json_double, json_text, json_timestamp, json_subdocument_text, parse
from airloom.operators.forecast import with_first_reading
from airloom.operators.history import current_versions
from airloom.operators.upsert import delete_insert, merge_upsert, since_max, stamp

KEY = "air_quality_id"

MART_READING_COLUMNS = [
    "aqi", "code", "category", "aqi_display", "display_name", "dominant_pollutant",
    "color_red", "color_blue", "color_green", "hourly_forecasts_row_number",
]
MART_COLUMNS = [KEY, "request_datetime", "location_latitude", "location_longitude", "region_code"] + MART_READING_COLUMNS


def stg_all(raw: DataFrame, previous: DataFrame | None, now: datetime) -> DataFrame:
    """Every open raw version, stamped ``processed_dttm``; delete+insert by key.

    Later runs take open versions loaded at or after the table's newest
    ``valid_from_dttm`` (an empty table lets nothing through).
    """
    batch = current_versions(raw)
    if previous is not None:
        batch = since_max(batch, "valid_from_dttm", previous, "valid_from_dttm")
    return delete_insert(previous, stamp(batch, now), [KEY])


def stg_route_batch(raw: DataFrame, previous: DataFrame | None, now: datetime, url: str, stamped: bool = True) -> DataFrame:
    """Open versions of one route loaded at or after the staging table's newest load time."""
    batch = current_versions(raw).where(F.col("url") == F.lit(url))
    if previous is not None:
        batch = since_max(batch, "valid_from_dttm", previous, "valid_from_dttm", default=FAR_PAST)
    if stamped:
        batch = stamp(batch, now)
    return batch


def _stg_route(raw: DataFrame, previous: DataFrame | None, now: datetime, url: str, stamped: bool = True) -> DataFrame:
    return merge_upsert(previous, stg_route_batch(raw, previous, now, url, stamped), [KEY])


def stg_forecast(raw: DataFrame, previous: DataFrame | None, now: datetime, stamped: bool = True) -> DataFrame:
    """Open forecast-call versions, merged into the table by ``air_quality_id``."""
    return _stg_route(raw, previous, now, FORECAST_URL, stamped)


def stg_current(raw: DataFrame, previous: DataFrame | None, now: datetime, stamped: bool = True) -> DataFrame:
    """Open current-conditions versions, merged into the table by ``air_quality_id``."""
    return _stg_route(raw, previous, now, CURRENT_URL, stamped)


def ods_columns(request: str = "request", response: str = "response", source_numbers: bool = False) -> list:
    req, resp = parse(request), parse(response)
    hours = F.from_json(response, "hourlyForecasts string")["hourlyForecasts"]
    return [
        json_timestamp(req, "dateTime").alias("request__forecast_datetime"),
        json_double(req, "location.latitude").alias("request__location_latitude"),
        json_double(req, "location.longitude").alias("request__location_longitude"),
        json_text(resp, "regionCode").alias("response__region_code"),
        (json_subdocument_text(response, "hourlyForecasts") if source_numbers else hours).alias("response__hourly_forecasts"),
    ]


def ods_forecast(stg: DataFrame, previous: DataFrame | None, now: datetime | None, stamped: bool = True, several: bool = False, source_numbers: bool = False) -> DataFrame:
    """Typed headers of staged forecast calls, merged by ``air_quality_id``.

    ``processed_src_dttm`` keeps the staging stamp; later runs read staged
    rows stamped at or after the table's newest source stamp (1900-01-01 when
    empty).  Without stamps (``stamped=False``) it is a plain full rebuild.
    A rebuild takes every staged row; a merge fails on a key with several rows
    unless ``several`` allows them.  The JSON text of the hours may print small
    numbers with an exponent; ``source_numbers`` avoids that by a slower way.
    """
    batch = stg
    if previous is not None:
        batch = since_max(batch, "processed_dttm", previous, "processed_src_dttm", default=FAR_PAST)
    cols = ["id", KEY, *ods_columns(source_numbers=source_numbers)]
    if stamped:
        cols += [F.lit(now).cast("timestamp_ntz").alias("processed_dttm"), F.col("processed_dttm").alias("processed_src_dttm")]
    return merge_upsert(previous, batch.select(*cols), [KEY], check=previous is not None and not several)


def ods_hourly(ods: DataFrame) -> DataFrame:
    """First index reading of each ODS call as nine typed fields; calls without one are absent."""
    rows = with_first_reading(
        ods.select("id", KEY, "response__hourly_forecasts"),
        response_col="response__hourly_forecasts",
        prefix="forecast__indexes_",
        row_number_col="forecast__hourly_forecasts_row_number",
        from_hours=True,
    )
    return rows.where(F.col("forecast__hourly_forecasts_row_number").isNotNull()).drop("response__hourly_forecasts")


def mart(ods: DataFrame, hourly: DataFrame, key: str = KEY) -> DataFrame:
    """Each ODS header left-joined to the first readings of its key.

    Joined on ``air_quality_id`` (or ``id`` for the full-refresh variant, which
    also outputs ``id``); a header without a reading gets NULL reading columns.
    """
    header = ods.select(
        *(["id"] if key == "id" else []),
        KEY,
        F.col("request__forecast_datetime").alias("request_datetime"),
        F.col("request__location_latitude").alias("location_latitude"),
        F.col("request__location_longitude").alias("location_longitude"),
        F.col("response__region_code").alias("region_code"),
    )
    readings = hourly.select(
        key,
        *[F.col(f"forecast__indexes_{c}").alias(c) for c in MART_READING_COLUMNS[:-1]],
        F.col("forecast__hourly_forecasts_row_number").alias("hourly_forecasts_row_number"),
    )
    out = header.join(readings, key, "left")
    return out.select(*(["id"] if key == "id" else []), *MART_COLUMNS)
