"""Incremental extraction from the call log by an update_at watermark."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.config import EPOCH
from airloom.functions.text import hours_between
from airloom.operators.keys import latest_per_key


def high_watermark_frame(df: DataFrame, ts_col: str = "update_at", lookback: timedelta = timedelta(days=1)) -> DataFrame:
    """One row: ``max_update_at`` (NULLs ignored) and ``watermark`` = max minus lookback.

    With no value at all the watermark is 1970-01-01 minus the lookback.
    """
    return df.agg(F.max(ts_col).alias("max_update_at")).select(
        "max_update_at",
        (F.coalesce(F.col("max_update_at"), F.lit(EPOCH).cast("timestamp_ntz")) - F.lit(lookback)).alias("watermark"),
    )


def high_watermark(df: DataFrame, ts_col: str = "update_at", lookback: timedelta = timedelta(days=1)) -> datetime:
    """The extract watermark as a Python datetime (one aggregate, one row to the driver)."""
    return high_watermark_frame(df, ts_col, lookback).first()["watermark"]


def extract_since(df: DataFrame, ts_col: str, watermark: datetime | None) -> DataFrame:
    """Rows with ``ts_col`` strictly after ``watermark``; no watermark keeps every row.

    The watermark is a literal, so the filter reaches the Parquet scan.
    """
    if watermark is None:
        return df
    return df.where(F.col(ts_col) > F.lit(watermark).cast("timestamp_ntz"))


def latest_documents(docs: DataFrame, key: str = "_id", order: tuple[str, ...] = ("update_at", "response")) -> DataFrame:
    """Latest revision per document key: greatest update_at, then greatest response text."""
    return latest_per_key(docs, [key], list(order))


def split_late(docs: DataFrame, history: DataFrame, watermark: datetime, key: str = "_id", ts_col: str = "update_at") -> DataFrame:
    """Label distinct documents as the next load will treat them.

    ``accepted``: update_at after the watermark.  ``too_late``: at or before it
    and with no version of the same key and update_at in the history, so the
    lookback never loads it.  Already loaded older rows are left out.
    ``lag_hours`` is how far a too-late row sits behind the watermark.
    """
    rows = docs.select(key, ts_col).distinct()
    wm = F.lit(watermark).cast("timestamp_ntz")
    accepted = rows.where(F.col(ts_col) > wm).select(key, ts_col, F.lit("accepted").alias("outcome"), F.lit(None).cast("double").alias("lag_hours"))
    loaded = history.select(F.col("air_quality_id").alias(key), F.col("update_at").alias(ts_col)).where(F.col(ts_col).isNotNull())
    older = rows.where(~(F.col(ts_col) > wm) | F.col(ts_col).isNull())
    late = older.join(loaded.distinct(), [key, ts_col], "left_anti").select(
        key, ts_col, F.lit("too_late").alias("outcome"), hours_between(wm, F.col(ts_col)).alias("lag_hours")
    )
    return accepted.unionByName(late)


def load_batch(docs: DataFrame, newest_update: datetime | None, lookback: timedelta = timedelta(days=1), key: str = "air_quality_id") -> DataFrame:
    """Raw rows the next load takes: after the watermark, latest revision per key.

    ``newest_update`` is the history's newest update_at (None for an empty
    history).  Documents missing a required field fail the load.
    """
    from airloom.operators.history import to_raw_rows

    watermark = (newest_update or EPOCH) - lookback
    rows = to_raw_rows(extract_since(docs, "update_at", watermark))
    return latest_per_key(rows, [key], ["update_at", "response"])
