"""Replaying a series of daily type-2 loads as one set-based job.

A daily load at midnight ``d`` takes call-log rows with
``W_d < update_at < d``, where ``W_d`` is the newest loaded update_at minus
the lookback.  Everything a load can see is older than its own midnight, so
after the load at ``e`` the newest loaded update_at is simply the newest
update_at before ``e`` in the call log.  Every watermark therefore follows from
the daily maxima of the call log, without running the loads one after the
other.  A row is loaded on the contiguous run of days between its first
midnight and the last day whose watermark is below it; per key and day the
latest row becomes that day's version.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.config import EPOCH, OPEN_END


def load_days(first: date, last: date) -> list[datetime]:
    return [datetime.combine(first + timedelta(days=i), datetime.min.time()) for i in range((last - first).days + 1)]


def daily_watermarks(docs: DataFrame, days: list[datetime], lookback: timedelta) -> list[datetime]:
    """Watermark of each daily load, from the call log's daily maxima of update_at.

    One aggregate per calendar day of data reaches the driver, so the size is
    bounded by the number of days, not by the number of rows.
    """
    daily = docs.groupBy(F.to_date("update_at").alias("d")).agg(F.max("update_at").alias("m")).collect()
    daily = sorted((r["d"], r["m"]) for r in daily if r["d"] is not None)
    out = []
    prev_load = None
    for d in days:
        # Newest update_at the history holds before this load = newest before the previous load.
        if prev_load is None:
            newest = None
        else:
            cands = [m for day, m in daily if m < prev_load]
            newest = max(cands) if cands else None
        out.append((newest if newest is not None else EPOCH) - lookback)
        prev_load = d
    return out


def loaded_versions(
    docs: DataFrame,
    days: list[datetime],
    marks: list[datetime],
    loads: range | None = None,
    key: str = "_id",
) -> DataFrame:
    """New versions the daily loads add, without closing times.

    ``days`` are the load times and ``marks`` their watermarks; ``loads``
    (1-based load numbers) restricts the result to some of the loads, and the
    call log is then read only over the update times those loads can see.
    Columns: the document fields, ``air_quality_id`` and ``valid_from_dttm``.
    """
    loads = loads or range(1, len(days) + 1)
    day_arr = F.array(*[F.lit(d).cast("timestamp_ntz") for d in days])
    wm_arr = F.array(*[F.lit(w).cast("timestamp_ntz") for w in marks])
    u = F.col("update_at")
    first, last = loads[0], loads[-1]
    # Literal bounds reach the scan: these loads see update times in (min watermark, last load time).
    visible = docs.where(
        (u > F.lit(min(marks[first - 1 : last])).cast("timestamp_ntz")) & (u < F.lit(days[last - 1]).cast("timestamp_ntz"))
    )
    # A row is seen by loads lo..hi: from the first load after it to the last whose watermark is below it.
    lo = F.greatest(F.size(F.filter(day_arr, lambda d: d <= u)) + 1, F.lit(first))
    hi = F.least(F.size(F.filter(wm_arr, lambda w: w < u)), F.lit(last))
    seen = visible.select("*", lo.alias("_lo"), hi.alias("_hi")).where(F.col("_lo") <= F.col("_hi"))
    per_load = seen.select("*", F.explode(F.sequence("_lo", "_hi")).alias("_load")).drop("_lo", "_hi")
    rest = [c for c in docs.columns if c not in (key, "update_at", "response")]
    best = per_load.groupBy(key, "_load").agg(F.max(F.struct("update_at", "response", *rest)).alias("_v"))
    return best.select(
        F.col(key).cast("string").alias("air_quality_id"),
        "_v.*",
        F.element_at(day_arr, F.col("_load")).alias("valid_from_dttm"),
    )


def close_versions(versions: DataFrame) -> DataFrame:
    """Apply the closing times of loads that close every version of the keys they load.

    Each load closes all stored versions of its keys at its own time, so in
    the end every version but the latest ends at the key's last load.
    """
    last_load = versions.groupBy("air_quality_id").agg(F.max("valid_from_dttm").alias("_last"))
    return versions.join(last_load, "air_quality_id").withColumn(
        "valid_to_dttm",
        F.when(F.col("valid_from_dttm") == F.col("_last"), F.lit(OPEN_END).cast("timestamp_ntz")).otherwise(F.col("_last")),
    ).drop("_last")


def backfill_versions(docs: DataFrame, first: date, last: date, lookback: timedelta = timedelta(days=1), key: str = "_id") -> DataFrame:
    """Versions left by daily loads from ``first`` to ``last``, closed as each load closes them.

    Columns: the document fields, ``air_quality_id``, ``valid_from_dttm`` (load
    time) and ``valid_to_dttm`` (the key's last load for older versions,
    OPEN_END for the latest).  Ids are not assigned.
    """
    days = load_days(first, last)
    marks = daily_watermarks(docs, days, lookback)
    return close_versions(loaded_versions(docs, days, marks, key=key))
