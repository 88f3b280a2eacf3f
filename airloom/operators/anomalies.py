"""Anomaly detection on daily table metrics with a three-sigma control chart.

A metric is computed per calendar day (days without rows are filled in),
then each day is compared with up to ``history`` preceding days of the same
series: it is an anomaly when at least ``min_history`` earlier values exist
and it departs from their mean by more than ``sigmas`` sample standard
deviations.  The scoring runs on the daily aggregates, whose size is the
number of days times the number of series, never on the rows themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airloom.operators.keys import previous_in_order


def score(daily: DataFrame, series: Sequence[str] = (), bucket: str = "bucket_date", value: str = "value",
          history: int = 14, min_history: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Add history_n, history_mean, history_stddev and is_anomaly to a daily series."""
    w = Window.partitionBy(*series).orderBy(bucket) if series else Window.orderBy(bucket)
    w = w.rowsBetween(-history, -1)
    v = F.col(value)
    out = daily.select(
        "*",
        F.count(v).over(w).cast("int").alias("history_n"),
        F.avg(v).over(w).alias("history_mean"),
        F.stddev_samp(v).over(w).alias("history_stddev"),
    )
    flag = v.isNotNull() & (F.col("history_n") >= min_history) & (F.abs(v - F.col("history_mean")) > F.lit(sigmas) * F.col("history_stddev"))
    return out.withColumn("is_anomaly", F.coalesce(flag, F.lit(False)))


def calendar(df: DataFrame, day: str = "bucket_date") -> DataFrame:
    """Every day from the first to the last day present in ``df[day]``."""
    span = df.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
    return span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias(day))


def fill_calendar(daily: DataFrame, days: DataFrame, series: DataFrame | None = None, fill=None, day: str = "bucket_date") -> DataFrame:
    """Daily values over a full calendar (times each series row); missing days get ``fill``."""
    grid = days
    if series is not None:
        lo_hi = days.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
        if lo_hi["lo"] is None:
            grid = series.withColumn(day, F.lit(None).cast("date")).where(F.lit(False))
        else:
            grid = series.withColumn(day, F.explode(F.sequence(F.lit(lo_hi["lo"]), F.lit(lo_hi["hi"]), F.expr("INTERVAL 1 DAY"))))
    keys = [c for c in grid.columns]
    out = grid.join(daily, keys, "left")
    if fill is not None:
        out = out.fillna({"value": fill})
    return out


def volume(df: DataFrame, ts_col: str) -> DataFrame:
    """Rows per day, 0 on empty days."""
    daily = df.groupBy(F.to_date(ts_col).alias("bucket_date")).agg(F.count(F.lit(1)).cast("double").alias("value"))
    daily = daily.where(F.col("bucket_date").isNotNull())
    return score(fill_calendar(daily, calendar(daily), fill=0.0))


def freshness(df: DataFrame, ts_col: str) -> DataFrame:
    """Largest gap in hours between successive distinct timestamps, per day of the later one."""
    values = df.select(F.col(ts_col).alias("_t")).where(F.col("_t").isNotNull()).distinct()
    gaps = previous_in_order(values, "_t", "_prev").where(F.col("_prev").isNotNull())
    micros = F.unix_micros(F.col("_t").cast("timestamp")) - F.unix_micros(F.col("_prev").cast("timestamp"))
    daily = gaps.groupBy(F.to_date("_t").alias("bucket_date")).agg(F.max(micros / F.lit(3_600_000_000.0)).alias("value"))
    all_days = calendar(values.select(F.to_date("_t").alias("bucket_date")))
    return score(fill_calendar(daily, all_days))


def event_freshness(df: DataFrame, event_col: str, load_col: str) -> DataFrame:
    """Largest delay in seconds from event time to load time per day of the load time.

    Repeated rows cannot change a maximum, so no deduplication is needed.
    """
    rows = df.select(event_col, load_col)
    delay = (F.unix_micros(F.col(load_col).cast("timestamp")) - F.unix_micros(F.col(event_col).cast("timestamp"))) / F.lit(1_000_000.0)
    daily = rows.groupBy(F.to_date(load_col).alias("bucket_date")).agg(F.max(delay).alias("value")).where(F.col("bucket_date").isNotNull())
    return score(fill_calendar(daily, calendar(daily)))


def dimension(df: DataFrame, ts_col: str, dims: Sequence[str]) -> DataFrame:
    """Rows per day and dimension value on a zero-filled grid."""
    dims = list(dims)
    daily = df.groupBy(*dims, F.to_date(ts_col).alias("bucket_date")).agg(F.count(F.lit(1)).cast("double").alias("value"))
    daily = daily.where(F.col("bucket_date").isNotNull())
    values = df.select(*dims).distinct()
    return score(fill_calendar(daily, calendar(daily), series=values, fill=0.0), series=dims)


def _metrics(col: str, kind: str) -> list:
    c = F.col(col)
    measure = F.length(c).cast("double") if kind == "string" else c.cast("double")
    return [
        ("null_rate", F.count_if(c.isNull()) / F.count(F.lit(1))),
        ("min", F.min(measure)),
        ("max", F.max(measure)),
        ("mean", F.avg(measure)),
    ]


def columns_profile(df: DataFrame, ts_col: str, columns: dict[str, str]) -> DataFrame:
    """Null rate, min, max and mean per day for each column (string columns by length), in one scan.

    Returns ``column_name, metric, bucket_date, value`` on a full calendar.
    """
    aggs, names = [], []
    for col, kind in columns.items():
        for metric, expr in _metrics(col, kind):
            alias = f"m{len(names)}"
            aggs.append(expr.cast("double").alias(alias))
            names.append((col, metric, alias))
    daily = df.groupBy(F.to_date(ts_col).alias("bucket_date")).agg(*aggs).where(F.col("bucket_date").isNotNull())
    stacked = daily.select(
        "bucket_date",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(m).alias("metric"), F.col(a).alias("value")) for c, m, a in names])).alias("_m"),
    ).select("_m.column_name", "_m.metric", "bucket_date", "_m.value")
    series = daily.sparkSession.createDataFrame([(c, m) for c, m, _ in names], "column_name string, metric string")
    filled = fill_calendar(stacked, calendar(daily), series=series)
    return score(filled, series=["column_name", "metric"])


def column_kinds(df: DataFrame, exclude: Sequence[str] = ()) -> dict[str, str]:
    """Columns to profile: numeric ones by value, string ones by length."""
    from pyspark.sql import types as T

    out = {}
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, T.NumericType):
            out[f.name] = "numeric"
        elif isinstance(f.dataType, T.StringType):
            out[f.name] = "string"
    return out
