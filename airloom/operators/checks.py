"""Declarative data tests.

Each test returns its failing rows as a DataFrame; its failure count is the
number of those rows.  ``run_checks`` evaluates a list of declared tests and
reports a count and status per test.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.functions.text import hours_between


def unique(df: DataFrame, col: str) -> DataFrame:
    """One failure per non-NULL value that occurs in more than one row (``value``, ``n``)."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def not_null(df: DataFrame, col: str) -> DataFrame:
    """One failure per row whose column is NULL."""
    return df.where(F.col(col).isNull())


def accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """One failure per distinct non-NULL value outside ``values`` (``value``, ``n``)."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def relationships(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key."""
    keys = parent.select(F.col(parent_col).alias(col)).where(F.col(col).isNotNull()).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, col, "left_anti")


def expect(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows for which ``predicate`` is false; a NULL predicate passes."""
    p = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(~F.coalesce(p, F.lit(True)))


@dataclass
class Check:
    """A declared test on one column of a table."""

    name: str
    kind: str  # unique | not_null | accepted_values | relationships | expect
    table: DataFrame
    column: str | None = None
    severity: str = "error"
    tags: tuple[str, ...] = ()
    values: Sequence | None = None
    parent: DataFrame | None = None
    parent_column: str | None = None
    predicate: Column | str | None = None
    options: dict = field(default_factory=dict)

    def failures(self) -> DataFrame:
        if self.kind == "unique":
            return unique(self.table, self.column)
        if self.kind == "not_null":
            return not_null(self.table, self.column)
        if self.kind == "accepted_values":
            return accepted_values(self.table, self.column, self.values or [])
        if self.kind == "relationships":
            return relationships(self.table, self.column, self.parent, self.parent_column)
        if self.kind == "expect":
            return expect(self.table, self.predicate)
        raise ValueError(f"unknown check kind {self.kind!r}")


class CheckFailed(AssertionError):
    """An error-severity check found failures."""


def run_checks(checks: Iterable[Check], tags: Sequence[str] | None = None, store=None) -> DataFrame:
    """Report ``check_name, column_name, tag, severity, failures, status`` per check.

    Only checks carrying one of ``tags`` run when tags are given.  All checks
    of a table are counted in one scan of it; only ``relationships`` read it
    again.  ``store``, if given, is called as ``store(name, failing_rows)`` to
    keep each check's failing rows; finding those takes a scan per check.
    """
    selected = [c for c in checks if not tags or set(tags) & set(c.tags)]
    if not selected:
        raise ValueError("no check selected")
    one = F.count(F.lit(1)).alias("failures")
    alone = [i for i, c in enumerate(selected) if store or c.kind == "relationships"]
    counts = []
    for i in alone:
        failing = selected[i].failures()
        counts.append((store(selected[i].name, failing) if store else failing).agg(one).select(F.lit(i).alias("check"), "failures"))
    tables = {id(c.table): c.table for i, c in enumerate(selected) if i not in alone}
    for number, table in tables.items():
        counts.append(_count_failures(table, {i: c for i, c in enumerate(selected) if i not in alone and id(c.table) == number}))
    counted = counts[0]
    for more in counts[1:]:
        counted = counted.unionByName(more)
    about = [(i, c.name, c.column, c.tags[0] if c.tags else None, c.severity) for i, c in enumerate(selected)]
    spark = selected[0].table.sparkSession
    declared = spark.createDataFrame(about, "check int, check_name string, column_name string, tag string, severity string")
    failures = F.coalesce("failures", F.lit(0))
    report = declared.join(F.broadcast(counted), "check", "left").drop("check").withColumn("failures", failures)
    return report.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")))


def _count_failures(table: DataFrame, checks: dict[int, Check]) -> DataFrame:
    """``check`` and ``failures`` of all ``checks`` (by number) with any, in one scan of their ``table``.

    Every row hands on what its checks look at: the value where values are
    counted, and NULL where the row itself fails.
    """
    found = []
    for i, c in checks.items():
        value = F.lit(None) if c.column is None else F.col(c.column)
        seen = {
            "unique": value.isNotNull(),
            "not_null": value.isNull(),
            "accepted_values": value.isNotNull() & ~value.isin(list(c.values or [])),
            "expect": ~F.coalesce(F.expr(c.predicate) if isinstance(c.predicate, str) else c.predicate, F.lit(True)) if c.kind == "expect" else None,
        }
        kept = value if c.kind in ("unique", "accepted_values") else F.lit(None)
        found.append(F.when(seen[c.kind], F.struct(F.lit(i).alias("check"), kept.cast("string").alias("value"))))
    rows = table.select(F.explode(F.array_compact(F.array(*found))).alias("found"))
    values = rows.groupBy("found.check", "found.value").agg(F.count(F.lit(1)).alias("n"))
    of = lambda *kinds: F.col("check").isin([i for i, c in checks.items() if c.kind in kinds])
    failures = F.when(of("unique"), (F.col("n") > 1).cast("long")).when(of("accepted_values"), 1).otherwise(F.col("n"))
    return values.groupBy("check").agg(F.sum(failures).alias("failures"))


def enforce(report_rows) -> None:
    """Raise CheckFailed when an error-severity check in a collected report failed."""
    bad = [r["check_name"] for r in report_rows if r["status"] == "error"]
    if bad:
        raise CheckFailed("failed checks: " + ", ".join(bad))


def freshness(df: DataFrame, ts_col: str, now: datetime, warn_after: timedelta = timedelta(days=1), error_after: timedelta = timedelta(days=2)) -> DataFrame:
    """One row: newest ``ts_col``, its age in hours at ``now`` and a status.

    ``error`` beyond ``error_after`` (or for an empty table), ``warn`` beyond
    ``warn_after``, else ``pass``; an age exactly at a limit is not beyond it.
    """
    now_ts = F.lit(now).cast("timestamp_ntz")
    newest = df.agg(F.max(ts_col).alias("max_loaded_at"))
    age = now_ts - F.col("max_loaded_at")
    return newest.select(
        "max_loaded_at",
        hours_between(now_ts, F.col("max_loaded_at")).alias("age_hours"),
        F.when(F.col("max_loaded_at").isNull(), F.lit("error"))
        .when(age > F.lit(error_after), F.lit("error"))
        .when(age > F.lit(warn_after), F.lit("warn"))
        .otherwise(F.lit("pass"))
        .alias("status"),
    )
