"""Tables partitioned by the day their documents were created, rewritten one touched day at a time.

Rows keyed by document keep the document's creation time, so a batch touches
few creation days: the days of its rows, and the days that already hold rows
of its keys (found in a narrow key-to-day index).  Only those partitions are
read, rebuilt by the write strategy and swapped in with dynamic partition
overwrite; every other day is neither read nor written.

Layout under the table's root folder: ``rows/created_date=<day>/`` holds the
rows and ``key_days/`` each key with every day holding its rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airloom.operators.keys import sized_keys
from airloom.operators.upsert import delete_insert, merge_upsert

DAY = "created_date"


class DayPartitionedTable:
    """A table partitioned by creation day and maintained by touched-day rewrites."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, sort_by: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
        self.key = key
        self.sort_by = tuple(sort_by)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # ------------------------------------------------------------ layout

    def _with_day(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.fieldNames()).withColumn(DAY, F.to_date("created_at"))

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Range-partition on (day, key) so each task writes few days; sort inside files.

        Ranges come from sampling, so a large day is split over several tasks
        and small days share one.
        """
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return df.repartitionByRange(n, DAY, self.key).sortWithinPartitions(DAY, *self.sort_by, self.key)

    def _stored_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField(DAY, T.DateType())])

    def write_all(self, df: DataFrame) -> None:
        """Replace the whole table with ``df`` and rebuild the key-to-day index."""
        self._laid_out(self._with_day(df)).write.mode("overwrite").partitionBy(DAY).parquet(self.path("rows"))
        self.rows().select(self.key, DAY).distinct().write.mode("overwrite").parquet(self.path("key_days"))

    def rows(self) -> DataFrame:
        """All rows with the ``created_date`` partition column."""
        return self.spark.read.schema(self._stored_schema()).parquet(self.path("rows"))

    def read(self) -> DataFrame:
        return self.rows().select(*self.schema.fieldNames())

    # ------------------------------------------------------------ rewrites

    def _key_days(self) -> DataFrame:
        return self.spark.read.schema(T.StructType([self.schema[self.key], T.StructField(DAY, T.DateType())])).parquet(self.path("key_days"))

    def touched_days(self, batch: DataFrame) -> list:
        """Creation days of the batch's rows and of the stored rows of its keys (NULL last)."""
        keys = sized_keys(batch.where(F.col(self.key).isNotNull()).select(self.key).distinct())
        old = self._key_days().join(keys, self.key, "left_semi").select(DAY)
        new = batch.select(F.to_date("created_at").alias(DAY))
        # One value per creation day reaches the driver: bounded by the calendar, not by rows.
        found = {r[DAY] for r in old.union(new).distinct().collect()}
        return sorted(d for d in found if d is not None) + ([None] if None in found else [])

    @staticmethod
    def _in(days: list) -> Column:
        cond = F.col(DAY).isin([d for d in days if d is not None])
        return cond | F.col(DAY).isNull() if None in days else cond

    def rewrite(self, batch: DataFrame, rebuild: Callable[[DataFrame, DataFrame], DataFrame]) -> tuple[list, DataFrame | None]:
        """Rebuild the touched days as ``rebuild(rows_of_those_days, batch)`` and swap them in.

        Returns the days rewritten and the staged rows written for them.  A
        rewrite that stops before the swap leaves the rows as they were.  The
        index is extended first: pairs too many only make later rewrites read
        more days, while a missing one would hide rows from them.
        """
        stage = self.path(f"_staging/{uuid.uuid4().hex[:12]}")
        batch.write.mode("overwrite").parquet(f"{stage}/batch")
        batch = self.spark.read.schema(batch.schema).parquet(f"{stage}/batch")
        days = self.touched_days(batch)
        if not days:
            return [], None
        touched = self.rows().where(self._in(days)).select(*self.schema.fieldNames())
        rebuilt = self._with_day(rebuild(touched, batch))
        self._laid_out(rebuilt).write.mode("overwrite").partitionBy(DAY).parquet(f"{stage}/rows")
        staged = self.spark.read.schema(self._stored_schema()).parquet(f"{stage}/rows")
        pairs = batch.select(self.key, F.to_date("created_at").alias(DAY)).distinct()
        pairs.join(self._key_days(), [self.key, DAY], "left_anti").write.mode("append").parquet(self.path("key_days"))
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(self.path("rows"))
        # The swap replaces only days that still have rows.
        filled = {r[DAY] for r in staged.select(DAY).distinct().collect()}
        for day in set(days) - filled:
            folder = f"{DAY}={day or '__HIVE_DEFAULT_PARTITION__'}"
            self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(self.path(f"rows/{folder}"))
        return days, staged

    def merge(self, batch: DataFrame) -> list:
        """Upsert by key (see ``merge_upsert``), rewriting only the touched days."""
        days, _ = self.rewrite(batch, lambda rows, b: merge_upsert(rows, b, [self.key]))
        return days

    def delete_insert(self, batch: DataFrame) -> list:
        """Replace the rows of the batch's keys by the batch (see ``delete_insert``), touched days only."""
        days, _ = self.rewrite(batch, lambda rows, b: delete_insert(rows, b, [self.key]))
        return days
