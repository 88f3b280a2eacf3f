"""A raw history kept as Parquet partitioned by the day its documents were created.

A document keeps its creation time across revisions, so a daily load touches
few creation days: those of the documents in its batch.  Only those partitions
are rebuilt (closing versions, adding new ones) and swapped in with dynamic
partition overwrite; the rest of the table is neither read nor written.

Layout under the store's root folder:

* ``versions/`` - a ``DayPartitionedTable``: the rows by creation day and
  the key-to-day index, so a key whose versions span days has all of them
  closed;
* ``day_stats/`` - per partition the newest update_at and the largest id, so
  the watermark and the next id come without scanning the history;
* ``loads/`` - which loads were begun and finished, so that one that was
  stopped can be repeated.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airloom.operators.extract import load_batch
from airloom.operators.history import current_versions, scd2_load
from airloom.sources.partitioned import DAY, DayPartitionedTable
from airloom.sources.schemas import HISTORY_COLUMNS, RAW_HISTORY_SCHEMA
from airloom.sources.tables import RunTables

KEY = "air_quality_id"
STATS_SCHEMA = T.StructType(
    [T.StructField(DAY, T.DateType()), T.StructField("max_update_at", T.TimestampNTZType()), T.StructField("max_id", T.LongType())]
)


def _day_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy(DAY).agg(F.max("update_at").alias("max_update_at"), F.max("id").alias("max_id"))


BEGUN_SCHEMA = "newest timestamp_ntz"


class PartitionedHistory:
    """Raw history table partitioned by document creation day, loaded incrementally.

    Inside each file rows are sorted by end time, so open versions (the latest
    end time) sit together in the last row groups: readers of open versions
    filter on the end time and Parquet statistics let them skip the row groups
    of closed versions, payloads included.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = DayPartitionedTable(spark, f"{self.root}/versions", RAW_HISTORY_SCHEMA, KEY, sort_by=("valid_to_dttm",))

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @classmethod
    def create(cls, spark: SparkSession, root: str, history: DataFrame) -> "PartitionedHistory":
        """Write ``history`` as a new store at ``root``."""
        store = cls(spark, root)
        store.table.write_all(history)
        _day_stats(store.versions()).write.mode("overwrite").parquet(store._path("day_stats"))
        return store

    def versions(self) -> DataFrame:
        """All rows, with the ``created_date`` partition column."""
        return self.table.rows()

    def read(self) -> DataFrame:
        """The history with its fixed columns."""
        return self.table.read().select(*HISTORY_COLUMNS)

    def current(self) -> DataFrame:
        """Open versions only; row groups holding only closed versions are skipped."""
        return current_versions(self.read())

    def stats(self) -> tuple[datetime | None, int]:
        """Newest update_at and largest id, from the per-partition stats (one row per day)."""
        row = self.spark.read.schema(STATS_SCHEMA).parquet(self._path("day_stats")).agg(
            F.max("max_update_at").alias("m"), F.max("max_id").alias("i")
        ).first()
        return row["m"], int(row["i"] or 0)

    def load(self, docs: DataFrame, now: datetime, lookback: timedelta = timedelta(days=1), close: str = "all", skip_unchanged: bool = False) -> list:
        """Load new documents as versions at ``now``; returns the creation days rewritten.

        A load that was stopped at any step can be repeated: the next one takes
        documents from where the stopped one began, and ids above all stored.
        """
        newest, top_id = self._begin()
        batch = load_batch(docs, newest, lookback)
        days, staged = self.table.rewrite(
            batch, lambda rows, b: scd2_load(rows, b, now, close=close, skip_unchanged=skip_unchanged, start_id=top_id)
        )
        if not days:
            self._finish()
            return []
        kept = [r for r in self.spark.read.schema(STATS_SCHEMA).parquet(self._path("day_stats")).collect() if r[DAY] not in set(days)]
        fresh = _day_stats(staged).collect()
        # The stats table has one row per creation day; it is small enough to rewrite whole.
        self.spark.createDataFrame(kept + fresh, STATS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(self._path("day_stats"))
        self._finish()
        return days

    def _marks(self) -> tuple[RunTables, int]:
        """Where loads are noted, and the number of the last one that was begun (0: none)."""
        marks = RunTables(self.spark, "loads", self._path("loads"))
        number = 0
        while marks.exists(f"{number + 1}/_SUCCESS"):
            number += 1
        return marks, number

    def _begin(self) -> tuple[datetime | None, int]:
        """Note a new load; returns the newest update_at it starts from and the largest id in use."""
        marks, last = self._marks()
        if last and not marks.exists(f"{last}-finished"):
            # Its days may have been swapped in without their stats.
            newest = marks.read(str(last), BEGUN_SCHEMA).first()["newest"]
            _day_stats(self.versions()).write.mode("overwrite").parquet(self._path("day_stats"))
            top_id = self.stats()[1]
        else:
            newest, top_id = self.stats()
        self.spark.createDataFrame([(newest,)], BEGUN_SCHEMA).coalesce(1).write.mode("overwrite").parquet(marks.path(str(last + 1)))
        return newest, top_id

    def _finish(self) -> None:
        marks, last = self._marks()
        marks.make_folder(f"{last}-finished")
