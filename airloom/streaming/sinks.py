"""Replay-safe micro-batch sinks.

``foreachBatch`` may run a micro-batch again after a failure.  Each batch
therefore writes its rows into its own ``epoch=<id>`` folder of the table with
overwrite, so a replay replaces what the first attempt wrote instead of adding
to it.  Deduplication across batches compares with the epochs before the
current one only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def epoch_path(table: str, epoch: int) -> str:
    return f"{table}/epoch={int(epoch)}"


def write_epoch(df: DataFrame, table: str, epoch: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows as the table's partition for ``epoch`` (replaces a replay)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(epoch_path(table, epoch))


def read_epochs(spark: SparkSession, table: str, schema: T.StructType, before: int | None = None, partitions: Sequence[T.StructField] = ()) -> DataFrame:
    """Rows of all committed epochs (or those before ``before``); empty if none yet.

    ``partitions`` names partition columns written inside each epoch.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())] + list(partitions))
    try:
        df = spark.read.schema(full).parquet(table)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], full)
        raise
    if before is not None:
        df = df.where(F.col("epoch") < F.lit(int(before)))
    return df


DAY = T.StructField("_day", T.DateType())


def append_new(batch: DataFrame, table: str, epoch: int, keys: Sequence[str], day_of: str | None = None) -> None:
    """Append batch rows whose keys the table does not hold yet, each key once.

    With ``day_of`` (a timestamp column among the keys) rows are stored by its
    day, and a batch compares only with the stored days it touches, so the
    cost of a micro-batch does not grow with everything stored before it.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(list(keys))
    seen = read_epochs(spark, table, batch.schema, before=epoch, partitions=[DAY] if day_of else ())
    if day_of:
        fresh = fresh.withColumn("_day", F.to_date(day_of))
        # One value per calendar day in the batch reaches the driver.
        days = [r[0] for r in fresh.select("_day").distinct().collect()]
        in_days = F.col("_day").isin([d for d in days if d is not None])
        if None in days:
            in_days = in_days | F.col("_day").isNull()
        seen = seen.where(in_days)
    fresh = fresh.join(seen.select(*keys), list(keys), "left_anti")
    write_epoch(fresh, table, epoch, ["_day"] if day_of else ())
