"""Export to and read back from a relational warehouse over JDBC.

Payload columns are plain JSON text already, so rows go out as they are.
Reading back is split into parallel range queries on a numeric column when
one is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Write ``df`` to ``table``; ``overwrite`` replaces the table's rows."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("truncate", "true")
        .options(**(properties or {}))
        .mode(mode)
        .save()
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Read ``table``, in ``partitions`` parallel range queries on ``partition_column`` if given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {}))
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", partitions)
        )
    return reader.load()
