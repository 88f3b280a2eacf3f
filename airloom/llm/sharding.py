"""Contiguous shards of near-equal byte size, in table order.

Every input partition first reports its bytes and rows.  Prefix sums over
those few totals tell each partition where its first row lies in the whole
table, so a running sum inside the partition gives every row its global byte
position.  Cutting that line at equal distances yields the shards.  Only
built-in Spark expressions run; no partition is larger than an input split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airloom.config import prepare_session
from airloom.llm.common import own_name
from airloom.sources.documents import read_table

# Bits of monotonically_increasing_id that number the rows inside a partition.
_ROW_BITS = 33


def balanced_shards(docs: DataFrame, size: Column, shards: int) -> DataFrame:
    """``docs`` with ``shard`` (0 to shards-1) and ``slot`` (position in the shard, gapless from 0).

    ``size`` is each row's weight in bytes, NULL counting as 0.  A row belongs
    to the shard in which its first byte falls, so shard sizes differ from the
    equal share by less than the largest row.  Rows keep the table's order.
    With no bytes at all every row lies in shard 0; an empty table stays
    empty.  Columns of ``docs`` named shard or slot are replaced.

    ``docs`` must return the same rows in the same partitions when read again:
    a stored table with plain selections and filters on it.
    """
    docs = docs.drop("shard", "slot")
    at, part, weight, start, row = (own_name(docs, n) for n in ("at", "part", "weight", "start", "row"))
    placed = docs.withColumn(weight, F.coalesce(size.cast("long"), F.lit(0))).withColumn(at, F.monotonically_increasing_id())
    placed = placed.withColumn(part, F.shiftright(at, _ROW_BITS))

    totals = placed.groupBy(part).agg(F.sum(weight).alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    # One row per input partition, which bounds both this window and the broadcast.
    offsets = totals.select(
        part,
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everything).alias("all_bytes"),
    )

    def located(rows: DataFrame) -> DataFrame:
        inside = Window.partitionBy(part).orderBy(at)
        earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
        rows = (
            rows.withColumns({start: F.coalesce(F.sum(weight).over(earlier), F.lit(0)), row: F.row_number().over(inside) - 1})
            .join(F.broadcast(offsets), part)
            .withColumns({start: F.col(start) + F.col("bytes_before"), row: F.col(row) + F.col("rows_before")})
        )
        share = F.floor(F.col(start) / F.greatest("all_bytes", F.lit(1)) * shards)
        return rows.withColumn("shard", F.least(share, F.lit(shards - 1)).cast("int"))

    first = located(placed.select(weight, at, part)).groupBy("shard").agg(F.min(row).alias("first_row"))
    return (
        located(placed)
        .join(F.broadcast(first), "shard")
        .withColumn("slot", F.col(row) - F.col("first_row"))
        .select(*docs.columns, "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``balanced_shards`` as one folder per shard, rows in slot order within each file."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_size() -> Column:
    """Stored bytes of a document: its UTF-8 text (NULL: none) and 16 bytes of framing."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16


def shard_documents(spark: SparkSession, sf_dir: str, shards: int = 40) -> DataFrame:
    """Shard, slot, size and text checksum of every document."""
    prepare_session(spark)
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return balanced_shards(docs, document_size(), shards).select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
