"""Per-key helpers that stay safe when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airloom.config import checkpoint_root


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that is greatest in ``order`` (then in the other columns).

    Runs as a max over a struct, which Spark aggregates partially before the
    shuffle, so a hot key sends one row per task instead of all its rows.
    Rows with NULL key form their own group, as in GROUP BY.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(c) for c in list(order) + rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in list(order) + rest]).select(*df.columns)


# Distinct keys up to which a key set is broadcast to the large side of a join.
BROADCAST_KEY_LIMIT = 2_000_000


def sized_keys(keys_df: DataFrame, limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """Mark a small side of a join (a key set, a dimension) for broadcast when counting shows at most ``limit`` rows.

    The large table (the history, a target, the calls) then streams past it
    without being shuffled; above the limit the join stays a shuffle join,
    where adaptive execution splits skewed partitions.
    """
    if keys_df.limit(limit + 1).count() <= limit:
        return F.broadcast(keys_df)
    return keys_df


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct non-NULL key tuples (NULL keys never match in a join)."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.select(*keys).where(cond).distinct()


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Non-NULL key tuples that occur more than once, with their row count ``n``."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def assign_sequence(df: DataFrame, order: Sequence[str], start: int, id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """Number the rows ``start + 1, start + 2, ...`` in ``order``, in parallel.

    A global ``row_number`` would sort every row in one task.  Instead the
    rows are range-partitioned on ``order`` (Spark samples the boundaries, so
    a hot value does not make one partition hold everything), numbered inside
    each partition, and shifted by the row counts of the partitions before
    it.  The partitioned rows are checkpointed first so both passes see the
    same partition boundaries.  The offsets table has one row per partition,
    which bounds what is broadcast.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(max(1, n), *[F.col(c).asc_nulls_first() for c in order])
        .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # Row index inside its partition: monotonically_increasing_id keeps it in the low 33 bits.
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.lit(int(start)) + F.col("_offset") + local + F.lit(1)).cast("bigint")
    )
    return numbered.drop("_part", "_row", "_offset")


def _bucket_windows(key: str, bucket: str, order: Sequence[str]):
    inner = Window.partitionBy(key, bucket).orderBy(*order)
    outer = Window.partitionBy(key).orderBy(bucket)
    return inner, outer


def neighbour_in_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    cols: Sequence[str],
    bucket: str,
    direction: str = "prev",
    prefix: str = "_prev_",
) -> DataFrame:
    """Add the previous (or next) row's ``cols`` within each key, in ``order``.

    A plain window over the key would put a hot key's rows in one task.  Rows
    are instead windowed per (key, ``bucket``), where ``bucket`` is a coarse
    ordering column such as the load hour that bounds each group; the first (or
    last) row of a bucket takes its neighbour from the adjacent non-empty
    bucket of the key, found on a table of one row per (key, bucket).
    ``<prefix>present`` tells a real neighbour from none.
    """
    inner, outer = _bucket_windows(key, bucket, order)
    fn = F.lag if direction == "prev" else F.lead
    packed = F.struct(F.lit(True).alias("present"), *[F.col(c).alias(c) for c in cols])
    local = df.withColumn("_nb", fn(packed).over(inner))
    ends = df.groupBy(key, bucket).agg(
        (F.max if direction == "prev" else F.min)(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], packed.alias("_v"))).alias("_e")
    )
    carry = ends.select(key, bucket, fn(F.col("_e._v")).over(outer).alias("_carry"))
    joined = local.join(carry, [key, bucket], "left")
    nb = F.coalesce(F.col("_nb"), F.col("_carry"))
    fields = ["present", *cols]
    return joined.select(*df.columns, *[nb[f].alias(f"{prefix}{f}") for f in fields])


def running_count_in_key(df: DataFrame, key: str, order: Sequence[str], flag: str, bucket: str, out: str) -> DataFrame:
    """Running count of rows with ``flag`` true up to each row of its key, in ``order``.

    Counted per (key, bucket) and shifted by the totals of the key's earlier
    buckets, so no task holds a whole hot key.
    """
    inner, outer = _bucket_windows(key, bucket, order)
    one = F.when(F.col(flag), F.lit(1)).otherwise(F.lit(0))
    local = df.withColumn(out, F.sum(one).over(inner.rowsBetween(Window.unboundedPreceding, 0)))
    totals = df.groupBy(key, bucket).agg(F.sum(one).alias("_t"))
    offsets = totals.select(key, bucket, F.coalesce(F.sum("_t").over(outer.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return local.join(offsets, [key, bucket]).withColumn(out, F.col(out) + F.col("_off")).drop("_off")


def previous_in_order(df: DataFrame, col: str, out: str = "_prev", partitions: int | None = None) -> DataFrame:
    """Add the previous value of ``col`` in ascending order over the whole table.

    Values must be distinct and non-NULL.  A global window would run in one
    task; instead values are range-partitioned (balanced by sampling), each
    partition takes its own lag, and a partition's first row takes the last
    value of the previous non-empty partition from a table with one row per
    partition.  The partitioned rows are checkpointed so both passes agree.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(max(1, n), col).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    local = ranged.withColumn(out, F.lag(col).over(Window.partitionBy("_part").orderBy(col)))
    last = ranged.groupBy("_part").agg(F.max(col).alias("_last"))
    carry = last.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_carry"))
    return local.join(F.broadcast(carry), "_part").withColumn(out, F.coalesce(F.col(out), F.col("_carry"))).drop("_part", "_carry")
