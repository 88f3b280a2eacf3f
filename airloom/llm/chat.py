"""Chat turns for training, from logs that store a conversation again each time it grows.

Every turn gets a hash of the conversation up to it.  A logged conversation
whose last hash occurs inside a longer one is a mere snapshot of it and is
dropped; the rest is rendered.  Only built-in Spark expressions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airloom.config import prepare_session
from airloom.sources.documents import read_table


def maximal_turns(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) of the conversations that no longer one begins with, with ``position`` from 1.

    Of equal conversations the one with the smallest conv_id stays.  Repeated
    rows count once; turns of equal number are ordered by role, then text.
    Rows without conv_id belong to no conversation and are left out.
    """
    turns = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    inside = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    content = [F.col(c).isNull() for c in ("role", "text")] + [F.col("role"), F.col("text")]
    rolling = lambda seed: F.sum(F.xxhash64(F.lit(seed), "position", *content).cast("decimal(20,0)")).over(so_far)
    hashed = turns.withColumn("position", F.row_number().over(inside)).withColumn("last", F.lead(F.lit(False), 1, True).over(inside))
    hashed = hashed.withColumns({"hash": rolling(1), "check": rolling(2)})
    prefix = ["position", "hash", "check"]
    # Texts stay out of the search for snapshots.
    ends = hashed.where("last").select("conv_id", *prefix)
    longer = hashed.where("not last").select(*prefix).distinct()
    kept = ends.join(longer, prefix, "left_anti").groupBy(*prefix).agg(F.min("conv_id").alias("conv_id"))
    return hashed.join(kept.select("conv_id"), "conv_id", "left_semi").select("conv_id", "position", "turn", "role", "text")


def markup(role: str = "role", text: str = "text") -> Column:
    """A turn in chat markup: its role between ``<|`` and ``|>`` on a line, then its text.

    No role or text can begin a turn: a backslash goes between ``<`` and ``|``,
    and one more where some are already, so the text can be restored.  In
    roles, characters of the markup become ``_``.
    """
    name = F.translate(F.coalesce(role, F.lit("unknown")), "<|>\n", "____")
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")
    return F.concat(F.lit("<|"), name, F.lit("|>\n"), plain, F.lit("\n"))


def rendered_turns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each turn of the maximal conversations in chat markup; joined by position they make up the conversation."""
    prepare_session(spark)
    return maximal_turns(read_table(spark, sf_dir, "conversations")).select("conv_id", "position", markup().alias("rendered"))
