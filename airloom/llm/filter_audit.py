"""What each quality filter removes, alone, together and in every order.

Every document gets one bit per filter that it fails.  Counting how many
documents each of the 32 sets of filters removes answers all questions about
orders: a step removes what the filters up to it remove together, less what
those before it do.  Shapley values come from the same counts by constrained
least squares, solved once in rationals.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.llm.common import Scratch, start
from airloom.sources.documents import read_table

FILTERS = "ABCDE"
_ALL = (1 << len(FILTERS)) - 1
_SPACE = r"[\x20\x09-\x0D]+"


def content_failures(text: Column) -> dict[str, Column]:
    """For each filter on a text by itself, whether it fails.

    A: under 50 words; B: under 65 % of the words distinct; C: over 5 %
    capital letters A-Z; D: holds one of # $ % & * |.  An empty text fails A only.
    """
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals.cast("long") > 5 * F.length(text).cast("long"),
        "D": text.rlike(r"[#$%&*|]"),
    }


def solve(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """The x with ``matrix`` x = ``right``, both given by rows, by elimination."""
    rows = [[*a, *b] for a, b in zip(matrix, right, strict=True)]
    for i in range(len(rows)):
        pivot = next(r for r in range(i, len(rows)) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [v / rows[i][i] for v in rows[i]]
        for r in range(len(rows)):
            if r != i and rows[r][i]:
                rows[r] = [v - rows[r][i] * w for v, w in zip(rows[r], rows[i], strict=True)]
    return [row[len(matrix) :] for row in rows]


def shapley_weights(players: int) -> list[list[Fraction]]:
    """Per player, what to multiply each coalition's value with to get the player's Shapley value.

    The values are the additive fit to all coalitions, weighted by the Shapley
    kernel, whose sum equals the value of the whole.  The fit is linear in the
    coalition values, so its normal equations are solved for each unit vector.
    """
    full = (1 << players) - 1
    kernel = [Fraction(0)] * (full + 1)
    for s in range(1, full):
        size = s.bit_count()
        kernel[s] = Fraction(players - 1, comb(players, size) * size * (players - size))
    both = lambda i, j: sum(k for s, k in enumerate(kernel) if s >> i & s >> j & 1)
    one = Fraction(1)
    normal = [[*(both(i, j) for j in range(players)), one] for i in range(players)] + [[one] * players + [Fraction(0)]]
    goal = [[k if s >> i & 1 else Fraction(0) for s, k in enumerate(kernel)] for i in range(players)]
    goal.append([Fraction(int(s == full)) for s in range(full + 1)])
    return solve(normal, goal)[:players]


def failures(docs: DataFrame, labels: DataFrame, scratch: Scratch) -> DataFrame:
    """Number of documents (``docs``) per ``part``, ``failed`` (bit per filter), ``good`` and ``toxic``.

    Filter E fails documents whose text an earlier one has, however many
    there are: instead of marking each, all are counted as failing and the
    first of each text is moved over.  Earlier means a smaller doc_id; rows
    without doc_id come last.  Repeated rows are one document.  Texts are
    compared by their SHA-256.
    """
    text = F.coalesce("text", F.lit(""))
    bits = sum((F.when(fails, 1 << FILTERS.index(f)).otherwise(0) for f, fails in content_failures(text).items()), F.lit(0))
    narrow = docs.select(F.col("doc_id").isNull().alias("anonymous"), "doc_id", F.coalesce("source", F.lit("")).alias("part"), bits.alias("failed"), F.unhex(F.sha2(text, 256)).alias("same"))
    # One pass over the texts; everything after it reads these few bytes a document.
    narrow = scratch.write(narrow, "failed").distinct()
    known = labels.where("doc_id is not null").groupBy("doc_id")
    known = known.agg(*(F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(n) for n, c in (("good", "quality"), ("toxic", "toxic"))))
    false = F.lit(False)
    labelled = narrow.where("doc_id is not null").join(known, "doc_id", "left").fillna(False, ["good", "toxic"])
    labelled = scratch.write(labelled.unionByName(narrow.where("doc_id is null").withColumns({"good": false, "toxic": false})), "labelled")
    about = ["part", "failed", "good", "toxic"]
    later = 1 << FILTERS.index("E")
    count = lambda df: df.groupBy(*about).agg(F.count("*").alias("docs"))
    first = count(labelled.groupBy("same").agg(F.min(F.struct("anonymous", "doc_id", *about)).alias("first")).select("first.*"))
    every = count(labelled).withColumn("failed", F.col("failed") + later)
    moved = first.unionByName(first.withColumns({"failed": F.col("failed") + later, "docs": -F.col("docs")}))
    return every.unionByName(moved).groupBy(*about).agg(F.sum("docs").alias("docs"))


def steps(counts: DataFrame) -> DataFrame:
    """The audit of every order of the filters, from the ``failures`` of each part.

    Columns: part, filter_order, step and, as numbers of documents of the
    part, kept after the step, removed by it, redundant (failing its filter,
    but removed before), unique_fails (failing no other filter), good_lost and
    toxic_lost (removed by it), and shapley: what its filter removes, summed
    over all orders.
    """
    weights = shapley_weights(len(FILTERS))
    orders = factorial(len(FILTERS))
    removed = lambda s, only=F.lit(True): F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(s) != 0, F.when(only, F.col("docs")))), F.lit(0))
    coalitions = range(_ALL + 1)
    part = counts.groupBy("part").agg(
        F.sum("docs").alias("total"),
        F.array(*(removed(s) for s in coalitions)).alias("all"),
        F.array(*(removed(s, F.col("good")) for s in coalitions)).alias("good"),
        F.array(*(removed(s, F.col("toxic")) for s in coalitions)).alias("toxic"),
    )
    # Summed over all orders the weights are whole numbers, so the sums are exact.
    whole = [[int(w * orders) for w in row] for row in weights]
    value = lambda row: sum((F.col("all")[s] * w for s, w in enumerate(row) if w), F.lit(0).cast("long"))
    part = part.withColumn("values", F.array(*map(value, whole)))
    rows = part.withColumn("filter_order", F.explode(F.lit(["".join(p) for p in permutations(FILTERS)])))
    rows = rows.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    place = {f: F.instr("filter_order", f) for f in FILTERS}
    rows = rows.withColumns(
        {
            "before": sum((F.when(at < F.col("step"), 1 << i).otherwise(0) for i, at in enumerate(place.values())), F.lit(0)),
            "number": sum((F.when(at == F.col("step"), i).otherwise(0) for i, at in enumerate(place.values())), F.lit(0)),
        }
    )
    rows = rows.withColumn("own", F.expr("shiftleft(1, number)")).withColumn("after", F.col("before") + F.col("own"))
    lost = lambda c: F.col(c)[F.col("after")] - F.col(c)[F.col("before")]
    return rows.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.col("all")[F.col("after")]).alias("kept"),
        lost("all").alias("removed"),
        (F.col("all")[F.col("own")] - lost("all")).alias("redundant"),
        (F.col("all")[_ALL] - F.col("all")[_ALL - F.col("own")]).alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        F.col("values")[F.col("number")].alias("shapley"),
    )


def audit_filters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How five quality filters interact on each source of the documents, in all 120 orders."""
    scratch = Scratch(start(spark), "filter-audit")
    return steps(failures(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), scratch))
