"""Type-2 history of documents: projection, versioning, point-in-time views, compaction.

The raw history keeps one row per loaded version of a document.  The open
version has ``valid_to_dttm = OPEN_END``.  Loads never update rows in place:
each operator returns the next state of the table as a DataFrame, which the
caller writes as a new table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.config import OPEN_END
from airloom.operators.keys import assign_sequence, latest_per_key, neighbour_in_key, running_count_in_key, sized_keys
from airloom.sources.schemas import HISTORY_COLUMNS, REQUIRED_DOCUMENT_FIELDS

KEY = "air_quality_id"


def open_end():
    """The open-ended validity marker as a column literal."""
    return F.lit(OPEN_END).cast("timestamp_ntz")


def is_open(col: str = "valid_to_dttm"):
    return F.col(col) == open_end()


def to_raw_rows(docs: DataFrame, key: str = "_id") -> DataFrame:
    """Map documents to raw-history fields; the key becomes ``air_quality_id`` text.

    ``status_code`` may be NULL.  A NULL in any other envelope field fails the
    query (``raise_error``), because a partly loaded document would be silently
    wrong.  Other fields are dropped.
    """
    def required(name: str):
        return F.when(F.col(name).isNull(), F.raise_error(F.lit(f"document without required field '{name}'"))).otherwise(F.col(name))

    out = [required(key).cast("string").alias(KEY)]
    for name in ("created_at", "request", "response", "status_code", "update_at", "url"):
        col = F.col(name) if name == "status_code" or name not in REQUIRED_DOCUMENT_FIELDS else required(name)
        out.append(col.alias(name))
    return docs.select(*out)


def current_versions(history: DataFrame) -> DataFrame:
    """Rows that are open now (``valid_to_dttm = OPEN_END``)."""
    return history.where(is_open())


def open_as_of(history: DataFrame, at: datetime, key: str = KEY) -> DataFrame:
    """Per key, the version open at ``at`` (``valid_from <= at < valid_to``).

    Closed intervals may overlap, so a key can have several; the one with the
    greatest ``valid_from_dttm``, then ``id``, is kept.
    """
    t = F.lit(at).cast("timestamp_ntz")
    live = history.where((F.col("valid_from_dttm") <= t) & (t < F.col("valid_to_dttm")))
    return latest_per_key(live, [key], ["valid_from_dttm", "id"])


def state_as_of(history: DataFrame, cutoff: datetime, key: str = KEY) -> DataFrame:
    """Open versions of the history as it stood just before ``cutoff``.

    Only versions loaded before the cutoff existed then.  Per key the latest of
    them was open unless it had already been closed before the cutoff; it is
    returned with ``valid_to_dttm = OPEN_END``.
    """
    c = F.lit(cutoff).cast("timestamp_ntz")
    loaded = history.where(F.col("valid_from_dttm") < c)
    latest = latest_per_key(loaded, [key], ["valid_from_dttm", "id"])
    return latest.where(F.col("valid_to_dttm") >= c).withColumn("valid_to_dttm", open_end())


def new_versions(rows: DataFrame, now: datetime, start_id: int | None, order: tuple[str, ...] = ("update_at", KEY, "response")) -> DataFrame:
    """Open versions of raw rows loaded at ``now``, with ids after ``start_id``.

    With ``start_id=None`` the id is left NULL (for callers that number later).
    """
    stamped = rows.withColumn("valid_from_dttm", F.lit(now).cast("timestamp_ntz")).withColumn("valid_to_dttm", open_end())
    if start_id is None:
        return stamped.withColumn("id", F.lit(None).cast("bigint")).select(*HISTORY_COLUMNS)
    return assign_sequence(stamped, list(order), start_id).select(*HISTORY_COLUMNS)


def max_id(history: DataFrame) -> int:
    v = history.agg(F.max("id")).first()[0]
    return int(v) if v is not None else 0


def scd2_load(
    history: DataFrame,
    batch: DataFrame,
    now: datetime,
    close: str = "all",
    skip_unchanged: bool = False,
    key: str = KEY,
    assign_ids: bool = True,
    start_id: int | None = None,
) -> DataFrame:
    """Next state of the history after loading ``batch`` (raw rows, one per key) at ``now``.

    ``close="all"`` closes every stored version of an incoming key, open or
    not, so closed intervals may overlap; ``close="open"`` closes only open
    versions.  New ids follow ``start_id`` (the history's largest id when not
    given).  With ``skip_unchanged`` a batch row adds a version only when its
    key has no open version or its ``update_at`` is later than that of every
    open version, which makes replaying a batch a no-op.
    """
    now_ts = F.lit(now).cast("timestamp_ntz")
    if skip_unchanged:
        open_latest = current_versions(history).groupBy(key).agg(F.max("update_at").alias("_open_update_at"), F.lit(True).alias("_has_open"))
        batch = (
            batch.join(open_latest, key, "left")
            .where(F.col("_has_open").isNull() | F.col("_open_update_at").isNull() | (F.col("update_at") > F.col("_open_update_at")))
            .drop("_open_update_at", "_has_open")
        )
    hit = sized_keys(batch.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_hit", F.lit(True)))
    closing = F.col("_hit").isNotNull()
    if close == "open":
        closing = closing & is_open()
    elif close != "all":
        raise ValueError("close must be 'all' or 'open'")
    kept = history.join(hit, key, "left").withColumn(
        "valid_to_dttm", F.when(closing, now_ts).otherwise(F.col("valid_to_dttm"))
    ).select(*HISTORY_COLUMNS)
    if assign_ids and start_id is None:
        start_id = max_id(history)
    added = new_versions(batch, now, start_id if assign_ids else None)
    return kept.unionByName(added)


def load_hour_bucket(df: DataFrame, col: str = "_bucket") -> DataFrame:
    """Add the hour of each version's load time as an ordering bucket.

    A key gets at most one version per load, so a (key, load hour) group
    holds at most the loads of one hour, however many versions the key has.
    """
    return df.withColumn(col, F.date_trunc("hour", F.col("valid_from_dttm")).cast("timestamp_ntz"))


def repair_intervals(history: DataFrame, key: str = KEY) -> DataFrame:
    """End each version where the next version of its key starts.

    Versions are ordered by ``valid_from_dttm`` then ``id``; the last keeps its
    stored end.  After repair a key's versions do not overlap and at most the
    last is open.
    """
    cols = history.columns
    nxt = neighbour_in_key(load_hour_bucket(history), key, ["valid_from_dttm", "id"], ["valid_from_dttm"], "_bucket", "next", "_next_")
    return nxt.withColumn(
        "valid_to_dttm", F.when(F.col("_next_present"), F.col("_next_valid_from_dttm")).otherwise(F.col("valid_to_dttm"))
    ).select(*cols)


CONTENT_COLUMNS = ("update_at", "status_code", "url", "request", "response")


def dedupe_versions(history: DataFrame, key: str = KEY, content: tuple[str, ...] = CONTENT_COLUMNS) -> DataFrame:
    """Drop versions that repeat the previous version of their key unchanged.

    A kept version takes the end time of the last version in its run of
    redundant successors.  NULL equals NULL when comparing content.  Every
    version has an ``id`` of its own.
    """
    order = ["valid_from_dttm", "id"]
    # Versions are compared by a 128-bit digest of their content, so payloads stay out of all windows.
    parts = [f(c) for c in content for f in (F.isnull, F.col)]
    digest = F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))
    narrow = load_hour_bucket(history.select(key, *order, "valid_to_dttm", digest.alias("_content")))
    prev = neighbour_in_key(narrow, key, order, ["_content"], "_bucket", "prev", "_p_")
    same = F.col("_p_present") & (F.col("_p__content") == F.col("_content"))
    marked = prev.withColumn("_kept", ~F.coalesce(same, F.lit(False)))
    runs = running_count_in_key(marked, key, order, "_kept", "_bucket", "_run")
    ends = runs.groupBy(key, "_run").agg(F.max(F.struct(*order, F.col("valid_to_dttm").alias("_to"))).alias("_end"))
    kept = runs.where(F.col("_kept")).join(ends, [key, "_run"]).select("id", F.col("_end._to").alias("_to"))
    return history.join(kept, "id").withColumn("valid_to_dttm", F.col("_to")).select(*history.columns)
