"""Incremental write strategies, computed as the next state of a table.

Parquet cannot update rows, so each strategy returns the whole next table as a
DataFrame: kept rows of the target plus the batch.  Matching runs as an
anti-join against the batch's distinct keys, broadcast when counting shows the
key set within a limit (so the target is not shuffled) and a shuffle join with
adaptive skew splitting beyond it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.operators.keys import distinct_keys, duplicate_keys, sized_keys


class DuplicateKeyError(ValueError):
    """A merge batch holds the same key more than once."""


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def delete_insert(target: DataFrame | None, batch: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Delete target rows whose key is in the batch, then insert every batch row.

    Duplicate batch rows are all inserted.  NULL keys never match.  With no
    target (first run) the batch is the table.
    """
    if target is None:
        return batch
    keys = _keys(keys)
    kept = target.join(sized_keys(distinct_keys(batch, keys)), keys, "left_anti").select(*target.columns)
    return kept.unionByName(batch)


def check_unique_keys(batch: DataFrame, keys: str | Sequence[str]) -> None:
    """Raise DuplicateKeyError when a non-NULL key occurs twice in ``batch``."""
    keys = _keys(keys)
    dup = duplicate_keys(batch, keys).limit(1).collect()
    if dup:
        shown = ", ".join(f"{k}={dup[0][k]!r}" for k in keys)
        raise DuplicateKeyError(f"merge batch holds key {shown} {dup[0]['n']} times")


def merge_upsert(target: DataFrame | None, batch: DataFrame, keys: str | Sequence[str], check: bool = True) -> DataFrame:
    """Update matching keys, insert new ones, keep the rest.

    The batch row replaces the target row as a whole, so NULLs in the batch
    overwrite.  NULL keys never match and are inserted.  A batch holding a
    key twice fails.  With no target the batch is the table.
    """
    keys = _keys(keys)
    if check:
        check_unique_keys(batch, keys)
    if target is None:
        return batch
    kept = target.join(sized_keys(distinct_keys(batch, keys)), keys, "left_anti").select(*target.columns)
    return kept.unionByName(batch)


def max_value(df: DataFrame | None, col: str):
    """Maximum of ``col`` as a Python value (None for no table or no value)."""
    if df is None:
        return None
    return df.agg(F.max(col)).first()[0]


def since_max(df: DataFrame, ts_col: str, other: DataFrame | None, other_col: str, default: datetime | None = None) -> DataFrame:
    """Rows with ``ts_col`` at or after the maximum of ``other_col`` in ``other``.

    An empty ``other`` gives NULL, so nothing passes, unless a ``default``
    replaces it.  The bound is a literal and reaches the scan.
    """
    bound = max_value(other, other_col)
    if bound is None:
        bound = default
    if bound is None:
        return df.where(F.lit(False))
    return df.where(F.col(ts_col) >= F.lit(bound).cast("timestamp_ntz"))


def stamp(df: DataFrame, now: datetime, col: str = "processed_dttm") -> DataFrame:
    """Add the run time as ``col``."""
    return df.withColumn(col, F.lit(now).cast("timestamp_ntz"))
