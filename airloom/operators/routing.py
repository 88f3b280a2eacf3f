"""Routing call-log rows by endpoint URL (exact comparison)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.config import ROUTES


def route_label(url: Column | str, routes: dict[str, str] = ROUTES, other: str = "unrouted") -> Column:
    """Name of the route whose URL equals ``url`` exactly, else ``other``.

    Case, white space, a trailing slash or a query string make a URL unrouted.
    """
    col = F.col(url) if isinstance(url, str) else url
    expr = F.lit(other)
    for name, target in reversed(list(routes.items())):
        expr = F.when(col == F.lit(target), F.lit(name)).otherwise(expr)
    return expr


def route(df: DataFrame, column: str = "url", routes: dict[str, str] = ROUTES) -> dict[str, DataFrame]:
    """One filtered DataFrame per route, plus ``unrouted`` for the rest."""
    out = {name: df.where(F.col(column) == F.lit(target)) for name, target in routes.items()}
    matched = F.col(column).isin(list(routes.values()))
    out["unrouted"] = df.where(~matched | F.col(column).isNull())
    return out
