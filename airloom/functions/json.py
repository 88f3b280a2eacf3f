"""JSON access on text columns holding documents.

Payloads are parsed once into a VARIANT and then addressed by path.  Text
extraction follows the SQL ``->>`` operator: a missing key, a parent that is
not an object and a JSON null all give NULL.  Typed extraction goes through
that text and an ANSI cast, so text that does not cast fails the query instead
of turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names reported for each JSON type, as returned by json_kind.
_KIND_BY_PREFIX = [
    ("OBJECT", "object"),
    ("ARRAY", "array"),
    ("STRING", "string"),
    ("BOOLEAN", "boolean"),
    ("VOID", "null"),
]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse(col: Column | str) -> Column:
    """Parse JSON text into a VARIANT; NULL stays NULL, malformed text fails."""
    return F.parse_json(_c(col))


def _path(path: str) -> str:
    return path if path.startswith("$") else "$." + path


def json_value(variant: Column, path: str) -> Column:
    """The VARIANT at ``path`` (``->``); NULL when the path is absent."""
    return F.variant_get(variant, _path(path), "variant")


def json_text(variant: Column, path: str) -> Column:
    """Text at ``path`` (``->>``): string content, or the JSON text of other values."""
    return F.variant_get(variant, _path(path), "string")


def json_int(variant: Column, path: str) -> Column:
    """Integer at ``path``, cast strictly from its text (a fraction fails)."""
    return json_text(variant, path).cast("int")


def json_double(variant: Column, path: str) -> Column:
    """Double at ``path``; numeric strings are read as numbers."""
    return json_text(variant, path).cast("double")


def json_timestamp(variant: Column, path: str) -> Column:
    """Zone-less timestamp at ``path``; a trailing Z or offset is ignored."""
    return json_text(variant, path).cast("timestamp_ntz")


def json_array(variant: Column, path: str) -> Column:
    """ARRAY<VARIANT> at ``path``; NULL when absent or JSON null, an error when not an array."""
    return F.variant_get(variant, _path(path), "array<variant>")


def json_kind(variant: Column) -> Column:
    """JSON type of a parsed value: object, array, string, number, boolean or null."""
    schema = F.schema_of_variant(variant)
    expr = F.lit("number")
    for prefix, name in reversed(_KIND_BY_PREFIX):
        expr = F.when(schema.startswith(prefix), F.lit(name)).otherwise(expr)
    return F.when(variant.isNull(), F.lit(None)).otherwise(expr)


def _steps(path: str) -> list:
    """Keys and array indexes of a simple path such as ``$.a.b[0].c``."""
    out = []
    for part in _path(path)[1:].split("."):
        if not part:
            continue
        name, _, rest = part.partition("[")
        if name:
            out.append(name)
        while rest:
            idx, _, rest = rest.partition("]")
            out.append(int(idx))
            rest = rest.lstrip("[")
    return out


def json_subdocument_text(text: Column | str, path: str = "$", keep_null: bool = False) -> Column:
    """Compact JSON text of the value at ``path`` of a JSON text column.

    Keys keep their original order, numbers print as the shortest text that
    reads back to the same value, and a repeated key keeps its last value.
    JSON null (unless ``keep_null``, which prints ``null``), a missing path or
    a parent of the wrong type give NULL; malformed text fails.  Spark's own serialisers either sort object keys
    (VARIANT) or print small and large doubles in exponent form, so this runs
    as an Arrow-batched pandas function; extraction elsewhere stays on the JVM.
    """
    steps = _steps(path)

    # The function body refers only to its arguments, the standard library and
    # pandas, so it is shipped to executors by value: they need no copy of
    # this package.
    @F.pandas_udf("string")
    def compact(texts):
        import json

        import pandas as pd

        def one(text):
            if text is None:
                return None
            value = json.loads(text)
            for step in steps:
                if isinstance(step, int):
                    if not isinstance(value, list) or step >= len(value):
                        return None
                elif not isinstance(value, dict) or step not in value:
                    return None
                value = value[step]
            if value is None and not keep_null:
                return None
            return json.dumps(value, separators=(",", ":"), ensure_ascii=False)

        return pd.Series([one(t) for t in texts], dtype=object)

    return compact(_c(text))


def json_source_text(text: Column | str, path: str) -> Column:
    """Text at ``path`` of a JSON text column, numbers as the source writes them (41.0, 1.50, 1e3).

    Strings lose their quotes; JSON null and a missing path give NULL.  Only
    for single values: an object or array fails.  Parsed values no longer know
    how their number was written, so this is an Arrow-batched pandas function.
    """
    steps = _steps(path)

    @F.pandas_udf("string")
    def source(texts):
        import json

        import pandas as pd

        def one(text):
            value = None if text is None else json.loads(text, parse_float=str, parse_int=str)
            for step in steps:
                if isinstance(step, int):
                    value = value[step] if isinstance(value, list) and step < len(value) else None
                else:
                    value = value.get(step) if isinstance(value, dict) else None
            if isinstance(value, bool):
                return str(value).lower()
            if isinstance(value, (dict, list)):
                raise ValueError("the path leads to an object or array")
            return value

        return pd.Series([one(t) for t in texts], dtype=object)

    return source(_c(text))
