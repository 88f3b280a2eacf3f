"""JSON functions, forecast flattening and request handling on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from airloom.functions.json import json_int, json_kind, json_subdocument_text, json_text, parse


def test_json_text_follows_paths_and_nulls(spark):
    rows = [
        ('{"a": {"b": "x"}, "n": 1.5, "z": null}',),
        ('"just a string"',),
        ('{"a": 1, "a": {"b": "last"}}',),
    ]
    df = spark.createDataFrame(rows, "j string").select(parse("j").alias("v"))
    got = df.select(json_text(F.col("v"), "a.b"), json_text(F.col("v"), "n"), json_text(F.col("v"), "z"), json_kind(F.col("v"))).collect()
    assert [tuple(r) for r in got] == [("x", "1.5", None, "object"), (None, None, None, "string"), ("last", None, None, "object")]


def test_json_int_cast_is_strict(spark):
    df = spark.createDataFrame([('{"aqi": 7.6}',)], "j string")
    with pytest.raises(Exception):
        df.select(json_int(parse("j"), "aqi")).collect()


def test_subdocument_keeps_key_order_numbers_and_nulls(spark):
    rows = [('{"h": [{"b": 1, "a": 0.0003, "s": "é"}]}',), ('{"h": null}',), ('{}',), ('"text"',), ('{"h": 1, "h": [2]}',)]
    df = spark.createDataFrame(rows, "j string")
    got = [r[0] for r in df.select(json_subdocument_text("j", "h")).collect()]
    assert got == ['[{"b":1,"a":0.0003,"s":"é"}]', None, None, None, "[2]"]
    root = [r[0] for r in spark.createDataFrame([("null",), ('{"a": [1, 2]}',)], "j string").select(json_subdocument_text("j", keep_null=True)).collect()]
    assert root == ["null", '{"a":[1,2]}']


def test_route_splits_by_exact_url(spark):
    from airloom.config import CURRENT_URL, FORECAST_URL
    from airloom.operators.routing import route

    urls = [FORECAST_URL, CURRENT_URL, FORECAST_URL + "/", FORECAST_URL.upper(), CURRENT_URL + " ", None, FORECAST_URL + "?key=x"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    parts = {k: sorted(str(r[0]) for r in v.collect()) for k, v in route(df).items()}
    assert parts["forecast"] == [FORECAST_URL] and parts["current"] == [CURRENT_URL]
    assert len(parts["unrouted"]) == 5


def test_long_rows_reach_python_in_bounded_batches(spark):
    @F.pandas_udf("long")
    def together(texts):
        import pandas as pd

        return pd.Series([int(texts.str.len().sum())] * len(texts))

    long = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("x"), 20_000).alias("j"))
    assert long.select(together("j").alias("n")).agg(F.max("n")).first()[0] <= 5 << 20
