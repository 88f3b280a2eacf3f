"""Properties of the write strategies and of replay-safe loads, on generated small tables."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airloom.config import OPEN_END
from airloom.operators.history import scd2_load
from airloom.operators.upsert import delete_insert, merge_upsert
from airloom.sources.schemas import RAW_HISTORY_SCHEMA

KEYS = st.sampled_from(["a", "b", "c", "d", None])
ROWS = st.lists(st.tuples(KEYS, st.integers(0, 3)), max_size=8)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
SCHEMA = "k string, v int"


def bag(df):
    return sorted(((r["k"], r["v"]) for r in df.collect()), key=str)


def unique_batch(rows):
    seen, out = set(), []
    for k, v in rows:
        if k is None or k not in seen:
            out.append((k, v))
            if k is not None:
                seen.add(k)
    return out


@SETTINGS
@given(target=ROWS, batch=ROWS)
def test_delete_insert_matches_model_and_is_idempotent(spark, target, batch):
    t, b = spark.createDataFrame(target, SCHEMA), spark.createDataFrame(batch, SCHEMA)
    once = delete_insert(t, b, "k")
    keys = {k for k, _ in batch if k is not None}
    model = [r for r in target if r[0] is None or r[0] not in keys] + batch
    assert bag(once) == sorted(model, key=str)
    if all(k is not None for k, _ in batch):
        once = spark.createDataFrame(once.collect(), SCHEMA)
        assert bag(delete_insert(once, b, "k")) == bag(once)


@SETTINGS
@given(target=ROWS, batch=ROWS)
def test_merge_matches_model_and_is_idempotent(spark, target, batch):
    batch = unique_batch(batch)
    t, b = spark.createDataFrame(target, SCHEMA), spark.createDataFrame(batch, SCHEMA)
    once = merge_upsert(t, b, "k")
    keys = {k for k, _ in batch if k is not None}
    model = [r for r in target if r[0] is None or r[0] not in keys] + batch
    assert bag(once) == sorted(model, key=str)
    if all(k is not None for k, _ in batch):
        once = spark.createDataFrame(once.collect(), SCHEMA)
        assert bag(merge_upsert(once, b, "k")) == bag(once)


T0 = datetime(2026, 11, 1)
REVISIONS = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 5)), min_size=1, max_size=6)


@SETTINGS
@given(loads=st.lists(REVISIONS, min_size=1, max_size=3))
def test_changes_only_loads_keep_one_open_version_and_replays_add_nothing(spark, loads):
    history = spark.createDataFrame([], RAW_HISTORY_SCHEMA)
    cols = "air_quality_id string, created_at timestamp_ntz, request string, response string, status_code int, update_at timestamp_ntz, url string"
    newest = {}
    for n, load in enumerate(loads):
        latest = {}
        for k, m in load:
            latest[k] = max(latest.get(k, -1), m)
        rows = [(k, T0, "{}", "{}", 200, T0 + timedelta(minutes=m), "u") for k, m in latest.items()]
        batch = spark.createDataFrame(rows, cols)
        now = T0 + timedelta(days=n + 1)
        history = spark.createDataFrame(scd2_load(history, batch, now, close="open", skip_unchanged=True).collect(), RAW_HISTORY_SCHEMA)
        replay = scd2_load(history, batch, now + timedelta(hours=1), close="open", skip_unchanged=True)
        assert replay.count() == history.count()
        for k, m in latest.items():
            newest[k] = max(newest.get(k, -1), m)
    opened = history.where(F.col("valid_to_dttm") == OPEN_END).collect()
    assert sorted(r["air_quality_id"] for r in opened) == sorted(newest)
    assert {r["air_quality_id"]: r["update_at"] for r in opened} == {k: T0 + timedelta(minutes=m) for k, m in newest.items()}
    ids = [r["id"] for r in history.collect()]
    assert len(ids) == len(set(ids))
