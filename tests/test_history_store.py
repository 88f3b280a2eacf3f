"""The partitioned history store loads like a full rewrite but touches only some days."""

import glob
import os
import tempfile
from datetime import datetime, timedelta

import pytest

from airloom.operators.history import scd2_load
from airloom.operators.extract import load_batch
from airloom.plans import loading
from airloom.sources.history_store import PartitionedHistory
from airloom.sources.schemas import CALL_LOG_SCHEMA, RAW_HISTORY_SCHEMA
from airloom.sources.tables import RunTables
from tests.conftest import data_dir

T0 = datetime(2026, 11, 1)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_partitioned_load_equals_full_load(spark):
    base = data_dir("sf0.01")
    assert rows_of(loading.partitioned_extract_load(spark, base)) == rows_of(loading.extract_load(spark, base))


def doc(key, created, updated, body="{}"):
    return (key, "u", "{}", body, 200, created, updated)


def test_second_load_rewrites_only_touched_days(spark):
    # Made-up documents created on three days, then a revision of one of them.
    first = [doc("a", T0, T0 + timedelta(minutes=1)), doc("b", T0 + timedelta(days=1), T0 + timedelta(days=1, minutes=1)),
             doc("c", T0 + timedelta(days=2), T0 + timedelta(days=2, minutes=1))]
    empty = spark.createDataFrame([], RAW_HISTORY_SCHEMA)
    root = tempfile.mkdtemp(prefix="store-")
    store = PartitionedHistory.create(spark, root, empty)
    docs1 = spark.createDataFrame(first, CALL_LOG_SCHEMA)
    store.load(docs1, T0 + timedelta(days=3))
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{root}/versions/rows/created_date=*/*.parquet")}
    second = first + [doc("b", T0 + timedelta(days=1), T0 + timedelta(days=3, hours=1), '{"rev": 2}')]
    docs2 = spark.createDataFrame(second, CALL_LOG_SCHEMA)
    days = store.load(docs2, T0 + timedelta(days=4))
    # The lookback of one day also reloads c; a's day is left alone.
    assert days == [(T0 + timedelta(days=1)).date(), (T0 + timedelta(days=2)).date()]
    after = {p: os.path.getmtime(p) for p in glob.glob(f"{root}/versions/rows/created_date=*/*.parquet")}
    untouched = [p for p in before if "2026-11-01" in p]
    assert untouched and all(after.get(p) == before[p] for p in untouched)
    # Same result as loading both batches into an unpartitioned history.
    h1 = scd2_load(empty, load_batch(docs1, None), T0 + timedelta(days=3), start_id=0)
    h1 = spark.createDataFrame(h1.collect(), RAW_HISTORY_SCHEMA)
    newest = max(r["update_at"] for r in h1.collect())
    h2 = scd2_load(h1, load_batch(docs2, newest), T0 + timedelta(days=4), start_id=3)
    assert rows_of(store.read()) == rows_of(h2)
    assert store.stats() == (T0 + timedelta(days=3, hours=1), 5)


def test_backfill_resumes_from_completed_days(spark):
    import tempfile
    from datetime import date

    base = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="backfill-")
    # A first run that stops after the loads of September.
    loading.history_backfill(spark, base, date(2026, 9, 1), date(2026, 9, 30), root=root)
    written = set(os.listdir(f"{root}/air_quality_history"))
    resumed = rows_of(loading.history_backfill(spark, base, root=root))
    fresh = rows_of(loading.history_backfill(spark, base))
    assert resumed == fresh
    assert written <= set(os.listdir(f"{root}/air_quality_history"))


def test_stopped_load_can_be_repeated(spark, monkeypatch):
    doc = lambda key, hours: (key, "u", "{}", "{}", 200, T0 + timedelta(hours=hours), T0 + timedelta(hours=hours))
    docs = lambda *rows: spark.createDataFrame(
        [tuple(dict(zip(("_id", "url", "request", "response", "status_code", "created_at", "update_at"), r))[f.name] for f in CALL_LOG_SCHEMA.fields) for r in rows], CALL_LOG_SCHEMA
    )
    store = PartitionedHistory.create(spark, tempfile.mkdtemp(prefix="store-"), spark.createDataFrame([], RAW_HISTORY_SCHEMA))
    store.load(docs(doc("a", 0)), T0 + timedelta(days=1))
    log = docs(doc("a", 0), doc("b", 30), doc("c", 100))

    def stop(df):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:  # days are swapped in, but their stats aren't written
        m.setattr("airloom.sources.history_store._day_stats", stop)
        with pytest.raises(KeyboardInterrupt):
            store.load(log, T0 + timedelta(days=5))
    assert store.stats() == (T0, 1)
    store.load(log, T0 + timedelta(days=6))
    rows = store.read().collect()
    assert len({r["id"] for r in rows}) == len(rows)
    # b is a day behind c, which the stopped load had stored: it is loaded all the same.
    assert {r["air_quality_id"] for r in rows if r["valid_from_dttm"] == T0 + timedelta(days=6)} == {"a", "b", "c"}
    assert store.stats() == (T0 + timedelta(hours=100), max(r["id"] for r in rows))


def test_backfill_stopped_after_a_day_goes_on_with_the_next(spark, monkeypatch, tmp_path):
    base, move, days = data_dir("sf0.001"), RunTables.move, []

    def stopping(run, name, to):
        if len(days) == 10:
            raise KeyboardInterrupt
        days.append(to)
        move(run, name, to)

    monkeypatch.setattr(RunTables, "move", stopping)
    with pytest.raises(KeyboardInterrupt):
        loading.history_backfill(spark, base, root=str(tmp_path))
    loaded = sorted(os.listdir(tmp_path / "air_quality_history"))
    assert loaded == [f"load_date=2026-09-{day:02}" for day in range(1, 11)]
    moved = []
    monkeypatch.setattr(RunTables, "move", lambda run, name, to: (moved.append(to), move(run, name, to)))
    resumed = rows_of(loading.history_backfill(spark, base, root=str(tmp_path)))
    assert moved[0].endswith("load_date=2026-09-11") and len(moved) == 82
    assert resumed == rows_of(loading.history_backfill(spark, base))


def test_open_versions_sit_in_their_own_row_groups(spark):
    import pyarrow.parquet as pq

    from airloom.config import OPEN_END

    base = data_dir("sf0.01")
    from airloom.sources.documents import read_history

    root = tempfile.mkdtemp(prefix="store-")
    spark.conf.set("parquet.block.size", str(32 * 1024))
    try:
        store = PartitionedHistory.create(spark, root, read_history(spark, base))
    finally:
        spark.conf.unset("parquet.block.size")
    assert store.current().count() == read_history(spark, base).where("valid_to_dttm = TIMESTAMP'5999-01-01 00:00:00'").count()
    mixed = groups = 0
    for path in glob.glob(f"{root}/versions/rows/created_date=*/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        groups += meta.num_row_groups
        col = [meta.schema.column(i).name for i in range(meta.num_columns)].index("valid_to_dttm")
        for g in range(meta.num_row_groups):
            stats = meta.row_group(g).column(col).statistics
            if stats is not None and stats.has_min_max and stats.min < OPEN_END <= stats.max:
                mixed += 1
    files = len(glob.glob(f"{root}/versions/rows/created_date=*/*.parquet"))
    # Files hold several row groups, and at most one per file mixes closed and open versions.
    assert groups > files
    assert mixed <= files


def test_partitioned_merge_and_delete_insert_equal_full_rewrites(spark):
    from airloom.operators.history import current_versions, state_as_of
    from airloom.operators.upsert import delete_insert, merge_upsert
    from airloom.sources.documents import read_history
    from airloom.sources.partitioned import DayPartitionedTable

    cutoff = datetime(2026, 11, 15)
    h = read_history(spark, data_dir("sf0.01"))
    target = state_as_of(h, cutoff)
    batch = current_versions(h).where(f"valid_from_dttm >= TIMESTAMP'{cutoff}'")
    merged = DayPartitionedTable(spark, tempfile.mkdtemp(prefix="part-"), RAW_HISTORY_SCHEMA, "air_quality_id")
    merged.write_all(target)
    days = merged.merge(batch)
    assert days and rows_of(merged.read()) == rows_of(merge_upsert(target, batch, "air_quality_id"))
    older = h.where(f"valid_from_dttm < TIMESTAMP'{cutoff}'")
    newer = h.where(f"valid_from_dttm >= TIMESTAMP'{cutoff}'")
    replaced = DayPartitionedTable(spark, tempfile.mkdtemp(prefix="part-"), RAW_HISTORY_SCHEMA, "air_quality_id")
    replaced.write_all(older)
    replaced.delete_insert(newer)
    assert rows_of(replaced.read()) == rows_of(delete_insert(older, newer, "air_quality_id"))
