"""History operators on small made-up tables, checked against brute-force Python."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from airloom.config import OPEN_END
from airloom.operators.backfill import backfill_versions
from airloom.operators.history import dedupe_versions, repair_intervals, scd2_load, state_as_of, to_raw_rows
from airloom.operators.keys import assign_sequence, latest_per_key, previous_in_order
from airloom.operators.upsert import DuplicateKeyError, delete_insert, merge_upsert
from airloom.sources.schemas import CALL_LOG_SCHEMA, RAW_HISTORY_SCHEMA

T0 = datetime(2026, 11, 1)


def hist_row(i, key, vf, vt=OPEN_END, upd=None, resp="{}", status=200):
    return (i, key, T0, "{}", resp, status, upd or T0, "u", vf, vt)


def history(spark, rows):
    return spark.createDataFrame(rows, RAW_HISTORY_SCHEMA)


def test_assign_sequence_is_dense_and_ordered(spark):
    # Made-up rows with a hot value: half of them share the first order column.
    rows = [(f"k{i:04d}", T0 if i % 2 else T0 + timedelta(seconds=i)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz")
    out = assign_sequence(df, ["t", "k"], 41, partitions=7).collect()
    ids = sorted(r["id"] for r in out)
    assert ids == list(range(42, 542))
    expect = sorted(rows, key=lambda r: (r[1], r[0]))
    got = sorted(out, key=lambda r: r["id"])
    assert [(r["k"], r["t"]) for r in got] == expect


def test_previous_in_order_matches_sorted_list(spark):
    vals = [T0 + timedelta(minutes=m * m % 997) for m in range(300)]
    vals = sorted(set(vals))
    df = spark.createDataFrame([(v,) for v in vals], "t timestamp_ntz")
    got = {r["t"]: r["_prev"] for r in previous_in_order(df, "t", partitions=5).collect()}
    assert got == {v: (vals[i - 1] if i else None) for i, v in enumerate(vals)}


def test_latest_per_key_keeps_whole_row(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("a", 3, "z"), ("b", 2, "q"), (None, 5, "n")], "k string, v int, s string")
    got = {r["k"]: (r["v"], r["s"]) for r in latest_per_key(df, ["k"], ["v", "s"]).collect()}
    assert got == {"a": (3, "z"), "b": (2, "q"), None: (5, "n")}


def test_scd2_load_closes_all_versions_of_incoming_keys(spark):
    now = datetime(2026, 11, 30)
    h = history(spark, [
        hist_row(1, "a", T0, T0 + timedelta(days=1)),
        hist_row(2, "a", T0 + timedelta(days=1)),
        hist_row(3, "b", T0),
    ])
    batch = h.where("id = 2").drop("id", "valid_from_dttm", "valid_to_dttm")
    out = {r["id"]: r for r in scd2_load(h, batch, now).collect()}
    assert out[1]["valid_to_dttm"] == now and out[2]["valid_to_dttm"] == now
    assert out[3]["valid_to_dttm"] == OPEN_END
    assert out[4]["air_quality_id"] == "a" and out[4]["valid_from_dttm"] == now and out[4]["valid_to_dttm"] == OPEN_END


def test_scd2_changes_only_is_replay_safe(spark):
    now = datetime(2026, 11, 30)
    h = history(spark, [hist_row(1, "a", T0, upd=T0), hist_row(2, "b", T0, upd=T0)])
    batch = spark.createDataFrame([("a", T0, "{}", "{}", 200, T0, "u"), ("b", T0, "{}", "{}", 200, T0 + timedelta(hours=1), "u"), ("c", T0, "{}", "{}", 200, T0, "u")],
                                  "air_quality_id string, created_at timestamp_ntz, request string, response string, status_code int, update_at timestamp_ntz, url string")
    once = scd2_load(h, batch, now, close="open", skip_unchanged=True)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = scd2_load(once, batch, now + timedelta(days=1), close="open", skip_unchanged=True)
    assert once.count() == 4  # b's newer revision and the new key c
    assert twice.count() == once.count()
    opened = [r["air_quality_id"] for r in once.where(F.col("valid_to_dttm") == OPEN_END).collect()]
    assert sorted(opened) == ["a", "b", "c"]


def test_to_raw_rows_fails_on_missing_field(spark):
    docs = spark.createDataFrame([("x", "u", None, "{}", 200, T0, T0)], CALL_LOG_SCHEMA)
    with pytest.raises(Exception, match="required field"):
        to_raw_rows(docs).collect()


def test_merge_upsert_rejects_duplicate_batch_keys_and_nulls_overwrite(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    batch = spark.createDataFrame([("a", None), (None, 9)], "k string, v int")
    got = sorted(((r["k"], r["v"]) for r in merge_upsert(target, batch, "k").collect()), key=str)
    assert got == sorted([(None, 9), ("a", None), ("b", 2)], key=str)
    with pytest.raises(DuplicateKeyError):
        merge_upsert(target, spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int"), "k")


def test_delete_insert_keeps_duplicates(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    batch = spark.createDataFrame([("a", 3), ("a", 4)], "k string, v int")
    got = sorted((r["k"], r["v"]) for r in delete_insert(target, batch, "k").collect())
    assert got == [("a", 3), ("a", 4), ("b", 2)]


def test_state_as_of_reopens_latest_version_before_cutoff(spark):
    c = datetime(2026, 11, 15)
    h = history(spark, [
        hist_row(1, "a", T0, datetime(2026, 11, 20)),
        hist_row(2, "a", datetime(2026, 11, 20)),
        hist_row(3, "b", T0, datetime(2026, 11, 10)),
    ])
    got = [(r["id"], r["valid_to_dttm"]) for r in state_as_of(h, c).collect()]
    assert got == [(1, OPEN_END)]


def _brute_repair(rows):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[1], []).append(r)
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r[8], r[0]))
        for i, r in enumerate(rs):
            out[r[0]] = rs[i + 1][8] if i + 1 < len(rs) else r[9]
    return out


def test_repair_intervals_matches_brute_force_across_days(spark):
    # A hot key with versions spread over several days plus small keys.
    rows = [hist_row(i, "hot", T0 + timedelta(hours=7 * i), T0 + timedelta(days=60)) for i in range(1, 40)]
    rows += [hist_row(100 + i, f"k{i}", T0 + timedelta(days=i)) for i in range(5)]
    got = {r["id"]: r["valid_to_dttm"] for r in repair_intervals(history(spark, rows)).collect()}
    assert got == _brute_repair(rows)


def test_dedupe_versions_matches_brute_force(spark):
    resp = ["A", "A", "B", "B", "B", "A", "C", "C"]
    rows = [hist_row(i + 1, "hot", T0 + timedelta(hours=11 * i), T0 + timedelta(hours=11 * i + 5), resp=r) for i, r in enumerate(resp)]
    got = sorted((r["id"], r["valid_to_dttm"]) for r in dedupe_versions(history(spark, rows)).collect())
    # Runs start at versions 1, 3, 6, 7 and end at 2, 5, 6, 8.
    end = {1: rows[1][9], 3: rows[4][9], 6: rows[5][9], 7: rows[7][9]}
    assert got == sorted(end.items())


def _brute_backfill(docs, days, lookback):
    hist = []  # (key, update_at, valid_from)
    for d in days:
        loaded = [h[1] for h in hist]
        wm = (max(loaded) if loaded else datetime(1970, 1, 1)) - lookback
        batch = {}
        for k, u, resp in docs:
            if wm < u < d and (k not in batch or (u, resp) > batch[k][:2]):
                batch[k] = (u, resp)
        for k, (u, _) in batch.items():
            hist.append((k, u, d))
    out = {}
    for k, u, vf in hist:
        n, _, last_vf = out.get(k, (0, None, None))
        out[k] = (n + 1, u if last_vf is None or vf >= last_vf else out[k][1], max(vf, last_vf) if last_vf else vf)
    return out


def test_backfill_matches_sequential_daily_loads(spark):
    # Made-up documents: steady arrivals, a revision, a back-dated row and a gap of three days.
    docs = []
    for h in range(0, 24 * 10, 5):
        if 4 * 24 <= h < 7 * 24:
            continue
        docs.append((f"d{h}", T0 + timedelta(hours=h, minutes=7), "{}"))
    docs.append(("d10", T0 + timedelta(days=2, hours=3), '{"rev":2}'))
    docs.append(("late", T0 + timedelta(hours=1), "{}"))
    docs.append(("late2", T0 + timedelta(days=8, hours=1), "{}"))
    from datetime import date
    first, last = date(2026, 11, 1), date(2026, 11, 12)
    df = spark.createDataFrame([(k, "u", "{}", r, 200, u, u) for k, u, r in docs], CALL_LOG_SCHEMA)
    versions = backfill_versions(df, first, last)
    got = {}
    for r in versions.collect():
        n, u, vf = got.get(r["air_quality_id"], (0, None, None))
        if vf is None or r["valid_from_dttm"] > vf:
            u, vf = r["update_at"], r["valid_from_dttm"]
        got[r["air_quality_id"]] = (n + 1, u, vf)
    days = [datetime(2026, 11, 1) + timedelta(days=i) for i in range(12)]
    assert got == _brute_backfill(docs, days, timedelta(days=1))


def test_repair_and_dedupe_with_several_versions_per_hour(spark):
    # Made-up reload storm: a version every 20 minutes for a day, content changing every 7th.
    rows = [hist_row(i, "hot", T0 + timedelta(minutes=20 * i), T0 + timedelta(days=30), resp=str(i // 7)) for i in range(1, 73)]
    rows += [hist_row(1000, "cold", T0)]
    h = history(spark, rows)
    got = {r["id"]: r["valid_to_dttm"] for r in repair_intervals(h).collect()}
    assert got == _brute_repair(rows)
    kept = sorted(r["id"] for r in dedupe_versions(h).collect())
    hot = [r for r in rows if r[1] == "hot"]
    starts = [r[0] for i, r in enumerate(hot) if i == 0 or r[4] != hot[i - 1][4]]
    assert kept == sorted(starts + [1000])
