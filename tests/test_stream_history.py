"""The complete history after a streamed load doesn't depend on how the stream was cut into batches."""

import tempfile
from datetime import datetime, timedelta

import pytest

from airloom.config import OPEN_END
from airloom.sources.schemas import CALL_LOG_SCHEMA, RAW_HISTORY_SCHEMA
from airloom.sources.tables import RunTables
from airloom.streaming import history as H
from tests.conftest import data_dir
from tests.oracle import duck_rows, same_rows, sql_for

NOW = datetime(2026, 1, 10)
T0 = datetime(2026, 1, 1)


def at(hours):
    return T0 + timedelta(hours=hours)


def doc(key, hours):
    return (key, "u", "{}", f'"{key}{hours}"', 200, T0, at(hours))


def stored(number, key, updated, end=OPEN_END, loaded=1):
    return (number, key, T0, "{}", "{}", 200, updated, "u", at(loaded), end)


def documents(rows, spark):
    order = ["_id", "url", "request", "response", "status_code", "created_at", "update_at"]
    return spark.createDataFrame([tuple(dict(zip(order, r, strict=True))[f.name] for f in CALL_LOG_SCHEMA.fields) for r in rows], CALL_LOG_SCHEMA)


@pytest.mark.parametrize("per_file", [1, 2, 100])
def test_outcome_is_the_same_for_all_batch_sizes(spark, monkeypatch, per_file):
    monkeypatch.setattr(H, "MERGED", 2)
    base = spark.createDataFrame(
        [stored(1, "a", at(5)), stored(2, "b", at(5), at(6)), stored(9, "c", at(5)), stored(3, "c", at(9), loaded=0), stored(5, "d", at(5))], RAW_HISTORY_SCHEMA
    )
    # a: a late one, two new ones and a repeat; b: closed only; c: later than its newest open version; d: nothing new; e: unknown.
    arrived = [doc("a", 8), doc("e", 2), doc("a", 4), doc("b", 20), doc("a", 7), doc("c", 6), doc("a", 8), doc("d", 5), doc("e", 1)]
    landing, tables = tempfile.mkdtemp(prefix="landing-"), RunTables(spark, "history", tempfile.mkdtemp(prefix="history-"))
    stream = lambda: spark.readStream.schema(CALL_LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    for part in (arrived[:5], arrived[5:]):  # the stream stops in between and goes on
        for i in range(0, len(part), per_file):
            documents(part[i : i + per_file], spark).coalesce(1).write.mode("append").parquet(landing)
        top = H.RevisionStore(spark, tables).load(stream(), base)
    got = H.with_revisions(base, H.RevisionStore(spark, tables).all(), NOW, top).collect()
    assert sorted((r["id"], r["air_quality_id"], r["update_at"], r["valid_to_dttm"]) for r in got) == [
        (1, "a", at(5), NOW), (2, "b", at(5), at(6)), (3, "c", at(9), NOW), (5, "d", at(5), OPEN_END), (9, "c", at(5), NOW),
        (10, "e", at(1), NOW), (11, "e", at(2), OPEN_END), (12, "c", at(6), OPEN_END), (13, "a", at(7), NOW), (14, "a", at(8), OPEN_END),
    ]


def test_few_blocks_cover_all_earlier_batches():
    for batch in [*range(40), 255, 256, 300, 5000]:
        covered = sorted(b for level, first in H.blocks_before(batch) for b in range(first, first + H.MERGED**level))
        assert covered == list(range(batch))
        assert len(H.blocks_before(batch)) <= 15 * 4


def test_matches_sql(spark):
    for scale in ("sf0.01", "odd"):
        got = H.stream_extract_load_history(spark, data_dir(scale))
        same_rows(got.collect(), got.columns, *duck_rows(data_dir(scale), sql_for("stream_extract_load_history")))
