"""Jobs that extract call-log documents and load them into the raw history."""

from __future__ import annotations

import zlib
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airloom.config import FORECAST_URL
from airloom.functions.json import json_kind, parse
from airloom.operators import checks as C
from airloom.operators.extract import extract_since, high_watermark, high_watermark_frame, load_batch, split_late
from airloom.operators.history import scd2_load, to_raw_rows
from airloom.operators.keys import assign_sequence, latest_per_key
from airloom.operators.upsert import merge_upsert
from airloom.plans.common import DEFAULT_RUN_TIME, inputs, start
from airloom.plans.modeling import check_mart
from airloom.sources.documents import read_documents, read_history, table_path
from airloom.sources.schemas import RAW_HISTORY_SCHEMA
from airloom.sources.tables import RunTables, ensure_table

KEY = "air_quality_id"
LOOKBACK = timedelta(days=1)


def _history_or_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored raw history, or an empty one with the fixed schema when there is none."""
    try:
        return read_history(spark, base_dir)
    except Exception as exc:  # a missing table is the first run
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], RAW_HISTORY_SCHEMA)
        raise


def history_stats(history: DataFrame) -> tuple:
    """Newest update_at and largest id of the history, in one aggregate."""
    row = history.agg(F.max("update_at").alias("m"), F.max("id").alias("i")).first()
    return row["m"], int(row["i"] or 0)


def run_extract_load(run: RunTables, history: DataFrame, docs: DataFrame, now: datetime) -> DataFrame:
    """Load new documents into a new history table of the run and return it."""
    newest, top_id = history_stats(history)
    batch = load_batch(docs, newest)
    new_history = scd2_load(history, batch, now, close="all", start_id=top_id)
    # Sorting each file by end time keeps open versions in their own row groups, which
    # readers of open versions then skip to by Parquet statistics (a local sort, no shuffle).
    return run.write(new_history.sortWithinPartitions("valid_to_dttm", KEY), "air_quality_history")


def extract_load(spark: SparkSession, base_dir: str, now: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Load call-log documents newer than the watermark into the raw history as new versions."""
    run = start(spark, "extract_load")
    src = inputs(spark, base_dir)
    return run_extract_load(run, _history_or_empty(spark, base_dir), src.call_log, now)


def rebuild_mart(run: RunTables, history: DataFrame, now: datetime) -> DataFrame:
    """Write forecast staging, ODS headers, hourly first readings and the mart anew from open versions, and test the mart."""
    from airloom.plans import layers as L

    stg = run.write(L.stg_route_batch(history, None, now, FORECAST_URL), "stg_air_quality_forecast")
    ods = run.write(L.ods_forecast(stg, None, now), "ods_air_quality_forecast")
    hourly = run.write(L.ods_hourly(ods), "ods_air_quality_forecast_hourly_forecasts")
    mart = run.write(L.mart(ods, hourly, key="id"), "dm_air_quality")
    check_mart(run, mart, fail=False, keep_failures=False)
    return mart


def end_to_end_refresh(spark: SparkSession, base_dir: str, now: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """One scheduled run: raw load, then every model layer, mart tests and source freshness.

    The new history is written, then forecast staging, ODS headers, hourly
    first readings and the mart are rebuilt from its open forecast versions.
    """
    run = start(spark, "end_to_end_refresh")
    src = inputs(spark, base_dir)
    history = run_extract_load(run, _history_or_empty(spark, base_dir), src.call_log, now)
    mart = rebuild_mart(run, history, now)
    run.write(C.freshness(history, "valid_from_dttm", now), "source_freshness")
    return mart.select(KEY, "request_datetime", "location_latitude", "location_longitude", "region_code", "aqi", "category")


def scheduled_refresh(spark: SparkSession, base_dir: str, now: datetime, root: str) -> DataFrame:
    """One scheduled run on the tables that the last one left under ``root``.

    New call-log documents join the raw history, newly opened forecast
    versions replace those of their keys in staging and ODS, and the hourly
    and mart tables are rebuilt.  The first run starts from the raw history
    under ``base_dir``.  Each run writes a folder of its own and is marked
    complete at the end: a run that was stopped starts again from the same
    tables, and repeating a complete one returns its mart.
    """
    from airloom.plans import layers as L

    folder = lambda time: f"{root}/{time:%Y%m%dT%H%M%S}"
    run = start(spark, "scheduled_refresh", folder(now))
    done = _completed_loads(spark, f"{root}/_completed")
    if now in done:
        return run.read("dm_air_quality")
    earlier = [time for time in done if time < now]
    last = start(spark, "scheduled_refresh", folder(max(earlier))) if earlier else None
    stored = lambda name: last.read(name) if last else None

    docs = inputs(spark, base_dir).call_log.where(F.col("update_at") < F.lit(now).cast("timestamp_ntz"))
    history = run_extract_load(run, stored("air_quality_history") or _history_or_empty(spark, base_dir), docs, now)
    staged = stored("stg_air_quality_forecast")
    batch = L.stg_route_batch(history, staged, now, FORECAST_URL)
    stg = run.write(merge_upsert(staged, batch, [KEY], check=False), "stg_air_quality_forecast")
    ods = run.write(L.ods_forecast(stg, stored("ods_air_quality_forecast"), now, several=True), "ods_air_quality_forecast")
    hourly = run.write(L.ods_hourly(ods), "ods_air_quality_forecast_hourly_forecasts")
    times = stg.select("id", F.col("valid_from_dttm").alias("loaded_at"), F.col("processed_dttm").alias("staged_at"))
    mart = run.write(L.mart(ods, hourly, key="id").join(times, "id"), "dm_air_quality")
    check_mart(run, mart, fail=False, keep_failures=False)
    spark.createDataFrame([(now,)], "load_time timestamp_ntz").write.mode("append").parquet(f"{root}/_completed")
    return mart


def incremental_refresh(
    spark: SparkSession,
    base_dir: str,
    times: tuple[datetime, ...] = (DEFAULT_RUN_TIME, DEFAULT_RUN_TIME + timedelta(days=1)),
    root: str | None = None,
) -> DataFrame:
    """Scheduled runs at ``times``, each on the tables of the one before; returns the last mart."""
    root = start(spark, "incremental_refresh", root).root
    for now in times:
        mart = scheduled_refresh(spark, base_dir, now, root)
    return mart.select(KEY, "request_datetime", "region_code", "aqi", "category", "loaded_at", "staged_at")


def history_backfill(
    spark: SparkSession,
    base_dir: str,
    first: date = date(2026, 9, 1),
    last: date = date(2026, 12, 1),
    root: str | None = None,
) -> DataFrame:
    """Rebuild the raw history from the call log as daily loads from ``first`` to ``last`` would.

    One job finds the versions that all loads add and stores them by load day.
    Then each day's load is committed to the history, oldest first, so calling the
    job again with the same ``root`` resumes after the last committed day.
    Closing times follow from the loads themselves and are applied on read.
    Returns per key the number of versions and its latest version's times.
    """
    from airloom.operators.backfill import close_versions, daily_watermarks, load_days, loaded_versions

    run = start(spark, "history_backfill", root)
    days = load_days(first, last)
    partition = lambda day: f"load_date={day:%Y-%m-%d}"
    open_ = [n for n, day in enumerate(days, 1) if not run.exists(f"air_quality_history/{partition(day)}")]
    staged = f"loads_until_{last:%Y-%m-%d}"
    if open_ and not run.exists(f"{staged}/_SUCCESS"):
        docs = inputs(spark, base_dir).call_log
        # One row per calendar day of the call log reaches the driver.
        marks = daily_watermarks(docs, days, LOOKBACK)
        added = loaded_versions(docs, days, marks, range(open_[0], len(days) + 1)).withColumn("load_date", F.to_date("valid_from_dttm"))
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        added.repartitionByRange(tasks, "load_date", KEY).write.mode("overwrite").partitionBy("load_date").parquet(run.path(staged))
    for n in open_:
        # A load joins the history as a whole, by the new name of its folder.
        run.move(f"{staged}/{partition(days[n - 1])}", f"air_quality_history/{partition(days[n - 1])}")
    schema = T.StructType([*(f for f in RAW_HISTORY_SCHEMA.fields if f.name not in ("id", "valid_to_dttm")), T.StructField("load_date", T.DateType())])
    versions = close_versions(spark.read.schema(schema).parquet(run.path("air_quality_history")).drop("load_date"))
    latest = latest_per_key(versions.select(KEY, "valid_from_dttm", "update_at"), [KEY], ["valid_from_dttm"])
    counts = versions.groupBy(KEY).agg(F.count(F.lit(1)).alias("versions"))
    return counts.join(latest, KEY).select(KEY, "versions", "update_at", "valid_from_dttm")


def _completed_loads(spark: SparkSession, path: str) -> set:
    try:
        return {r[0] for r in spark.read.schema("load_time timestamp_ntz").parquet(path).collect()}
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return set()
        raise


def raw_table_bootstrap(spark: SparkSession, base_dir: str, table: str = "air_quality_history", database: str | None = None) -> DataFrame:
    """Create the raw-history table if absent (here it exists) and describe its columns.

    Without a ``database``, tables of different folders get databases of their own.
    """
    database = database or f"raw_{zlib.crc32(base_dir.encode()):08x}"
    run = start(spark, "raw_table_bootstrap")
    t = ensure_table(spark, table, RAW_HISTORY_SCHEMA, table_path(base_dir, table), database, run.path(f"{database}.db"))
    # Spark's catalog doesn't keep NOT NULL of Parquet tables, so that comes from the schema they are created with.
    declared = {f.name: f for f in RAW_HISTORY_SCHEMA.fields}
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), declared[f.name].nullable if f.name in declared else f.nullable)
        for i, f in enumerate(t.schema.fields)
    ]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")


def document_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every call-log document with its payloads' JSON types."""
    start(spark, "document_scan")
    docs = read_documents(spark, table_path(base_dir, "call_log"))
    return docs.select(
        "_id", "url", "status_code", "created_at", "update_at",
        json_kind(parse("request")).alias("request_kind"),
        json_kind(parse("response")).alias("response_kind"),
    )


def incremental_extract(spark: SparkSession, base_dir: str, watermark: datetime | None = datetime(2026, 11, 28)) -> DataFrame:
    """Call-log rows updated strictly after the watermark."""
    start(spark, "incremental_extract")
    return extract_since(inputs(spark, base_dir).call_log, "update_at", watermark)


def high_watermark_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest loaded update_at and the extract watermark one day behind it."""
    start(spark, "high_watermark")
    return high_watermark_frame(inputs(spark, base_dir).history, "update_at", LOOKBACK)


def late_data_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows the next load takes versus back-dated rows the lookback never loads."""
    run = start(spark, "late_data_split")
    src = inputs(spark, base_dir)
    history = src.history
    out = run.write(split_late(src.call_log, history, high_watermark(history, "update_at", LOOKBACK)), "late_data_split")
    run.write(out.where(F.col("outcome") == "too_late"), "too_late_documents")
    return out


def envelope_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Call-log documents as raw-history rows; a missing required field fails the job."""
    start(spark, "envelope_projection")
    return to_raw_rows(inputs(spark, base_dir).call_log)


def assign_version_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense ids after the history's maximum for the distinct call-log rows, in update order."""
    start(spark, "assign_version_ids")
    src = inputs(spark, base_dir)
    hist_max = src.history.agg(F.max("id")).first()[0] or 0
    # Rows equal in (_id, update_at) are copies: distinct over the ordering columns is distinct rows.
    rows = src.call_log.select("_id", "update_at", "response").distinct()
    return assign_sequence(rows, ["update_at", "_id", "response"], hist_max).select("id", "_id", "update_at")


def _batch_since(docs: DataFrame, since: datetime) -> DataFrame:
    rows = to_raw_rows(docs.where(F.col("update_at") >= F.lit(since).cast("timestamp_ntz")))
    return latest_per_key(rows, [KEY], ["update_at", "response"])


def scd2_load_job(spark: SparkSession, base_dir: str, since: datetime = datetime(2026, 11, 29), now: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Type-2 load closing every stored version of each incoming key."""
    run = start(spark, "scd2_load")
    src = inputs(spark, base_dir)
    out = run.write(scd2_load(src.history, _batch_since(src.call_log, since), now, close="all"), "air_quality_history")
    return out.select("id", KEY, "update_at", "status_code", "valid_from_dttm", "valid_to_dttm")


def scd2_load_changes_only(spark: SparkSession, base_dir: str, since: datetime = datetime(2026, 11, 29), now: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Replay-safe type-2 load: only new keys or newer revisions add versions."""
    run = start(spark, "scd2_load_changes_only")
    src = inputs(spark, base_dir)
    batch = _batch_since(src.call_log, since)
    out = run.write(scd2_load(src.history, batch, now, close="open", skip_unchanged=True), "air_quality_history")
    return out.select(KEY, "update_at", "status_code", "valid_from_dttm", "valid_to_dttm")


def dedupe_latest_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per document key: its latest revision, with revision and repeat counts."""
    run = start(spark, "dedupe_latest_document")
    docs = inputs(spark, base_dir).call_log
    latest = latest_per_key(docs, ["_id"], ["update_at", "response", "request"])
    counts = docs.groupBy("_id").agg(F.count(F.lit(1)).alias("_rows"), F.countDistinct("update_at").alias("revisions"))
    out = latest.join(counts, "_id").select(
        "_id", "url", "status_code", "created_at", "update_at", "revisions", (F.col("_rows") - F.col("revisions")).alias("repeats")
    )
    return run.write(out, "documents_latest")


def raw_freshness_check(spark: SparkSession, base_dir: str, now: datetime = datetime(2026, 11, 30, 12)) -> DataFrame:
    """Age of the newest load time of the raw history against the warn and error limits."""
    start(spark, "raw_freshness_check")
    return C.freshness(inputs(spark, base_dir).history, "valid_from_dttm", now)


def partitioned_extract_load(spark: SparkSession, base_dir: str, now: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The raw load of ``extract_load`` against a history partitioned by document creation day.

    The given history is first laid out as a partitioned store; the load then
    rewrites only the creation days its batch touches.  Returns the whole new
    history, which equals the result of ``extract_load``.
    """
    from airloom.sources.history_store import PartitionedHistory

    run = start(spark, "partitioned_extract_load")
    src = inputs(spark, base_dir)
    store = PartitionedHistory.create(spark, run.path("air_quality_history"), _history_or_empty(spark, base_dir))
    store.load(src.call_log, now)
    return store.read()


# Jobs of this module by name, for the command line.
JOB_NAMES = {
    "extract_load": "extract_load",
    "partitioned_extract_load": "partitioned_extract_load",
    "end_to_end_refresh": "end_to_end_refresh",
    "incremental_refresh": "incremental_refresh",
    "scheduled_refresh": "scheduled_refresh",
    "history_backfill": "history_backfill",
    "raw_table_bootstrap": "raw_table_bootstrap",
    "document_scan": "document_scan",
    "incremental_extract": "incremental_extract",
    "high_watermark": "high_watermark_job",
    "late_data_split": "late_data_split",
    "envelope_projection": "envelope_projection",
    "assign_version_ids": "assign_version_ids",
    "scd2_load": "scd2_load_job",
    "scd2_load_changes_only": "scd2_load_changes_only",
    "dedupe_latest_document": "dedupe_latest_document",
    "raw_freshness_check": "raw_freshness_check",
}
