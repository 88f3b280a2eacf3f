"""Streaming jobs: ingest, raw load, first readings, volume and lateness monitors.

Each job reads call-log files as a stream with the fixed envelope schema and
keeps a checkpoint in its run folder, so calling it again with the same
``root`` resumes where it left off and takes only files that arrived since.  Sinks are
written per micro-batch with ``foreachBatch`` (see ``airloom.streaming.sinks``)
or, for the counts, by Spark's stateful aggregation.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airloom.config import EPOCH, FORECAST_URL, OPEN_END, ROUTES, prepare_session
from airloom.functions.json import json_int, json_text, json_timestamp, parse
from airloom.functions.text import hours_between
from airloom.operators.forecast import first_reading
from airloom.operators.history import current_versions, load_hour_bucket, new_versions, to_raw_rows
from airloom.operators.keys import latest_per_key, sized_keys
from airloom.operators.routing import route_label
from airloom.sources.documents import read_history, table_path
from airloom.sources.schemas import CALL_LOG_SCHEMA, HISTORY_COLUMNS, RAW_HISTORY_SCHEMA, REQUIRED_DOCUMENT_FIELDS
from airloom.sources.tables import RunTables
from airloom.streaming.sinks import append_new, read_epochs, write_epoch

KEY = "air_quality_id"
FIVE_MINUTES = "5 minutes"


def read_call_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Call-log files in folder ``path`` (optionally only names matching ``file_glob``) as a stream.

    The envelope schema is fixed; nothing is inferred from the files.
    """
    reader = spark.readStream.schema(CALL_LOG_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def _call_log_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The call log of ``base_dir`` as a stream, whether the table is a folder of files or a single file."""
    table = spark._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, "call_log"))
    if table.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(table).isDirectory():
        return read_call_log_stream(spark, table.toString())
    # A stream reads folders only, so a single file is picked by its name.
    return read_call_log_stream(spark, base_dir, file_glob=table.getName())


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def run_stream(writer, drain: bool = True, interval: str = FIVE_MINUTES, timeout: float | None = None):
    """Start a stream writer: drain what is available and stop, or trigger every ``interval``."""
    q = writer.trigger(availableNow=True).start() if drain else writer.trigger(processingTime=interval).start()
    if drain:
        q.awaitTermination(timeout)
        if q.exception() is not None:
            raise q.exception()
    return q


def _missing_required():
    cond = None
    for name in REQUIRED_DOCUMENT_FIELDS:
        c = F.col(name).isNull()
        cond = c if cond is None else cond | c
    return cond


# ---------------------------------------------------------------- ingest


def ingest_documents(stream: DataFrame, tables: RunTables, checkpoint: str, drain: bool = True):
    """Fold documents into a table with one row per (_id, update_at); incomplete ones go to quarantine."""
    docs, quarantine = tables.path("documents"), tables.path("quarantine")

    def batch(df: DataFrame, epoch: int) -> None:
        bad = _missing_required()
        write_epoch(df.where(bad), quarantine, epoch)
        append_new(df.where(~bad), docs, epoch, ["_id", "update_at"], day_of="update_at")

    return run_stream(stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint), drain)


def stream_call_log_ingest(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the call log as a stream into the deduplicated document table."""
    prepare_session(spark)
    tables = RunTables(spark, "stream_call_log_ingest", root)
    ckpt = tables.path("_checkpoint")
    ingest_documents(_call_log_files(spark, base_dir), tables, ckpt)
    return stored_documents(spark, tables).select("_id", "update_at", "url", "status_code")


def stored_documents(spark: SparkSession, tables: RunTables) -> DataFrame:
    """The deduplicated documents an ingest stream has stored."""
    from airloom.streaming.sinks import DAY

    return read_epochs(spark, tables.path("documents"), CALL_LOG_SCHEMA, partitions=[DAY]).select(*CALL_LOG_SCHEMA.fieldNames())


# ---------------------------------------------------------------- raw load


def open_versions_now(base: DataFrame, delta: DataFrame) -> DataFrame:
    """Open versions of a history kept as a base table plus appended version batches.

    Every appended version closes the key's earlier open versions, so a key
    with appended versions is open at its newest one; other keys keep the
    base's open versions.
    """
    base_open = current_versions(base).join(sized_keys(delta.select(KEY).distinct()), KEY, "left_anti")
    newest = latest_per_key(delta.select(*HISTORY_COLUMNS), [KEY], ["valid_from_dttm", "id"])
    return base_open.select(*HISTORY_COLUMNS).unionByName(newest)


def fold_history(base: DataFrame, delta: DataFrame) -> DataFrame:
    """The complete history: base and appended versions with closing times applied.

    A version open in the base is closed by the first appended version of
    its key; an appended version by the next one.
    """
    from airloom.operators.keys import neighbour_in_key

    stacked = base.select(*HISTORY_COLUMNS).withColumn("_appended", F.lit(False)).unionByName(
        delta.select(*HISTORY_COLUMNS).withColumn("_appended", F.lit(True))
    )
    live = stacked.where((F.col("valid_to_dttm") == F.lit(OPEN_END).cast("timestamp_ntz")) | F.col("_appended"))
    closed = stacked.where(~((F.col("valid_to_dttm") == F.lit(OPEN_END).cast("timestamp_ntz")) | F.col("_appended")))
    nxt = neighbour_in_key(load_hour_bucket(live), KEY, ["valid_from_dttm", "id"], ["valid_from_dttm", "_appended"], "_bucket", "next", "_n_")
    closing = F.col("_n_present") & F.col("_n__appended")
    live = nxt.withColumn("valid_to_dttm", F.when(closing, F.col("_n_valid_from_dttm")).otherwise(F.col("valid_to_dttm")))
    return closed.select(*HISTORY_COLUMNS).unionByName(live.select(*HISTORY_COLUMNS))


# Default hash buckets of the open-version index and of appended versions; a batch reads only
# its keys' buckets, so more keys call for more buckets.
KEY_BUCKETS = 64
BUCKET = T.StructField("_bucket", T.IntegerType())
INDEX_COLUMNS = [KEY, "valid_from_dttm", "id", "update_at"]


def key_bucket(col: str = KEY, buckets: int = KEY_BUCKETS):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _by_bucket(df: DataFrame) -> DataFrame:
    """Range-partition on (bucket, key) so each task writes files for few buckets."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, "_bucket", KEY)


def _history_schema() -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in RAW_HISTORY_SCHEMA.fields])


def build_open_index(base: DataFrame, tables: RunTables, buckets: int = KEY_BUCKETS) -> tuple[int, int]:
    """Write the narrow index of the base's open versions, bucketed by key, with a mark for keys that have none.

    Returns the base's largest id and the bucket count.  Built once when a
    stream starts without one, so micro-batches never scan the base history;
    a restarted stream keeps the bucket count the index was built with.
    """
    spark = base.sparkSession
    try:
        row = spark.read.parquet(tables.path("base_stats")).first()
        return int(row["max_id"]), int(row["buckets"])
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    opened = current_versions(base).select(*INDEX_COLUMNS)
    # A key with closed versions only takes no new one: no document is newer than the end of time.
    closed = base.select(KEY).distinct().join(opened.select(KEY), KEY, "left_anti").select(
        KEY, F.lit(EPOCH).cast("timestamp_ntz").alias("valid_from_dttm"), F.lit(0).cast("bigint").alias("id"),
        F.lit(OPEN_END).cast("timestamp_ntz").alias("update_at"),
    )
    index = opened.unionByName(closed).withColumn("_bucket", key_bucket(buckets=buckets))
    _by_bucket(index).write.mode("overwrite").partitionBy("_bucket").parquet(tables.path("open_index"))
    top = int(base.agg(F.max("id")).first()[0] or 0)
    # Written last: its presence marks a complete index.
    spark.createDataFrame([(top, buckets)], "max_id long, buckets int").write.mode("overwrite").parquet(tables.path("base_stats"))
    return top, buckets


def load_stream(
    stream: DataFrame,
    base: DataFrame,
    tables: RunTables,
    checkpoint: str,
    clock: Callable[[], datetime] = utc_now,
    drain: bool = True,
    buckets: int = KEY_BUCKETS,
):
    """Fold streamed documents into the history as new versions, replay-safe.

    A document adds a version only when its key has no version yet or it is
    newer than the key's open version, so replays and repeats add nothing.
    New versions are appended per micro-batch, bucketed by key; the base table
    is never rewritten.  A micro-batch reads the open-version index and the
    appended versions of its keys' buckets only.
    """
    spark = base.sparkSession
    delta_path, stats_path = tables.path("history_versions"), tables.path("version_stats")
    base_top, buckets = build_open_index(base, tables, buckets)
    index_schema = T.StructType([f for f in _history_schema().fields if f.name in INDEX_COLUMNS])
    stats_schema = T.StructType([T.StructField("max_id", T.LongType())])

    def batch(df: DataFrame, epoch: int) -> None:
        now = clock().replace(microsecond=0)
        rows = latest_per_key(to_raw_rows(df), [KEY], ["update_at", "response"]).withColumn("_bucket", key_bucket(buckets=buckets))
        # Used three times below; a lost cached block is recomputed from the batch's files.
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            fold_batch(rows, epoch, now)
        finally:
            rows.unpersist()

    def fold_batch(rows: DataFrame, epoch: int, now: datetime) -> None:
        # At most ``buckets`` values reach the driver.
        touched = [r[0] for r in rows.select("_bucket").distinct().collect()]
        if not touched:
            return
        keys = rows.select(KEY).distinct()
        index = spark.read.schema(T.StructType(list(index_schema.fields) + [BUCKET])).parquet(tables.path("open_index"))
        appended = read_epochs(spark, delta_path, _history_schema(), before=epoch, partitions=[BUCKET])
        state = (
            index.where(F.col("_bucket").isin(touched)).select(*INDEX_COLUMNS)
            .unionByName(appended.where(F.col("_bucket").isin(touched)).select(*INDEX_COLUMNS))
            .join(sized_keys(keys), KEY, "left_semi")
        )
        newest = latest_per_key(state, [KEY], ["valid_from_dttm", "id"]).select(
            KEY, F.col("update_at").alias("_open_update_at"), F.lit(True).alias("_has_open")
        )
        changes = rows.drop("_bucket").join(newest, KEY, "left").where(
            F.col("_has_open").isNull() | F.col("_open_update_at").isNull() | (F.col("update_at") > F.col("_open_update_at"))
        ).drop("_open_update_at", "_has_open")
        done = read_epochs(spark, stats_path, stats_schema, before=epoch).agg(F.max("max_id")).first()[0]
        start_id = max(base_top, done or 0)
        added = new_versions(changes, now, start_id).withColumn("_bucket", key_bucket(buckets=buckets))
        write_epoch(_by_bucket(added), delta_path, epoch, ["_bucket"])
        written = spark.read.parquet(f"{delta_path}/epoch={int(epoch)}").agg(F.max("id")).first()[0]
        write_epoch(spark.createDataFrame([(int(written or start_id),)], stats_schema), stats_path, epoch)

    return run_stream(stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint), drain)


def appended_versions(spark: SparkSession, tables: RunTables) -> DataFrame:
    """Versions a streamed load appended, with the fixed history columns."""
    return read_epochs(spark, tables.path("history_versions"), _history_schema(), partitions=[BUCKET]).select(*HISTORY_COLUMNS)


def stream_extract_load(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Stream the call log into the raw history; per key the open version afterwards."""
    prepare_session(spark)
    tables = RunTables(spark, "stream_extract_load", root)
    base = read_history(spark, base_dir)
    ckpt = tables.path("_checkpoint")
    load_stream(_call_log_files(spark, base_dir), base, tables, ckpt)
    opened = open_versions_now(base, appended_versions(spark, tables))
    return latest_per_key(opened.select(KEY, "update_at", "status_code", "url"), [KEY], ["update_at"])


# ---------------------------------------------------------------- first readings


def first_readings(docs: DataFrame) -> DataFrame:
    """Forecast calls' request time, region and first reading, one row per document revision."""
    calls = docs.where(F.col("url") == F.lit(FORECAST_URL))
    req, resp = parse("request"), parse("response")
    reading = first_reading(resp)
    return calls.select(
        "_id",
        "update_at",
        json_timestamp(req, "dateTime").alias("request_datetime"),
        json_text(resp, "regionCode").alias("region_code"),
        json_int(reading, "aqi").alias("aqi"),
        json_text(reading, "category").alias("category"),
    )


def stream_forecast_readings(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Stream forecast calls straight into a table of first readings."""
    prepare_session(spark)
    tables = RunTables(spark, "stream_forecast_readings", root)
    target, ckpt = tables.path("forecast_readings"), tables.path("_checkpoint")

    def batch(df: DataFrame, epoch: int) -> None:
        append_new(df, target, epoch, ["_id", "update_at"], day_of="update_at")

    stream = first_readings(_call_log_files(spark, base_dir))
    run_stream(stream.writeStream.foreachBatch(batch).option("checkpointLocation", ckpt))
    schema = "_id string, update_at timestamp_ntz, request_datetime timestamp_ntz, region_code string, aqi int, category string"
    from airloom.streaming.sinks import DAY

    return read_epochs(spark, target, T._parse_datatype_string(schema), partitions=[DAY]).drop("epoch", "_day")


# ---------------------------------------------------------------- monitors


def call_outcome(status: str = "status_code"):
    """ok for 200, failed for another status, timeout when there is none."""
    return F.when(F.col(status).isNull(), F.lit("timeout")).when(F.col(status) == 200, F.lit("ok")).otherwise(F.lit("failed"))


def hourly_volume(stream: DataFrame) -> DataFrame:
    """Calls per hour of created_at, route and outcome, as a stateful streaming aggregate.

    No watermark: late rows still update their hour.  The state holds one row
    per hour, route and outcome, so it grows with the time span, not with rows.
    """
    return stream.groupBy(
        F.window("created_at", "1 hour").start.alias("window_start"),
        route_label("url", ROUTES, "other").alias("route"),
        call_outcome().alias("outcome"),
    ).agg(F.count(F.lit(1)).alias("calls"))


def stream_volume_monitor(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Hourly call counts per route and outcome, kept current as the call log streams in."""
    prepare_session(spark)
    tables = RunTables(spark, "stream_volume_monitor", root)
    target, ckpt = tables.path("hourly_counts"), tables.path("_checkpoint")

    def batch(df: DataFrame, epoch: int) -> None:
        # Complete mode hands over every count; the counts table is replaced by it.
        df.write.mode("overwrite").parquet(target)

    counts = hourly_volume(_call_log_files(spark, base_dir))
    run_stream(counts.writeStream.outputMode("complete").foreachBatch(batch).option("checkpointLocation", ckpt))
    return spark.read.parquet(target).select(F.col("window_start").cast("timestamp_ntz").alias("window_start"), "route", "outcome", "calls")


def late_rows(batch: DataFrame, newest_seen: datetime | None, lag: timedelta = timedelta(days=1)) -> DataFrame:
    """Distinct rows of a batch more than ``lag`` behind the newest update_at seen before it.

    Within a batch rows are taken in update_at order, so only the newest value
    from earlier batches can make a row late.
    """
    rows = batch.select("_id", "update_at").distinct()
    if newest_seen is None:
        return rows.where(F.lit(False)).select("_id", "update_at", F.lit(None).cast("timestamp_ntz").alias("newest_seen"), F.lit(None).cast("double").alias("behind_hours"))
    seen = F.lit(newest_seen).cast("timestamp_ntz")
    return rows.where(F.col("update_at") < seen - F.lit(lag)).select("_id", "update_at", seen.alias("newest_seen"), hours_between(seen, "update_at").alias("behind_hours"))


def stream_late_data_monitor(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Report documents back-dated more than a day behind the newest update already seen."""
    prepare_session(spark)
    tables = RunTables(spark, "stream_late_data_monitor", root)
    late_path, state_path, ckpt = tables.path("late_documents"), tables.path("newest_seen"), tables.path("_checkpoint")
    state_schema = T.StructType([T.StructField("newest_seen", T.TimestampNTZType())])

    def batch(df: DataFrame, epoch: int) -> None:
        prev = read_epochs(spark, state_path, state_schema, before=epoch).agg(F.max("newest_seen")).first()[0]
        write_epoch(late_rows(df, prev), late_path, epoch)
        write_epoch(df.agg(F.greatest(F.max("update_at"), F.lit(prev).cast("timestamp_ntz")).alias("newest_seen")), state_path, epoch)

    run_stream(_call_log_files(spark, base_dir).writeStream.foreachBatch(batch).option("checkpointLocation", ckpt))
    schema = T.StructType([
        T.StructField("_id", T.StringType()), T.StructField("update_at", T.TimestampNTZType()),
        T.StructField("newest_seen", T.TimestampNTZType()), T.StructField("behind_hours", T.DoubleType()),
    ])
    return read_epochs(spark, late_path, schema).drop("epoch")


# Jobs of this module by name, for the command line.
JOB_NAMES = {
    "stream_call_log_ingest": "stream_call_log_ingest",
    "stream_extract_load": "stream_extract_load",
    "stream_forecast_readings": "stream_forecast_readings",
    "stream_volume_monitor": "stream_volume_monitor",
    "stream_late_data_monitor": "stream_late_data_monitor",
}
