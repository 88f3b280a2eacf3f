"""Jobs over the raw history: point-in-time views, upserts, compaction and reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.config import FAR_PAST, ROUTES
from airloom.operators.history import current_versions, dedupe_versions, open_as_of, repair_intervals, state_as_of
from airloom.operators.upsert import delete_insert, merge_upsert, since_max
from airloom.plans.common import DEFAULT_FIRST_RUN_TIME, inputs, start

KEY = "air_quality_id"


def merge_upsert_job(spark: SparkSession, base_dir: str, cutoff: datetime = DEFAULT_FIRST_RUN_TIME) -> DataFrame:
    """Upsert the versions opened since the cutoff into the open versions as of the cutoff."""
    run = start(spark, "merge_upsert")
    h = inputs(spark, base_dir).history
    target = state_as_of(h, cutoff)
    batch = current_versions(h).where(F.col("valid_from_dttm") >= F.lit(cutoff).cast("timestamp_ntz"))
    out = run.write(merge_upsert(target, batch, [KEY]), "target")
    return out.select("id", KEY, "update_at", "status_code")


def delete_insert_job(spark: SparkSession, base_dir: str, cutoff: datetime = DEFAULT_FIRST_RUN_TIME) -> DataFrame:
    """Replace the versions of keys reloaded since the cutoff by all their new versions."""
    run = start(spark, "delete_insert")
    h = inputs(spark, base_dir).history
    c = F.lit(cutoff).cast("timestamp_ntz")
    out = run.write(delete_insert(h.where(F.col("valid_from_dttm") < c), h.where(F.col("valid_from_dttm") >= c), [KEY]), "target")
    return out.select("id", KEY, "valid_from_dttm")


def current_versions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The open version(s) of each raw key, payloads left out."""
    start(spark, "current_versions")
    return current_versions(inputs(spark, base_dir).history).select("id", KEY, "status_code", "update_at", "url", "valid_from_dttm")


def history_as_of(spark: SparkSession, base_dir: str, at: datetime = datetime(2026, 10, 15, 12)) -> DataFrame:
    """The version of each document that was open at ``at``."""
    start(spark, "history_as_of")
    out = [KEY, "id", "update_at", "status_code", "valid_from_dttm"]
    # Payloads are left out before versions are sorted and shuffled.
    return open_as_of(inputs(spark, base_dir).history.select(*out, "valid_to_dttm"), at).select(*out)


def history_interval_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite end times so each key's versions follow one another without overlap."""
    run = start(spark, "history_interval_repair")
    out = run.write(repair_intervals(inputs(spark, base_dir).history), "air_quality_history")
    return out.select("id", KEY, "valid_from_dttm", "valid_to_dttm")


def history_dedupe_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact the history by dropping versions identical to the one before."""
    run = start(spark, "history_dedupe_versions")
    out = run.write(dedupe_versions(inputs(spark, base_dir).history), "air_quality_history")
    return out.select("id", KEY, "update_at", "valid_from_dttm", "valid_to_dttm")


def version_churn_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: versions held, distinct revisions, open versions, load span and share of the table."""
    start(spark, "version_churn_report")
    h = inputs(spark, base_dir).history
    per_key = h.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.countDistinct("update_at").alias("distinct_updates"),
        F.count_if(F.col("valid_to_dttm") == F.lit(datetime(5999, 1, 1)).cast("timestamp_ntz")).alias("open_versions"),
        F.min("valid_from_dttm").alias("first_loaded"),
        F.max("valid_from_dttm").alias("last_loaded"),
    )
    total = h.count()
    return per_key.withColumn("share", F.col("versions") / F.lit(float(total)) if total else F.lit(None).cast("double"))


def unrouted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open versions whose URL matches no route, per URL."""
    start(spark, "unrouted_documents")
    h = current_versions(inputs(spark, base_dir).history)
    unrouted = h.where(~F.col("url").isin(list(ROUTES.values())) | F.col("url").isNull())
    return unrouted.groupBy("url").agg(
        F.count(F.lit(1)).alias("versions"),
        F.countDistinct(KEY).alias("documents"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )


def incremental_filter(spark: SparkSession, base_dir: str, cutoff: datetime = DEFAULT_FIRST_RUN_TIME) -> DataFrame:
    """Open versions loaded at or after the newest load time of an earlier table."""
    start(spark, "incremental_filter")
    opened = current_versions(inputs(spark, base_dir).history)
    other = opened.where(F.col("valid_from_dttm") < F.lit(cutoff).cast("timestamp_ntz"))
    return since_max(opened, "valid_from_dttm", other, "valid_from_dttm").select("id", KEY, "valid_from_dttm")


def incremental_filter_default(spark: SparkSession, base_dir: str, cutoff: datetime = DEFAULT_FIRST_RUN_TIME) -> DataFrame:
    """Open versions stamped at or after the model's own newest source stamp (1900-01-01 when empty)."""
    start(spark, "incremental_filter_default")
    opened = current_versions(inputs(spark, base_dir).history)
    own = opened.where(F.col("valid_from_dttm") < F.lit(cutoff).cast("timestamp_ntz")).select(F.col("valid_from_dttm").alias("processed_src_dttm"))
    return since_max(opened, "valid_from_dttm", own, "processed_src_dttm", default=FAR_PAST).select("id", KEY, "valid_from_dttm")


# Jobs of this module by name, for the command line.
JOB_NAMES = {
    "merge_upsert": "merge_upsert_job",
    "delete_insert": "delete_insert_job",
    "current_versions": "current_versions_job",
    "history_as_of": "history_as_of",
    "history_interval_repair": "history_interval_repair",
    "history_dedupe_versions": "history_dedupe_versions",
    "version_churn_report": "version_churn_report",
    "unrouted_documents": "unrouted_documents",
    "incremental_filter": "incremental_filter",
    "incremental_filter_default": "incremental_filter_default",
}
