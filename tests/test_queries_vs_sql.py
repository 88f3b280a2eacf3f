"""Each query with comparison SQL returns the same rows as the SQL run by DuckDB."""

import pytest

from airloom.plans import flattening, loading, modeling, quality, reporting, versions
from airloom.streaming import jobs as streaming
from tests.conftest import data_dir
from tests.oracle import duck_rows, same_rows, sql_for

QUERIES = {
    "air_quality_mart": modeling.air_quality_mart,
    "mart_full_refresh": modeling.mart_full_refresh,
    "ods_hourly": modeling.ods_hourly,
    "mart_reconciliation": modeling.mart_reconciliation,
    "stg_all": modeling.stg_all,
    "stg_forecast": modeling.stg_forecast,
    "partitioned_stg_forecast": modeling.partitioned_stg_forecast,
    "partitioned_stg_all": modeling.partitioned_stg_all,
    "stg_current": modeling.stg_current,
    "region_aqi_daily": modeling.region_aqi_daily,
    "extract_load": loading.extract_load,
    "partitioned_extract_load": loading.partitioned_extract_load,
    "end_to_end_refresh": loading.end_to_end_refresh,
    "incremental_refresh": loading.incremental_refresh,
    "forecast_accuracy": reporting.forecast_accuracy,
    "site_current_conditions": reporting.site_current_conditions,
    "assign_version_ids": loading.assign_version_ids,
    "scd2_load_changes_only": loading.scd2_load_changes_only,
    "late_data_split": loading.late_data_split,
    "incremental_extract": loading.incremental_extract,
    "document_scan": loading.document_scan,
    "json_typed_columns": flattening.json_typed_columns,
    "high_watermark": loading.high_watermark_job,
    "dedupe_latest_document": loading.dedupe_latest_document,
    "raw_freshness_check": loading.raw_freshness_check,
    "current_versions": versions.current_versions_job,
    "history_as_of": versions.history_as_of,
    "history_interval_repair": versions.history_interval_repair,
    "history_dedupe_versions": versions.history_dedupe_versions,
    "version_churn_report": versions.version_churn_report,
    "unrouted_documents": versions.unrouted_documents,
    "incremental_filter": versions.incremental_filter,
    "incremental_filter_default": versions.incremental_filter_default,
    "delete_insert": versions.delete_insert_job,
    "merge_upsert": versions.merge_upsert_job,
    "route_by_endpoint": flattening.route_by_endpoint,
    "mask_url": flattening.mask_url_job,
    "hourly_unnest": flattening.hourly_unnest,
    "forecast_readings": flattening.forecast_readings,
    "check_unique": quality.check_unique,
    "check_not_null": quality.check_not_null,
    "check_accepted_values": quality.check_accepted_values,
    "check_relationships": quality.check_relationships,
    "check_custom": quality.check_custom,
    "volume_anomalies": quality.volume_anomalies,
    "freshness_anomalies": quality.freshness_anomalies,
    "event_freshness_anomalies": quality.event_freshness_anomalies,
    "dimension_anomalies": quality.dimension_anomalies,
    "route_volume_anomalies": quality.route_volume_anomalies,
    "column_anomalies": quality.column_anomalies,
    "all_columns_anomalies": quality.all_columns_anomalies,
    "check_report": quality.check_report,
    "failed_calls_view": quality.failed_calls_view,
    "mart_quality_report": modeling.mart_quality_report,
    "oldest_successful_calls": reporting.oldest_successful_calls,
    "failed_calls_daily": reporting.failed_calls_daily,
    "site_forecast_coverage": modeling.site_forecast_coverage,
    "json_subdocument": flattening.json_subdocument,
    "normalize_response": flattening.normalize_response,
    "json_path_extract": flattening.json_path_extract,
    "envelope_projection": loading.envelope_projection,
    "scd2_load": loading.scd2_load_job,
    "history_backfill": loading.history_backfill,
    "ods_forecast": modeling.ods_forecast,
    "raw_table_bootstrap": loading.raw_table_bootstrap,
    "stream_extract_load": streaming.stream_extract_load,
    "stream_call_log_ingest": streaming.stream_call_log_ingest,
    "stream_volume_monitor": streaming.stream_volume_monitor,
    "stream_late_data_monitor": streaming.stream_late_data_monitor,
    "stream_forecast_readings": streaming.stream_forecast_readings,
}


@pytest.mark.parametrize("name", [n for n in QUERIES if sql_for(n)])
def test_matches_sql(spark, name):
    base = data_dir("sf0.01")
    df = QUERIES[name](spark, base)
    cols, rows = duck_rows(base, sql_for(name))
    same_rows(df.collect(), df.columns, cols, rows)
