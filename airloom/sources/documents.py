"""Reading call-log documents and warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airloom.sources.schemas import CALL_LOG_SCHEMA, RAW_HISTORY_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def _conform(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns in order with its types; absent columns are NULL."""
    have = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_documents(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Every call-log document under ``path`` with the fixed envelope schema.

    Nothing is inferred from the data: Parquet files are read with the
    envelope schema (absent fields become NULL), JSON-lines files keep their
    ``request`` and ``response`` values as raw JSON text whatever their shape.
    Other formats and options pass through to the installed connector.
    """
    if fmt == "json":
        # Payloads are read as VARIANT and written back as JSON text, so a string
        # payload stays a JSON string and objects and arrays keep their shape.
        fields = [
            T.StructField(f.name, T.VariantType()) if f.name in ("request", "response") else f for f in CALL_LOG_SCHEMA.fields
        ]
        raw = spark.read.schema(T.StructType(fields)).options(**options).json(path)
        raw = raw.withColumn("request", F.to_json("request")).withColumn("response", F.to_json("response"))
        return _conform(raw, CALL_LOG_SCHEMA)
    reader = spark.read.format(fmt).schema(CALL_LOG_SCHEMA).options(**options)
    return _conform(reader.load(path), CALL_LOG_SCHEMA)


def read_call_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_documents(spark, table_path(base_dir, "call_log"))


def read_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw history table with its fixed schema.

    Files are read with every column nullable (Parquet readers do not enforce
    NOT NULL) and conformed to the declared column order and types.
    """
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in RAW_HISTORY_SCHEMA.fields])
    stored = spark.read.schema(nullable).parquet(table_path(base_dir, "air_quality_history"))
    return _conform(stored, RAW_HISTORY_SCHEMA)
