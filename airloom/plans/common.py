"""Shared pieces of the named jobs: default run times, inputs and the spreading of small inputs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.config import prepare_session
from airloom.sources.documents import read_call_log, read_history, read_table
from airloom.sources.tables import RunTables

# Load time of the scheduled run the jobs reproduce unless told otherwise.
DEFAULT_RUN_TIME = datetime(2026, 11, 30)
# Time of the earlier run used by the two-run incremental jobs.
DEFAULT_FIRST_RUN_TIME = datetime(2026, 11, 15)


def start(spark: SparkSession, job: str, root: str | None = None) -> RunTables:
    """Prepare the session and open the run folder of a job."""
    prepare_session(spark)
    return RunTables(spark, job, root)


def inputs(spark: SparkSession, base_dir: str):
    """Lazy readers of the job inputs under ``base_dir``."""

    class _Inputs:
        @property
        def call_log(self) -> DataFrame:
            return read_call_log(spark, base_dir)

        @property
        def history(self) -> DataFrame:
            return read_history(spark, base_dir)

        @property
        def sites(self) -> DataFrame:
            return read_table(spark, base_dir, "monitored_sites")

        @property
        def requests(self) -> DataFrame:
            return read_table(spark, base_dir, "lookup_requests")

    return _Inputs()


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy parsing when the scan yields fewer splits.

    Large inputs arrive in many splits and are left alone; a small file read
    in one or two splits would otherwise parse on one or two cores.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
