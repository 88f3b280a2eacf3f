"""Constants shared by the jobs, session settings and the job scratch area."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime

from pyspark.sql import SparkSession

# Open-ended validity marker of the raw history: the open version of a document
# has valid_to_dttm = OPEN_END.
OPEN_END = datetime(5999, 1, 1)
# Watermark base when the history holds no update_at at all.
EPOCH = datetime(1970, 1, 1)
# Lower bound an empty incremental model compares against.
FAR_PAST = datetime(1900, 1, 1)

# Endpoint URLs of the lookup API, matched exactly when routing the call log.
API_HOST = "https://airquality.example.com"
FORECAST_URL = f"{API_HOST}/v1/forecast:lookup"
CURRENT_URL = f"{API_HOST}/v1/currentConditions:lookup"
ROUTES = {"forecast": FORECAST_URL, "current": CURRENT_URL}

SESSION_SETTINGS = {
    # All times are zone-less wall times; keep the session in UTC so that
    # conversions never shift them.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # JSON objects with a repeated key keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Rows of any length reach Python in batches of bounded size (4 MB).
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings every job relies on (runtime-settable only)."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and lineage cuts.

    Uses the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local-mode session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="airloom-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/airloom/{job}-{uuid.uuid4().hex[:12]}"
