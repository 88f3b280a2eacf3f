"""Python code shipped to executors must not need this package installed there."""

import os
import subprocess
import sys
import tempfile
import textwrap
from pathlib import Path

REPO = Path(__file__).resolve().parents[1]


def test_python_functions_run_where_the_package_is_not_importable():
    # The driver finds the package through sys.path only; Python workers start
    # in a scratch folder without it, as executors on a cluster would.
    script = textwrap.dedent(
        f"""
        import sys
        sys.path.insert(0, {str(REPO)!r})
        from pyspark.sql import SparkSession, functions as F
        from airloom.functions.json import json_subdocument_text
        from airloom.operators.requests import enrich
        spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
        df = spark.createDataFrame([('{{"h": [1, 0.0003]}}',)], "j string")
        assert df.select(json_subdocument_text("j", "h")).first()[0] == "[1,0.0003]"
        calls = spark.createDataFrame([("u", "b")], "url string, body string")
        got = enrich(calls, lambda url, body, timeout: (200, "ok")).first()
        assert got["status_code"] == 200 and got["response"] == "ok"
        print("executor functions ok")
        """
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    scratch = tempfile.mkdtemp(prefix="elsewhere-")
    out = subprocess.run([sys.executable, "-c", script], cwd=scratch, env=env, capture_output=True, text=True, timeout=600)
    assert "executor functions ok" in out.stdout, out.stderr[-2000:]
