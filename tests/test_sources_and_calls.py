"""Reading documents, creating tables and performing lookups through a stand-in transport."""

import json
import os
import tempfile


from airloom.functions.json import json_kind, parse
from airloom.sources.documents import read_documents
from airloom.sources.schemas import RAW_HISTORY_SCHEMA
from airloom.sources.tables import ensure_table


def test_json_documents_keep_payloads_of_any_shape(spark):
    folder = tempfile.mkdtemp(prefix="docs-")
    # Made-up documents: an object response, a string response and an array, one without status.
    docs = [
        {"_id": "a" * 24, "url": "u", "request": {"location": {"latitude": 1.5}}, "response": {"regionCode": "es", "x": [1, {"y": None}]},
         "status_code": 200, "created_at": "2026-11-01T00:00:00", "update_at": "2026-11-01T00:00:01", "extra": 1},
        {"_id": "b" * 24, "url": "u", "request": {}, "response": "Service Unavailable", "created_at": "2026-11-01T00:00:00", "update_at": "2026-11-01T00:00:02"},
        {"_id": "c" * 24, "url": "u", "request": {}, "response": [1, 2], "status_code": 500, "created_at": "2026-11-01T00:00:00", "update_at": "2026-11-01T00:00:03"},
    ]
    with open(os.path.join(folder, "part.json"), "w") as fh:
        fh.write("\n".join(json.dumps(d) for d in docs))
    df = read_documents(spark, folder, "json")
    assert df.columns == ["_id", "url", "request", "response", "status_code", "created_at", "update_at"]
    got = {r["_id"][0]: r for r in df.select("*", json_kind(parse("response")).alias("k")).collect()}
    assert json.loads(got["a"]["response"]) == docs[0]["response"] and got["a"]["k"] == "object"
    assert json.loads(got["b"]["response"]) == "Service Unavailable" and got["b"]["k"] == "string" and got["b"]["status_code"] is None
    assert json.loads(got["c"]["response"]) == [1, 2] and got["c"]["k"] == "array"


def test_ensure_table_is_idempotent(spark):
    loc = tempfile.mkdtemp(prefix="raw-")
    db_loc = tempfile.mkdtemp(prefix="db-")
    t1 = ensure_table(spark, "history_probe", RAW_HISTORY_SCHEMA, f"{loc}/t", "rawprobe", db_loc)
    assert t1.count() == 0 and [f.name for f in t1.schema.fields] == [f.name for f in RAW_HISTORY_SCHEMA.fields]
    spark.createDataFrame([], RAW_HISTORY_SCHEMA).write.mode("append").parquet(f"{loc}/t")
    t2 = ensure_table(spark, "history_probe", RAW_HISTORY_SCHEMA, f"{loc}/t", "rawprobe", db_loc)
    assert t2.schema == t1.schema


def stand_in_transport(url, body, timeout):
    """Made-up upstream: answers forecasts, rejects current conditions, times out on a marker."""
    if "timeout" in body:
        raise TimeoutError("read timed out")
    if "forecast" in url:
        return 200, json.dumps({"regionCode": "es", "hourlyForecasts": []})
    return 403, "Forbidden"
