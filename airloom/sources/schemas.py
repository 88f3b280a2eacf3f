"""Fixed schemas of the call log and of the raw history.

Payloads (request, response) are JSON text: their shape varies from call to
call, so they are never inferred; they are parsed where they are read.
"""

from pyspark.sql import types as T

# One document per call to the lookup API.
CALL_LOG_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("request", T.StringType()),
        T.StructField("response", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("update_at", T.TimestampNTZType()),
    ]
)

# Fields a document must carry to be loaded; status_code alone may be absent.
REQUIRED_DOCUMENT_FIELDS = ("_id", "url", "request", "response", "created_at", "update_at")

# The raw history: one row per loaded version of a document (type-2 history).
RAW_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("air_quality_id", T.StringType(), False),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("request", T.StringType()),
        T.StructField("response", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("update_at", T.TimestampNTZType()),
        T.StructField("url", T.StringType()),
        T.StructField("valid_from_dttm", T.TimestampNTZType()),
        T.StructField("valid_to_dttm", T.TimestampNTZType(), False),
    ]
)

HISTORY_COLUMNS = [f.name for f in RAW_HISTORY_SCHEMA.fields]
DOCUMENT_COLUMNS = [f.name for f in CALL_LOG_SCHEMA.fields]
