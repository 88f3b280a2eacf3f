"""airloom: incremental ELT over semi-structured API call logs, on Spark.

The library turns a log of calls to an air-quality lookup API (one JSON document
per call) into a versioned raw history, staged and typed detail tables, and an
analytical mart, and checks the data on the way.  Every step is a function from
DataFrames to a DataFrame; the named jobs in ``airloom.plans`` and
``airloom.streaming`` compose them and write their tables.
"""

from airloom.config import prepare_session

__all__ = ["prepare_session"]
