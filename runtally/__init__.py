"""runtally: keyed running totals over usage records, on Spark.

The library reads usage records from comma-separated or plain text files (once,
or continuously as new files land), validates and types them, attaches to every
record the running total of its measure for its key, and writes the results as
labelled text lines into hourly folders.  The same operators serve batch
DataFrames (window functions split into blocks so that a few hot keys still
spread over the cluster) and Structured Streaming (checkpointed per-key state).
"""

from runtally.schema import RECORD_COLUMNS, TOTAL_COLUMN, USAGE_SCHEMA

__all__ = ["RECORD_COLUMNS", "TOTAL_COLUMN", "USAGE_SCHEMA"]
