"""Landing-folder conventions shared by the file readers.

Collectors deliver files into a landing folder.  A file's modification time is
the moment it landed, so arrival order is (modification time, file name, then
position in the file).  Files still being copied or not meant for reading are
hidden: names starting with ``.`` or ``_`` or containing ``_COPYING_``, and
anything in a sub-folder.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import LongType, StructType

# Columns every file reader attaches to its rows.
FILE_NAME = "file_name"
ARRIVAL = "_arrival"  # the file's modification time (an instant)
SPLIT = "_split"  # byte offset of the file split the row was read from
POSITION = "_pos"  # increases with the row's position within its split

ARRIVAL_ORDER = [ARRIVAL, FILE_NAME, SPLIT, POSITION]


def is_visible_name(name: str | Column) -> Column:
    """True for a file name a landing reader takes (case-sensitive)."""
    name = F.col(name) if isinstance(name, str) else name
    return ~(name.startswith(".") | name.startswith("_") | name.contains("_COPYING_") | name.contains("/"))


#: Streams take a file however old its modification time is.
ANY_AGE = "36500d"


def trigger_limit(reader: DataStreamReader, max_files: int | None, max_bytes: int | str | None) -> DataStreamReader:
    """``reader`` with micro-batches of at most ``max_files`` files, or else of files of ``max_bytes`` together."""
    if max_files:
        return reader.option("maxFilesPerTrigger", str(max_files))
    return reader.option("maxBytesPerTrigger", str(max_bytes)) if max_bytes else reader


def in_folder(df: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    """Rows of a recursive scan of ``path`` whose files lie directly in it and are visible.

    Scans list recursively, since a sub-folder named ``key=value`` would otherwise make Spark
    take the folder for a partitioned table and skip the files beside it.  The filter
    reads file metadata only, so other files are never opened.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    own = re.sub("^([^:/]+):///", r"\1:/", system.makeQualified(folder).toUri().toString()).rstrip("/") + "/"
    # All paths begin with the folder's, so the length before the name tells whether a file lies directly in it.
    path, name = F.col("_metadata.file_path"), F.col("_metadata.file_name")
    slashes = F.when(path.startswith(own.partition(":")[0] + ":///"), 2).otherwise(0)
    direct = F.octet_length(path) - F.octet_length(name) - slashes == len(own.encode())
    return df.where(direct & is_visible_name(name))


def landed_between(df: DataFrame, before: Column | None = None, since: Column | None = None) -> DataFrame:
    """Rows of files modified before ``before`` and at or after ``since`` (instants).

    Applied to a fresh scan, the filter on file metadata prunes whole files before
    they are opened, in batch and in streams.
    """
    mtime = F.col("_metadata.file_modification_time")
    if before is not None:
        df = df.where(mtime < before)
    if since is not None:
        df = df.where(mtime >= since)
    return df


def file_columns(df: DataFrame) -> DataFrame:
    """Attach file name, arrival time and split offset from the scan's ``_metadata``."""
    return df.withColumns(
        {
            FILE_NAME: F.col("_metadata.file_name"),
            ARRIVAL: F.col("_metadata.file_modification_time"),
            SPLIT: F.col("_metadata.file_block_start"),
        }
    )


def with_positions(df: DataFrame) -> DataFrame:
    """Attach ``_pos``, increasing with row position inside each split.

    A batch scan uses ``monotonically_increasing_id`` (JVM side).  Streams reject
    that expression, so there an Arrow pass numbers the rows of each partition in
    scan order (record batches go through untouched, with one column added); it
    runs before any shuffle, where the order is the file's own.
    """
    if not df.isStreaming:
        return df.withColumn(POSITION, F.monotonically_increasing_id())
    schema = StructType(list(df.schema.fields)).add(POSITION, LongType(), False)

    def number(batches):
        seen = 0
        for batch in batches:
            n = batch.num_rows
            positions = pa.array(np.arange(seen, seen + n, dtype=np.int64))
            seen += n
            yield pa.RecordBatch.from_arrays([*batch.columns, positions], names=[*batch.schema.names, POSITION])

    return df.mapInArrow(number, schema)


def landing_order() -> list[str]:
    """The sort columns of arrival order attached by the file readers."""
    return list(ARRIVAL_ORDER)
