"""Headerless comma-separated usage files, read by batch or as a stream.

Fields are taken by position with a fixed schema: no header, no inference and no
quoting (quote characters are data).  Empty string fields read as ``''`` and
empty integer fields as null.  A malformed line (wrong field count, or a
non-integer in an integer field) fails the read.  The CSV parser checks only the
columns a query needs, so the reader keeps a filter over every field; the whole
line is then always parsed and checked, however the query prunes columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from runtally.schema import USAGE_SCHEMA
from runtally.sources.files import ANY_AGE, file_columns, in_folder, landed_between, trigger_limit, with_positions


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    schema: StructType = USAGE_SCHEMA,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
    max_file_age: str | None = None,
    max_bytes_per_trigger: int | str | None = None,
    positions: bool = True,
    check_all_fields: bool = True,
    landed_before: Column | None = None,
    landed_since: Column | None = None,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Rows of the CSV files in folder ``path`` with file name and arrival columns.

    ``files`` names the paths to read if not all visible ones are wanted.

    ``landed_before`` / ``landed_since`` (instants) keep only files modified before
    / at or after them; the filter reaches the file listing, so other files are
    never opened.  ``check_all_fields`` keeps a filter that makes every scan parse (and so
    validate) whole lines.  A caller that itself reads every field on one branch
    of its plan may turn it off, so that other branches parse only what they use.

    Streams take each new file once; ``max_files_per_trigger`` or else
    ``max_bytes_per_trigger`` bounds a micro-batch.
    ``max_file_age`` lets a stream skip, and forget, files with older modification times.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.schema(schema)
        .option("header", "false")
        .option("quote", "")
        .option("escape", "")
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
    )
    if streaming:
        reader = trigger_limit(reader, max_files_per_trigger, max_bytes_per_trigger).option("maxFileAge", max_file_age or ANY_AGE)
    if files is None:
        df = in_folder(reader.option("recursiveFileLookup", "true").csv(path), spark, path)
    else:
        df = reader.csv(list(files))
    df = landed_between(df, landed_before, landed_since)
    names = [f.name for f in schema.fields]
    # Always true (a 32-bit hash is at least the smallest int), but it reads every
    # field, so the scan parses and FAILFAST checks whole lines whatever is selected.
    if check_all_fields:
        df = df.where(F.hash(*[F.col(n) for n in names]) >= F.lit(-(2**31)))
    strings = {
        f.name: F.coalesce(F.col(f.name), F.lit(""))
        for f in schema.fields
        if isinstance(f.dataType, StringType)
    }
    df = file_columns(df.withColumns(strings))
    return with_positions(df) if positions else df
