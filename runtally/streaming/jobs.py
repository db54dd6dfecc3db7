"""The usage jobs as streams over landing folders.

Each stream takes every new file of its landing folder once (in order of
landing), keeps each key's total in a stored table, and adds labelled lines to hourly
folders, exactly once across restarts (see :mod:`runtally.streaming.totals`).  ``trigger`` picks the mode: the default
``{"availableNow": True}`` reads the files present at start and stops;
``{"processingTime": "10 seconds"}`` keeps running and picks up files as they land.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runtally.operators.landing import landing_levels
from runtally.operators.records import parse_lines
from runtally.operators.totals import running_total
from runtally.schema import KEY_COLUMN, MEASURE_COLUMN, RECORD_COLUMNS
from runtally.sources.csv import read_csv
from runtally.session import list_in_few_tasks
from runtally.sources.files import ARRIVAL, FILE_NAME, POSITION, SPLIT, trigger_limit
from runtally.sources.text import read_lines
from runtally.streaming.totals import DEFAULT_PARTITIONS, TotalledOutput, start_line_stream, start_total_stream

# Bounds a micro-batch by its size: collectors' files are small, and a bound on their number
# would spend most of the time on the fixed cost of many small batches.
DEFAULT_MAX_BYTES_PER_TRIGGER = 1 << 30
# Files land with their delivery time as modification time, which may be far in
# the past; the stream source must not age them out.
DEFAULT_MAX_FILE_AGE = "36500d"


def csv_stream_records(
    spark: SparkSession,
    landing: str,
    *,
    max_files_per_trigger: int | None = None,
    max_file_age: str = DEFAULT_MAX_FILE_AGE,
    max_bytes_per_trigger: int | str = DEFAULT_MAX_BYTES_PER_TRIGGER,
    landed_since=None,
) -> DataFrame:
    """Typed records of new CSV files; the stream jobs render every field, so each
    line is parsed and checked whole without the reader's extra guard."""
    return read_csv(
        spark,
        landing,
        streaming=True,
        check_all_fields=False,
        max_files_per_trigger=max_files_per_trigger,
        max_bytes_per_trigger=max_bytes_per_trigger,
        max_file_age=max_file_age,
        positions=False,
        landed_since=landed_since,
    )


def text_stream_records(
    spark: SparkSession,
    landing: str,
    *,
    on_bad: str = "drop",
    max_files_per_trigger: int | None = None,
    max_file_age: str = DEFAULT_MAX_FILE_AGE,
    max_bytes_per_trigger: int | str = DEFAULT_MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    lines = read_lines(
        spark,
        landing,
        streaming=True,
        max_files_per_trigger=max_files_per_trigger,
        max_bytes_per_trigger=max_bytes_per_trigger,
        max_file_age=max_file_age,
        positions=False,
    )
    return parse_lines(lines, "value", on_bad=on_bad, passthrough=[FILE_NAME, ARRIVAL, SPLIT])


def start_csv_usage_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    max_file_age: str = DEFAULT_MAX_FILE_AGE,
    max_bytes_per_trigger: int | str = DEFAULT_MAX_BYTES_PER_TRIGGER,
    **options,
) -> StreamingQuery:
    """Start the CSV usage job as a stream.

    A micro-batch takes files of at most ``max_bytes_per_trigger`` bytes together, or at most
    ``max_files_per_trigger`` files when that is given.  ``options`` are those of
    :func:`runtally.streaming.totals.start_line_stream`: ``key``, ``trigger``, ``initial``,
    ``partitions``, ``max_part_bytes``, ``bucket_tz`` and ``name``.

    ``max_file_age`` bounds how far a new file's modification time may lag behind
    the newest one seen; the source forgets older files, which keeps its log of
    seen files small on a folder that grows for years.
    """
    records = csv_stream_records(
        spark,
        landing,
        max_files_per_trigger=max_files_per_trigger,
        max_file_age=max_file_age,
        max_bytes_per_trigger=max_bytes_per_trigger,
    )
    return start_line_stream(records, output, checkpoint, **options)


def start_text_usage_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    max_file_age: str = DEFAULT_MAX_FILE_AGE,
    max_bytes_per_trigger: int | str = DEFAULT_MAX_BYTES_PER_TRIGGER,
    **options,
) -> StreamingQuery:
    """Start the lenient text usage job as a stream: invalid lines are dropped.

    The arguments are those of :func:`start_csv_usage_stream`.
    """
    records = text_stream_records(
        spark,
        landing,
        max_files_per_trigger=max_files_per_trigger,
        max_file_age=max_file_age,
        max_bytes_per_trigger=max_bytes_per_trigger,
    )
    return start_line_stream(records, output, checkpoint, **options)


def start_csv_row_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    max_file_age: str = DEFAULT_MAX_FILE_AGE,
) -> StreamingQuery:
    """Copy the typed rows of each new CSV file once into Parquet files under ``output``."""
    rows = read_csv(
        spark,
        landing,
        streaming=True,
        max_files_per_trigger=max_files_per_trigger,
        max_bytes_per_trigger=DEFAULT_MAX_BYTES_PER_TRIGGER,
        max_file_age=max_file_age,
        positions=False,
    ).select(*RECORD_COLUMNS, FILE_NAME)
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", output).option("checkpointLocation", checkpoint)
    list_in_few_tasks(spark)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_dual_usage_stream(
    spark: SparkSession, csv_landing: str, text_landing: str, csv_output: str, text_output: str, checkpoint: str, **options
) -> list[StreamingQuery]:
    """Start both usage streams, each with its own totals, output and part of ``checkpoint``.

    Hidden, half-copied and sub-folder files are skipped in both landing folders.  ``options`` go to both
    streams; pass the result to :func:`run_together` to wait for them.
    """
    checkpoint = checkpoint.rstrip("/")
    csv = start_csv_usage_stream(spark, csv_landing, csv_output, f"{checkpoint}/csv", **options)
    try:
        return [csv, start_text_usage_stream(spark, text_landing, text_output, f"{checkpoint}/text", **options)]
    except Exception:
        csv.stop()
        raise


def run_together(spark: SparkSession, queries: Sequence[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Wait for every query to end; if one fails, stop the others and raise its error.

    Only the given queries are watched (not the session's other streams, nor
    failures they had earlier).
    """
    running = list(queries)
    try:
        while True:
            for query in running:
                if not query.isActive and query.exception() is not None:
                    raise query.exception()
            active = [query for query in running if query.isActive]
            if not active:
                return
            active[0].awaitTermination(poll_seconds)
    finally:
        for query in running:
            if query.isActive:
                query.stop()


def start_row_total_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    *,
    schema,
    key=KEY_COLUMN,
    value: str = MEASURE_COLUMN,
    within_file: Sequence[str] = ("file_name", "line_no"),
    max_files_per_trigger: int | None = None,
    max_file_age: str = DEFAULT_MAX_FILE_AGE,
    partitions: int = DEFAULT_PARTITIONS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Stream a folder of Parquet record files, adding each record's running total per ``key``.

    Files are taken in landing order.  Within one moment of landing, rows follow ``within_file``, whose
    first column cuts them into the blocks that are totalled side by side.  The records and their
    totals are added as Parquet files to ``output``.
    """
    stream = (
        trigger_limit(spark.readStream.schema(schema), max_files_per_trigger, DEFAULT_MAX_BYTES_PER_TRIGGER)
        .option("maxFileAge", max_file_age)
        .parquet(landing)
        .withColumn(ARRIVAL, F.col("_metadata.file_modification_time"))
    )
    levels = landing_levels([ARRIVAL, within_file[0]])

    def total(rows: DataFrame, before: DataFrame | None) -> DataFrame:
        totals = running_total(rows, key, value, [ARRIVAL, *within_file], levels=levels, initial=before)
        return totals.drop(ARRIVAL, POSITION)

    keys = [key] if isinstance(key, str) else list(key)
    result = TotalledOutput(output, checkpoint, total, lambda rows, path: rows.write.parquet(path), keys, value, partitions=partitions)
    return start_total_stream(stream, result, trigger)
