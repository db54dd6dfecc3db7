"""A table of user totals per day and subscriber type that follows the landing CSV files.

Each micro-batch is reduced to one row per date and subscriber type before it meets the stored
table, so the work grows with the new files and with the table, not with all that has landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runtally.schema import KEY_COLUMN, MEASURE_COLUMN, TOTAL_COLUMN
from runtally.session import list_in_few_tasks
from runtally.sources.files import ARRIVAL, FILE_NAME
from runtally.streaming.jobs import csv_stream_records
from runtally.sinks.stored import StoredTables

DAY_TOTALS = "totals"
_KEYS = ["date", KEY_COLUMN]


def _wall_clock(instant: str) -> Column:
    """The UTC wall clock of an instant, free of the session's time zone."""
    seconds = (F.unix_micros(instant).cast("decimal(20,0)") / F.lit(10**6).cast("decimal(7,0)")).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def day_totals(records: DataFrame, deliveries: DataFrame | None = None) -> DataFrame:
    """One row per ``date`` and ``subscriber_type`` (exact text) of the records.

    ``total_user_count`` is null without any count.  ``last_arrived_at`` is the latest arrival of a file with
    such a row: its modification time, which file systems report in milliseconds, or ``arrived_at`` in
    ``deliveries`` (with ``file_name``) where that lists the file.
    """
    files = records.groupBy(*_KEYS, FILE_NAME).agg(
        F.sum(F.col(MEASURE_COLUMN).cast("long")).alias(TOTAL_COLUMN), F.count("*").alias("record_count"), F.max(ARRIVAL).alias(ARRIVAL)
    )
    arrived = _wall_clock(ARRIVAL)
    if deliveries is not None:
        # Merged, since a broadcast would send all deliveries through the driver with every batch.
        files = files.join(deliveries.select(FILE_NAME, "arrived_at").hint("merge"), FILE_NAME, "left")
        arrived = F.coalesce("arrived_at", arrived)
    return _summed(files.select(*_KEYS, TOTAL_COLUMN, "record_count", arrived.alias("last_arrived_at")))


def _summed(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*_KEYS).agg(
        F.sum(TOTAL_COLUMN).alias(TOTAL_COLUMN), F.sum("record_count").alias("record_count"), F.max("last_arrived_at").alias("last_arrived_at")
    )


def start_day_totals_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    *,
    deliveries: str | None = None,
    partitions: int = 1,
    trigger: dict | None = None,
    **source,
) -> StreamingQuery:
    """Start keeping ``table`` up to date with the CSV files of ``landing``, however late they land.

    Other jobs read the table with :func:`runtally.sinks.stored.read_stored`; they see a batch of files
    whole or not at all.  Each table needs a checkpoint of its own.  ``deliveries`` is the path of a Parquet table of exact arrival
    times (see :func:`day_totals`), read anew for every batch.  ``source`` takes the limits of
    :func:`runtally.streaming.jobs.csv_stream_records`.
    """

    def apply(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        store = StoredTables(session, table)
        if number <= (-1 if store.last() is None else store.last()):
            return
        before = store.read(DAY_TOTALS)
        new = day_totals(batch, session.read.parquet(deliveries) if deliveries else None)
        after = new if before is None else _summed(before.select(new.columns).union(new))
        store.apply(number, {DAY_TOTALS: after.repartition(partitions, *_KEYS).write.parquet})

    writer = csv_stream_records(spark, landing, **source).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    list_in_few_tasks(spark)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
