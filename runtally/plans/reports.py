"""Reports on how usage files were delivered.

Late deliveries are why arrival order and record-id order disagree, and so why a
record's running total depends on when its file landed.  ``late_file_report``
shows, for every CSV delivery, how many days after its newest data day it landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.sources.tables import read_table

# Data days as written by the collectors: ISO days, or day.month.year.
_ISO_DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DOTTED_DAY = r"\A[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"

# Per CSV delivery: its lines, newest data day and the days it landed after that day.
LATE_FILE_REPORT_SQL = """
WITH days AS (
  SELECT file_name,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(date, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}') THEN CAST(try_strptime(date, '%d.%m.%Y') AS DATE)
         END AS day
  FROM usage_rows),
per_file AS (SELECT file_name, COUNT(*) AS lines, MAX(day) AS newest_day FROM days GROUP BY file_name)
SELECT f.file_name, f.collector, f.arrived_at, p.lines, p.newest_day,
       CAST(date_diff('day', p.newest_day, CAST(f.arrived_at AS DATE)) AS INTEGER) AS days_late
FROM usage_files f JOIN per_file p ON f.file_name = p.file_name
WHERE f.source = 'csv'
"""


def data_day(text: str | Column) -> Column:
    """The data day of a ``date`` field (``yyyy-MM-dd`` or ``dd.MM.yyyy``), else null."""
    text = F.col(text) if isinstance(text, str) else text
    iso = F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))
    dotted = F.try_to_timestamp(text, F.lit("dd.MM.yyyy"))
    return (
        F.when(text.rlike(_ISO_DAY), iso.cast("date"))
        .when(text.rlike(_DOTTED_DAY), dotted.cast("date"))
        .cast("date")
    )


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CSV delivery with its line count, newest data day and how many days later it landed.

    One row per file: the per-file counts are partial aggregates (one small row per
    file and task) before the single shuffle, and the file catalogue is joined to
    those per-file rows, never to the records.
    """
    rows = read_table(spark, tables_dir, "usage_rows")
    files = read_table(spark, tables_dir, "usage_files").where(F.col("source") == "csv")
    per_file = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.max(data_day("date")).alias("newest_day")
    )
    report = files.select("file_name", "collector", "arrived_at").join(per_file, on="file_name", how="inner")
    return report.select(
        "file_name",
        "collector",
        "arrived_at",
        "lines",
        "newest_day",
        F.datediff(F.col("arrived_at").cast("date"), F.col("newest_day")).cast("int").alias("days_late"),
    )
