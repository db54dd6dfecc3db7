"""What late and repeated deliveries do to the running totals.

A running total follows the order in which files land.  A late file is therefore missing from the
totals of newer days that landed before it, and a file delivered twice counts twice.  Both reports
first reduce the records to one row per file and subscriber type; everything after that moves
only those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runtally.plans.reports import data_day
from runtally.schema import KEY_COLUMN, MEASURE_COLUMN, RECORD_COLUMNS
from runtally.sources.tables import read_table

# Per late file and subscriber type: the rows of newer days that landed before it, what their totals
# lack of the file, and what the file's own totals hold of them.
LATE_FILE_IMPACT_SQL = """
WITH days AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
                 WHEN regexp_full_match(date, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}') THEN CAST(try_strptime(date, '%d.%m.%Y') AS DATE) END AS day
  FROM usage_rows),
files AS (SELECT file_name, MAX(day) AS data_day FROM days GROUP BY file_name HAVING MAX(day) IS NOT NULL),
sums AS (
  SELECT r.file_name, r.subscriber_type, f.data_day, u.arrived_at, COUNT(*) AS n, COALESCE(SUM(r.user_count), 0) AS users
  FROM usage_rows r JOIN files f USING (file_name) JOIN usage_files u USING (file_name) GROUP BY ALL)
SELECT a.file_name, a.subscriber_type, a.data_day,
       CAST(date_diff('day', a.data_day, CAST(a.arrived_at AS DATE)) AS INTEGER) AS days_late,
       CAST(COALESCE(SUM(b.n), 0) AS BIGINT) AS rows_short, CAST(a.users AS BIGINT) AS total_short,
       CAST(COALESCE(SUM(b.users), 0) AS BIGINT) AS total_over
FROM sums a LEFT JOIN sums b
  ON a.subscriber_type = b.subscriber_type AND b.data_day > a.data_day
 AND (b.arrived_at, b.file_name) < (a.arrived_at, a.file_name)
WHERE date_diff('day', a.data_day, CAST(a.arrived_at AS DATE)) > 1
GROUP BY a.file_name, a.subscriber_type, a.data_day, a.arrived_at, a.users
"""

# Per repeated file and subscriber type: the first file with the same lines, and the users counted again.
REDELIVERY_IMPACT_SQL = """
WITH contents AS (
  SELECT file_name, list({'l': line_no, 'a': id, 'b': date, 'c': subscriber_type, 'd': location, 'e': neighborhood,
                          'f': location_code, 'g': location_value, 'h': user_count} ORDER BY line_no) AS content
  FROM usage_rows GROUP BY file_name),
firsts AS (
  SELECT file_name, first_value(file_name) OVER (PARTITION BY content ORDER BY arrived_at, file_name) AS original_file_name
  FROM contents JOIN usage_files USING (file_name))
SELECT r.file_name, r.subscriber_type, f.original_file_name, COUNT(*) AS row_count,
       CAST(COALESCE(SUM(r.user_count), 0) AS BIGINT) AS extra_users
FROM usage_rows r JOIN firsts f USING (file_name)
WHERE f.file_name <> f.original_file_name
GROUP BY r.file_name, r.subscriber_type, f.original_file_name
"""


def _users() -> Column:
    return F.coalesce(F.sum(F.col(MEASURE_COLUMN).cast("long")), F.lit(0)).alias("users")


def late_file_impact(spark: SparkSession, tables_dir: str, late_after: int = 1) -> DataFrame:
    """How far each late file moved the running totals, compared with placing it by its data day.

    A file is late if it landed more than ``late_after`` days after its newest data day.  Each late
    file looks up, for every newer day, what had landed of that day before it: a running
    sum per subscriber type and day answers all look-ups of that day in one sorted pass, so
    files are never compared with each other.
    """
    sums = read_table(spark, tables_dir, "usage_rows").groupBy("file_name", KEY_COLUMN).agg(
        F.count(F.lit(1)).alias("n"), _users(), F.max(data_day("date")).alias("newest")
    )
    sums = sums.withColumn("data_day", F.max("newest").over(Window.partitionBy("file_name"))).where("data_day is not null")
    files = read_table(spark, tables_dir, "usage_files").select("file_name", "arrived_at")
    sums = sums.join(files, "file_name")

    late = F.datediff(F.col("arrived_at").cast("date"), F.col("data_day"))
    late_files = sums.where(late > late_after).select(
        KEY_COLUMN, "arrived_at", "file_name", F.struct("data_day", late.alias("days_late"), "users").alias("late")
    )
    # One row per type and calendar day, however many files there are.
    days = sums.groupBy(F.col(KEY_COLUMN).alias("type"), F.col("data_day").alias("day")).agg(F.min("arrived_at").alias("first"))
    newer = (F.col(KEY_COLUMN) == F.col("type")) & (F.col("day") > F.col("late.data_day")) & (F.col("first") <= F.col("arrived_at"))
    lookups = late_files.join(days, newer, "left").select(
        KEY_COLUMN, "day", "arrived_at", "file_name", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("users"), "late"
    )
    landed = sums.select(
        KEY_COLUMN, F.col("data_day").alias("day"), "arrived_at", "file_name", "n", "users",
        F.lit(None).cast(late_files.schema["late"].dataType).alias("late"),
    )
    before = Window.partitionBy(KEY_COLUMN, "day").orderBy("arrived_at", "file_name").rowsBetween(Window.unboundedPreceding, 0)
    found = landed.union(lookups).select(
        "file_name", KEY_COLUMN, "late", F.sum("n").over(before).alias("n"), F.sum("users").over(before).alias("over")
    )
    return found.where("late is not null").groupBy("file_name", KEY_COLUMN, "late").agg(
        F.sum("n").alias("rows_short"), F.sum("over").alias("total_over")
    ).select(
        "file_name", KEY_COLUMN, "late.data_day", "late.days_late", "rows_short", F.col("late.users").alias("total_short"), "total_over"
    )


def redelivery_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that repeat an earlier delivery line by line, and the users they count again per subscriber type.

    Files are compared by 128 bits of hashes over their numbered lines and by their number of
    lines; the hashes of a file's lines combine in any order, so its lines are never gathered.
    """
    line = ["line_no", *RECORD_COLUMNS, *[F.col(c).isNull() for c in RECORD_COLUMNS]]
    sums = read_table(spark, tables_dir, "usage_rows").groupBy("file_name", KEY_COLUMN).agg(
        F.count(F.lit(1)).alias("row_count"),
        _users(),
        F.bit_xor(F.xxhash64(F.lit(1), *line)).alias("one"),
        F.bit_xor(F.xxhash64(F.lit(2), *line)).alias("two"),
    )
    contents = sums.groupBy("file_name").agg(
        F.struct(F.sum("row_count").alias("lines"), F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two")).alias("content")
    )
    files = read_table(spark, tables_dir, "usage_files").select("file_name", "arrived_at")
    contents = contents.join(files, "file_name")
    firsts = contents.groupBy("content").agg(F.min(F.struct("arrived_at", "file_name"))["file_name"].alias("original_file_name"))
    repeated = contents.join(firsts, "content").where("file_name <> original_file_name").select("file_name", "original_file_name")
    return sums.join(repeated, "file_name").select(
        "file_name", KEY_COLUMN, "original_file_name", "row_count", F.col("users").alias("extra_users")
    )
