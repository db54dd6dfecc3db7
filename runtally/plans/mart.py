"""One clean table of daily users per Wi-Fi point and subscriber type, and reports on it.

Both landing folders bring the same kind of record, spelled in many ways and often delivered
twice.  Records that agree in all eight fields count once; days, codes and types are brought to one
form; what cannot be used is set apart with its reason.  To drop repeats, a record travels as its
cleaned fields and 128 bits of hashes over the original ones, never with its long labels, and hashes spread any
hot point over all tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runtally.functions.cleaning import WHITE_SPACE, district, point_code, subscriber_type
from runtally.functions.fields import field_count, first_field, is_strict_int
from runtally.operators.records import parse_lines
from runtally.plans.reports import data_day
from runtally.schema import RECORD_COLUMNS
from runtally.session import shared_dir
from runtally.sinks.stored import StoredTables
from runtally.sources.files import is_visible_name
from runtally.sources.tables import read_table

_POINT_DAY = ["day", "location_code", "subscriber_type"]
ALL = "all"

_SPACES = "||".join(f"chr({code})" for code in map(ord, WHITE_SPACE))
_STRIP = f"trim({{}}, {_SPACES})"
# Accepted records of both sources, repeats removed, with the earliest arrival of each.
_ACCEPTED_SQL = f"""
WITH split AS (
  SELECT file_name, CASE WHEN regexp_full_match(value, ',+') THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM usage_lines
  WHERE NOT (starts_with(file_name, '.') OR starts_with(file_name, '_') OR contains(file_name, '_COPYING_') OR contains(file_name, '/'))),
both_sources AS (
  SELECT id, date, subscriber_type, location, neighborhood, location_code, location_value, user_count, file_name FROM usage_rows
  UNION ALL
  SELECT CAST(f[1] AS INTEGER), f[2], f[3], f[4], f[5], f[6], f[7], CAST(f[8] AS INTEGER), file_name FROM split
  WHERE len(f) = 8 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[8], '[+-]?[0-9]+')
    AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[8] AS INTEGER) IS NOT NULL),
once AS (
  SELECT r.* EXCLUDE (file_name), MIN(arrived_at) AS arrived_at
  FROM both_sources r LEFT JOIN usage_files USING (file_name) GROUP BY ALL),
cleaned AS (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(date, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}') THEN CAST(try_strptime(date, '%d.%m.%Y') AS DATE) END AS day,
         upper({_STRIP.format('location_code')}) AS location_code,
         CASE translate(lower(replace({_STRIP.format('subscriber_type')}, 'İ', 'i')), 'ı', 'i')
           WHEN 'yerli' THEN 'Yerli' WHEN 'yabanci' THEN 'Yabancı' ELSE 'Bilinmiyor' END AS subscriber_type,
         upper(translate({_STRIP.format('location')}, 'iı', 'İI')) AS district, user_count, arrived_at
  FROM once),
accepted AS (SELECT * FROM cleaned WHERE day IS NOT NULL AND user_count IS NOT NULL)"""

# Users and records per day, point and subscriber type.
DAILY_USAGE_MART_SQL = f"""{_ACCEPTED_SQL}
SELECT day, location_code, subscriber_type, CAST(SUM(user_count) AS BIGINT) AS user_count, COUNT(*) AS record_count
FROM accepted GROUP BY day, location_code, subscriber_type
"""

# Days on which a point's users are at least 4 times, or at most a quarter of, the median of its 28 days before.
UNUSUAL_POINT_DAYS_SQL = f"""{_ACCEPTED_SQL},
sums AS (SELECT location_code, day, SUM(user_count) AS users FROM accepted GROUP BY ALL),
spans AS (SELECT location_code, unnest(generate_series(MIN(day), (SELECT MAX(day) FROM accepted), INTERVAL 1 DAY))::DATE AS day FROM sums GROUP BY location_code),
filled AS (SELECT location_code, day, COALESCE(users, 0)::BIGINT AS user_count FROM spans LEFT JOIN sums USING (location_code, day)),
judged AS (
  SELECT *, median(user_count) OVER w AS baseline, COUNT(*) OVER w AS days FROM filled
  WINDOW w AS (PARTITION BY location_code ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT location_code, day, user_count, baseline, CASE WHEN user_count > baseline THEN 'high' ELSE 'low' END AS direction
FROM judged
WHERE days = 28 AND abs(user_count - baseline) >= 1000
  AND ((user_count > baseline AND user_count >= 4 * baseline) OR (user_count < baseline AND 4 * user_count <= baseline))
"""

# Monthly users and active points per district and type with subtotals, and the same month a year earlier.
MONTHLY_DISTRICT_REPORT_SQL = f"""{_ACCEPTED_SQL},
months AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month,
         CASE WHEN GROUPING(district) = 1 THEN 'all' ELSE district END AS district,
         CASE WHEN GROUPING(subscriber_type) = 1 THEN 'all' ELSE subscriber_type END AS subscriber_type,
         CAST(SUM(user_count) AS BIGINT) AS user_count, COUNT(DISTINCT location_code) AS point_count
  FROM accepted
  GROUP BY GROUPING SETS ((date_trunc('month', day), district, subscriber_type), (date_trunc('month', day), district),
                          (date_trunc('month', day), subscriber_type), (date_trunc('month', day))))
SELECT m.*, b.user_count AS year_before
FROM months m LEFT JOIN months b
  ON b.month = m.month - INTERVAL 1 YEAR AND b.district = m.district AND b.subscriber_type = m.subscriber_type
"""

# Monthly figures that records arriving from the 10th of the next month on have changed.
MONTH_CLOSE_CORRECTIONS_SQL = f"""{_ACCEPTED_SQL},
timed AS (
  SELECT *, CAST(date_trunc('month', day) AS DATE) AS month,
         arrived_at >= date_trunc('month', day) + INTERVAL 1 MONTH + INTERVAL 9 DAY AS late
  FROM accepted)
SELECT month, location_code, subscriber_type, CAST(SUM(user_count) FILTER (NOT late) AS BIGINT) AS published_count,
       CAST(SUM(user_count) AS BIGINT) AS corrected_count, COUNT(*) FILTER (late) AS late_records
FROM timed GROUP BY month, location_code, subscriber_type HAVING COUNT(*) FILTER (late) > 0
"""


def usage_records(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """The records of both sources: typed ``rows``, and the valid ones among the text ``lines`` of visible files."""
    visible = lines.where(is_visible_name("file_name"))
    parsed = parse_lines(visible, "value", passthrough=["file_name"])
    return rows.select(*RECORD_COLUMNS, "file_name").union(parsed)


def accepted_records(records: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Each usable record once: ``day``, ``location_code``, ``subscriber_type``, ``district``, ``user_count``.

    Records without a real day or a count are left out.  With ``files`` (``file_name``,
    ``arrived_at``), ``arrived_at`` is the earliest arrival of a file that holds the record.
    """
    cleaned = [
        data_day("date").alias("day"), point_code("location_code").alias("location_code"),
        subscriber_type("subscriber_type").alias("subscriber_type"), district("location").alias("district"), "user_count",
    ]
    original = [*RECORD_COLUMNS, F.col("id").isNull()]
    hashes = [F.xxhash64(F.lit(seed), *original).alias(f"__hash{seed}") for seed in (1, 2)]
    usable = records.select(*cleaned, *hashes, "file_name").where("day is not null and user_count is not null")
    fields = [c for c in usable.columns if c != "file_name"]
    if files is None:
        return usable.select(fields).distinct().drop("__hash1", "__hash2")
    timed = usable.join(files.select("file_name", "arrived_at"), "file_name", "left")
    return timed.groupBy(fields).agg(F.min("arrived_at").alias("arrived_at")).drop("__hash1", "__hash2")


def rejected_records(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Every record or line that the mart cannot use: ``file_name``, ``value`` (its fields or the line) and ``reason``.

    Reasons: ``field_count``, ``id`` and ``user_count`` for lines that form no record, ``date`` and ``user_count`` for
    records without a real day or without a count.  Hidden files are not read, so their lines are not here.
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in RECORD_COLUMNS]
    no_day = F.when(data_day("date").isNull(), "date")
    bad_rows = rows.select("file_name", F.concat_ws(",", *fields).alias("value"), F.coalesce(no_day, F.when(F.col("user_count").isNull(), "user_count")).alias("reason"))
    line = F.col("value")
    last = F.substring_index(F.rtrim(line, F.lit(",")), ",", -1)
    date = F.substring_index(F.substring_index(line, ",", 2), ",", -1)
    reason = (
        F.when(field_count(line) != len(RECORD_COLUMNS), "field_count").when(~is_strict_int(first_field(line)), "id")
        .when(~is_strict_int(last), "user_count").when(data_day(date).isNull(), "date")
    )
    bad_lines = lines.where(is_visible_name("file_name")).select("file_name", "value", reason.alias("reason"))
    return bad_rows.union(bad_lines).where("reason is not null")


def point_days(accepted: DataFrame) -> DataFrame:
    """Users and records per day, point and subscriber type."""
    return accepted.groupBy(*_POINT_DAY).agg(F.sum(F.col("user_count").cast("long")).alias("user_count"), F.count("*").alias("record_count"))


def build_daily_mart(rows: DataFrame, lines: DataFrame, output: str) -> None:
    """Write the tables ``mart``, partitioned by month, and ``rejected`` to ``output``, replacing those of an earlier run.

    ``rows`` are typed records and ``lines`` text lines (``value``), both with their ``file_name``, as the readers of
    landing folders or the tables give them.  Both tables appear in one step; readers take them with
    :func:`runtally.sinks.stored.read_stored`, and those that still read the run before are not disturbed.
    """
    store = StoredTables(rows.sparkSession, output)
    mart = point_days(accepted_records(usage_records(rows, lines))).withColumn("month", F.date_format("day", "yyyy-MM"))
    rejected = rejected_records(rows, lines)
    last = store.last()
    store.apply(0 if last is None else last + 1, {
        "mart": mart.hint("rebalance", "month").write.partitionBy("month").parquet,
        "rejected": rejected.write.parquet,
    })


def daily_usage_mart(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The daily mart of both sources, built in ``output`` (default: a new folder below the shared one)."""
    output = output or f"{shared_dir(spark)}/daily-usage-{uuid.uuid4().hex[:12]}"
    build_daily_mart(read_table(spark, tables_dir, "usage_rows"), read_table(spark, tables_dir, "usage_lines"), output)
    return StoredTables(spark, output).read("mart").drop("month")


def _accepted(spark: SparkSession, tables_dir: str, timed: bool = False) -> DataFrame:
    records = usage_records(read_table(spark, tables_dir, "usage_rows"), read_table(spark, tables_dir, "usage_lines"))
    return accepted_records(records, read_table(spark, tables_dir, "usage_files") if timed else None)


def find_unusual_days(mart: DataFrame, window: int = 28, factor: float = 4, min_gap: float = 1000) -> DataFrame:
    """Days on which a point had at least ``factor`` times, or at most one ``factor``-th of, its usual users.

    Usual is the median of its ``window`` calendar days before, where days without records count 0; a day with fewer days
    before it is not judged.  A point's days run from its first to the latest of any point.  ``min_gap`` is the least
    difference that counts.  One task sorts at most one point's calendar days.
    """
    per_day = mart.groupBy("location_code", "day").agg(F.sum("user_count").alias("user_count"))
    latest = mart.agg(F.max("day").alias("latest"))
    spans = per_day.groupBy("location_code").agg(F.min("day").alias("first")).crossJoin(F.broadcast(latest))
    days = spans.select("location_code", F.explode(F.sequence("first", "latest")).alias("day"))
    filled = days.join(per_day, ["location_code", "day"], "left").select("location_code", "day", F.coalesce("user_count", F.lit(0).cast("long")).alias("user_count"))
    before = F.array_sort(F.collect_list("user_count").over(Window.partitionBy("location_code").orderBy("day").rowsBetween(-window, -1)))
    middle = F.get("before", F.lit((window - 1) // 2)) + F.get("before", F.lit(window // 2))
    judged = filled.withColumn("before", before).where(F.size("before") == window).withColumn("baseline", middle / F.lit(2.0))
    count, usual = F.col("user_count"), F.col("baseline")
    direction = F.when((count > usual) & (count >= factor * usual), "high").when((count < usual) & (count * factor <= usual), "low")
    found = judged.withColumn("direction", direction).where(F.col("direction").isNotNull() & (F.abs(count - usual) >= min_gap))
    return found.select("location_code", "day", "user_count", "baseline", "direction")


def unusual_point_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a point of either source had far more or far fewer users than usual."""
    return find_unusual_days(point_days(_accepted(spark, tables_dir)))


def monthly_district_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly users and active points per district and subscriber type, with subtotals and the year before.

    ``all`` stands for every district, every type or both.  The records are first reduced to one row per month, district,
    type and point, which is all that the subtotals read.
    """
    points = _accepted(spark, tables_dir).groupBy(F.trunc("day", "month").alias("month"), "district", "subscriber_type", "location_code").agg(
        F.sum(F.col("user_count").cast("long")).alias("users")
    )
    month, kind, place = F.col("month"), F.col("subscriber_type"), F.col("district")
    summed = points.groupingSets([[month, place, kind], [month, place], [month, kind], [month]], month, place, kind).agg(
        F.sum("users").alias("user_count"), F.count_distinct("location_code").alias("point_count"),
        F.grouping("district").alias("all_places"), F.grouping("subscriber_type").alias("all_kinds"),
    )

    def named(column: str, subtotal: str) -> Column:
        return F.when(F.col(subtotal) == 1, ALL).otherwise(F.col(column)).alias(column)

    report = summed.select("month", named("district", "all_places"), named("subscriber_type", "all_kinds"), "user_count", "point_count")
    before = report.select(F.add_months("month", 12).alias("month"), "district", "subscriber_type", F.col("user_count").alias("year_before"))
    return report.join(before, ["month", "district", "subscriber_type"], "left")


def month_close_corrections(spark: SparkSession, tables_dir: str, close_day: int = 10) -> DataFrame:
    """Monthly figures that changed after the month was published on day ``close_day`` of the next one."""
    if not 1 <= close_day <= 28:
        raise ValueError(f"close_day must be from 1 to 28, not {close_day}")
    month = F.trunc("day", "month")
    published = F.date_add(F.add_months(month, 1), close_day - 1).cast("timestamp_ntz")
    users = F.col("user_count").cast("long")
    late = F.col("arrived_at") >= published
    monthly = _accepted(spark, tables_dir, timed=True).groupBy(month.alias("month"), "location_code", "subscriber_type").agg(
        F.sum(F.when(~late, users)).alias("published_count"), F.sum(users).alias("corrected_count"), F.count_if(late).alias("late_records")
    )
    return monthly.where("late_records > 0")
