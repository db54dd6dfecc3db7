"""Comparing the two readers' running totals on one export delivered in both formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.operators.records import parse_lines
from runtally.operators.totals import Level, running_total
from runtally.plans.records import _SPLIT_SQL, _strict_int_sql
from runtally.schema import KEY_COLUMN, MEASURE_COLUMN, RECORD_COLUMNS
from runtally.sources.tables import read_table

# Per record of the export: each reader's total so far, and whether the two records agree.
SOURCE_TOTALS_PARITY_SQL = f"""
WITH s AS (SELECT record_key, {_SPLIT_SQL} AS f FROM twin_lines),
texts AS (
  SELECT record_key, CAST(f[1] AS INTEGER) AS id, f[2] AS date, f[3] AS subscriber_type, f[4] AS location, f[5] AS neighborhood,
         f[6] AS location_code, f[7] AS location_value, CAST(f[8] AS INTEGER) AS user_count
  FROM s WHERE len(f) = 8 AND {_strict_int_sql('f[1]')} AND {_strict_int_sql('f[8]')}),
c AS (SELECT *, SUM(user_count) OVER (PARTITION BY subscriber_type ORDER BY record_key) AS total FROM twin_rows),
t AS (SELECT *, SUM(user_count) OVER (PARTITION BY subscriber_type ORDER BY record_key) AS total FROM texts),
keys AS (SELECT record_key FROM twin_rows UNION SELECT record_key FROM twin_lines)
SELECT k.record_key,
       CASE WHEN c.record_key IS NULL AND t.record_key IS NULL THEN 'none'
            WHEN t.record_key IS NULL THEN 'csv_only' WHEN c.record_key IS NULL THEN 'text_only'
            WHEN (c.id, c.date, c.subscriber_type, c.location, c.neighborhood, c.location_code, c.location_value, c.user_count)
                 IS NOT DISTINCT FROM
                 (t.id, t.date, t.subscriber_type, t.location, t.neighborhood, t.location_code, t.location_value, t.user_count)
            THEN 'same' ELSE 'differs' END AS outcome,
       CAST(c.total AS BIGINT) AS csv_total, CAST(t.total AS BIGINT) AS text_total, CAST(c.total - t.total AS BIGINT) AS total_gap
FROM keys k LEFT JOIN c ON k.record_key = c.record_key LEFT JOIN t ON k.record_key = t.record_key
"""


def source_totals_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the export with both readers' running totals per subscriber type, in export order.

    ``outcome`` is ``same`` or ``differs`` for two records, ``csv_only`` or ``text_only`` for one, and
    ``none`` for a line that forms no record and has no counterpart.  The two sides meet in one
    grouping by record key.
    """
    lines = read_table(spark, tables_dir, "twin_lines")
    levels = [
        Level(group={"__block": F.floor(F.col("record_key") / 2**16)}, order=["__block"]),
        Level(group={"__wide": F.floor(F.col("__block") / 2**12)}, order=["__wide"]),
    ]

    def side(name: str, records: DataFrame) -> DataFrame:
        totals = running_total(records, KEY_COLUMN, MEASURE_COLUMN, ["record_key"], levels=levels, output="total")
        return totals.select("record_key", F.struct(*RECORD_COLUMNS).alias(f"{name}_record"), F.col("total").alias(f"{name}_total"))

    csv = side("csv", read_table(spark, tables_dir, "twin_rows").select("record_key", *RECORD_COLUMNS))
    text = side("text", parse_lines(lines, "value", on_bad="drop", passthrough=["record_key"]))
    sides = csv.unionByName(text, allowMissingColumns=True).unionByName(lines.select("record_key"), allowMissingColumns=True)
    both = sides.groupBy("record_key").agg(
        *[F.any_value(c, ignoreNulls=F.lit(True)).alias(c) for c in ("csv_record", "text_record", "csv_total", "text_total")]
    )
    outcome = (
        F.when(F.col("csv_record").isNull() & F.col("text_record").isNull(), "none")
        .when(F.col("text_record").isNull(), "csv_only")
        .when(F.col("csv_record").isNull(), "text_only")
        .when(F.col("csv_record").eqNullSafe(F.col("text_record")), "same")
        .otherwise("differs")
    )
    return both.select(
        "record_key", outcome.alias("outcome"), "csv_total", "text_total", (F.col("csv_total") - F.col("text_total")).alias("total_gap")
    )
