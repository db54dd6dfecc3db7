"""Late and repeated deliveries, and the two readers' totals, agree with plain SQL."""

from __future__ import annotations

import os

import pytest

from runtally.plans import deliveries, parity
from tests.oracle import assert_same_rows, duck, rows_of


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (deliveries.late_file_impact, deliveries.LATE_FILE_IMPACT_SQL),
        (deliveries.redelivery_impact, deliveries.REDELIVERY_IMPACT_SQL),
        (parity.source_totals_parity, parity.SOURCE_TOTALS_PARITY_SQL),
    ],
)
def test_matches_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(rows_of(query(spark, tables)), duck(tables, sql))


def test_late_file_by_hand(spark, scratch):
    """Made-up deliveries: day 1 lands after days 2 and 3, of which one record has no count."""
    rows = [
        ("day2", 1, "2023-01-02", "Yerli", 10), ("day3", 1, "03.01.2023", "Yerli", 5), ("day3", 2, "2023-01-03", "Yerli", None),
        ("day1", 1, "2023-01-01", "Yerli", 7), ("day1", 2, "", "Yabancı", 2), ("day4", 1, "2023-01-04", "Yerli", 100),
    ]
    landed = [("day2", "2023-01-02 20:00:00"), ("day3", "2023-01-03 20:00:00"), ("day1", "2023-01-04 08:00:00"), ("day4", "2023-01-04 20:00:00")]
    table = spark.createDataFrame(rows, "file_name string, line_no long, date string, subscriber_type string, user_count int")
    table.write.parquet(os.path.join(scratch, "usage_rows.parquet"))
    files = spark.createDataFrame(landed, "file_name string, arrived_at string").selectExpr("file_name", "cast(arrived_at as timestamp_ntz) arrived_at")
    files.write.parquet(os.path.join(scratch, "usage_files.parquet"))
    got = {(r.file_name, r.subscriber_type): (r.days_late, r.rows_short, r.total_short, r.total_over) for r in deliveries.late_file_impact(spark, scratch).collect()}
    assert got == {("day1", "Yerli"): (3, 3, 7, 15), ("day1", "Yabancı"): (3, 0, 2, 0)}
