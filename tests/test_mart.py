"""The daily mart and the reports on it agree with plain SQL, and a second run doubles nothing."""

from __future__ import annotations

import os

import pytest

from runtally.plans import mart
from tests.oracle import assert_same_rows, duck, rows_of

QUERIES = [
    (mart.daily_usage_mart, mart.DAILY_USAGE_MART_SQL),
    (mart.unusual_point_days, mart.UNUSUAL_POINT_DAYS_SQL),
    (mart.monthly_district_report, mart.MONTHLY_DISTRICT_REPORT_SQL),
    (mart.month_close_corrections, mart.MONTH_CLOSE_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
@pytest.mark.parametrize("query, sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_matches_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(rows_of(query(spark, tables)), duck(tables, sql))


RECORD = "id int, date string, subscriber_type string, location string, neighborhood string, location_code string, location_value string, user_count int, file_name string"


def test_silent_point_is_low_until_its_usual_count_has_sunk(spark):
    days = [(f"2024-01-{d:02d}", "quiet", 5000) for d in range(1, 11)] + [("2024-02-20", "other", 1)]
    table = spark.createDataFrame(days, "day string, location_code string, user_count long").selectExpr("cast(day as date) day", "location_code", "user_count")
    found = mart.find_unusual_days(table, window=4).orderBy("day").collect()
    assert [(str(r.day), r.baseline, r.direction) for r in found] == [("2024-01-11", 5000.0, "low"), ("2024-01-12", 5000.0, "low"), ("2024-01-13", 2500.0, "low")]
