"""Delivery reports agree with plain SQL."""

from __future__ import annotations

import datetime

import pytest

from runtally.plans import reports
from tests.oracle import assert_same_rows, duck, rows_of


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_late_file_report_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(rows_of(reports.late_file_report(spark, tables)), duck(tables, reports.LATE_FILE_REPORT_SQL))


def test_data_day_formats(spark):
    df = spark.createDataFrame([("2023-03-01",), ("01.03.2023",), ("",), ("2023-02-30",), ("1.3.2023",)], "d string")
    got = [r.day for r in df.select(reports.data_day("d").alias("day")).collect()]
    assert got == [datetime.date(2023, 3, 1), datetime.date(2023, 3, 1), None, None, None]
