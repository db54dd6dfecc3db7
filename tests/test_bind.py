"""Binding positional fields to the record columns."""

from __future__ import annotations

import pytest

from runtally.operators.records import bind_columns


def test_positions_become_record_columns(spark):
    # A made-up record seen only by position, plus a null id and an empty key.
    rows = [(1, "d", "Yerli ", "L", "N", "C", "V", 5, "f.csv", 1), (None, "", "", "", "", "", "", None, "f.csv", 2)]
    df = spark.createDataFrame(
        rows,
        "_c0 int, _c1 string, _c2 string, _c3 string, _c4 string, _c5 string, _c6 string, _c7 int, "
        "file_name string, line_no long",
    )
    bound = bind_columns(df, passthrough=["file_name", "line_no"])
    assert bound.columns == [
        "id", "date", "subscriber_type", "location", "neighborhood", "location_code", "location_value",
        "user_count", "file_name", "line_no",
    ]
    got = [tuple(r) for r in bound.orderBy("line_no").collect()]
    assert got == rows


def test_too_few_positions(spark):
    df = spark.createDataFrame([(1, "d")], "_c0 int, _c1 string")
    with pytest.raises(ValueError):
        bind_columns(df)
