"""Line splitting, strict integers and the two readers' verdicts on dirty lines."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from runtally.functions.fields import field_count, is_strict_int, wrap_int32
from runtally.operators.records import classify_readers, field_count_guard, parse_lines

# Each line with how the line-splitting reader and the CSV reader treat it.
# The lines are made up for the test.
DIRTY = [
    ("1,d,k,l,n,c,v,5", "record", "record"),
    ("1,d,k,l,n,c,v,5,,", "record", "error"),
    ("1,d,,l,n,c,v,5", "record", "record"),
    ("+1,d,k,l,n,c,v,-5", "record", "record"),
    ('1,d,k,"l",n,c,v,5', "record", "record"),
    ("1,d,k,l,n,c,v,", "all_null", "record"),
    ("1,d,k", "all_null", "error"),
    ("1,d,k,l,n,c,v,5,x", "all_null", "error"),
    ('1,d,k,"l,m",n,c,v,5', "all_null", "error"),
    (",,,,,,,", "all_null", "record"),
    ("", "all_null", "skipped"),
    ("   ", "all_null", "skipped"),
    (",d,k,l,n,c,v,5", "error", "record"),
    ("1,d,k,l,n,c,v, 5", "error", "error"),
    ("1,d,k,l,n,c,v,5\t", "error", "error"),
    ("1,d,k,l,n,c,v,5.0", "error", "error"),
    ("1,d,k,l,n,c,v,2147483648", "error", "error"),
    ("1,d,k,l,n,c,v,-2147483648", "record", "record"),
    ("007,d,k,l,n,c,v,0005", "record", "record"),
    ("id,date,type,loc,hood,code,val,count", "error", "error"),
    ("1,d,k,l,n,c,v,٥", "error", "error"),
]


@pytest.fixture(scope="module")
def dirty(spark):
    rows = [(f"f{i}", i, line) for i, (line, _, _) in enumerate(DIRTY)]
    return spark.createDataFrame(rows, "file_name string, line_no long, value string")


def test_field_counts(spark):
    cases = {"": 1, ",,,,,,,": 0, "1,d,k,l,n,c,v,5,,": 8, "1,d,k,l,n,c,v,": 7, "   ": 1, ",a": 2, "a": 1}
    df = spark.createDataFrame([(k,) for k in cases], "value string")
    got = {r.value: r.n for r in df.select("value", field_count("value").alias("n")).collect()}
    assert got == cases


def test_strict_int(spark):
    cases = {"12": True, "+12": True, "-5": True, "007": True, " 5": False, "5 ": False, "5.0": False,
             "": False, "+": False, "2147483647": True, "2147483648": False, "-2147483649": False, "1e3": False}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ok for r in df.select("t", is_strict_int("t").alias("ok")).collect()}
    assert got == cases


def test_wrap_int32(spark):
    df = spark.createDataFrame([(2147483647,), (2147483648,), (-2147483649,), (None,), (4294967296 * 3 + 5,)], "t long")
    assert [r.w for r in df.select(wrap_int32("t").alias("w")).collect()] == [2147483647, -2147483648, 2147483647, None, 5]


def test_reader_verdicts(dirty):
    got = {r.line_no: (r.text_outcome, r.csv_outcome) for r in classify_readers(dirty).collect()}
    assert got == {i: (t, c) for i, (_, t, c) in enumerate(DIRTY)}


def test_parse_drop_keeps_only_records(dirty):
    kept = {r.line_no for r in parse_lines(dirty, on_bad="drop").collect()}
    assert kept == {i for i, (_, t, _) in enumerate(DIRTY) if t == "record"}


def test_parse_values(spark):
    df = spark.createDataFrame([("f", 1, '+12,d, k ,"l",,c,v,-5,,')], "file_name string, line_no long, value string")
    (row,) = parse_lines(df).collect()
    assert (row.id, row.subscriber_type, row.location, row.neighborhood, row.user_count) == (12, " k ", '"l"', "", -5)
    assert (row.file_name, row.line_no) == ("f", 1)


def test_parse_null_policy(dirty):
    wrong_length = [i for i, (_, t, _) in enumerate(DIRTY) if t == "all_null"]
    only_shape = dirty.where(F.col("line_no").isin(wrong_length + [0]))
    rows = {r.line_no: r for r in parse_lines(only_shape, on_bad="null").collect()}
    assert rows[0].id == 1
    for i in wrong_length:
        assert all(rows[i][c] is None for c in ("id", "date", "subscriber_type", "user_count"))


def test_parse_fail_raises(dirty):
    with pytest.raises(Exception, match="invalid usage line"):
        parse_lines(dirty, on_bad="fail").collect()


def test_field_count_guard(dirty):
    got = {r.line_no: r.field_count for r in field_count_guard(dirty).collect()}
    assert set(got) == {i for i, (_, t, _) in enumerate(DIRTY) if t == "all_null"}
    assert got[9] == 0 and got[10] == 1 and got[5] == 7


def test_csv_reader_agrees_with_verdicts(spark, scratch):
    """Spark's CSV reader (as configured by read_csv) on each dirty line, one file per line."""
    from runtally.sources.csv import read_csv

    for i, (line, _, csv_outcome) in enumerate(DIRTY):
        if "٥" in line:
            # The report counts only ASCII digits; Spark's CSV parser also accepts
            # other Unicode digits, as Java's integer parsing does.
            csv_outcome = "record"
        folder = os.path.join(scratch, f"l{i}")
        os.makedirs(folder)
        with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
            f.write(line + "\n")
        try:
            n = read_csv(spark, folder, positions=False).select("id").count()
            outcome = "record" if n == 1 else "skipped"
        except Exception:
            outcome = "error"
        assert outcome == csv_outcome, (line, outcome)
