"""Batch jobs over landing folders: output lines, buckets and all-or-nothing commits."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from runtally import fs
from runtally.functions.lines import bucket_of
from runtally.sinks.text import read_written_lines, write_lines
from tests.helpers import CLEAN_LINES, land

# 2021-03-01 10:15:00 UTC and 2021-03-02 23:59:00 UTC
T1, T2 = 1614593700, 1614729540


def expected_lines(totals):
    out = []
    for line, total in zip(CLEAN_LINES, totals):
        i, d, k, loc, hood, code, val, n = line.split(",")
        out.append(
            f"IbbWifi(id={i}, date={d}, subscriberType={k}, location={loc}, neighborHood={hood}, "
            f"locationCode={code}, locationValue={val}, userCount={n}, totalUserCount={total})"
        )
    return out


def two_files(folder):
    land(folder, "f2.csv", CLEAN_LINES[4:], mtime=T2)
    land(folder, "f1.csv", CLEAN_LINES[:4], mtime=T1)


def test_text_parts_roll_by_size(spark, scratch):
    lines = spark.range(5000).selectExpr("repeat(id, 3) value")
    write_lines(lines.coalesce(1), os.path.join(scratch, "out"), bucket=None, max_part_bytes=8000)
    sizes = [os.path.getsize(os.path.join(scratch, "out", n)) for n in os.listdir(os.path.join(scratch, "out")) if n.startswith("part")]
    assert max(sizes) <= 8000 + 13 and len(sizes) == -(-sum(sizes) // 8000)
    got = read_written_lines(spark, os.path.join(scratch, "out"), bucket=False)
    assert sorted(r.value for r in got.collect()) == sorted(r.value for r in lines.collect())


def test_hours_do_not_depend_on_the_session_clock(spark):
    """The hours around both clock changes of New York, of which its clock skips one and repeats one."""
    instants = [1710053999, 1710054000, 1710057600, 1730608200, 1730611800, 1730615400]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(s,) for s in instants], "s long").select(bucket_of(F.timestamp_seconds("s")).alias("b"))
        got = [r.b for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2024-03-10--06", "2024-03-10--07", "2024-03-10--08", "2024-11-03--04", "2024-11-03--05", "2024-11-03--06"]
