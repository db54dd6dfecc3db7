"""File readers: visible files, typed CSV, line order and arrival columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from runtally.sources.csv import read_csv
from runtally.sources.files import ARRIVAL, landing_order
from tests.helpers import CLEAN_LINES, land


def test_csv_typed(spark, scratch):
    land(scratch, "a.csv", CLEAN_LINES + [",d,,l,n,c,v,", '9,d,"k",l,n,c,v,-1'])
    rows = read_csv(spark, scratch).orderBy(*landing_order()).collect()
    assert [r.id for r in rows] == [1, 2, 3, 4, 5, 6, 7, 8, None, 9]
    assert rows[8].subscriber_type == "" and rows[8].user_count is None
    assert rows[9].subscriber_type == '"k"' and rows[9].user_count == -1
    assert {r.file_name for r in rows} == {"a.csv"}


def test_csv_fails_on_malformed_line_even_when_pruned(spark, scratch):
    land(scratch, "a.csv", CLEAN_LINES[:2] + ["1,d,k,l,n,c,v,5,extra"])
    df = read_csv(spark, scratch, positions=False)
    with pytest.raises(Exception):
        df.select("subscriber_type").collect()
    with pytest.raises(Exception):
        df.count()


def test_csv_header_is_malformed(spark, scratch):
    land(scratch, "a.csv", ["id,date,type,loc,hood,code,val,count"] + CLEAN_LINES)
    with pytest.raises(Exception):
        read_csv(spark, scratch).collect()


def test_arrival_is_modification_time(spark, scratch):
    land(scratch, "a.csv", CLEAN_LINES[:1], mtime=1_700_000_000.25)
    (row,) = read_csv(spark, scratch).select(F.unix_millis(ARRIVAL).alias("ms")).collect()
    assert row.ms == 1_700_000_000_250
