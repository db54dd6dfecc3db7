"""Keyed running totals: fixed cases, edge cases and properties against brute force."""

from __future__ import annotations

import datetime
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from runtally.operators.totals import Level, key_totals, running_total

# Clean records: (id, date, subscriber_type, user_count); made up for the test.
CLEAN = [
    (1, "2021-03-01", "Yerli", 120),
    (2, "2021-03-01", "Yabancı", 45),
    (3, "2021-03-01", "Yerli", 80),
    (4, "2021-03-01", "Bilinmiyor", 3),
    (5, "2021-03-02", "Yabancı", 55),
    (6, "2021-03-02", "Yerli", 0),
    (7, "2021-03-02", "Bilinmiyor", 7),
    (8, "2021-03-02", "Yerli", 100),
]


def brute(rows, key, value, order):
    """Running totals the slow way, for comparison: rows as dicts, returns {order tuple: total}."""
    out, state = {}, {}
    for row in sorted(rows, key=lambda r: tuple(r[o] for o in order)):
        k = tuple(row[c] for c in key)
        total = state.get(k)
        if row[value] is not None:
            total = (total or 0) + row[value]
        state[k] = total
        out[tuple(row[o] for o in order)] = total
    return out


@pytest.fixture(scope="module")
def clean(spark):
    return spark.createDataFrame(CLEAN, "id int, date string, subscriber_type string, user_count int")


@pytest.mark.parametrize("blocked", [False, True])
def test_clean_by_type_and_date(clean, blocked):
    levels = [Level(group={"b": F.floor(F.col("id") / 3)}, order=["b"])] if blocked else []
    by_type = running_total(clean, "subscriber_type", "user_count", ["id"], levels=levels)
    by_date = running_total(clean, "date", "user_count", ["id"], levels=levels)
    assert [r.total_user_count for r in by_type.orderBy("id").collect()] == [120, 45, 200, 3, 100, 200, 10, 300]
    assert [r.total_user_count for r in by_date.orderBy("id").collect()] == [120, 165, 245, 248, 55, 55, 62, 162]


EDGES = [
    ("zero and negative", ["a", "a", "a"], [5, 0, -7], [5, 5, -2]),
    ("same row twice", ["a", "a"], [5, 5], [5, 10]),
    ("beyond 32 bits", ["a", "a"], [2147483647, 1], [2147483647, 2147483648]),
    ("null key", [None, None], [9, 1], [9, 10]),
    ("null measures", ["a", "a", "a", "a"], [None, 5, None, 7], [None, 5, 5, 12]),
    ("key with spaces", ["a", "a ", "A", "a"], [1, 2, 3, 4], [1, 2, 3, 5]),
]


@pytest.mark.parametrize("blocked", [False, True])
@pytest.mark.parametrize("name,keys,values,expected", EDGES, ids=[e[0] for e in EDGES])
def test_edges(spark, name, keys, values, expected, blocked):
    rows = [(i, k, v) for i, (k, v) in enumerate(zip(keys, values))]
    df = spark.createDataFrame(rows, "id int, k string, v int")
    levels = [Level(group={"b": F.col("id")}, order=["b"])] if blocked else []
    got = running_total(df, "k", "v", ["id"], levels=levels).orderBy("id")
    assert [r.total_user_count for r in got.collect()] == expected


def test_wrap32(spark):
    df = spark.createDataFrame([(0, "a", 2147483647), (1, "a", 1)], "id int, k string, v int")
    got = running_total(df, "k", "v", ["id"], overflow="wrap32").orderBy("id")
    assert [r.total_user_count for r in got.collect()] == [2147483647, -2147483648]
    assert dict(got.dtypes)["total_user_count"] == "int"


def test_empty_input_keeps_schema(spark):
    df = spark.createDataFrame([], "id int, k string, v int")
    got = running_total(df, "k", "v", ["id"], levels=[Level(group=["id"], order=["id"])])
    assert got.count() == 0
    assert got.columns == ["id", "k", "v", "total_user_count"]


def test_key_totals_equal_last_running_total(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["a", "b", None, ""]), rng.choice([None, 1, 2, -3, 100])) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, k string, v int")
    last = brute([dict(id=i, k=k, v=v) for i, k, v in rows], ["k"], "v", ["id"])
    final = {}
    for i, k, v in sorted(rows):
        final[k] = last[(i,)]
    got = {r.k: r.total_user_count for r in key_totals(df, "k", "v").collect()}
    assert got == final


rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["x", "y", "z", None, "", "x "]),
        st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1)),
    ),
    max_size=60,
)


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, block=st.integers(min_value=1, max_value=7), wide=st.integers(min_value=1, max_value=5))
def test_blocked_equals_brute_force(spark, rows, block, wide):
    data = [(i, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, k string, v int")
    levels = [
        Level(group={"b": F.floor(F.col("id") / block).cast("long")}, order=["b"]),
        Level(group={"w": F.floor(F.col("b") / wide).cast("long")}, order=["w"]),
    ]
    got = {r.id: r.total_user_count for r in running_total(df, "k", "v", ["id"], levels=levels).collect()}
    want = brute([dict(id=i, k=k, v=v) for i, k, v in data], ["k"], "v", ["id"])
    assert got == {i[0]: t for i, t in want.items()}
    assert len(got) == len(data)


def test_hot_key_spreads_over_blocks(spark):
    """One key holding most rows still gives exact totals with many blocks."""
    n = 5000
    df = spark.range(n).select(
        F.col("id").cast("int").alias("id"),
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 7).cast("string"))).alias("k"),
        (F.col("id") % 13 - 4).cast("int").alias("v"),
    )
    levels = [
        Level(group={"b": F.floor(F.col("id") / 100).cast("long")}, order=["b"]),
        Level(group={"w": F.floor(F.col("b") / 5).cast("long")}, order=["w"]),
    ]
    blocked = running_total(df, "k", "v", ["id"], levels=levels).select("id", F.col("total_user_count").alias("a"))
    plain = running_total(df, "k", "v", ["id"]).select("id", F.col("total_user_count").alias("b"))
    assert blocked.join(plain, "id").where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
    assert blocked.count() == n


def test_rows_go_over_the_network_once_and_are_not_joined(clean, capsys):
    levels = [Level(group={"b": F.floor(F.col("id") / 3)}, order=["b"])]
    running_total(clean, "subscriber_type", "user_count", ["id"], levels=levels).explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and plan.count("REPARTITION_BY_COL") == 1


def test_neighbouring_blocks_share_a_task_in_ranges(spark):
    rows = spark.range(4000).select((F.col("id") % 3).alias("key"), F.floor(F.col("id") / 10).alias("block"), "id", F.lit(1).alias("n"))
    session_setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(session_setting, "false")
    try:
        totals = running_total(rows, "key", "n", ["id"], levels=[Level(group=["block"], order=["block"])], in_ranges=True)
        found = totals.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset(session_setting)
    assert {r.id: r.total_user_count for r in found} == {i: i // 3 + 1 for i in range(4000)}
    tasks = [r.task for r in sorted(found, key=lambda r: r.id)]
    assert len(set(tasks)) > 1 and tasks == sorted(tasks)
