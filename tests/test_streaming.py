"""Streams: checkpointed per-key totals, restarts, read-once and backfill-then-stream."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from runtally.sinks.text import read_written_lines
from runtally.streaming import jobs as streams
from tests.helpers import CLEAN_LINES, land
from tests.test_jobs import T1, T2, two_files

def small_stream(spark, landing, out, ck, **options):
    """Totals by id of a folder of Parquet files with rows (id, k, v)."""
    q = streams.start_row_total_stream(
        spark, landing, out, ck, schema="id int, k string, v int", key="k", value="v", within_file=["id"], **options
    )
    q.awaitTermination()
    assert q.exception() is None
    rows = spark.read.parquet(out).collect()
    assert len({r.id for r in rows}) == len(rows)
    return {r.id: r.total_user_count for r in rows}


def land_rows(folder, name, rows, mtime):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    ids, keys, values = zip(*rows)
    pq.write_table(pa.table({"id": pa.array(ids, pa.int32()), "k": pa.array(keys), "v": pa.array(values, pa.int32())}), path)
    os.utime(path, (mtime, mtime))


def test_restarts_keep_totals(spark, scratch):
    landing, out, ck = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    land_rows(landing, "a", [(3, "a", 30), (1, "a", 10), (2, "b", 5), (5, "a", 1)], T1)
    assert small_stream(spark, landing, out, ck) == {1: 10, 3: 40, 5: 41, 2: 5}
    land_rows(landing, "b", [(6, "a", 100), (7, "b", 1), (0, "a", 1000)], T1 + 60)
    both = small_stream(spark, landing, out, ck)
    assert {i: both[i] for i in (0, 6, 7)} == {0: 1041, 6: 1141, 7: 6}
    assert small_stream(spark, landing, out, ck) == both


def test_null_keys_and_measures(spark, scratch):
    landing, out, ck = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    land_rows(landing, "a", [(1, None, 9), (2, None, 1), (3, "x", None), (4, "x", 5), (5, "x", None), (6, "y", None)], T1)
    assert small_stream(spark, landing, out, ck) == {1: 9, 2: 10, 3: None, 4: 5, 5: 5, 6: None}
    land_rows(landing, "b", [(7, None, 1), (8, "y", None), (9, "y", 4)], T1 + 1)
    later = small_stream(spark, landing, out, ck)
    assert {i: later[i] for i in (7, 8, 9)} == {7: 11, 8: None, 9: 4}


def test_text_stream_skips_hidden_and_bad(spark, scratch):
    landing = os.path.join(scratch, "in")
    land(landing, "f1.txt", CLEAN_LINES[:4] + ["1,d,k", ""], mtime=T1)
    land(landing, "_f2=x", CLEAN_LINES[4:], mtime=T2)
    land(landing, "old/f3.txt", CLEAN_LINES[4:], mtime=T2)
    q = streams.start_text_usage_stream(spark, landing, os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    q.awaitTermination()
    got = read_written_lines(spark, os.path.join(scratch, "out"))
    assert got.count() == 4
    assert got.where(F.col("bucket") != "2021-03-01--10").count() == 0


def test_read_once_then_nothing_new(spark, scratch):
    landing = os.path.join(scratch, "in")
    two_files(landing)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for _ in range(2):
        q = streams.start_csv_row_stream(spark, landing, out, ck)
        q.awaitTermination()
    assert spark.read.parquet(out).count() == 8


def test_dual_streams_stop_together(spark, scratch):
    csv_in, text_in = os.path.join(scratch, "csv"), os.path.join(scratch, "text")
    two_files(csv_in)
    land(text_in, "f1.txt", CLEAN_LINES, mtime=T1)
    queries = [
        streams.start_csv_usage_stream(spark, csv_in, os.path.join(scratch, "oc"), os.path.join(scratch, "kc")),
        streams.start_text_usage_stream(spark, text_in, os.path.join(scratch, "ot"), os.path.join(scratch, "kt")),
    ]
    streams.run_together(spark, queries)
    assert not any(q.isActive for q in queries)
    assert read_written_lines(spark, os.path.join(scratch, "oc")).count() == 8
    assert read_written_lines(spark, os.path.join(scratch, "ot")).count() == 8


def _render_total(line, total):
    i, d, k, loc, hood, code, val, n = line.split(",")
    return (
        f"IbbWifi(id={i}, date={d}, subscriberType={k}, location={loc}, neighborHood={hood}, "
        f"locationCode={code}, locationValue={val}, userCount={n if n else 'null'}, totalUserCount={total})"
    )




@settings(max_examples=4, deadline=None)
@given(
    cuts=st.lists(st.integers(min_value=1, max_value=15), max_size=4, unique=True),
    per_trigger=st.integers(min_value=1, max_value=3),
    seed=st.integers(min_value=0, max_value=10_000),
)
def test_stream_equals_brute_force_for_any_split(spark, cuts, per_trigger, seed):
    """Records split into files in any way give the totals of one pass in landing order."""
    import random
    import tempfile

    rng = random.Random(seed)
    keys = ["Yerli", "Yabancı", "yerli", ""]
    lines = [f"{i},2021-03-0{1 + i % 3},{rng.choice(keys)},l,n,c,v,{rng.choice(['', '0', '7', '-2', '40'])}" for i in range(16)]
    bounds = [0, *sorted(cuts), 16]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(folder, "in")
    for j, (a, b) in enumerate(zip(bounds, bounds[1:])):
        if a < b:
            land(landing, f"part{j:02d}.csv", lines[a:b], mtime=T1 + 60 * j)
    q = streams.start_csv_usage_stream(
        spark, landing, os.path.join(folder, "out"), os.path.join(folder, "ck"), max_files_per_trigger=per_trigger
    )
    q.awaitTermination()
    state, want = {}, []
    for line in lines:
        key, count = line.split(",")[2], line.split(",")[7]
        if count:
            state[key] = state.get(key, 0) + int(count)
        want.append(_render_total(line, state.get(key, "null")))
    got = sorted(r.value for r in read_written_lines(spark, os.path.join(folder, "out")).collect())
    assert got == sorted(want)


def test_micro_batches_bounded_by_bytes(spark, scratch):
    landing = os.path.join(scratch, "in")
    for j in range(4):
        land(landing, f"f{j}.txt", CLEAN_LINES[2 * j : 2 * j + 2], mtime=T1 + j)
    q = streams.start_text_usage_stream(
        spark, landing, os.path.join(scratch, "out"), os.path.join(scratch, "ck"), max_bytes_per_trigger="100"
    )
    q.awaitTermination()
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) == 4
    totals = sorted(r.value.rsplit("=", 1)[1] for r in read_written_lines(spark, os.path.join(scratch, "out")).collect())
    assert totals == sorted(["120)", "45)", "200)", "3)", "100)", "200)", "10)", "300)"])


def test_csv_stream_fails_on_malformed_line(spark, scratch):
    landing = os.path.join(scratch, "in")
    land(landing, "a.csv", CLEAN_LINES[:2] + ["3,d,k,l,n,c,v,5,extra"], mtime=T1)
    q = streams.start_csv_usage_stream(spark, landing, os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    try:
        q.awaitTermination()
    except Exception:
        pass
    assert q.exception() is not None


def test_one_failing_stream_stops_the_other(spark, scratch):
    csv_in, text_in = os.path.join(scratch, "csv"), os.path.join(scratch, "text")
    land(csv_in, "a.csv", CLEAN_LINES[:2] + ["3,d,k,l,n,c,v,5,extra"], mtime=T1)
    land(text_in, "f1.txt", CLEAN_LINES, mtime=T1)
    failing = streams.start_csv_usage_stream(spark, csv_in, os.path.join(scratch, "oc"), os.path.join(scratch, "kc"))
    running = streams.start_text_usage_stream(
        spark, text_in, os.path.join(scratch, "ot"), os.path.join(scratch, "kt"), trigger={"processingTime": "1 second"}
    )
    with pytest.raises(Exception):
        streams.run_together(spark, [failing, running])
    assert not running.isActive and not failing.isActive


def test_order_across_the_repeated_hour(spark, scratch):
    """Two files an hour apart whose local times read the same on a New York clock in November."""
    landing = os.path.join(scratch, "in")
    land(landing, "b.csv", ["1,d,k,l,n,c,v,1"], mtime=1730611000)
    land(landing, "a.csv", ["2,d,k,l,n,c,v,10"], mtime=1730614600 - 60)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = os.path.join(scratch, "out")
        streams.start_csv_usage_stream(spark, landing, out, os.path.join(scratch, "ck")).awaitTermination()
        got = {(r.bucket, r.value.rsplit("=", 1)[1]) for r in read_written_lines(spark, out).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == {("2024-11-03--05", "1)"), ("2024-11-03--06", "11)")}


def test_many_small_files_make_one_micro_batch(spark, scratch):
    landing, out, ck = (os.path.join(scratch, n) for n in ("in", "out", "ck"))
    for i in range(1001):
        land(landing, f"{i:04d}.csv", CLEAN_LINES[:1], T1 + i)
    streams.start_csv_usage_stream(spark, landing, out, ck).awaitTermination()
    assert read_written_lines(spark, out).count() == 1001
    assert [n for n in os.listdir(os.path.join(ck, "commits")) if n.isdigit()] == ["0"]
