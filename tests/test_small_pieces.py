"""Smaller pieces: split rendering, wall-clock instants, arrival order from a file catalogue."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from runtally import fs
from runtally.functions.lines import finish_line, instant_of, render_line, render_line_head

RECORD = (
    "id int, date string, subscriber_type string, location string, neighborhood string, "
    "location_code string, location_value string, user_count int, total_user_count long"
)


def test_head_and_finish_equal_full_line(spark):
    # Made-up records, one with nulls.
    df = spark.createDataFrame(
        [(1, "d", "k", "l", "n", "c", "v", 5, 12), (None, "", "", "", "", "", "", None, None)], RECORD
    )
    got = df.select(
        render_line().alias("full"), finish_line(render_line_head(), F.col("total_user_count")).alias("split")
    ).collect()
    assert all(r.full == r.split for r in got)


def test_lines_are_joined_not_formatted(spark):
    """A format string is interpreted for every row, which costs more than the rest of rendering."""
    line = str(spark.createDataFrame([], RECORD).select(render_line())._jdf.queryExecution().optimizedPlan())
    assert "concat(IbbWifi(" in line and "format_string" not in line


def test_listing_a_folder_takes_few_calls(spark, tmp_path, monkeypatch):
    names = [f"bucket=2024-01-01--{i:03d} ş" for i in range(300)]
    for name in names:
        (tmp_path / name).mkdir()
    client, calls = spark.sparkContext._gateway._gateway_client, []
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda *args, **kwargs: calls.append(args[0]) or send(*args, **kwargs))
    assert fs.names(spark, str(tmp_path)) == names
    # Commands that begin with "m" release objects of earlier tests whenever Python collects them.
    assert sum(not call.startswith("m\n") for call in calls) < len(names)
    (tmp_path / "empty").mkdir()
    assert fs.names(spark, str(tmp_path / "empty")) == fs.names(spark, str(tmp_path / "missing")) == []


def test_instant_of_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        (row,) = spark.range(1).select(F.unix_seconds(F.lit(instant_of("2024-07-01 00:00:00"))).alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.s == int(datetime.datetime(2024, 7, 1, tzinfo=datetime.timezone.utc).timestamp())
