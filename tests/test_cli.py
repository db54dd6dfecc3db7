"""The command line runs the jobs on the given paths."""

from __future__ import annotations

import os

import pytest

from runtally.__main__ import main
from runtally.sinks.text import read_written_lines
from tests.helpers import CLEAN_LINES, land


def test_csv_and_text_jobs(spark, scratch):
    land(os.path.join(scratch, "csv"), "a.csv", CLEAN_LINES, mtime=1614593700)
    land(os.path.join(scratch, "text"), "a.txt", CLEAN_LINES + ["1,d,k"], mtime=1614593700)
    main(["csv-job", os.path.join(scratch, "csv"), os.path.join(scratch, "o1"), "--wrap32"])
    main(["text-job", os.path.join(scratch, "text"), os.path.join(scratch, "o2"), "--on-bad", "drop", "--key", "date"])
    assert read_written_lines(spark, os.path.join(scratch, "o1")).count() == 8
    totals = sorted(r.value.rsplit("=", 1)[1] for r in read_written_lines(spark, os.path.join(scratch, "o2")).collect())
    assert totals == sorted(["120)", "165)", "245)", "248)", "55)", "55)", "62)", "162)"])


def test_stream_reads_once(spark, scratch):
    land(os.path.join(scratch, "csv"), "a.csv", CLEAN_LINES, mtime=1614593700)
    out = os.path.join(scratch, "out")
    main(["csv-stream", os.path.join(scratch, "csv"), out, os.path.join(scratch, "ck")])
    assert read_written_lines(spark, out).count() == 8


def test_both_streams(spark, scratch):
    folders = [os.path.join(scratch, n) for n in ("csv", "text", "o1", "o2", "ck")]
    land(folders[0], "a.csv", CLEAN_LINES, mtime=1614593700)
    land(folders[1], "a.txt", CLEAN_LINES[:3] + ["1,d,k"], mtime=1614593700)
    main(["dual-stream", *folders, "--key", "date"])
    assert [read_written_lines(spark, out).count() for out in folders[2:4]] == [8, 3]


def test_unknown_command():
    with pytest.raises(SystemExit):
        main(["nope"])
