"""Line splitting and validation against a plain-Python model of the same rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from runtally.functions.fields import field_count
from runtally.operators.records import classify_readers, parse_lines


def model_split(line: str) -> list[str]:
    """Split on commas, dropping trailing empty fields; a line without commas is one field."""
    if "," not in line:
        return [line]
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model_int(text: str) -> int | None:
    if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31:
        return int(text)
    return None


def model_record(line: str):
    parts = model_split(line)
    if len(parts) != 8:
        return None
    first, last = model_int(parts[0]), model_int(parts[7])
    if first is None or last is None:
        return None
    return (first, *parts[1:7], last)


def model_csv_outcome(line: str) -> str:
    """Every comma separates fields; empty integer fields are allowed; blank lines are skipped."""
    if line.strip(" ") == "":
        return "skipped"
    parts = line.split(",")
    ok = len(parts) == 8 and all(p == "" or model_int(p) is not None for p in (parts[0], parts[7]))
    return "record" if ok else "error"


pieces = st.sampled_from([",", ",", ",", "1", "42", "+7", "-3", "", " ", '"', "a", "ç", "2147483648", "007"])
lines = st.lists(pieces, max_size=20).map("".join)


@settings(max_examples=25, deadline=None)
@given(batch=st.lists(lines, min_size=1, max_size=40))
def test_parse_matches_model(spark, batch):
    rows = [("f", i, line) for i, line in enumerate(batch)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    counts = {r.line_no: r.n for r in df.select("line_no", field_count("value").alias("n")).collect()}
    assert counts == {i: len(model_split(line)) for i, line in enumerate(batch)}
    parsed = {
        r.line_no: (r.id, r.date, r.subscriber_type, r.location, r.neighborhood, r.location_code, r.location_value, r.user_count)
        for r in parse_lines(df).collect()
    }
    expected = {i: model_record(line) for i, line in enumerate(batch) if model_record(line) is not None}
    assert parsed == expected
    outcomes = {r.line_no: (r.text_outcome, r.csv_outcome) for r in classify_readers(df).collect()}
    for i, line in enumerate(batch):
        text = "all_null" if len(model_split(line)) != 8 else ("record" if model_record(line) else "error")
        assert outcomes[i] == (text, model_csv_outcome(line)), line
