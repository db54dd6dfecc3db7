"""Rendering records as labelled text lines, and naming hourly buckets."""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from runtally.schema import LINE_FIELDS, LINE_LABEL


def render_line(label: str = LINE_LABEL, fields: list[tuple[str, str]] | None = None) -> Column:
    """``LABEL(name=value, ...)`` over the given (label, column) pairs.

    Strings go in verbatim, integers in plain decimal and nulls as ``null``.
    """
    fields = fields or LINE_FIELDS
    return finish_line(render_line_head(label, fields), fields[-1][1])


def render_line_head(label: str = LINE_LABEL, fields: list[tuple[str, str]] | None = None) -> Column:
    """Everything of :func:`render_line` up to the last field's value (``...totalUserCount=``).

    Lets a stream render the record on the JVM before its total is known and pass
    one string, instead of every field, through the stateful step.
    """
    fields = fields or LINE_FIELDS
    # Joined rather than formatted: a format string is interpreted anew for every row.
    parts = [F.lit(f"{label}(")]
    for name, column in fields[:-1]:
        parts += [F.lit(f"{name}="), _shown(column), F.lit(", ")]
    return F.concat(*parts, F.lit(f"{fields[-1][0]}="))


def finish_line(head: str | Column, last: str | Column) -> Column:
    """Close a line started by :func:`render_line_head` with the last field's value."""
    head = F.col(head) if isinstance(head, str) else head
    return F.concat(head, _shown(last), F.lit(")"))


def _shown(value: str | Column) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(value.cast("string"), F.lit("null"))


def bucket_of(ts: str | Column, time_zone: str = "UTC") -> Column:
    """The hour bucket ``yyyy-MM-dd--HH`` of an instant (a ``timestamp``, such as a
    file's modification time), read on the wall clock of ``time_zone``.

    The UTC clock is counted from the epoch: converting through the session's time zone would
    merge the two hours that its clock shows twice in autumn.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_seconds(ts))
    return bucket_of_local(F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc))


def bucket_of_local(ts: str | Column) -> Column:
    """The hour bucket of a wall-clock (``timestamp_ntz``) value, with no shift."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.concat(ts.cast("date").cast("string"), F.lit("--"), F.lpad(F.hour(ts).cast("string"), 2, "0"))


def instant_of(wall_clock: str, time_zone: str = "UTC") -> datetime:
    """The instant at which the clock of ``time_zone`` shows ``wall_clock`` (the first, if it does so twice)."""
    return datetime.fromisoformat(wall_clock).replace(tzinfo=ZoneInfo(time_zone))
