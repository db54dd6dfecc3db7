"""Usage records of landing files, totalled in the order in which they landed and rendered as lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runtally.functions.lines import bucket_of, render_line
from runtally.operators.totals import Level, running_total
from runtally.schema import KEY_COLUMN, MEASURE_COLUMN
from runtally.sources.files import ARRIVAL, ARRIVAL_ORDER, FILE_NAME, SPLIT

_MINUTE = "__land_minute"
_DAY = "__land_day"


def landing_levels(split: Sequence[str] = (ARRIVAL, FILE_NAME, SPLIT)) -> list[Level]:
    """Blocks for a running total in landing order: file splits, minutes, then days of arrival.

    Each window then sorts at most one split's rows of a key, one minute's splits
    of a key, one day's minutes of a key, or one key's days.
    """
    epoch = F.lit(0).cast("timestamp")
    # Never null (a file always has a modification time); saying so keeps the
    # planner from adding null filters that differ between the plan's branches.
    minute = F.coalesce(F.date_trunc("minute", F.col(ARRIVAL)), epoch)
    day = F.coalesce(F.date_trunc("day", F.col(_MINUTE)), epoch)
    return [
        Level(group=list(split), order=list(split)),
        Level(group={_MINUTE: minute}, order=[_MINUTE]),
        Level(group={_DAY: day}, order=[_DAY]),
    ]


def usage_lines(
    records: DataFrame, key=KEY_COLUMN, *, overflow: str = "long", bucket_tz: str = "UTC", initial: DataFrame | None = None,
    in_ranges: bool = False,
) -> DataFrame:
    """(bucket, value) lines of file records with their running totals in landing order.

    ``initial`` holds each key's total before these records, if they are not the first.
    ``in_ranges`` keeps files that landed one after the other together, so that each hour's lines are in one or two tasks however
    many files landed in it; ``records`` should be cached then.
    """
    totals = running_total(
        records, key, MEASURE_COLUMN, ARRIVAL_ORDER, levels=landing_levels(), overflow=overflow, initial=initial,
        in_ranges=in_ranges,
    )
    return totals.select(bucket_of(ARRIVAL, bucket_tz).alias("bucket"), render_line().alias("value"))
