"""DataFrame-to-DataFrame operators: record binding and parsing, running totals."""

from runtally.operators.records import (
    bind_columns,
    classify_readers,
    field_count_guard,
    parse_lines,
    render_records,
)
from runtally.operators.totals import Level, key_totals, running_total

__all__ = [
    "Level",
    "bind_columns",
    "classify_readers",
    "key_totals",
    "render_records",
    "running_total",
]
