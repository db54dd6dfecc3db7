"""Column expressions used by the operators: line splitting, strict integers, rendering."""

from runtally.functions.fields import (
    csv_field_count,
    field_count,
    is_strict_int,
    split_fields,
    strict_int,
    wrap_int32,
)
from runtally.functions.lines import bucket_of, bucket_of_local, render_line

__all__ = [
    "bucket_of",
    "bucket_of_local",
    "csv_field_count",
    "field_count",
    "is_strict_int",
    "render_line",
    "split_fields",
    "strict_int",
    "wrap_int32",
]
