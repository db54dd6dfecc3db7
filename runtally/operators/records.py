"""Record operators: bind positional fields, split text lines, validate, render.

All are column expressions evaluated inside whole-stage code generation; none
runs Python per row or collects data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from runtally.functions.fields import (
    csv_field_count,
    field_count,
    first_field,
    is_strict_int,
    last_kept_field,
    split_fields,
    strict_int,
)
from runtally.functions.lines import render_line
from runtally.schema import LINE_FIELDS, LINE_LABEL, USAGE_SCHEMA


class InvalidLineError(RuntimeError):
    """A text line did not form a valid record and the policy was to fail."""


INVALID_LINE_MESSAGE = "invalid usage line"


def bind_columns(df: DataFrame, schema: StructType = USAGE_SCHEMA, passthrough: Sequence[str] = ()) -> DataFrame:
    """Name and type the first ``len(schema)`` columns of ``df`` by position.

    Values are cast to the schema's types (a no-op when they already have them) and
    are otherwise untouched: no trimming, case folding or null replacement.
    ``passthrough`` columns are kept unchanged after the record columns.
    """
    positional = [c for c in df.columns if c not in set(passthrough)]
    if len(positional) < len(schema.fields):
        raise ValueError(f"expected at least {len(schema.fields)} positional columns, got {len(positional)}")
    bound = [
        F.col(f"`{positional[i]}`").cast(field.dataType).alias(field.name)
        for i, field in enumerate(schema.fields)
    ]
    return df.select(*bound, *[F.col(c) for c in passthrough])


def _fields(df: DataFrame, line: str) -> DataFrame:
    return df.withColumn("__fields", split_fields(line))


def parse_lines(
    df: DataFrame,
    line: str = "value",
    on_bad: str = "drop",
    schema: StructType = USAGE_SCHEMA,
    passthrough: Sequence[str] | None = None,
) -> DataFrame:
    """Split comma-separated lines into typed usage records.

    A line is valid when it has exactly as many fields as ``schema`` (trailing
    empty fields dropped, quotes not special) and every integer field is an
    optional sign and ASCII digits within 32 bits.  Strings are kept exactly.

    ``on_bad``: ``"drop"`` removes invalid lines; ``"fail"`` stops the job at the
    first one; ``"null"`` keeps a wrong-length line as an all-null record, as the
    original job's parser did (a bad integer in a full-length line still fails).
    ``passthrough`` columns (default: all but ``line``) follow the record columns.
    """
    if on_bad not in ("drop", "fail", "null"):
        raise ValueError(f"on_bad must be 'drop', 'fail' or 'null', not {on_bad!r}")
    if passthrough is None:
        passthrough = [c for c in df.columns if c != line]
    n = len(schema.fields)
    ints = {i for i, f in enumerate(schema.fields) if isinstance(f.dataType, IntegerType)}
    text = F.col(line)
    # Validity is decided from the field count and the integer fields alone, with
    # string functions (no array), so the line is split only once, for the output.
    sized = field_count(text) == n
    ints_ok = F.lit(True)
    for i in sorted(ints):
        if i == 0:
            edge = first_field(text)
        elif i == n - 1:
            edge = last_kept_field(text)
        else:
            edge = F.get(split_fields(text), i)
        ints_ok = ints_ok & is_strict_int(edge)
    work = df.withColumn("__sized", sized).withColumn("__valid", sized & ints_ok)
    if on_bad == "drop":
        work = work.where(F.col("__valid"))
    elif on_bad == "fail":
        work = work.where(
            F.when(F.col("__valid"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit(INVALID_LINE_MESSAGE + ": "), F.col(line)))
            )
        )
    else:
        work = work.where(
            F.when(F.col("__valid") | ~F.col("__sized"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit(INVALID_LINE_MESSAGE + ": "), F.col(line)))
            )
        )
    work = _fields(work, line)
    parts = F.col("__fields")
    record = []
    for i, f in enumerate(schema.fields):
        raw = F.get(parts, i)
        value = strict_int(raw) if i in ints else raw.cast(f.dataType)
        record.append(F.when(F.col("__sized"), value).cast(f.dataType).alias(f.name))
    return work.select(*record, *[F.col(c) for c in passthrough])


def field_count_guard(df: DataFrame, line: str = "value", keep: Sequence[str] = ("file_name", "line_no"), expected: int = 8) -> DataFrame:
    """The lines that do not split into exactly ``expected`` fields, with their count."""
    counted = df.select(*keep, field_count(line).alias("field_count"))
    return counted.where(F.col("field_count") != expected)


def classify_readers(df: DataFrame, line: str = "value", keep: Sequence[str] = ("file_name", "line_no"), expected: int = 8) -> DataFrame:
    """How each line fares under the line-splitting reader and under the CSV reader.

    ``text_outcome``: ``all_null`` for a wrong field count (trailing empty fields
    dropped), ``record`` when the integer fields are strict integers, else
    ``error``.  ``csv_outcome``: ``skipped`` for an empty or space-only line;
    otherwise every comma separates fields, and a line is a ``record`` with
    exactly ``expected`` fields whose integer fields are empty or strict integers,
    else an ``error``.
    """
    text = F.col(line)
    text_ints = is_strict_int(first_field(text)) & is_strict_int(last_kept_field(text))
    text_outcome = (
        F.when(field_count(text) != expected, F.lit("all_null"))
        .when(text_ints, F.lit("record"))
        .otherwise(F.lit("error"))
    )
    first, last = first_field(text), F.substring_index(text, ",", -1)
    csv_ints = ((first == "") | is_strict_int(first)) & ((last == "") | is_strict_int(last))
    csv_outcome = (
        F.when(text.rlike(r"\A *\z"), F.lit("skipped"))
        .when((csv_field_count(text) == expected) & csv_ints, F.lit("record"))
        .otherwise(F.lit("error"))
    )
    return df.select(*keep, text_outcome.alias("text_outcome"), csv_outcome.alias("csv_outcome"))


def split_csv_lines(df: DataFrame, line: str = "value") -> DataFrame:
    """``df`` with the record columns of its comma-separated lines, and the ``reason`` why a line is bad, else null.

    Every comma separates two fields; quotes are data and nothing is trimmed.  A good line has as many fields as
    a record, and its integer fields are empty (null) or strict integers.  The first fault counts: ``field_count``, or the
    name of the field.  Lines that are empty or hold only spaces are skipped.
    """
    text = F.col(line)
    fields = USAGE_SCHEMA.fields
    split = df.where(~text.rlike(r"\A *\z")).withColumn("__fields", F.split(text, ",", -1))
    reason = F.when(F.size("__fields") != len(fields), "field_count")
    record = {}
    for i, field in enumerate(fields):
        part = F.get("__fields", F.lit(i))
        if isinstance(field.dataType, IntegerType):
            reason = reason.when((part != "") & ~is_strict_int(part), field.name)
            part = strict_int(part)
        record[field.name] = part
    good = split.withColumn("reason", reason).withColumns({n: F.when(F.col("reason").isNull(), c) for n, c in record.items()})
    return good.drop("__fields")


def render_records(df: DataFrame, keep: Sequence[str] = (), label: str = LINE_LABEL, fields=None, output: str = "value") -> DataFrame:
    """Each record as one labelled line ``LABEL(id=..., ..., totalUserCount=...)``."""
    return df.select(*keep, render_line(label, fields or LINE_FIELDS).alias(output))


__all__ = [
    "INVALID_LINE_MESSAGE",
    "InvalidLineError",
    "bind_columns",
    "classify_readers",
    "field_count_guard",
    "parse_lines",
    "render_records",
    "split_csv_lines",
]
