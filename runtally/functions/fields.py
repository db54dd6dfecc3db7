"""Field-level expressions for comma-separated usage lines.

Lines are split on ``,`` the way the original record parser did it: quotes do not
protect commas and trailing empty fields are dropped, so ``"1,d,k,l,n,c,v,5,,"``
has 8 fields, ``"1,d,k,l,n,c,v,"`` has 7, a line of commas has 0 and an empty
line has 1.  Integers are an optional sign and ASCII digits that fit in 32 bits;
no white space is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_INT = r"\A[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: str | Column) -> Column:
    """The fields of ``line``, with trailing empty fields dropped (an empty array for only commas)."""
    line = _col(line)
    stripped = F.rtrim(line, F.lit(","))
    only_commas = (stripped == "") & (line != "")
    return F.when(only_commas, F.array().cast("array<string>")).otherwise(F.split(stripped, ",", -1))


def field_count(line: str | Column) -> Column:
    """Number of fields of ``line`` under :func:`split_fields`, counted without splitting."""
    line = _col(line)
    stripped = F.rtrim(line, F.lit(","))
    commas = F.length(stripped) - F.length(F.replace(stripped, F.lit(","), F.lit("")))
    only_commas = (stripped == "") & (line != "")
    return F.when(only_commas, F.lit(0)).otherwise(commas + 1).cast("int")


def first_field(line: str | Column) -> Column:
    """The first field of ``line`` (the whole line when it has no comma)."""
    return F.substring_index(_col(line), ",", 1)


def last_kept_field(line: str | Column) -> Column:
    """The last field of ``line`` once trailing empty fields are dropped."""
    return F.substring_index(F.rtrim(_col(line), F.lit(",")), ",", -1)


def csv_field_count(line: str | Column) -> Column:
    """Number of fields when every comma separates two fields (nothing dropped)."""
    line = _col(line)
    return (F.length(line) - F.length(F.replace(line, F.lit(","), F.lit(""))) + 1).cast("int")


def is_strict_int(text: str | Column) -> Column:
    """True when ``text`` is an optional sign and ASCII digits within the 32-bit range."""
    text = _col(text)
    return F.coalesce(text.rlike(_STRICT_INT) & text.try_cast("int").isNotNull(), F.lit(False))


def strict_int(text: str | Column) -> Column:
    """``text`` as an int when :func:`is_strict_int` holds, else null."""
    text = _col(text)
    return F.when(is_strict_int(text), text.try_cast("int"))


def wrap_int32(total: str | Column) -> Column:
    """A 64-bit total folded into a signed 32-bit int, as 32-bit addition would give it."""
    total = _col(total).cast("long")
    return (F.pmod(total + F.lit(2**31), F.lit(2**32)) - F.lit(2**31)).cast("int")
