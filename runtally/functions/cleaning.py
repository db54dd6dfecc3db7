"""Column expressions that bring collectors' spellings of days, codes, types and districts to one form."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Every character that Unicode counts as white space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
UNKNOWN_TYPE = "Bilinmiyor"
SUBSCRIBER_TYPES = ("Yerli", "Yabancı", UNKNOWN_TYPE)
_UPPER, _LOWER = string.ascii_uppercase, string.ascii_lowercase


def stripped(text: str | Column) -> Column:
    """``text`` without outer white space of any kind."""
    return F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(WHITE_SPACE))


def point_code(text: str | Column) -> Column:
    """A point's code without outer white space, a to z in upper case."""
    return F.translate(stripped(text), _LOWER, _UPPER)


def subscriber_type(text: str | Column) -> Column:
    """The subscriber type that ``text`` spells: case, outer white space and the dots of i do not matter.

    Anything else, null and '' included, is the unknown type.
    """
    folded = F.translate(stripped(text), _UPPER + "ıİ", _LOWER + "ii")
    known = F.lit(UNKNOWN_TYPE)
    for name in SUBSCRIBER_TYPES:
        known = F.when(folded == name.lower().replace("ı", "i"), name).otherwise(known)
    return known


def district(text: str | Column) -> Column:
    """A district's name without outer white space, in upper case by Turkish rules (i to İ, ı to I)."""
    return F.upper(F.translate(stripped(text), "iı", "İI"))
