"""Lenient readers of numbers typed as text.

A value is read by ignoring leading and trailing white space and reading the
rest as a decimal number: optional sign, digits, optional fraction and
exponent.  Anything else (``''``, ``'U'``, ``'250,000'``, ``'4,25'``) reads as
NULL instead of raising, which keeps jobs safe under ANSI mode.  Integers are
truncated toward zero, and a value outside the int range is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, surrounded by optional white space.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

INT_MIN = -2147483648
INT_MAX = 2147483647


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_number(c: str | Column) -> Column:
    """Text -> double, or NULL when the text is not a decimal number (an overflow reads as infinite)."""
    return F.regexp_extract(_col(c), NUMBER_PATTERN, 1).try_cast("double")


def read_double(c: str | Column) -> Column:
    """Text -> finite double, or NULL (see :func:`read_number`)."""
    value = read_number(c)
    return F.when(F.abs(value) <= F.lit(1.7976931348623157e308), value)


def read_int(c: str | Column) -> Column:
    """Text -> int, truncated toward zero; NULL when unreadable or out of the int range.

    ``try_cast`` from double to int truncates toward zero and gives NULL on
    overflow (infinite and NaN included), so the text is parsed only once.
    """
    return read_number(c).try_cast("int")
