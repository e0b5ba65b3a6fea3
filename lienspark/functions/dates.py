"""Month-format readers for first-payment dates and reporting periods.

The feeds carry months as text in agency-specific formats.  Only an exact
match of the format with a month from 01 to 12 is read; anything else
(unpadded months, a full date, surrounding spaces) gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regular expression per month format, with the year and month as groups 1 and 2.
MONTH_PATTERNS = {
    "MM/yyyy": (r"^(0[1-9]|1[0-2])/([0-9]{4})\z", 2, 1),
    "yyyyMM": (r"^([0-9]{4})(0[1-9]|1[0-2])\z", 1, 2),
    "MM/01/yyyy": (r"^(0[1-9]|1[0-2])/01/([0-9]{4})\z", 2, 1),
}


def _parts(c: str | Column, fmt: str) -> tuple[Column, Column]:
    col = F.col(c) if isinstance(c, str) else c
    pattern, year_group, month_group = MONTH_PATTERNS[fmt]
    matched = col.rlike(pattern)
    year = F.when(matched, F.regexp_extract(col, pattern, year_group).cast("int"))
    month = F.when(matched, F.regexp_extract(col, pattern, month_group).cast("int"))
    return year, month


def year_from_month(c: str | Column, fmt: str) -> Column:
    """Four-digit year of a month written as ``fmt`` ('MM/yyyy', 'yyyyMM', 'MM/01/yyyy'), else NULL."""
    return _parts(c, fmt)[0]


def month_key(c: str | Column, fmt: str) -> Column:
    """Month as the integer yyyymm, or NULL when the text does not match ``fmt``."""
    year, month = _parts(c, fmt)
    return year * 100 + month


def month_number(c: str | Column, fmt: str) -> Column:
    """Months since year 0, so that neighbouring calendar months differ by one, or NULL as in :func:`month_key`."""
    year, month = _parts(c, fmt)
    return year * 12 + month - 1


def month_start(number: str | Column) -> Column:
    """First day of a month given as months since year 0."""
    col = F.col(number) if isinstance(number, str) else number
    return F.make_date(F.floor(col / 12).cast("int"), (col % 12 + 1).cast("int"), F.lit(1))
