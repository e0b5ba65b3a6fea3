"""Code maps of the agency feeds, as whole-cell or substring rewrites."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lienspark.functions.numbers import read_int


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode(c: str | Column, mapping: Mapping[str, str | None]) -> Column:
    """Replace whole cells equal to a mapping key; other values, NULL included, pass through."""
    col = _col(c)
    expr = None
    for old, new in mapping.items():
        cond = col == F.lit(old)
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    return col if expr is None else expr.otherwise(col)


def sentinels_to_unknown(c: str | Column, codes: Iterable[str] = ("9", "99")) -> Column:
    """Whole cells equal to a 'not available' code become the unknown category 'U'."""
    col = _col(c)
    return F.when(col.isin(list(codes)), F.lit("U")).otherwise(col)


def sentinels_to_null(c: str | Column, sentinels: Iterable[str]) -> Column:
    """Whole cells equal to a numeric sentinel become NULL."""
    col = _col(c)
    return F.when(col.isin(list(sentinels)), F.lit(None).cast("string")).otherwise(col)


def bucket_borrowers(c: str | Column) -> Column:
    """Fannie coding: '2' when the value reads as a number of at least 2, else '1' (NULL included)."""
    return F.when(read_int(c) >= 2, F.lit("2")).otherwise(F.lit("1"))


def normalize_freddie_borrowers(c: str | Column) -> Column:
    """Freddie coding: substrings '01' -> '1', '02' -> '2', 'U' -> '1', applied in that order."""
    col = F.regexp_replace(_col(c), "01", "1")
    col = F.regexp_replace(col, "02", "2")
    return F.regexp_replace(col, "U", "1")


def normalize_purpose(c: str | Column) -> Column:
    """Freddie purpose coding: every 'N' (no-cash-out refinance) becomes 'R' (refinance)."""
    return F.translate(_col(c), "N", "R")


def replace_spaces(c: str | Column) -> Column:
    """Every space character (U+0020) becomes '_'; length and other characters are unchanged."""
    return F.translate(_col(c), " ", "_")


def slice_text(c: str | Column, pos: int, length: int) -> Column:
    """``length`` characters starting at 1-based ``pos``; a shorter value gives what exists."""
    return F.substring(_col(c), pos, length)


def decode_prediction(c: str | Column, verdicts: Mapping[float, str] | None = None) -> Column:
    """0/1 prediction -> verdict text; any other value or NULL gives NULL."""
    from lienspark.layouts import VERDICTS

    verdicts = VERDICTS if verdicts is None else verdicts
    col = _col(c)
    expr = None
    for value, text in verdicts.items():
        cond = col == F.lit(float(value))
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    return expr
