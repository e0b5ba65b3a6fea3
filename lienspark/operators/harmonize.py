"""Bring both agencies' loan records into one common, typed form.

Fannie and Freddie deliver the same loan attributes with different codes,
month formats and "not available" sentinels.  The harmonisers rewrite each
feed's codes with whole-column expressions (one projection, no shuffle), and
:func:`cast_columns` then reads the numeric attributes leniently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lienspark import layouts as L
from lienspark.functions import (
    bucket_borrowers,
    normalize_freddie_borrowers,
    normalize_purpose,
    read_double,
    read_int,
    recode,
    sentinels_to_null,
    sentinels_to_unknown,
    year_from_month,
)


def originate_year(df: DataFrame, agency_name: str) -> DataFrame:
    """Add ``originate_year``: the year of ``first_payment_date`` in the agency's month format."""
    return df.withColumn(
        "originate_year", year_from_month("first_payment_date", L.FIRST_PAYMENT_FORMAT[agency_name])
    )


def harmonize_fannie(df: DataFrame) -> DataFrame:
    """Fannie rules: tag, first-payment year, and borrowers capped to '1' / '2'.

    The channel codes R, B and C already match the common coding, so the
    channel passes through unchanged.
    """
    return df.withColumns({
        "number_of_borrowers": bucket_borrowers("number_of_borrowers"),
        "agency_name": F.lit(L.FANNIE),
        "originate_year": year_from_month("first_payment_date", L.FIRST_PAYMENT_FORMAT[L.FANNIE]),
    })


def harmonize_freddie(df: DataFrame, sentinel_scope: str = "column") -> DataFrame:
    """Freddie rules: channel and purpose recodes, sentinels, and the borrower coding.

    ``sentinel_scope='column'`` (default) applies each sentinel only to the
    columns it belongs to, so a valid LTV of 99 or DTI of 9 survives.
    ``sentinel_scope='all'`` applies '9'/'99' -> 'U' and then
    '999'/'9999'/'000' -> NULL to every string column.
    """
    if sentinel_scope not in ("column", "all"):
        raise ValueError("sentinel_scope must be 'column' or 'all'")
    present = set(df.columns)
    out = {
        "agency_name": F.lit(L.FREDDIE),
        "originate_year": year_from_month("first_payment_date", L.FIRST_PAYMENT_FORMAT[L.FREDDIE]),
    }
    if "channel" in present:
        out["channel"] = recode("channel", L.FREDDIE_CHANNEL_MAP)
    purpose = normalize_purpose("loan_purpose")
    string_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    if sentinel_scope == "column":
        for c in L.FREDDIE_UNKNOWN_COLUMNS:
            if c in present:
                out[c] = sentinels_to_unknown(purpose if c == "loan_purpose" else F.col(c), L.FREDDIE_UNKNOWN_CODES)
        for c, sentinels in L.FREDDIE_NULL_SENTINELS.items():
            if c in present:
                out[c] = sentinels_to_null(c, sentinels)
    else:
        for c in string_cols:
            base = out.get(c, purpose if c == "loan_purpose" else F.col(c))
            out[c] = sentinels_to_null(sentinels_to_unknown(base, L.FREDDIE_UNKNOWN_CODES),
                                       L.ALL_COLUMN_NULL_SENTINELS)
    if "number_of_borrowers" in present:
        out["number_of_borrowers"] = normalize_freddie_borrowers(out["number_of_borrowers"])
    return df.withColumns(out)


def cast_columns(df: DataFrame, int_columns: list[str] | None = None,
                 double_columns: list[str] | None = None) -> DataFrame:
    """Read numeric attributes from text; unreadable text becomes NULL, never an error."""
    int_columns = L.INT_COLUMNS if int_columns is None else int_columns
    double_columns = L.DOUBLE_COLUMNS if double_columns is None else double_columns
    present = set(df.columns)
    casts = {c: read_int(c) for c in int_columns if c in present}
    casts.update({c: read_double(c) for c in double_columns if c in present})
    return df.withColumns(casts)


def union_common(left: DataFrame, right: DataFrame) -> DataFrame:
    """UNION ALL over the columns both inputs share, in the left input's order, matched by name."""
    shared = [c for c in left.columns if c in set(right.columns)]
    return left.select(*shared).unionByName(right.select(*shared))


def underscore_spaces(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace spaces with underscores in every (or the given) string column."""
    from lienspark.functions import replace_spaces

    columns = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"] \
        if columns is None else columns
    return df.withColumns({c: replace_spaces(c) for c in columns})


def loan_id_vintage(df: DataFrame, year_pos: int = 3, year_len: int = 2,
                    quarter_pos: int = 5, quarter_len: int = 2) -> DataFrame:
    """Add ``id_year`` and ``id_quarter`` sliced from a Freddie loan id ('F107Q1000123' -> '07', 'Q1')."""
    from lienspark.functions import slice_text

    return df.withColumns({
        "id_year": slice_text("loan_seq_no", year_pos, year_len),
        "id_quarter": slice_text("loan_seq_no", quarter_pos, quarter_len),
    })
