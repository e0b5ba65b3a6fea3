"""Column expressions: lenient number and date readers, code maps and key hashing.

Everything here returns a ``Column`` built from built-in Spark SQL functions,
so it stays inside whole-stage code generation and never raises on bad text.
"""

from lienspark.functions.codes import (
    bucket_borrowers,
    decode_prediction,
    normalize_freddie_borrowers,
    normalize_purpose,
    recode,
    replace_spaces,
    sentinels_to_null,
    sentinels_to_unknown,
    slice_text,
)
from lienspark.functions.dates import month_key, month_number, month_start, year_from_month
from lienspark.functions.hashing import uniform
from lienspark.functions.numbers import read_double, read_int, read_number

__all__ = [
    "bucket_borrowers", "decode_prediction", "normalize_freddie_borrowers", "normalize_purpose", "recode",
    "replace_spaces", "sentinels_to_null", "sentinels_to_unknown", "slice_text",
    "month_key", "month_number", "month_start", "year_from_month", "uniform", "read_double", "read_int", "read_number",
]
