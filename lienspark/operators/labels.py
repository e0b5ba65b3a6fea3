"""Default labels from the monthly performance history.

A loan has seriously defaulted when any of its performance rows is a
*default event*: at least three months delinquent, REO acquired, or a
loss-type zero-balance (termination) code.  The label means "ever defaulted",
so row order, late rows and repeated rows do not matter: the defaulted set is
a distinct projection of the event rows, which Spark pre-aggregates on the
map side before the shuffle on (agency_name, loan_seq_no).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lienspark import layouts as L
from lienspark.functions import read_int

KEY = ["agency_name", "loan_seq_no"]


def is_default_event(threshold: int = L.DELINQUENCY_THRESHOLD,
                     codes: Sequence[str] = tuple(L.DEFAULT_ZERO_BALANCE_CODES)) -> Column:
    """Boolean column, never NULL: the row is a default event."""
    delinquency = F.col("cur_delinquency")
    # Exact code matches first: they are cheap and short-circuit the number read.
    cond = (F.coalesce(F.col("zero_balance_code").isin(list(codes)), F.lit(False))
            | F.coalesce(delinquency == F.lit(L.REO_CODE), F.lit(False))
            | F.coalesce(read_int(delinquency) >= threshold, F.lit(False)))
    return cond


def performance_events(performance: DataFrame, threshold: int = L.DELINQUENCY_THRESHOLD,
                       codes: Sequence[str] = tuple(L.DEFAULT_ZERO_BALANCE_CODES)) -> DataFrame:
    """Performance rows (of one or both agencies, tagged) that are default events."""
    return performance.filter(is_default_event(threshold, codes))


def defaulted_loans(performance: DataFrame, threshold: int = L.DELINQUENCY_THRESHOLD,
                    codes: Sequence[str] = tuple(L.DEFAULT_ZERO_BALANCE_CODES)) -> DataFrame:
    """Distinct (agency_name, loan_seq_no) with at least one default event, flagged 'Y'."""
    return (performance_events(performance.select(*KEY, "cur_delinquency", "zero_balance_code"),
                               threshold, codes)
            .select(*KEY).distinct()
            .withColumn(L.LABEL_COLUMN, F.lit("Y")))


def attach_labels(loans: DataFrame, defaulted: DataFrame, how: str = "left") -> DataFrame:
    """Label loan rows 'Y' when their id is in the same agency's defaulted set, else 'N'.

    ``how='left'`` keeps one row per loan row.  ``how='full'`` also keeps
    defaulted ids without a loan row (their loan attributes are NULL); the
    column ``in_loan_feed`` tells the two kinds apart.  The join is on
    (agency_name, loan_seq_no), so ids never match across agencies.
    """
    if how not in ("left", "full"):
        raise ValueError("how must be 'left' or 'full'")
    marked = defaulted.select(*KEY, F.lit(True).alias("_defaulted"))
    tagged = loans.withColumn("in_loan_feed", F.lit(True))
    joined = tagged.join(marked, on=KEY, how="left" if how == "left" else "full")
    return (joined
            .withColumn(L.LABEL_COLUMN, F.when(F.col("_defaulted"), F.lit("Y")).otherwise(F.lit("N")))
            .withColumn("in_loan_feed", F.coalesce(F.col("in_loan_feed"), F.lit(False)))
            .drop("_defaulted"))
