"""Pruning, filling and completeness filters of the labelled loan table."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULLs of the given columns by constants."""
    return df.fillna(dict(values))


def lower_median(df: DataFrame, column: str):
    """Exact lower median of the non-NULL values: the ceil(n/2)-th smallest, or None when there is none.

    ``percentile_disc`` keeps a value -> count map per partial aggregate, so
    its memory grows with the number of distinct values (a few hundred for a
    credit score), not with the number of rows, and it aggregates map-side.
    """
    row = df.agg(F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {column})").alias("m")).first()
    return None if row is None else row["m"]


def approx_median(df: DataFrame, column: str, relative_error: float = 0.25):
    """Median within a relative rank error, from a mergeable quantile sketch; (value, non-NULL count)."""
    if relative_error <= 0:
        raise ValueError("relative_error must be positive")
    accuracy = max(1, math.ceil(1.0 / relative_error))
    row = df.agg(F.percentile_approx(column, 0.5, accuracy).alias("m"), F.count(column).alias("n")).first()
    return row["m"], row["n"]


def impute_median(df: DataFrame, column: str, median=None) -> DataFrame:
    """Fill NULLs of ``column`` with its exact lower median (computed when not given)."""
    median = lower_median(df, column) if median is None else median
    if median is None:
        return df
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(median).cast(df.schema[column].dataType)))


def complete_rows(columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with no NULL in ``columns`` (all columns by default)."""
    return df.filter(complete_rows(list(df.columns) if columns is None else columns))


def missing_columns(columns: Sequence[str]) -> Column:
    """Comma-separated names of the NULL columns of a row, in the given order (NULL when none)."""
    parts = [F.when(F.col(c).isNull(), F.lit(c)) for c in columns]
    joined = F.concat_ws(",", *parts)
    return F.when(joined != F.lit(""), joined)
