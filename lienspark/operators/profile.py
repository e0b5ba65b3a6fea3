"""Profiles of labelled tables: default rates, class counts, NULL counts, previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lienspark import layouts as L


def _is_default(label: str = L.LABEL_COLUMN) -> Column:
    return F.col(label) == F.lit("Y")


def default_rate_by(df: DataFrame, columns: Sequence[str | Column], label: str = L.LABEL_COLUMN) -> DataFrame:
    """Rows, defaults and default rate per group; NULL keys form their own group."""
    return (df.groupBy(*columns)
              .agg(F.count(F.lit(1)).alias("loans"), F.count_if(_is_default(label)).alias("defaults"))
              .withColumn("default_rate", F.col("defaults") / F.col("loans")))


def band_bounds(df: DataFrame, column: str) -> tuple[float | None, float | None]:
    """Least and greatest non-NULL value of ``column`` (one small aggregate)."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return row["lo"], row["hi"]


def equal_width_band(column: str, lo: float, hi: float, bins: int) -> Column:
    """1-based equal-width band of ``column`` between ``lo`` and ``hi``; the top edge falls in the last band."""
    if hi == lo:
        return F.lit(1)
    width = (float(hi) - float(lo)) / bins
    band = F.floor((F.col(column).cast("double") - F.lit(float(lo))) / F.lit(width)).cast("int") + 1
    return F.least(band, F.lit(bins))


def default_rate_by_band(df: DataFrame, column: str, bins: int = 10, label: str = L.LABEL_COLUMN) -> DataFrame:
    """Default rate per equal-width band of a numeric column (NULL values are left out).

    The band edges come from one min/max aggregate, so banding itself is a
    plain projection followed by a partially aggregated group-by.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    present = df.filter(F.col(column).isNotNull())
    lo, hi = band_bounds(present, column)
    if lo is None:
        schema = "band int, band_low double, band_high double, loans bigint, defaults bigint, default_rate double"
        return df.sparkSession.createDataFrame([], schema)
    width = (float(hi) - float(lo)) / bins if hi != lo else 0.0
    rates = default_rate_by(present.withColumn("band", equal_width_band(column, lo, hi, bins)), ["band"], label)
    return rates.select(
        "band",
        (F.lit(float(lo)) + (F.col("band") - 1) * F.lit(width)).alias("band_low"),
        (F.lit(float(lo)) + F.col("band") * F.lit(width)).alias("band_high"),
        "loans", "defaults", "default_rate",
    )


def class_counts(df: DataFrame, label: str = L.LABEL_COLUMN) -> DataFrame:
    """Rows per label value present."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """NULL count of every column, with the table's row count, from one aggregate pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)]
    counts = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', __n{i}" for i, c in enumerate(df.columns))
    return counts.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(df.columns)}, {pairs}) AS (column_name, null_count)",
        "__rows AS row_count",
    )


def preview(df: DataFrame, order_by: Sequence[str | Column], n: int = 10) -> DataFrame:
    """The first ``n`` rows in a defined order (a top-k, computed per partition then merged)."""
    return df.orderBy(*order_by).limit(n)
