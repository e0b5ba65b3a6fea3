"""Class balancing, train/test splits and cross-validation folds, repeatable by key.

Random draws come from :func:`lienspark.functions.uniform`, a hash of a
purpose, a seed and the loan key, instead of ``sample``/``randomSplit``:
results do not depend on partitioning, every copy of a loan gets the same
draw (so repeated records never straddle the split), and the draws for
splitting, balancing and folds are independent.  Class counts are one
small aggregate; the sampling itself is a filter or an ``explode`` with no
shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lienspark import layouts as L
from lienspark.functions import uniform

KEY = ("agency_name", "loan_seq_no")


def label_counts(df: DataFrame, label: str = L.LABEL_COLUMN) -> tuple[int, int]:
    """(defaults, non-defaults) from one aggregate."""
    row = df.agg(F.count_if(F.col(label) == "Y").alias("y"), F.count_if(F.col(label) == "N").alias("n")).first()
    return int(row["y"]), int(row["n"])


def _require_both(y: int, n: int) -> None:
    if y == 0 or n == 0:
        raise ValueError(f"balancing needs both classes, got {y} defaults and {n} non-defaults")


def undersample(df: DataFrame, ratio: float = 1.2, seed: int = 42, key=KEY,
                label: str = L.LABEL_COLUMN) -> DataFrame:
    """Keep every default and each non-default with probability min(1, ratio * defaults / non-defaults)."""
    y, n = label_counts(df, label)
    _require_both(y, n)
    fraction = min(1.0, ratio * y / n)
    keep = (F.col(label) == "Y") | (uniform("undersample", seed, *key) < F.lit(fraction))
    return df.filter(keep)


def oversample_copies(fraction: float, seed: int, key, purpose: str = "oversample"):
    """Number of copies of a minority row: floor(f), plus one with probability f - floor(f)."""
    whole = math.floor(fraction)
    extra = (uniform(purpose, seed, *key) < F.lit(fraction - whole)).cast("int")
    return F.lit(whole) + extra


def oversample(df: DataFrame, seed: int = 42, key=KEY, label: str = L.LABEL_COLUMN,
               minority: str = "Y") -> DataFrame:
    """Repeat minority rows until the classes match; unchanged when the minority is not smaller."""
    y, n = label_counts(df, label)
    _require_both(y, n)
    small, large = (y, n) if minority == "Y" else (n, y)
    fraction = large / small
    if fraction < 1:
        return df
    copies = F.when(F.col(label) == F.lit(minority), oversample_copies(fraction, seed, key)).otherwise(F.lit(1))
    return (df.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies)))
              .drop("_copy"))


def split_side(train_fraction: float = 0.7, seed: int = 0, key=KEY) -> "F.Column":
    """'train' or 'test' for a row, from its key."""
    return F.when(uniform("split", seed, *key) < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(df: DataFrame, train_fraction: float = 0.7, seed: int = 0, key=KEY):
    """(train, test) DataFrames; all copies of a key fall on one side."""
    side = uniform("split", seed, *key) < F.lit(train_fraction)
    return df.filter(side), df.filter(~side)


def fold_column(num_folds: int = 5, seed: int = 7, key=KEY) -> "F.Column":
    """Fold number in [0, num_folds) from the key, for cross-validation."""
    return F.least(F.floor(uniform("fold", seed, *key) * num_folds).cast("int"), F.lit(num_folds - 1))


def with_class_weights(df: DataFrame, label: str = "label", weight: str = "class_weight") -> DataFrame:
    """Add inverse-frequency weights so both classes carry equal total weight.

    Used where a loss is sensitive to class imbalance (the hinge loss of a
    linear SVM collapses to the majority class on 9:1 data) but rows should
    not be discarded.
    """
    row = df.agg(F.count_if(F.col(label) == 1).alias("pos"), F.count(F.lit(1)).alias("rows")).first()
    pos, rows = int(row["pos"]), int(row["rows"])
    neg = rows - pos
    if pos == 0 or neg == 0:
        return df.withColumn(weight, F.lit(1.0))
    return df.withColumn(weight, F.when(F.col(label) == 1, rows / (2.0 * pos)).otherwise(rows / (2.0 * neg)))
