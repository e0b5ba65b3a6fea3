"""Sampling bounds and determinism, exact metrics against brute force, running totals."""

import math
import random

import pytest
from pyspark.sql import functions as F
from lienspark.operators.sampling import (
    fold_column,
    oversample,
    split_side,
    train_test_split,
    undersample,
    with_class_weights,
)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [("fannie" if i % 2 else "freddie", f"L{i:05d}", "Y" if i < 100 else "N") for i in range(1100)]
    return spark.createDataFrame(rows, "agency_name string, loan_seq_no string, serious_delinquency string")


def counts(df):
    return {r[0]: r[1] for r in df.groupBy("serious_delinquency").count().collect()}


def test_undersample_keeps_defaults_and_about_120(labelled):
    out = undersample(labelled)
    c = counts(out)
    assert c["Y"] == 100
    expected = 1.2 * 100
    assert abs(c["N"] - expected) <= 4 * math.sqrt(expected) + 1
    again = undersample(labelled.repartition(5))
    assert sorted(out.collect()) == sorted(again.collect())


def test_oversample_matches_majority(labelled):
    c = counts(oversample(labelled))
    assert c["N"] == 1000
    assert abs(c["Y"] - 1000) <= 2 * math.sqrt(100) + 1


def test_balancing_needs_both_classes(spark, labelled):
    with pytest.raises(ValueError):
        undersample(labelled.filter("serious_delinquency = 'N'"))
    with pytest.raises(ValueError):
        oversample(labelled.filter("serious_delinquency = 'Y'"))


def test_split_keeps_copies_together(labelled):
    doubled = labelled.unionByName(labelled)
    sides = doubled.select("agency_name", "loan_seq_no", split_side().alias("side"))
    per_key = sides.groupBy("agency_name", "loan_seq_no").agg(F.countDistinct("side").alias("n"))
    assert per_key.filter("n > 1").count() == 0
    train, test = train_test_split(labelled)
    k = labelled.count()
    assert abs(train.count() - 0.7 * k) <= 2 * math.sqrt(k) + 1
    assert train.join(test, ["agency_name", "loan_seq_no"]).count() == 0
    folds = {r[0] for r in labelled.select(fold_column()).distinct().collect()}
    assert folds == {0, 1, 2, 3, 4}


def test_class_weights_balance_totals(spark):
    df = spark.createDataFrame([(1.0,)] * 10 + [(0.0,)] * 90, "label double")
    w = with_class_weights(df).groupBy("label").agg(F.sum("class_weight")).collect()
    totals = {r[0]: r[1] for r in w}
    assert totals[1.0] == pytest.approx(totals[0.0])


def brute_force(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    roc = pairs / (len(pos) * len(neg))
    points = []
    for t in sorted({s for _, s in rows}, reverse=True):
        tp = sum(1 for y, s in rows if s >= t and y == 1)
        fp = sum(1 for y, s in rows if s >= t and y == 0)
        points.append((tp / len(pos), tp / (tp + fp)))
    pr, prev = 0.0, (0.0, points[0][1])
    for r, p in points:
        pr += (r - prev[0]) * (p + prev[1]) / 2
        prev = (r, p)
    return roc, pr
