"""Model properties and applicant scoring on the delivered tables at small scale."""

import pytest
from pyspark.sql import functions as F

from lienspark import layouts as L
from lienspark.operators import models as M
from lienspark.operators import scoring as S
from lienspark.operators.features import category_levels, encoded_array, fit_encoding, with_label
from lienspark.operators.sampling import train_test_split
from lienspark.plans import modelling
from lienspark.plans.training_table import training_table_lazy


@pytest.fixture(scope="module")
def split(spark, sf001):
    rows = with_label(training_table_lazy(spark, sf001)).cache()
    train, test = train_test_split(rows)
    return train.cache(), test.cache()


@pytest.fixture(scope="module")
def forest(split):
    return M.fit_pipeline(split[0], M.random_forest(num_trees=30), with_agency=False)


def test_blocks_have_an_unseen_slot_and_sum_to_one(spark, split):
    train, _ = split
    encoding = fit_encoding(train)
    levels = {r.column_name: r.n for r in category_levels(train).groupBy("column_name")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    width = len(L.NUMERIC_FEATURES) + sum(levels[c] + 1 for c in L.CATEGORICAL_FEATURES)
    row = encoded_array(encoding.transform(train)).select("features").first()
    assert len(row.features) == width
    assert sum(row.features[len(L.NUMERIC_FEATURES):]) == len(L.CATEGORICAL_FEATURES)


def test_label_is_fixed_whatever_the_class_sizes(spark):
    df = spark.createDataFrame([("Y",)] * 5 + [("N",)], "serious_delinquency string")
    assert {r.serious_delinquency: r.label for r in with_label(df).collect()} == {"Y": 1.0, "N": 0.0}


def test_importances_sum_to_one(forest):
    rows = M.forest_importances(forest, with_agency=False)
    assert [r[0] for r in rows] == list(range(len(rows)))
    assert sum(r[2] for r in rows) == pytest.approx(1.0, abs=1e-9)
    assert rows[1][1] == "credit_score"


def test_unseen_codes_score_and_unreadable_numbers_give_reasons(spark, forest):
    # Made-up applications for the test: an unseen state, a non-numeric score and a formatted amount.
    apps = spark.createDataFrame([
        ("AP1", "Ana", "Lee", "80", "P", "30", "200000", "1", "N", "0", "ZZ", "1", "4.5", "700", "SF"),
        ("AP2", "Bo", "Kim", "80", "P", "30", "250,000", "1", "N", "0", "CA", "1", "4.5", "abc", "SF"),
    ], ", ".join(f"{c} string" for c in L.APPLICANT_COLUMNS[:-1]))
    out = {r.applicant_id: r for r in S.score_applicants(forest, S.prepare_applicants(apps)).collect()}
    assert out["AP1"].verdict in ("DEFAULT", "NO DEFAULT") and out["AP1"].reason is None
    assert out["AP2"].prediction is None and out["AP2"].verdict is None
    assert out["AP2"].reason == "original_upb,credit_score"


def test_validation_boundaries(spark):
    # Made-up applications for the test, varying only the credit score and name padding.
    base = ["80", "P", "30", "200000", "1", "N", "0", "CA", "1", "4.5"]
    rows = [(f"AP{i}", "Ana", "Lee", *base, score, "SF") for i, score in enumerate(["300", "301", "850", "851"])]
    rows.append(("AP9", "  ", "Lee", "80", "P", "30", "200000", "1", "N", "0", " TX", "5", "4.5", "700", "sf"))
    apps = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in L.APPLICANT_COLUMNS[:-1]))
    got = {r.applicant_id: (r.violations, r.is_valid)
           for r in S.validate_applicants(S.prepare_applicants(apps)).collect()}
    assert got["AP0"] == ("credit_score", False)
    assert got["AP1"] == (None, True)
    assert got["AP2"] == (None, True)
    assert got["AP3"] == ("credit_score", False)
    assert got["AP9"] == ("number_of_units,property_state,property_type,first_name", False)
    summary = {r.field: r.failures for r in S.validation_summary(S.prepare_applicants(apps)).collect()}
    assert len(summary) == 15 and summary["*"] == 3 and summary["credit_score"] == 2 and summary["mip"] == 0


def test_lookup_ignores_null_and_repeated_requests(spark):
    apps = spark.createDataFrame([("A",), ("A",), ("B",), ("c",)], "applicant_id string")
    reqs = spark.createDataFrame([("A",), ("A",), (None,), ("C",), ("Z",)], "applicant_id string")
    assert sorted(r.applicant_id for r in S.lookup_applicants(apps, reqs).collect()) == ["A", "A"]


def test_training_rows_are_dealt_out_by_their_number(spark):
    sizes = lambda rows: [len(part) for part in rows.rdd.glom().collect()]
    few = spark.range(0, 1000, 1, 1)
    assert sizes(M.spread(few)) == [1000]
    assert len(dealt := sizes(M.spread(few, most=100))) == 10 and max(dealt) <= 110


@pytest.mark.parametrize("search", [modelling.tune_random_forest, modelling.train_and_evaluate])
def test_forest_search_runs_on_few_partitions(spark, sf001, monkeypatch, search):
    partitions, tune = [], M.tune_forest
    monkeypatch.setattr(M, "tune_forest", lambda rows, **kw: (partitions.append(rows.rdd.getNumPartitions()), tune(rows, **kw))[1])
    search(spark, sf001, grid={"maxDepth": [2], "maxBins": [5], "numTrees": [3]})
    assert partitions == [1]


def test_packed_rows_fill_as_few_partitions_as_their_number_needs(spark):
    sizes = lambda rows: [len(part) for part in rows.rdd.glom().collect()]
    rows = spark.range(0, 1000, 1, 50)
    assert sizes(M.packed(rows)) == [1000]
    assert len(dealt := sizes(M.packed(rows, most=100))) == 10 and sum(dealt) == 1000
    assert sizes(M.packed(rows.filter("id < 0"))) == [0]
