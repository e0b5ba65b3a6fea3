"""Laws of the jobs that have no plain-SQL statement, on the delivered tables at sf0.01."""

import math

from pyspark.sql import functions as F

from lienspark.plans import export, modelling, scoring, sqltext, training_table
from tests.conftest import duckdb_views


def test_sampling_bounds_on_training_rows(spark, sf001):
    rows = modelling.training_input(spark, sf001)
    y = rows.filter("serious_delinquency = 'Y'").count()
    n = rows.count() - y
    under = modelling.undersampled_training_rows(spark, sf001)
    kept = under.filter("serious_delinquency = 'N'").count()
    f = min(1.0, 1.2 * y / n)
    assert under.filter("serious_delinquency = 'Y'").count() == y
    assert abs(kept - f * n) <= 4 * math.sqrt(f * n) + 1
    over = modelling.oversampled_training_rows(spark, sf001)
    assert over.filter("serious_delinquency = 'N'").count() == n
    assert abs(over.filter("serious_delinquency = 'Y'").count() - n) <= 2 * math.sqrt(y) + 1
    assert over.distinct().count() == rows.distinct().count()


def test_sketch_median_rank_error(spark, sf001):
    con = duckdb_views(sf001)
    for e in (0.25, 0.001):
        row = training_table.median_credit_score(spark, sf001, e).first()
        values = [r[0] for r in con.execute(
            f"SELECT credit_score FROM ({sqltext.integrated()}) WHERE credit_score IS NOT NULL ORDER BY 1").fetchall()]
        n = len(values)
        assert row.non_null == n
        ranks = [i + 1 for i, v in enumerate(values) if v == row.median_credit_score]
        assert ranks and min(abs(r - n / 2) for r in ranks) <= e * n


def test_compare_models_laws(spark, sf001):
    rows = {r.model: r for r in modelling.compare_models(spark, sf001).collect()}
    assert set(rows) == {"linear_svm", "random_forest", "logistic"}
    assert len({r.test_rows for r in rows.values()}) == 1
    for r in rows.values():
        for metric in ("area_under_roc", "area_under_pr", "accuracy", "f1", "weighted_f1"):
            assert 0.0 <= getattr(r, metric) <= 1.0
        assert r.area_under_roc >= 0.6


def test_older_export_flow(spark, sf001):
    result = export.train_from_csv(spark, sf001).first()
    assert 0.6 <= result.area_under_roc <= 1.0 and result.test_rows > 0
    exported = export.build_oversampled_table(spark, sf001)
    back = export.read_exported_training_csv(spark, sf001)
    assert exported.count() == back.count()
    assert sorted(tuple(r) for r in exported.select([F.col(c).cast("string") for c in exported.columns]).collect()) \
        == sorted(tuple(r) for r in back.collect())


def test_scoring_by_key_is_a_subset_and_preview_is_ordered(spark, sf001):
    path = scoring.train_scoring_model(spark, sf001)
    everyone = scoring.scored_applicants(spark, sf001, path)
    requested = scoring.scored_requested_applicants(spark, sf001, path)
    assert requested.subtract(everyone).count() == 0
    con = duckdb_views(sf001)
    expected = con.execute("SELECT count(*) FROM applicants WHERE applicant_id IN "
                           "(SELECT applicant_id FROM score_requests)").fetchall()[0][0]
    assert requested.count() == expected
    assert everyone.count() == con.execute("SELECT count(*) FROM applicants").fetchall()[0][0]
    unscored = everyone.filter("reason IS NOT NULL")
    assert unscored.filter("prediction IS NOT NULL OR verdict IS NOT NULL").count() == 0
    preview = [r.applicant_id for r in scoring.preview_predictions(spark, sf001).collect()]
    smallest = [r[0] for r in con.execute("SELECT applicant_id FROM applicants ORDER BY applicant_id LIMIT 10").fetchall()]
    assert preview == smallest


def test_tuning_reports_every_setting_once(spark, sf001):
    rows = modelling.tune_random_forest(spark, sf001).collect()
    assert len(rows) == 27
    assert len({(r.max_depth, r.max_bins, r.num_trees) for r in rows}) == 27
    assert sum(r.is_best for r in rows) == 1
    best = next(r for r in rows if r.is_best)
    assert best.mean_roc == max(r.mean_roc for r in rows) and best.mean_roc >= 0.6


def test_balanced_training_flow(spark, sf001):
    rows = {r.model: r for r in modelling.train_and_evaluate(spark, sf001).collect()}
    assert set(rows) == {"linear_svm", "random_forest"}
    for r in rows.values():
        for metric in ("area_under_roc", "area_under_pr", "accuracy", "f1", "weighted_f1"):
            assert 0.0 <= getattr(r, metric) <= 1.0
        assert r.area_under_roc >= 0.6
