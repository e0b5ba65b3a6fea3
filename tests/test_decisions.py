"""Cut-offs, explanations, live models and early warnings, on rows made up for the tests and on small tables."""

import random

import pytest
from pyspark.sql import functions as F

from lienspark import layouts as L
from lienspark.operators import models as M
from lienspark.operators import scoring as S
from lienspark.plans import decisions, watching
from lienspark.plans.modelling import training_input
from lienspark.plans.scoring import fit_scoring_model
from lienspark.sources.models import live_models, load_settings, put_live, save_model
from tests.conftest import assert_same_rows, duckdb_views


def test_cutoffs_equal_counting_every_row(spark):
    rng = random.Random(1)
    # Scores on the cut-offs themselves don't exceed them.
    rows = [(rng.choice(("train", "test")), float(rng.random() < 0.3), rng.choice((k / 100, rng.random()))) for k in range(100) for _ in range(3)]
    found = decisions.cutoff_counts(spark.createDataFrame(rows, "side string, label double, score double"))
    for side in ("train", "test"):
        own = [(label, score) for s, label, score in rows if s == side]
        for percent, (tp, fp, fn, tn, f1) in enumerate(found[side]):
            above = [label for label, score in own if score > percent / 100]
            assert (tp, fp) == (above.count(1.0), above.count(0.0))
            assert (tp + fn, fp + tn) == (sum(label == 1 for label, _ in own), sum(label == 0 for label, _ in own))
            assert f1 == pytest.approx(2 * tp / (2 * tp + fp + fn))


def test_scores_are_worked_out_once_for_all_cutoffs(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(k):
        calls.add(1)
        return k / 10

    rows = spark.range(10).select(F.lit("test").alias("side"), F.lit(1.0).alias("label"), score("id").alias("score"))
    assert decisions.by_score(rows).select(F.sum("rows")).first()[0] == calls.value == 10
    plain = rows.withColumn("score", F.hypot("score", F.lit(0.0)))
    counted = decisions.by_score(plain).select(F.filter(F.array(F.lit(0.5)), lambda c: F.col("score") > c).alias("above"))
    assert "lambdafunction((score#" in counted._jdf.queryExecution().optimizedPlan().toString()


def test_best_cutoff_takes_the_lowest_of_equals():
    assert decisions.best_cutoff([(3, 4, 0, 0, 0.6), (3, 1, 0, 3, 0.8), (3, 1, 0, 3, 0.8)]) == 1
    assert decisions.best_cutoff([(0, 4, 0, 0, 0.0)] * 100) == decisions.best_cutoff([]) == 50


def test_effects_equal_scoring_changed_forms(spark, sf0001):
    rows = training_input(spark, sf0001)
    model, typical = fit_scoring_model(rows), decisions.typical_values(rows)
    values = sorted(r.original_dti for r in rows.select("original_dti").collect())
    assert typical["original_dti"] == values[(len(values) - 1) // 2]
    forms = S.prepare_applicants(spark.read.parquet(f"{sf0001}/applicants.parquet")).dropDuplicates(["applicant_id"]).persist()
    found = decisions.explain(forms, model, typical).collect()
    chance = lambda df: {r.applicant_id: r.score for r in M.scored(model, df, "probability").collect()}
    own = chance(forms)
    for feature in ("original_dti", "property_state"):
        changed = chance(forms.withColumn(feature, F.lit(typical[feature]).cast(forms.schema[feature].dataType)))
        effects = {r.applicant_id: r.effect for r in found if r.feature == feature}
        assert effects and effects == {k: pytest.approx(own[k] - changed[k]) for k in effects}
    assert any(r.effect for r in found)
    by_applicant = {}
    for r in found:
        by_applicant.setdefault(r.applicant_id, []).append((-r.effect, r.feature, r.rank))
    assert all([rank for *_, rank in sorted(own)] == list(range(1, 13)) for own in by_applicant.values())


def test_a_replaced_model_can_go_live_again(spark, sf0001, tmp_path):
    registry = str(tmp_path / "models")
    found = {r.model: r for r in decisions.promote_retrained_model(spark, sf0001, registry).collect()}
    assert found["current"].live != found["retrained"].live
    assert found["retrained"].labelled_defaults >= found["current"].labelled_defaults
    live = live_models(registry)
    assert len(live) == (2 if found["retrained"].live else 1) and "/current/" in live[0]
    put_live("elsewhere", registry)
    put_live(live[0], registry)
    assert live_models(registry) == [*live, "elsewhere", live[0]]


def test_settings_stay_with_their_model(spark, sf0001, tmp_path):
    path = str(tmp_path / "model")
    chosen = [r.cutoff_percent for r in decisions.choose_verdict_cutoff(spark, sf0001, path).collect() if r.chosen]
    assert [load_settings(path)["cutoff_percent"]] == chosen
    from lienspark.sources.models import load_model

    save_model(load_model(path), path, overwrite=True)
    assert load_settings(path) == {}


def test_active_loans_and_their_outcome(spark, sf001):
    watched = watching.watch_active_loans(spark, sf001)
    assert_same_rows(watched.drop("probability"), duckdb_views(sf001), watching.ACTIVE_LOANS_SQL)
    assert watched.filter("probability BETWEEN 0 AND 1").count() == watched.count()


def test_histories_hold_nothing_of_later_months(spark):
    rng = random.Random(4)
    rows = [(str(loan), 12 * year + month, str(rng.choice((0, 0, 0, 1, 2))), None, str(100 - month))
            for loan in range(30) for year in (2010, 2011, 2012) for month in range(12) if rng.random() < 0.9]
    schema = "loan_seq_no string, month int, cur_delinquency string, zero_balance_code string, cur_actual_upb string"
    tagged = lambda extra: spark.createDataFrame(rows + extra, schema).withColumn("agency_name", F.lit(L.FANNIE))
    now = 12 * 2012 + 11
    before = watching.active_loans(tagged([]), now)
    # Events after the month change its outcome alone.
    after = watching.active_loans(tagged([(str(loan), now + 3, "5", "09", None) for loan in range(30)]), now)
    past = lambda df: df.filter(F.col("month") < now)
    assert {r.month for r in before.select("month").distinct().collect()} == {now, now - 12, now - 24}
    assert not past(before).exceptAll(past(after)).count() and not past(after).exceptAll(past(before)).count()
    assert not before.drop(L.LABEL_COLUMN).exceptAll(after.drop(L.LABEL_COLUMN)).count()
    assert {r[0] for r in after.filter(F.col("month") == now).select(L.LABEL_COLUMN).collect()} == {"Y"}
    one = before.filter("loan_seq_no = '7'").orderBy(F.desc("month")).first()
    own = sorted((m, int(late)) for loan, m, late, *_ in rows if loan == "7" and m <= one.month)
    assert (one.age, one.late_months) == (own[-1][0] - own[0][0], sum(late > 0 for _, late in own))
    assert one.late_this_year == max(late for m, late in own if m > one.month - 12)
