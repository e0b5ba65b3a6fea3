"""The model in use: later loans and months, applicants' loans, and ROC areas by group; odd rows are made up."""

import random

import pytest
from pyspark.sql import functions as F

from lienspark import layouts as L
from lienspark.plans import monitoring
from lienspark.plans.feeds import LoanFeeds


def test_later_months_and_loans_change_nothing_known(spark, sf0001):
    feeds = LoanFeeds.from_tables(spark, sf0001)
    known = lambda f: monitoring.loans_known_by(f, 2010).filter("originate_year <= 2010").drop(L.LABEL_COLUMN)
    before = known(feeds)
    late = feeds.fannie_acquisition.select("loan_seq_no").distinct().select(*[
        {"loan_seq_no": F.col("loan_seq_no"), "report_period": F.lit("01/01/2011"), "cur_delinquency": F.lit("9")}.get(c, F.lit(None)).alias(c)
        for c in L.FANNIE_PERFORMANCE_COLUMNS])
    feeds.fannie_performance = feeds.fannie_performance.unionByName(late).unionByName(late.withColumn("report_period", F.lit("2010")))
    newer = feeds.fannie_acquisition.withColumn("first_payment_date", F.lit("01/2012")).withColumn("credit_score", F.lit("300"))
    feeds.fannie_acquisition = feeds.fannie_acquisition.unionByName(newer)
    after = known(feeds)
    assert before.count() and not before.exceptAll(after).count() and not after.exceptAll(before).count()
    assert set(r[0] for r in before.select("known").distinct().collect()) == {"Y", "N"}


def test_backtest_links_loans_to_the_latest_application(spark, sf0001):
    applicants = spark.read.parquet(f"{sf0001}/applicants.parquet")
    from lienspark.operators import scoring as S
    from lienspark.plans.scoring import train_scoring_model
    from lienspark.sources.models import load_model

    fit = applicants.filter("credit_score = trim(credit_score) AND credit_score BETWEEN '600' AND '700'").limit(1)
    one = lambda when, score: fit.withColumn("applicant_id", F.lit("A")).withColumn("submitted_at", F.lit(when).cast("timestamp")).withColumn(
        "credit_score", F.lit(score))
    forms = one("2018-01-01", "800").union(one("2018-02-01", "350")).union(one("2018-01-15", None)).union(
        one("2018-01-01", None).withColumn("applicant_id", F.lit("B")))
    funded = spark.createDataFrame([("1", "A"), ("1", "A"), ("2", "A"), ("3", "B"), ("4", "unknown")], "loan_seq_no string, applicant_id string")
    events = spark.createDataFrame([("2", "3", None), ("2", "4", None), ("1", "2", None), ("4", None, "09")],
                                   "loan_seq_no string, cur_delinquency string, zero_balance_code string")
    model = load_model(train_scoring_model(spark, sf0001))
    got = {r.loan_seq_no: r for r in monitoring.backtest(funded, forms, events, model).collect()}
    latest = model.transform(S.prepare_applicants(one("2018-02-01", "350"))).first()["probability"][1]
    assert {k: r.serious_delinquency for k, r in got.items()} == {"1": "N", "2": "Y", "3": "N", "4": "Y"}
    assert got["1"].probability == got["2"].probability == pytest.approx(latest)
    assert got["1"].verdict == ("DEFAULT" if latest > 0.5 else "NO DEFAULT")
    assert got["3"].verdict is got["3"].probability is got["4"].verdict is None
