"""The monthly label upsert: resumable, idempotent, equal to one pass over all months."""

from pyspark.sql import functions as F

from lienspark.plans import upsert as U
from lienspark.plans.labelling import defaulted_loan_ids
from lienspark.plans.feeds import LoanFeeds
from lienspark.sources import storage
from tests.conftest import assert_same_rows, duckdb_views


def test_upsert_resumes_and_repeats_without_change(spark, sf0001):
    base = storage.work_dir(spark, "labels-test")
    first = U.upsert_loan_labels(spark, sf0001, base)
    before = sorted(first.collect())
    months = U.merged_months(spark, base)
    assert months and months == sorted(months)
    events = storage.read_versioned(spark, f"{base}/events")
    U.merge_month(spark, base, events, months[-1])
    again = U.upsert_loan_labels(spark, sf0001, base)
    assert sorted(again.collect()) == before
    assert_same_rows(again, duckdb_views(sf0001), U.UPSERT_LOAN_LABELS_SQL)
    snapshots = sorted(n for n in storage.list_names(spark, f"{base}/labels") if n.startswith("through="))
    assert len(snapshots) == 2
    initial = spark.read.schema(U.LABELS_SCHEMA).parquet(
        storage.committed_attempt(spark, f"{base}/labels/{snapshots[0]}"))
    final = U.current_labels(spark, base)
    joined = initial.alias("a").join(final.alias("b"), ["agency_name", "loan_seq_no"])
    assert joined.filter((F.col("a.serious_delinquency") == "Y") & (F.col("b.serious_delinquency") == "N")).count() == 0
    ids = LoanFeeds.from_tables(spark, sf0001).tagged_loans(["loan_seq_no"]).distinct().count()
    assert final.count() == ids
    defaulted = defaulted_loan_ids(spark, sf0001).select("agency_name", "loan_seq_no")
    assert final.filter("serious_delinquency = 'Y'").count() == \
        final.join(defaulted, ["agency_name", "loan_seq_no"], "left_semi").count()
