"""Delinquency alerts kept current while monthly performance rows stream in.

State is the set of months that each loan missed, so rows may arrive in any order and any number of times.  A micro-batch
writes all alerts of the loans it touched; since a loan's missed months only grow in number, the entry with most of them
is the current one, and replaces alerts that late rows have changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lienspark import layouts as L
from lienspark.functions import month_start, read_int
from lienspark.operators.history import KEY, report_month
from lienspark.streaming import changelog
from lienspark.streaming.labels import COMPACT_EVERY
from lienspark.streaming.settings import state_partitions

ALERT_LOG_SCHEMA = "agency_name string, loan_seq_no string, missed int, alerts array<int>"


def is_missed() -> Column:
    """The row says that the loan is a month or more behind."""
    return F.coalesce((F.col("cur_delinquency") == L.REO_CODE) | (read_int("cur_delinquency") >= 1), F.lit(False))


def third_months(months: Column) -> Column:
    """The third month of every unbroken run of three or more, from ascending distinct months."""
    back = lambda m, i, k: F.coalesce(F.get(months, i - k) == m - k, F.lit(False))
    return F.filter(months, lambda m, i: back(m, i, 2) & ~back(m, i, 3))


def fold_alert_log(log: DataFrame) -> DataFrame:
    """The newest alerts of each loan: those worked out from most months."""
    return log.groupBy(*KEY).agg(F.max(F.struct("missed", "alerts")).alias("newest")).select(*KEY, "newest.*")


def run_delinquency_alerts(spark: SparkSession, performance: DataFrame, table_dir: str, checkpoint_dir: str,
                           partitions: int | None = None, compact_every: int = COMPACT_EVERY) -> None:
    """Run the alert stream over tagged performance rows until the available input is processed."""
    missed = (performance.filter(is_missed()).withColumn("month", report_month()).filter("month IS NOT NULL")
              .groupBy(*KEY).agg(F.collect_set("month").alias("months")))

    def write(batch: DataFrame, batch_id: int) -> None:
        ordered = batch.withColumn("months", F.array_sort("months"))
        rows = ordered.select(*KEY, F.size("months").alias("missed"), third_months(F.col("months")).alias("alerts"))
        changelog.write_and_maybe_compact(rows, f"{table_dir}/log", batch_id, ALERT_LOG_SCHEMA, fold_alert_log, compact_every)

    with state_partitions(spark, partitions):
        query = (missed.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
                 .foreachBatch(write).trigger(availableNow=True).start())
    query.awaitTermination()


def current_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row for each run of three or more missed months, as of the last committed micro-batch."""
    folded = changelog.read_folded(spark, f"{table_dir}/log", ALERT_LOG_SCHEMA, fold_alert_log)
    return folded.select(*KEY, F.explode("alerts").alias("month")).select(*KEY, month_start("month").alias("alert_month"))
