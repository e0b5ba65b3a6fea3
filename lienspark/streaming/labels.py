"""Default labels and default rates maintained while performance months stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienspark import layouts as L
from lienspark.operators.labels import is_default_event
from lienspark.streaming import changelog
from lienspark.streaming.settings import state_partitions

LABEL_LOG_SCHEMA = "agency_name string, loan_seq_no string, event_rows bigint, has_loan boolean"
COMPACT_EVERY = 20


def fold_label_log(log: DataFrame) -> DataFrame:
    """Latest counts per loan: running counts only grow, so the newest value is the largest."""
    return (log.groupBy("agency_name", "loan_seq_no")
               .agg(F.max("event_rows").alias("event_rows"), F.max("has_loan").alias("has_loan")))


def run_default_labels(spark: SparkSession, performance: DataFrame, loan_ids: DataFrame, table_dir: str,
                       checkpoint_dir: str, partitions: int | None = None,
                       compact_every: int = COMPACT_EVERY) -> None:
    """Run the label stream until the available input is processed.

    ``performance`` is a streaming DataFrame of tagged performance rows;
    ``loan_ids`` a static DataFrame of distinct (agency_name, loan_seq_no) of
    the loan feeds.  State: one running event count per loan, kept in the
    checkpoint.  Each micro-batch writes the changed loans' counts to the log.
    """
    counts = (performance
              .select("agency_name", "loan_seq_no", is_default_event().cast("long").alias("event"))
              .groupBy("agency_name", "loan_seq_no")
              .agg(F.sum("event").alias("event_rows")))
    known = loan_ids.select("agency_name", "loan_seq_no", F.lit(True).alias("has_loan"))

    def write(batch: DataFrame, batch_id: int) -> None:
        flagged = (batch.join(known, on=["agency_name", "loan_seq_no"], how="left")
                        .withColumn("has_loan", F.coalesce(F.col("has_loan"), F.lit(False))))
        changelog.write_and_maybe_compact(flagged, f"{table_dir}/log", batch_id, LABEL_LOG_SCHEMA,
                                          fold_label_log, compact_every)

    with state_partitions(spark, partitions):
        query = (counts.writeStream.outputMode("update")
                 .option("checkpointLocation", checkpoint_dir)
                 .foreachBatch(write)
                 .trigger(availableNow=True)
                 .start())
    query.awaitTermination()


def current_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    """The label table as of the last committed micro-batch."""
    folded = changelog.read_folded(spark, f"{table_dir}/log", LABEL_LOG_SCHEMA, fold_label_log)
    return (folded.select("agency_name", "loan_seq_no",
                       F.when(F.col("event_rows") > 0, F.lit("Y")).otherwise(F.lit("N")).alias(L.LABEL_COLUMN),
                       "event_rows", "has_loan"))


RATE_LOG_SCHEMA = "agency_name string, originate_year int, defaults bigint"


def fold_rate_log(log: DataFrame) -> DataFrame:
    """Total defaults per agency and year: each batch holds increments of newly defaulted loans."""
    return log.groupBy("agency_name", "originate_year").agg(F.sum("defaults").alias("defaults"))


def run_default_rates(spark: SparkSession, performance: DataFrame, loan_rows: DataFrame, table_dir: str,
                      checkpoint_dir: str, partitions: int | None = None,
                      compact_every: int = COMPACT_EVERY) -> None:
    """Run the default-rate stream until the available input is processed.

    ``loan_rows`` is a static DataFrame with one row per (agency_name,
    loan_seq_no, originate_year) and ``rows``, its number of loan-feed rows.
    State: the set of loans already seen defaulting (a streaming
    deduplication), so each loan turns into a default exactly once; a
    micro-batch writes only the increments of its newly defaulted loans.
    """
    newly_defaulted = (performance.filter(is_default_event())
                       .select("agency_name", "loan_seq_no")
                       .dropDuplicates(["agency_name", "loan_seq_no"]))

    def write(batch: DataFrame, batch_id: int) -> None:
        increments = (batch.join(loan_rows, on=["agency_name", "loan_seq_no"], how="inner")
                           .groupBy("agency_name", "originate_year")
                           .agg(F.sum("rows").alias("defaults")))
        changelog.write_and_maybe_compact(increments, f"{table_dir}/log", batch_id, RATE_LOG_SCHEMA,
                                          fold_rate_log, compact_every)

    with state_partitions(spark, partitions):
        query = (newly_defaulted.writeStream.outputMode("append")
                 .option("checkpointLocation", checkpoint_dir)
                 .foreachBatch(write)
                 .trigger(availableNow=True)
                 .start())
    query.awaitTermination()


def current_rates(spark: SparkSession, loan_rows: DataFrame, table_dir: str) -> DataFrame:
    """Loans, defaults and default rate per agency and year: static loan counts plus streamed increments."""
    base = loan_rows.groupBy("agency_name", "originate_year").agg(F.sum("rows").alias("loans"))
    defaults = changelog.read_folded(spark, f"{table_dir}/log", RATE_LOG_SCHEMA, fold_rate_log)
    joined = base.join(defaults, on=[base["agency_name"].eqNullSafe(defaults["agency_name"]),
                                     base["originate_year"].eqNullSafe(defaults["originate_year"])], how="left")
    return joined.select(base["agency_name"], base["originate_year"], "loans",
                         F.coalesce(F.col("defaults"), F.lit(0)).cast("bigint").alias("defaults")) \
                 .withColumn("default_rate", F.col("defaults") / F.col("loans"))
