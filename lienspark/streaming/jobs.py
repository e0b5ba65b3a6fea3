"""Streaming jobs over landing folders, with static inputs read from a folder of delivered tables.

Every job keeps its checkpoint and result table under ``base``.  Running a
job again with the same ``base`` resumes from the checkpoint: files already
processed are skipped, state carries over, and the result reflects every
file that has landed so far.  Each run stores its static inputs anew under
``base`` so micro-batches never re-run the joins that produce them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienspark.plans.feeds import LoanFeeds
from lienspark.plans.integrate import harmonized_loans
from lienspark.sources import storage
from lienspark.streaming import labels, requests
from lienspark.streaming.sources import parquet_stream, performance_stream

REQUEST_SCHEMA = "request_id bigint, applicant_id string, requested_at timestamp, received_at timestamp"


def _materialized(spark: SparkSession, path: str, build) -> DataFrame:
    """Store a static input anew at ``path``, so that each run sees its latest rows, and read it."""
    storage.write_versioned(build(), path)
    return storage.read_versioned(spark, path)


def _files_at_once(spark: SparkSession) -> int:
    """Files of each feed in a micro-batch: one for each core, so that none is idle while a batch is read."""
    return max(1, int(spark.sparkContext.defaultParallelism))


def stream_default_labels(spark: SparkSession, tables_dir: str, landing_dirs: dict[str, str], base: str,
                          partitions: int | None = None) -> DataFrame:
    """Per-loan default labels from streamed performance rows (landing folder per agency)."""
    feeds = LoanFeeds.from_tables(spark, tables_dir)
    loan_ids = _materialized(spark, f"{base}/loan_ids",
                             lambda: feeds.tagged_loans(["loan_seq_no"]).distinct())
    labels.run_default_labels(spark, performance_stream(spark, landing_dirs, _files_at_once(spark)), loan_ids,
                              f"{base}/table", f"{base}/checkpoint", partitions)
    return labels.current_labels(spark, f"{base}/table")


def stream_default_rates(spark: SparkSession, tables_dir: str, landing_dirs: dict[str, str], base: str,
                         partitions: int | None = None) -> DataFrame:
    """Agency-by-year default rates kept current from streamed performance rows."""
    feeds = LoanFeeds.from_tables(spark, tables_dir)
    loan_rows = _materialized(
        spark, f"{base}/loan_rows",
        lambda: harmonized_loans(feeds).groupBy("agency_name", "loan_seq_no", "originate_year")
                                       .agg(F.count(F.lit(1)).alias("rows")))
    labels.run_default_rates(spark, performance_stream(spark, landing_dirs, _files_at_once(spark)), loan_rows,
                             f"{base}/table", f"{base}/checkpoint", partitions)
    return labels.current_rates(spark, loan_rows, f"{base}/table")


def stream_request_counts(spark: SparkSession, landing_dir: str, base: str,
                          partitions: int | None = None) -> DataFrame:
    """Hourly request counts from streamed scoring requests."""
    stream = parquet_stream(spark, landing_dir, REQUEST_SCHEMA)
    requests.run_request_counts(spark, stream, f"{base}/table", f"{base}/checkpoint", partitions=partitions)
    return requests.current_request_counts(spark, f"{base}/table")


def stream_score_requests(spark: SparkSession, tables_dir: str, landing_dir: str, base: str,
                          model_path: str | None = None) -> DataFrame:
    """One answer per streamed scoring request, from verdicts scored once with the saved model."""
    from lienspark.plans.scoring import scored_applicants

    verdicts = _materialized(spark, f"{base}/verdicts",
                             lambda: requests.applicant_verdicts(scored_applicants(spark, tables_dir, model_path)))
    stream = parquet_stream(spark, landing_dir, REQUEST_SCHEMA)
    return requests.run_request_scoring(spark, stream, verdicts, f"{base}/answers", f"{base}/checkpoint")
