"""Scoring requests as a stream: hourly request counts and one verdict per request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienspark.sources import storage
from lienspark.streaming import changelog
from lienspark.streaming.settings import state_partitions

COUNT_LOG_SCHEMA = "window_start timestamp, applicant_id string, requests bigint, late_requests bigint"
COMPACT_EVERY = 20


def fold_count_log(log: DataFrame) -> DataFrame:
    """Latest counts per hour and applicant: running counts only grow, so the newest is the largest."""
    return (log.groupBy("window_start", "applicant_id")
               .agg(F.max("requests").alias("requests"), F.max("late_requests").alias("late_requests")))


def run_request_counts(spark: SparkSession, requests: DataFrame, table_dir: str, checkpoint_dir: str,
                       late_after: str = "1 hour", partitions: int | None = None,
                       compact_every: int = COMPACT_EVERY) -> None:
    """Count requests per hour of ``requested_at`` as they stream in; late arrivals count in their own hour.

    State is kept per (hour, applicant), so it spreads over all partitions
    and the exact number of distinct applicants per hour falls out of the
    folded table; the hot test applicant is one state row per hour.  No
    watermark drops late rows: requests arriving days late still count.
    """
    late = F.col("received_at") > F.col("requested_at") + F.expr(f"INTERVAL {late_after}")
    counts = (requests
              .withColumn("window_start", F.window("requested_at", "1 hour")["start"])
              .groupBy("window_start", "applicant_id")
              .agg(F.count(F.lit(1)).alias("requests"), F.count_if(late).alias("late_requests")))

    def write(batch: DataFrame, batch_id: int) -> None:
        changelog.write_and_maybe_compact(batch, f"{table_dir}/log", batch_id, COUNT_LOG_SCHEMA,
                                          fold_count_log, compact_every)

    with state_partitions(spark, partitions):
        query = (counts.writeStream.outputMode("update")
                 .option("checkpointLocation", checkpoint_dir)
                 .foreachBatch(write)
                 .trigger(availableNow=True)
                 .start())
    query.awaitTermination()


def current_request_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Requests, late requests and distinct applicants per hour, as of the last committed batch."""
    latest = changelog.read_folded(spark, f"{table_dir}/log", COUNT_LOG_SCHEMA, fold_count_log)
    return (latest.groupBy("window_start")
                  .agg(F.sum("requests").alias("requests"), F.sum("late_requests").alias("late_requests"),
                       F.count("applicant_id").alias("applicants")))


def applicant_verdicts(scored: DataFrame) -> DataFrame:
    """One (verdict, reason) per applicant id, taken together from one scored row."""
    picked = scored.groupBy("applicant_id").agg(F.min(F.struct("verdict", "reason")).alias("v"))
    return picked.select("applicant_id", F.col("v.verdict").alias("verdict"), F.col("v.reason").alias("reason"))


ANSWER_SCHEMA = "request_id bigint, applicant_id string, requested_at timestamp, verdict string, reason string"


def _answer(requests: DataFrame, side: DataFrame) -> DataFrame:
    return (requests.join(side, on=F.col("applicant_id") == F.col("_id"), how="left")
            .select("request_id", "applicant_id", "requested_at",
                    F.when(F.col("_id").isNotNull(), F.col("verdict")).alias("verdict"),
                    F.when(F.col("_id").isNotNull(), F.col("reason"))
                     .otherwise(F.lit("unknown applicant")).alias("reason")))


def run_request_scoring(spark: SparkSession, requests: DataFrame, verdicts: DataFrame, table_dir: str,
                        checkpoint_dir: str) -> DataFrame:
    """Answer every streamed request once with its applicant's verdict; returns the answers so far.

    ``verdicts`` is a static table with one row per applicant id (see
    :func:`applicant_verdicts`), materialised beforehand so micro-batches do
    not re-run the model.  Each micro-batch is joined as an ordinary batch
    query, where adaptive execution picks the join by measured sizes and
    splits the partition of a hot applicant (one test applicant makes a
    tenth of all requests), and written as an idempotent per-batch attempt.
    """
    side = verdicts.withColumnRenamed("applicant_id", "_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(_answer(batch, side), f"{table_dir}/log", batch_id)

    query = (requests.writeStream.option("checkpointLocation", checkpoint_dir)
             .foreachBatch(write)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return current_answers(spark, table_dir)


def current_answers(spark: SparkSession, table_dir: str) -> DataFrame:
    """All answers written so far."""
    if not storage.exists(spark, f"{table_dir}/log"):
        return spark.createDataFrame([], ANSWER_SCHEMA)
    return changelog.read_log(spark, f"{table_dir}/log", ANSWER_SCHEMA)
