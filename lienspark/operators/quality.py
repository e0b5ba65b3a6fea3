"""Data-quality reports on the delivered feeds: repeated records and unmatched ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_records(loans: DataFrame, key: str = "loan_seq_no") -> DataFrame:
    """Ids delivered in more than one row: ``records`` rows, of which ``versions`` are distinct.

    Only ids that occur more than once need the full-row comparison, so the
    wide rows are shuffled for that small subset alone: first the ids are
    counted (a narrow shuffle of one column), then the repeated ids' rows are
    deduplicated on every column (NULL equal to NULL, strings exact).
    """
    repeated = (loans.groupBy(key).agg(F.count(F.lit(1)).alias("records"))
                     .filter(F.col("records") > 1))
    candidates = loans.join(repeated.select(key), on=key, how="left_semi")
    versions = (candidates.groupBy(*loans.columns).agg(F.count(F.lit(1)).alias("_copies"))
                          .groupBy(key).agg(F.count(F.lit(1)).alias("versions")))
    return repeated.join(versions, on=key, how="inner")


def unmatched_ids(loans: DataFrame, performance: DataFrame, key: str = "loan_seq_no") -> DataFrame:
    """Ids found in only one of a loan feed and its performance feed.

    ``side`` is 'loan_only' or 'performance_only'; ``performance_rows`` counts
    the id's performance rows (0 for loan_only).  Both sides are reduced to
    one row per id before the full outer join.
    """
    loan_ids = loans.select(key).distinct().withColumn("_loan", F.lit(True))
    perf_ids = performance.groupBy(key).agg(F.count(F.lit(1)).alias("performance_rows"))
    joined = loan_ids.join(perf_ids, on=key, how="full")
    return (joined.filter(F.col("_loan").isNull() | F.col("performance_rows").isNull())
                  .select(key,
                          F.when(F.col("_loan").isNull(), F.lit("performance_only"))
                           .otherwise(F.lit("loan_only")).alias("side"),
                          F.coalesce(F.col("performance_rows"), F.lit(0).cast("bigint")).alias("performance_rows")))
