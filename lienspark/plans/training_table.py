"""The model training table: prune, fill, drop incomplete rows, store as one commit.

Plan shape: a first pass takes the exact median of credit_score from the
loan feeds alone; Spark drops the label join there, since no label is read.
The second pass writes every filled row once, partitioned by whether it is
complete.  Training table and quarantine are the two parts of one committed
version, so they always add up, and a stopped run replaces neither.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lienspark import layouts as L
from lienspark.operators.clean import (
    approx_median,
    complete_rows,
    fill_constants,
    impute_median,
    lower_median,
    missing_columns,
)
from lienspark.operators.profile import class_counts
from lienspark.plans import sqltext
from lienspark.plans.feeds import LoanFeeds
from lienspark.plans.integrate import INTEGRATED_SCHEMA, integrate
from lienspark.sources import storage
from lienspark.sources.delimited import read_feed_files

TRAINING_SCHEMA = (
    "loan_seq_no string, agency_name string, channel string, original_interest_rate double, original_upb int, "
    "original_ltv int, number_of_borrowers int, original_dti int, credit_score int, "
    "first_time_homebuyer_flag string, loan_purpose string, property_type string, number_of_units int, "
    "occupancy_status string, property_state string, mip int, originate_year int, serious_delinquency string"
)


def filled_training_rows(integrated: DataFrame, keep_extra: bool = False) -> DataFrame:
    """Labelled rows after pruning, mip -> 0 and the credit-score median fill (NULL rows still in)."""
    columns = L.INTEGRATED_COLUMNS if keep_extra else L.TRAINING_COLUMNS
    pruned = integrated.select(*columns)
    filled = fill_constants(pruned, {"mip": 0})
    return impute_median(filled, "credit_score", lower_median(integrated, "credit_score"))


def training_rows(integrated: DataFrame, keep_extra: bool = False) -> DataFrame:
    """The training table's rows: filled and complete."""
    filled = filled_training_rows(integrated, keep_extra)
    return filled.filter(complete_rows(filled.columns))


def store_training_table(spark: SparkSession, tables_dir: str, base: str | None = None,
                         sentinel_scope: str = "column", feeds: LoanFeeds | None = None, keep_extra: bool = False,
                         threshold: int = L.DELINQUENCY_THRESHOLD,
                         codes: Sequence[str] = tuple(L.DEFAULT_ZERO_BALANCE_CODES)) -> tuple[DataFrame, str]:
    """Integrate and clean the loans and store them as one committed version, complete and incomplete ones apart.

    Returns the training table, which is the complete part, and its base
    folder.  ``feeds`` replaces the feeds of ``tables_dir``.  ``keep_extra``
    keeps the six columns that models don't use; ``threshold`` and ``codes``
    tell which performance rows are default events.
    """
    base = storage.work_dir(spark, "training_table") if base is None else base.rstrip("/")
    feeds = LoanFeeds.from_tables(spark, tables_dir) if feeds is None else feeds
    filled = filled_training_rows(integrate(feeds, sentinel_scope, threshold, codes), keep_extra)
    storage.write_versioned(filled.withColumn("complete", complete_rows(filled.columns)), f"{base}/loans",
                            partition_by=["complete"])
    return read_training_table(spark, base, keep_extra), base


def training_table_from_files(spark: SparkSession, paths: Mapping[str, str], base: str | None = None,
                              keep_extra: bool = True, threshold: int = L.DELINQUENCY_THRESHOLD,
                              codes: Sequence[str] = tuple(L.DEFAULT_ZERO_BALANCE_CODES)) -> DataFrame:
    """From the agencies' text files to the stored training table in one run.

    ``paths`` names the folder or files of each of the four feeds.  A line
    whose field count differs from the feed's layout fails the run, and the
    table stored before stays current.
    """
    feeds = LoanFeeds(**{name: read_feed_files(spark, paths[name], name) for name in L.FEEDS})
    table, _ = store_training_table(spark, "", base, feeds=feeds, keep_extra=keep_extra, threshold=threshold, codes=codes)
    return table


def _stored_loans(spark: SparkSession, base: str, keep_extra: bool = False) -> DataFrame:
    schema = INTEGRATED_SCHEMA if keep_extra else TRAINING_SCHEMA
    return storage.read_versioned(spark, f"{base}/loans", f"{schema}, complete boolean")


def read_training_table(spark: SparkSession, base: str, keep_extra: bool = False) -> DataFrame:
    columns = L.INTEGRATED_COLUMNS if keep_extra else L.TRAINING_COLUMNS
    return _stored_loans(spark, base, keep_extra).filter("complete").select(*columns)


def read_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Loans that the training table leaves out, with the names of their NULL columns."""
    return (_stored_loans(spark, base).filter("NOT complete")
            .select("agency_name", "loan_seq_no", L.LABEL_COLUMN, missing_columns(L.TRAINING_COLUMNS).alias("missing")))


def build_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: the stored training table of ``tables_dir``."""
    table, _ = store_training_table(spark, tables_dir)
    return table


def incomplete_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: the quarantined rows written beside the training table."""
    _, base = store_training_table(spark, tables_dir)
    return read_quarantine(spark, base)


def training_table_lazy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training table's rows without storing anything (one median action)."""
    return training_rows(integrate(LoanFeeds.from_tables(spark, tables_dir)))


def imputed_credit_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit score of every labelled row, NULLs filled with the exact lower median."""
    loans = integrate(LoanFeeds.from_tables(spark, tables_dir)).select("agency_name", "loan_seq_no", "credit_score")
    return impute_median(loans, "credit_score")


def median_credit_score(spark: SparkSession, tables_dir: str, relative_error: float = 0.25) -> DataFrame:
    """Sketch-based median credit score within ``relative_error`` rank error, with the non-NULL count."""
    loans = integrate(LoanFeeds.from_tables(spark, tables_dir)).select("credit_score")
    value, n = approx_median(loans, "credit_score", relative_error)
    return spark.createDataFrame([(value, n)], "median_credit_score int, non_null bigint")


def training_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows per default label."""
    return class_counts(training_table_lazy(spark, tables_dir))


# The training table.
BUILD_TRAINING_TABLE_SQL = sqltext.training()

# The training table with the six columns that models don't use; their NULLs drop rows too.
TRAINING_TABLE_WITH_EXTRAS_SQL = (
    f"WITH i AS ({sqltext.integrated()}), m AS (SELECT quantile_disc(credit_score, 0.5) AS med FROM i), "
    f"f AS (SELECT * REPLACE (coalesce(mip, 0) AS mip, coalesce(credit_score, (SELECT med FROM m)) AS credit_score) FROM i) "
    f"SELECT {', '.join(L.INTEGRATED_COLUMNS)} FROM f WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in L.INTEGRATED_COLUMNS)
)

# Rows dropped by the training table, with their NULL columns.
INCOMPLETE_LOANS_SQL = (
    f"WITH i AS ({sqltext.integrated()}), m AS (SELECT quantile_disc(credit_score, 0.5) AS med FROM i), "
    f"f AS (SELECT * REPLACE (coalesce(mip, 0) AS mip, coalesce(credit_score, (SELECT med FROM m)) AS credit_score) "
    f"FROM (SELECT {', '.join(L.TRAINING_COLUMNS)} FROM i)), "
    f"g AS (SELECT agency_name, loan_seq_no, serious_delinquency, concat_ws(',', "
    + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in L.TRAINING_COLUMNS)
    + ") AS missing FROM f) SELECT * FROM g WHERE missing <> ''"
)

# Credit scores with NULLs filled by the lower median.
IMPUTE_MEDIAN_SQL = (
    f"WITH i AS ({sqltext.integrated()}), m AS (SELECT quantile_disc(credit_score, 0.5) AS med FROM i) "
    f"SELECT agency_name, loan_seq_no, coalesce(credit_score, (SELECT med FROM m)) AS credit_score FROM i"
)

# Training rows per label.
CLASS_COUNTS_SQL = (f"SELECT serious_delinquency, CAST(count(*) AS BIGINT) AS rows FROM ({sqltext.training()}) "
                    f"GROUP BY serious_delinquency")
