"""Four raw feeds -> one typed loan table labelled with ``serious_delinquency``.

Plan shape: each loan feed is harmonised and cast in one projection, the two
agencies are stacked on their 21 shared columns, and one left join on
(agency_name, loan_seq_no) attaches the defaulted set.  The defaulted set is
a distinct projection of the performance event rows (3-4 of 26-31 columns
are read), so the large side of the join is pre-aggregated before it is
shuffled, and adaptive execution may broadcast it when it turns out small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lienspark import layouts as L
from lienspark.operators.harmonize import cast_columns, harmonize_fannie, harmonize_freddie
from lienspark.operators.labels import attach_labels, defaulted_loans
from lienspark.plans.feeds import LoanFeeds
from lienspark.sources import storage

SHARED_LOAN_COLUMNS = [c for c in L.FANNIE_ACQUISITION_COLUMNS if c in set(L.FREDDIE_ORIGINATION_COLUMNS)]
INTEGRATED_SCHEMA = (
    "loan_seq_no string, agency_name string, channel string, seller_name string, "
    "original_interest_rate double, original_upb int, original_loan_term int, first_payment_date string, "
    "original_ltv int, original_cltv int, number_of_borrowers int, original_dti int, credit_score int, "
    "first_time_homebuyer_flag string, loan_purpose string, property_type string, number_of_units int, "
    "occupancy_status string, property_state string, postal_code string, mip int, product_type string, "
    "originate_year int, serious_delinquency string"
)


def harmonized_loans(feeds: LoanFeeds, sentinel_scope: str = "column") -> DataFrame:
    """Both loan feeds harmonised, cast and stacked on their shared columns (one row per feed row)."""
    columns = SHARED_LOAN_COLUMNS + ["agency_name", "originate_year"]
    fannie = cast_columns(harmonize_fannie(feeds.fannie_acquisition)).select(*columns)
    freddie = cast_columns(harmonize_freddie(feeds.freddie_origination, sentinel_scope)).select(*columns)
    return fannie.unionByName(freddie)


def defaulted_set(feeds: LoanFeeds, threshold: int = L.DELINQUENCY_THRESHOLD,
                  codes: Sequence[str] = tuple(L.DEFAULT_ZERO_BALANCE_CODES)) -> DataFrame:
    """Distinct defaulted (agency_name, loan_seq_no) of both performance feeds."""
    return defaulted_loans(feeds.tagged_performance(), threshold, codes)


def integrate(feeds: LoanFeeds, sentinel_scope: str = "column", threshold: int = L.DELINQUENCY_THRESHOLD,
              codes: Sequence[str] = tuple(L.DEFAULT_ZERO_BALANCE_CODES)) -> DataFrame:
    """The labelled loan table, lazily: one row per loan-feed row, columns of ``INTEGRATED_COLUMNS``."""
    labelled = attach_labels(harmonized_loans(feeds, sentinel_scope),
                             defaulted_set(feeds, threshold, codes), how="left")
    return labelled.select(*L.INTEGRATED_COLUMNS)


def write_integrated(df: DataFrame, path: str) -> DataFrame:
    """Store the labelled table as Parquet partitioned by agency and year, then read it back.

    The ``rebalance`` hint lets adaptive execution size the write tasks from
    runtime statistics: a large (agency, year) is split over several tasks
    (and files) instead of landing in one, and small ones are merged so they
    do not scatter into a file per upstream task.
    """
    (df.hint("rebalance", "agency_name", "originate_year")
       .write.mode("errorifexists").partitionBy("agency_name", "originate_year").parquet(path))
    return read_integrated(df.sparkSession, path)


def read_integrated(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored labelled table, columns in their canonical order."""
    return spark.read.schema(INTEGRATED_SCHEMA).parquet(path).select(*L.INTEGRATED_COLUMNS)


def integrate_loan_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: integrate the four feeds of ``tables_dir`` and store the labelled table partitioned."""
    feeds = LoanFeeds.from_tables(spark, tables_dir)
    path = storage.work_dir(spark, "integrated_loans")
    return write_integrated(integrate(feeds), path)


def _integrated_sql() -> str:
    from lienspark.plans import sqltext

    return sqltext.integrated()


# The labelled loan table: both loan feeds harmonised, typed and labelled per agency.
INTEGRATED_LOANS_SQL = _integrated_sql()
