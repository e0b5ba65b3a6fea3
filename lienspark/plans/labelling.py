"""Jobs that expose the default rule: event rows, the defaulted set, and labelled loan rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lienspark import layouts as L
from lienspark.operators.labels import attach_labels, defaulted_loans, performance_events
from lienspark.plans import sqltext
from lienspark.plans.feeds import LoanFeeds


def default_event_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Performance rows of both agencies that signal a serious default."""
    perf = LoanFeeds.from_tables(spark, tables_dir).tagged_performance()
    return performance_events(perf).select("agency_name", "loan_seq_no", "report_period",
                                           "cur_delinquency", "zero_balance_code")


def defaulted_loan_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct loans of each agency that ever had a default event."""
    return defaulted_loans(LoanFeeds.from_tables(spark, tables_dir).tagged_performance())


def labelled_loan_rows(spark: SparkSession, tables_dir: str, how: str = "full") -> DataFrame:
    """Loan rows joined with the defaulted set per agency; with how='full' orphan default ids stay."""
    feeds = LoanFeeds.from_tables(spark, tables_dir)
    loans = feeds.tagged_loans(["loan_seq_no", "credit_score"])
    labelled = attach_labels(loans, defaulted_loans(feeds.tagged_performance()), how=how)
    return labelled.select("agency_name", "loan_seq_no", "credit_score", "in_loan_feed", L.LABEL_COLUMN)


def _events_sql(agency: str, table: str) -> str:
    return (f"SELECT '{agency}' AS agency_name, loan_seq_no, report_period, cur_delinquency, zero_balance_code "
            f"FROM {table} WHERE {sqltext.default_event()}")


# Default-event rows of both performance feeds.
DEFAULT_EVENTS_SQL = _events_sql("fannie", "fannie_performance") + " UNION ALL " + _events_sql("freddie", "freddie_performance")

# Distinct defaulted loans per agency.
DEFAULTED_LOANS_SQL = f"SELECT agency_name, loan_seq_no, 'Y' AS serious_delinquency FROM ({sqltext.defaulted()})"

# Loan rows with labels, plus defaulted ids without a loan row (full outer join per agency).
ATTACH_LABELS_SQL = (
    f"WITH l AS (SELECT 'fannie' AS agency_name, loan_seq_no, credit_score FROM fannie_acquisition "
    f"UNION ALL SELECT 'freddie', loan_seq_no, credit_score FROM freddie_origination), d AS ({sqltext.defaulted()}) "
    f"SELECT coalesce(l.agency_name, d.agency_name) AS agency_name, coalesce(l.loan_seq_no, d.loan_seq_no) AS loan_seq_no, "
    f"l.credit_score, l.loan_seq_no IS NOT NULL AS in_loan_feed, "
    f"CASE WHEN d.loan_seq_no IS NULL THEN 'N' ELSE 'Y' END AS serious_delinquency "
    f"FROM l FULL JOIN d ON l.agency_name = d.agency_name AND l.loan_seq_no = d.loan_seq_no"
)
