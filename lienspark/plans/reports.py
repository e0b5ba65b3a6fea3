"""Default-rate reports and feed reconciliation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienspark import layouts as L
from lienspark.operators.harmonize import loan_id_vintage
from lienspark.operators.labels import attach_labels, defaulted_loans
from lienspark.operators.profile import default_rate_by, default_rate_by_band, null_profile
from lienspark.operators.quality import duplicate_records, unmatched_ids
from lienspark.plans import sqltext
from lienspark.plans.feeds import LoanFeeds
from lienspark.plans.integrate import integrate

# Loans, defaults and default rate per agency and first-payment year.
DEFAULT_RATE_BY_AGENCY_YEAR_SQL = (
    f"SELECT agency_name, originate_year, CAST(count(*) AS BIGINT) AS loans, "
    f"CAST(count(*) FILTER (WHERE serious_delinquency = 'Y') AS BIGINT) AS defaults, "
    f"count(*) FILTER (WHERE serious_delinquency = 'Y') / count(*) AS default_rate "
    f"FROM ({sqltext.integrated()}) GROUP BY agency_name, originate_year"
)

# Loans, defaults and default rate per property state.
DEFAULT_RATE_BY_STATE_SQL = (
    f"SELECT property_state, CAST(count(*) AS BIGINT) AS loans, "
    f"CAST(count(*) FILTER (WHERE serious_delinquency = 'Y') AS BIGINT) AS defaults, "
    f"count(*) FILTER (WHERE serious_delinquency = 'Y') / count(*) AS default_rate "
    f"FROM ({sqltext.integrated()}) GROUP BY property_state"
)

# Default rate per equal-width credit-score band (10 bands).
DEFAULT_RATE_BY_CREDIT_BAND_SQL = (
    f"WITH s AS (SELECT credit_score, serious_delinquency FROM ({sqltext.integrated()}) WHERE credit_score IS NOT NULL), "
    f"b AS (SELECT min(credit_score)::DOUBLE AS lo, max(credit_score)::DOUBLE AS hi FROM s), "
    f"w AS (SELECT lo, hi, (hi - lo) / 10 AS width FROM b), "
    f"x AS (SELECT s.*, CASE WHEN w.hi = w.lo THEN 1 ELSE least(CAST(floor((credit_score - w.lo) / w.width) AS INTEGER) + 1, 10) END AS band, w.lo, w.width FROM s, w) "
    f"SELECT band, any_value(lo) + (band - 1) * any_value(width) AS band_low, any_value(lo) + band * any_value(width) AS band_high, "
    f"CAST(count(*) AS BIGINT) AS loans, CAST(count(*) FILTER (WHERE serious_delinquency = 'Y') AS BIGINT) AS defaults, "
    f"count(*) FILTER (WHERE serious_delinquency = 'Y') / count(*) AS default_rate FROM x GROUP BY band"
)

# Fannie loans, defaults and default rate per servicer named in the performance rows.
DEFAULT_RATE_BY_SERVICER_SQL = (
    f"WITH d AS (SELECT DISTINCT loan_seq_no FROM fannie_performance WHERE {sqltext.default_event()}), "
    f"p AS (SELECT DISTINCT servicer_name, loan_seq_no FROM fannie_performance) "
    f"SELECT servicer_name, CAST(count(*) AS BIGINT) AS loans, CAST(count(d.loan_seq_no) AS BIGINT) AS defaults, "
    f"count(d.loan_seq_no) / count(*) AS default_rate FROM p LEFT JOIN d USING (loan_seq_no) GROUP BY servicer_name"
)

# Freddie loans, defaults and default rate per origination year and quarter of the loan id.
DEFAULT_RATE_BY_VINTAGE_QUARTER_SQL = (
    f"WITH d AS (SELECT DISTINCT loan_seq_no FROM freddie_performance WHERE {sqltext.default_event()}) "
    f"SELECT substr(o.loan_seq_no, 3, 2) AS id_year, substr(o.loan_seq_no, 5, 2) AS id_quarter, "
    f"CAST(count(*) AS BIGINT) AS loans, CAST(count(d.loan_seq_no) AS BIGINT) AS defaults, "
    f"count(d.loan_seq_no) / count(*) AS default_rate "
    f"FROM freddie_origination o LEFT JOIN d USING (loan_seq_no) GROUP BY 1, 2"
)

_FANNIE_ALL = ", ".join(L.FANNIE_ACQUISITION_COLUMNS)
_FREDDIE_ALL = ", ".join(L.FREDDIE_ORIGINATION_COLUMNS)
# Loan ids delivered more than once per loan feed, with their number of distinct versions.
DUPLICATE_LOAN_RECORDS_SQL = (
    f"SELECT 'fannie' AS agency_name, loan_seq_no, CAST(sum(c) AS BIGINT) AS records, CAST(count(*) AS BIGINT) AS versions "
    f"FROM (SELECT {_FANNIE_ALL}, count(*) AS c FROM fannie_acquisition GROUP BY ALL) GROUP BY loan_seq_no HAVING sum(c) > 1 "
    f"UNION ALL "
    f"SELECT 'freddie' AS agency_name, loan_seq_no, CAST(sum(c) AS BIGINT) AS records, CAST(count(*) AS BIGINT) AS versions "
    f"FROM (SELECT {_FREDDIE_ALL}, count(*) AS c FROM freddie_origination GROUP BY ALL) GROUP BY loan_seq_no HAVING sum(c) > 1"
)


def _unmatched_sql(agency: str, loans: str, perf: str) -> str:
    return (f"SELECT '{agency}' AS agency_name, coalesce(l.loan_seq_no, p.loan_seq_no) AS loan_seq_no, "
            f"CASE WHEN l.loan_seq_no IS NULL THEN 'performance_only' ELSE 'loan_only' END AS side, "
            f"CAST(coalesce(p.n, 0) AS BIGINT) AS performance_rows "
            f"FROM (SELECT DISTINCT loan_seq_no FROM {loans}) l "
            f"FULL JOIN (SELECT loan_seq_no, count(*) AS n FROM {perf} GROUP BY loan_seq_no) p USING (loan_seq_no) "
            f"WHERE l.loan_seq_no IS NULL OR p.loan_seq_no IS NULL")


# Loan ids found in only one of an agency's loan feed and performance feed.
UNMATCHED_LOANS_SQL = (_unmatched_sql("fannie", "fannie_acquisition", "fannie_performance") + " UNION ALL "
                       + _unmatched_sql("freddie", "freddie_origination", "freddie_performance"))


def default_rate_by_agency_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of loans that defaulted, by agency and first-payment year (NULL year is its own group)."""
    loans = integrate(LoanFeeds.from_tables(spark, tables_dir))
    return default_rate_by(loans, ["agency_name", "originate_year"])


def default_rate_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate per property state as delivered, both agencies together."""
    loans = integrate(LoanFeeds.from_tables(spark, tables_dir))
    return default_rate_by(loans, ["property_state"])


def default_rate_by_credit_band(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Default rate per equal-width credit-score band."""
    loans = integrate(LoanFeeds.from_tables(spark, tables_dir)).select("credit_score", L.LABEL_COLUMN)
    return default_rate_by_band(loans, "credit_score", bins)


def default_rate_by_servicer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fannie loans and defaults per servicer named in the monthly rows.

    A loan counts once per servicer it has rows under; it counts as a default
    for every one of them when any of its rows is a default event.  The hot
    servicer is harmless: rows are first reduced to distinct
    (servicer, loan) pairs, which hash on the loan id as well.
    """
    feeds = LoanFeeds.from_tables(spark, tables_dir)
    perf = feeds.fannie_performance.withColumn("agency_name", F.lit(L.FANNIE))
    defaulted = defaulted_loans(perf).select("loan_seq_no", F.lit(True).alias("_d"))
    pairs = perf.select("servicer_name", "loan_seq_no").distinct()
    return (pairs.join(defaulted, on="loan_seq_no", how="left")
                 .groupBy("servicer_name")
                 .agg(F.count(F.lit(1)).alias("loans"), F.count("_d").alias("defaults"))
                 .withColumn("default_rate", F.col("defaults") / F.col("loans")))


def default_rate_by_vintage_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freddie default rate by origination year and quarter encoded in the loan id."""
    feeds = LoanFeeds.from_tables(spark, tables_dir)
    loans = loan_id_vintage(feeds.freddie_origination.select("loan_seq_no").withColumn("agency_name", F.lit(L.FREDDIE)))
    perf = feeds.freddie_performance.withColumn("agency_name", F.lit(L.FREDDIE))
    labelled = attach_labels(loans, defaulted_loans(perf))
    return default_rate_by(labelled, ["id_year", "id_quarter"])


def duplicate_loan_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan ids delivered more than once per loan feed, telling exact repeats from restatements."""
    feeds = LoanFeeds.from_tables(spark, tables_dir)
    parts = [duplicate_records(feeds.loans(a)).select(F.lit(a).alias("agency_name"), "loan_seq_no",
                                                       "records", "versions")
             for a in (L.FANNIE, L.FREDDIE)]
    return parts[0].unionByName(parts[1])


def unmatched_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans without performance history and histories without a loan, per agency."""
    feeds = LoanFeeds.from_tables(spark, tables_dir)
    parts = [unmatched_ids(feeds.loans(a), feeds.performance(a))
             .select(F.lit(a).alias("agency_name"), "loan_seq_no", "side", "performance_rows")
             for a in (L.FANNIE, L.FREDDIE)]
    return parts[0].unionByName(parts[1])


def null_profile_of_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of every column of the four raw feeds."""
    feeds = LoanFeeds.from_tables(spark, tables_dir)
    parts = [null_profile(getattr(feeds, name), name) for name in L.FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _null_profile_sql() -> str:
    parts = []
    for name, (_, cols) in L.FEEDS.items():
        for c in cols:
            parts.append(f"SELECT '{name}' AS table_name, '{c}' AS column_name, "
                         f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
                         f"CAST(count(*) AS BIGINT) AS row_count FROM {name}")
    return " UNION ALL ".join(parts)


# NULL count of every column of every raw feed.
NULL_PROFILE_SQL = _null_profile_sql()


def default_rate_by_channel_purpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate per origination channel and loan purpose, both agencies together (harmonised codes)."""
    loans = integrate(LoanFeeds.from_tables(spark, tables_dir))
    return default_rate_by(loans, ["channel", "loan_purpose"])


def default_curves_by_vintage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative share of each vintage's loans that have defaulted, by months since first payment.

    A vintage is (agency_name, originate_year); each distinct loan id of the
    loan feed counts once.  A loan defaults in the month of its first default
    event; ``months_since_first_payment`` is that month minus its first
    payment month.  One row per vintage and month in which loans first
    default, with the running total.  Work is grouped per loan first and
    per (vintage, month) second, so the running total runs over a few
    hundred rows per vintage.
    """
    from pyspark.sql import Window

    from lienspark.functions import month_key
    from lienspark.operators.labels import is_default_event

    feeds = LoanFeeds.from_tables(spark, tables_dir)
    parts = []
    for agency in (L.FANNIE, L.FREDDIE):
        first_payment = month_key("first_payment_date", L.FIRST_PAYMENT_FORMAT[agency])
        parts.append(feeds.loans(agency).select(F.lit(agency).alias("agency_name"), "loan_seq_no",
                                                first_payment.alias("fp_month")))
    loans = (parts[0].unionByName(parts[1])
             .groupBy("agency_name", "loan_seq_no").agg(F.min("fp_month").alias("fp_month"))
             .withColumn("originate_year", (F.col("fp_month") / 100).cast("int")))
    report = F.coalesce(*[F.when(F.col("agency_name") == a, month_key("report_period", L.REPORT_PERIOD_FORMAT[a]))
                          for a in (L.FANNIE, L.FREDDIE)])
    first_event = (feeds.tagged_performance().filter(is_default_event())
                   .groupBy("agency_name", "loan_seq_no").agg(F.min(report).alias("ev_month")))

    def months(m):
        return (F.col(m) / 100).cast("int") * 12 + F.col(m) % 100

    dated = (loans.join(first_event, on=["agency_name", "loan_seq_no"], how="left")
             .withColumn("months_since_first_payment", months("ev_month") - months("fp_month")))
    sizes = dated.groupBy("agency_name", "originate_year").agg(F.count(F.lit(1)).alias("loans"))
    new = (dated.filter(F.col("months_since_first_payment").isNotNull())
           .groupBy("agency_name", "originate_year", "months_since_first_payment")
           .agg(F.count(F.lit(1)).alias("new_defaults")))
    running = Window.partitionBy("agency_name", "originate_year").orderBy("months_since_first_payment") \
        .rowsBetween(Window.unboundedPreceding, 0)
    curve = new.withColumn("defaulted", F.sum("new_defaults").over(running))
    return (curve.join(sizes, on=["agency_name", "originate_year"], how="inner")
            .select("agency_name", "originate_year", F.col("months_since_first_payment").cast("int"),
                    "loans", "new_defaults", "defaulted",
                    (F.col("defaulted") / F.col("loans")).alias("cumulative_default_rate")))


# Loans, defaults and default rate per channel and loan purpose (harmonised codes).
DEFAULT_RATE_BY_CHANNEL_PURPOSE_SQL = (
    f"SELECT channel, loan_purpose, CAST(count(*) AS BIGINT) AS loans, "
    f"CAST(count(*) FILTER (WHERE serious_delinquency = 'Y') AS BIGINT) AS defaults, "
    f"count(*) FILTER (WHERE serious_delinquency = 'Y') / count(*) AS default_rate "
    f"FROM ({sqltext.integrated()}) GROUP BY channel, loan_purpose"
)


def _month_sql(expr: str, fmt: str) -> str:
    if fmt == "MM/yyyy":
        return (f"(CASE WHEN regexp_matches({expr}, '^(0[1-9]|1[0-2])/[0-9]{{4}}$') "
                f"THEN CAST(substr({expr}, 4, 4) AS INTEGER) * 100 + CAST(substr({expr}, 1, 2) AS INTEGER) END)")
    if fmt == "MM/01/yyyy":
        return (f"(CASE WHEN regexp_matches({expr}, '^(0[1-9]|1[0-2])/01/[0-9]{{4}}$') "
                f"THEN CAST(substr({expr}, 7, 4) AS INTEGER) * 100 + CAST(substr({expr}, 1, 2) AS INTEGER) END)")
    return (f"(CASE WHEN regexp_matches({expr}, '^[0-9]{{4}}(0[1-9]|1[0-2])$') "
            f"THEN CAST(substr({expr}, 1, 4) AS INTEGER) * 100 + CAST(substr({expr}, 5, 2) AS INTEGER) END)")


# Cumulative defaults per vintage by months since first payment.
DEFAULT_CURVES_BY_VINTAGE_SQL = (
    f"WITH l AS (SELECT agency_name, loan_seq_no, min(fp) AS fp FROM ("
    f"SELECT 'fannie' AS agency_name, loan_seq_no, {_month_sql('first_payment_date', 'MM/yyyy')} AS fp FROM fannie_acquisition "
    f"UNION ALL SELECT 'freddie', loan_seq_no, {_month_sql('first_payment_date', 'yyyyMM')} FROM freddie_origination) "
    f"GROUP BY 1, 2), "
    f"e AS (SELECT agency_name, loan_seq_no, min(m) AS ev FROM ("
    f"SELECT 'fannie' AS agency_name, loan_seq_no, {_month_sql('report_period', 'MM/01/yyyy')} AS m FROM fannie_performance WHERE {sqltext.default_event()} "
    f"UNION ALL SELECT 'freddie', loan_seq_no, {_month_sql('report_period', 'yyyyMM')} FROM freddie_performance WHERE {sqltext.default_event()}) "
    f"GROUP BY 1, 2), "
    f"d AS (SELECT l.agency_name, CAST(l.fp // 100 AS INTEGER) AS originate_year, "
    f"CAST((e.ev // 100) * 12 + e.ev % 100 - ((l.fp // 100) * 12 + l.fp % 100) AS INTEGER) AS months_since_first_payment "
    f"FROM l LEFT JOIN e ON l.agency_name = e.agency_name AND l.loan_seq_no = e.loan_seq_no), "
    f"s AS (SELECT agency_name, originate_year, CAST(count(*) AS BIGINT) AS loans FROM d GROUP BY 1, 2), "
    f"n AS (SELECT agency_name, originate_year, months_since_first_payment, CAST(count(*) AS BIGINT) AS new_defaults "
    f"FROM d WHERE months_since_first_payment IS NOT NULL GROUP BY 1, 2, 3), "
    f"c AS (SELECT *, CAST(sum(new_defaults) OVER (PARTITION BY agency_name, originate_year ORDER BY months_since_first_payment) AS BIGINT) AS defaulted FROM n) "
    f"SELECT c.agency_name, c.originate_year, c.months_since_first_payment, s.loans, c.new_defaults, c.defaulted, "
    f"c.defaulted / s.loans AS cumulative_default_rate FROM c JOIN s ON c.agency_name = s.agency_name "
    f"AND c.originate_year IS NOT DISTINCT FROM s.originate_year"
)
