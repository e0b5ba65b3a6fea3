"""Jobs that expose each harmonising step on its own, over the raw loan feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienspark import layouts as L
from lienspark.functions import (
    bucket_borrowers,
    normalize_freddie_borrowers,
    recode,
    sentinels_to_null,
    sentinels_to_unknown,
    year_from_month,
)
from lienspark.operators.harmonize import (
    cast_columns,
    harmonize_fannie,
    harmonize_freddie,
    loan_id_vintage,
    underscore_spaces,
    union_common,
)
from lienspark.plans import sqltext
from lienspark.plans.feeds import LoanFeeds

CAST_OUTPUT = ["agency_name", "loan_seq_no"] + L.INT_COLUMNS + L.DOUBLE_COLUMNS


def harmonize_fannie_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fannie acquisition rows in the common coding, still as strings, with agency and year."""
    return harmonize_fannie(LoanFeeds.from_tables(spark, tables_dir).fannie_acquisition)


def harmonize_freddie_feed(spark: SparkSession, tables_dir: str, sentinel_scope: str = "column") -> DataFrame:
    """Freddie origination rows in the common coding, still as strings, with agency and year."""
    return harmonize_freddie(LoanFeeds.from_tables(spark, tables_dir).freddie_origination, sentinel_scope)


def cast_loan_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric attributes of both raw loan feeds read leniently into ints and doubles."""
    feeds = LoanFeeds.from_tables(spark, tables_dir)
    raw = feeds.tagged_loans(["loan_seq_no"] + L.INT_COLUMNS + L.DOUBLE_COLUMNS)
    return cast_columns(raw).select(*CAST_OUTPUT)


def recode_freddie_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freddie channel with third-party and unknown codes mapped to 'U', beside the raw value."""
    loans = LoanFeeds.from_tables(spark, tables_dir).freddie_origination
    return loans.select("loan_seq_no", F.col("channel").alias("channel_raw"),
                        recode("channel", L.FREDDIE_CHANNEL_MAP).alias("channel"))


SENTINEL_UNKNOWN_COLUMNS = ["number_of_borrowers", "channel", "first_time_homebuyer_flag", "loan_purpose",
                            "occupancy_status", "property_type"]


def freddie_unknown_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freddie categorical columns with 'not available' codes '9'/'99' turned into 'U'."""
    loans = LoanFeeds.from_tables(spark, tables_dir).freddie_origination
    return loans.select("loan_seq_no", *[sentinels_to_unknown(c, L.FREDDIE_UNKNOWN_CODES).alias(c)
                                         for c in SENTINEL_UNKNOWN_COLUMNS])


def freddie_null_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freddie numeric columns with their per-column sentinels turned into NULL."""
    loans = LoanFeeds.from_tables(spark, tables_dir).freddie_origination
    return loans.select("loan_seq_no", *[sentinels_to_null(c, s).alias(c)
                                         for c, s in L.FREDDIE_NULL_SENTINELS.items()])


def first_payment_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-payment year of every loan row, in each agency's month format."""
    feeds = LoanFeeds.from_tables(spark, tables_dir)
    parts = [feeds.loans(a).select(F.lit(a).alias("agency_name"), "loan_seq_no", "first_payment_date",
                                   year_from_month("first_payment_date", L.FIRST_PAYMENT_FORMAT[a])
                                   .alias("originate_year"))
             for a in (L.FANNIE, L.FREDDIE)]
    return parts[0].unionByName(parts[1])


def normalized_borrowers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of borrowers in the common coding of both agencies, beside the raw value."""
    feeds = LoanFeeds.from_tables(spark, tables_dir)
    fannie = feeds.fannie_acquisition.select(
        F.lit(L.FANNIE).alias("agency_name"), "loan_seq_no", "number_of_borrowers",
        bucket_borrowers("number_of_borrowers").alias("borrowers"))
    freddie = feeds.freddie_origination.select(
        F.lit(L.FREDDIE).alias("agency_name"), "loan_seq_no", "number_of_borrowers",
        normalize_freddie_borrowers(sentinels_to_unknown("number_of_borrowers", L.FREDDIE_UNKNOWN_CODES))
        .alias("borrowers"))
    return fannie.unionByName(freddie)


def union_loan_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both raw loan feeds stacked on their shared columns."""
    feeds = LoanFeeds.from_tables(spark, tables_dir)
    return union_common(feeds.fannie_acquisition, feeds.freddie_origination)


def fannie_with_underscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fannie acquisition rows with every space replaced by an underscore."""
    return underscore_spaces(LoanFeeds.from_tables(spark, tables_dir).fannie_acquisition)


def freddie_id_vintage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origination year and quarter encoded in each Freddie loan id."""
    loans = LoanFeeds.from_tables(spark, tables_dir).freddie_origination.select("loan_seq_no")
    return loan_id_vintage(loans)


def _cols(cols):
    return ", ".join(cols)


# Fannie rows in the common coding (strings), with agency and first-payment year.
HARMONIZE_FANNIE_SQL = (
    "SELECT " + _cols([c if c != "number_of_borrowers" else
                       f"CASE WHEN {sqltext.integer(c)} >= 2 THEN '2' ELSE '1' END AS number_of_borrowers"
                       for c in L.FANNIE_ACQUISITION_COLUMNS])
    + f", 'fannie' AS agency_name, {sqltext.year_slash('first_payment_date')} AS originate_year FROM fannie_acquisition"
)


def _freddie_harmonized_strings() -> str:
    cols = []
    for c in L.FREDDIE_ORIGINATION_COLUMNS:
        if c == "channel":
            expr = "CASE WHEN channel IN ('T', '9') THEN 'U' ELSE channel END"
        elif c == "loan_purpose":
            expr = sqltext.unknown("replace(loan_purpose, 'N', 'R')")
        elif c == "number_of_borrowers":
            expr = f"replace(replace(replace({sqltext.unknown(c)}, '01', '1'), '02', '2'), 'U', '1')"
        elif c in L.FREDDIE_UNKNOWN_COLUMNS:
            expr = sqltext.unknown(c)
        elif c in L.FREDDIE_NULL_SENTINELS:
            expr = sqltext.nulled(c, L.FREDDIE_NULL_SENTINELS[c])
        else:
            expr = c
        cols.append(f"{expr} AS {c}")
    return (f"SELECT {_cols(cols)}, 'freddie' AS agency_name, {sqltext.year_compact('first_payment_date')} "
            f"AS originate_year FROM freddie_origination")


# Freddie rows in the common coding (strings), with agency and first-payment year.
HARMONIZE_FREDDIE_SQL = _freddie_harmonized_strings()


def _cast_sql(agency: str, table: str) -> str:
    cols = [f"{sqltext.integer(c)} AS {c}" for c in L.INT_COLUMNS] + \
           [f"{sqltext.number(c)} AS {c}" for c in L.DOUBLE_COLUMNS]
    return f"SELECT '{agency}' AS agency_name, loan_seq_no, {_cols(cols)} FROM {table}"


# Numeric loan attributes of both raw feeds, read leniently.
CAST_COLUMNS_SQL = _cast_sql("fannie", "fannie_acquisition") + " UNION ALL " + _cast_sql("freddie", "freddie_origination")

# Freddie channel before and after the recode.
RECODE_VALUES_SQL = ("SELECT loan_seq_no, channel AS channel_raw, "
                     "CASE WHEN channel IN ('T', '9') THEN 'U' ELSE channel END AS channel FROM freddie_origination")

# Freddie categorical columns with '9'/'99' as 'U'.
SENTINELS_TO_UNKNOWN_SQL = ("SELECT loan_seq_no, " + _cols(f"{sqltext.unknown(c)} AS {c}" for c in SENTINEL_UNKNOWN_COLUMNS)
                            + " FROM freddie_origination")

# Freddie numeric sentinels as NULL.
SENTINELS_TO_NULL_SQL = ("SELECT loan_seq_no, " + _cols(f"{sqltext.nulled(c, s)} AS {c}"
                                                        for c, s in L.FREDDIE_NULL_SENTINELS.items())
                         + " FROM freddie_origination")

# First-payment year per loan row.
PARSE_FIRST_PAYMENT_YEAR_SQL = (
    f"SELECT 'fannie' AS agency_name, loan_seq_no, first_payment_date, {sqltext.year_slash('first_payment_date')} AS originate_year FROM fannie_acquisition "
    f"UNION ALL SELECT 'freddie' AS agency_name, loan_seq_no, first_payment_date, {sqltext.year_compact('first_payment_date')} AS originate_year FROM freddie_origination"
)

# Borrowers in the common coding.
NORMALIZE_BORROWERS_SQL = (
    f"SELECT 'fannie' AS agency_name, loan_seq_no, number_of_borrowers, "
    f"CASE WHEN {sqltext.integer('number_of_borrowers')} >= 2 THEN '2' ELSE '1' END AS borrowers FROM fannie_acquisition "
    f"UNION ALL SELECT 'freddie' AS agency_name, loan_seq_no, number_of_borrowers, "
    f"replace(replace(replace({sqltext.unknown('number_of_borrowers')}, '01', '1'), '02', '2'), 'U', '1') AS borrowers "
    f"FROM freddie_origination"
)

_SHARED = [c for c in L.FANNIE_ACQUISITION_COLUMNS if c in set(L.FREDDIE_ORIGINATION_COLUMNS)]
# Both loan feeds on their shared columns.
UNION_COMMON_SQL = f"SELECT {_cols(_SHARED)} FROM fannie_acquisition UNION ALL SELECT {_cols(_SHARED)} FROM freddie_origination"

# Fannie rows with spaces replaced by underscores.
UNDERSCORE_SPACES_SQL = "SELECT " + _cols(f"replace({c}, ' ', '_') AS {c}" for c in L.FANNIE_ACQUISITION_COLUMNS) + " FROM fannie_acquisition"

# Year and quarter sliced from Freddie loan ids.
LOAN_ID_VINTAGE_SQL = ("SELECT loan_seq_no, substr(loan_seq_no, 3, 2) AS id_year, substr(loan_seq_no, 5, 2) AS id_quarter "
                       "FROM freddie_origination")
