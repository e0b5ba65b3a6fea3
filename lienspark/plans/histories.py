"""Reports on how loans develop from month to month: stages, servicers, losses and the risk of default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lienspark import layouts as L
from lienspark.functions import month_number, month_start, read_double
from lienspark.operators import history as H
from lienspark.operators.labels import is_default_event
from lienspark.plans import sqltext
from lienspark.plans.feeds import LoanFeeds, with_layout
from lienspark.sources.tables import read_table

#: What a liquidation adds to Fannie's loss, and what it brings in.
FANNIE_COSTS = ["foreclosure_costs", "property_preservation_repair_costs", "asset_recovery_costs",
                "miscellaneous_expenses", "associated_taxes"]
FANNIE_PROCEEDS = ["net_sale_proceeds", "credit_enhancement_proceeds", "repurchase_make_whole_proceeds",
                   "other_foreclousure_proceeds"]


def later_fannie_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The later delivery of Fannie's performance feed."""
    return with_layout(read_table(spark, tables_dir, "fannie_performance_update"), L.FANNIE_PERFORMANCE_COLUMNS)


def performance_with_updates(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Tagged rows of both performance feeds, Fannie's later delivery included, with their ``month``."""
    later = later_fannie_performance(spark, tables_dir).select(F.lit(L.FANNIE).alias("agency_name"), *columns)
    rows = LoanFeeds.from_tables(spark, tables_dir).tagged_performance(columns).unionByName(later)
    return rows.withColumn("month", H.report_month())


def roll_rates(performance: DataFrame) -> DataFrame:
    """Moves between the delinquency stages of neighbouring months, counted by agency, year and stage.

    ``performance`` holds tagged rows with their ``month``.  ``rate`` is a move's share of all that start alike.
    """
    moves = H.loan_months(performance, H.delinquency_status()).select("agency_name", F.explode(H.steps()).alias("s"))
    status = lambda place: F.get(F.array(*map(F.lit, H.STATUSES)), place)
    counts = moves.filter("s.after.month = s.before.month + 1").groupBy(
        "agency_name", F.floor(F.col("s.before.month") / 12).cast("int").alias("year"),
        status(F.col("s.before.value")).alias("from_status"), status(F.col("s.after.value")).alias("to_status")).agg(
            F.count("*").alias("transitions"))
    alike = Window.partitionBy("agency_name", "year", "from_status")
    return counts.withColumn("rate", F.col("transitions") / F.sum("transitions").over(alike))


def delinquency_roll_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How loans move between delinquency stages from one month to the next, per agency and year."""
    return roll_rates(LoanFeeds.from_tables(spark, tables_dir).tagged_performance().withColumn("month", H.report_month()))


def servicer_transfers(performance: DataFrame) -> DataFrame:
    """Months in which a loan's servicer differs from the one before, however long ago that was named."""
    months = H.loan_months(performance, F.col("servicer_name"), ["loan_seq_no"])
    moves = months.select("loan_seq_no", F.explode(H.steps()).alias("s")).filter("s.before.value != s.after.value")
    return moves.select("loan_seq_no", month_start("s.after.month").alias("transfer_month"),
                        F.col("s.before.value").alias("from_servicer"), F.col("s.after.value").alias("to_servicer"))


def servicer_transfer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every move of a Fannie loan from one servicer to another, over both deliveries of the feed."""
    feed = LoanFeeds.from_tables(spark, tables_dir).fannie_performance
    rows = feed.unionByName(later_fannie_performance(spark, tables_dir))
    return servicer_transfers(rows.select(F.lit(L.FANNIE).alias("agency_name"), "loan_seq_no", "report_period", "servicer_name")
                              .withColumn("month", H.report_month()))


def liquidations(performance: DataFrame, agency: str) -> DataFrame:
    """Distinct rows of one agency's feed that end a loan with a loss: ``year``, ``balance`` and ``loss``.

    The balance is the loan's latest positive one up to that month.  Only liquidated loans' balances are brought
    together, once for each loan, so no month is paired with another.
    """
    month, balance = month_number("report_period", L.REPORT_PERIOD_FORMAT[agency]), H.positive_balance()
    ends = (performance.filter(F.col("zero_balance_code").isin(L.DEFAULT_ZERO_BALANCE_CODES))
            .withColumn("month", month).filter("month IS NOT NULL").distinct())
    same_loan = F.col("loan_seq_no").eqNullSafe(F.col("loan"))
    of_ended = performance.join(ends.select(F.col("loan_seq_no").alias("loan")), same_loan, "left_semi")
    # Negative, so that the greatest of a month comes first.  Only rows that are left get their texts read.
    known = F.when(month.isNotNull() & balance.isNotNull(), F.struct(month.alias("month"), (-balance).alias("value")))
    balances = of_ended.groupBy(F.col("loan_seq_no").alias("loan")).agg(H.in_order(known).alias("balances")).withColumn(
        "balances", H.one_a_month("balances"))
    found = ends.join(balances, same_loan, "left").withColumn("balance", -H.latest_until(F.col("balances"), F.col("month")))
    if agency == L.FREDDIE:
        loss = read_double("actual_loss")
    else:
        amount = lambda c: F.coalesce(read_double(c), F.lit(0.0))
        loss = F.when(read_double("net_sale_proceeds").isNotNull(), F.col("balance") + sum(map(amount, FANNIE_COSTS)) - sum(
            map(amount, FANNIE_PROCEEDS)))
    return found.select(F.lit(agency).alias("agency_name"), F.floor(F.col("month") / 12).cast("int").alias("year"), "balance",
                        F.when(F.col("balance").isNotNull(), loss).alias("loss"))


def liquidation_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of liquidated loans, and what was lost on them, per agency and year."""
    feeds = LoanFeeds.from_tables(spark, tables_dir)
    rows = liquidations(feeds.fannie_performance, L.FANNIE).unionByName(liquidations(feeds.freddie_performance, L.FREDDIE))
    known = F.when(F.col("loss").isNotNull(), F.col("balance"))
    return (rows.groupBy("agency_name", "year")
            .agg(F.count("*").alias("liquidations"), F.count("loss").alias("known_losses"), F.sum(known).alias("balance"),
                 F.sum("loss").alias("loss"))
            .withColumn("severity", F.col("loss") / F.col("balance")))


def default_risk(performance: DataFrame) -> DataFrame:
    """Product-limit estimate of the share of loans that have defaulted after so many months, by agency and first year.

    A loan is at risk until its first default event, or until its last month if it has none: loans that were paid off
    or are still young then leave the group instead of counting as good.
    """
    loans = performance.filter("month IS NOT NULL").groupBy(*H.KEY).agg(
        F.min("month").alias("first"), F.max("month").alias("last"), F.min(F.when(is_default_event(), F.col("month"))).alias("default"))
    group = ["agency_name", "year"]
    ends = loans.groupBy("agency_name", F.floor(F.col("first") / 12).cast("int").alias("year"),
                         (F.coalesce("default", "last") - F.col("first")).alias("months_on_book")).agg(
                             F.count("*").alias("loans"), F.count("default").alias("defaults"))
    # From here on there is one row for each agency, year and month on book.
    months = ends.groupBy(*group).agg(F.max("months_on_book").alias("longest")).select(
        *group, F.explode(F.sequence(F.lit(0), "longest")).alias("months_on_book"))
    by_month = Window.partitionBy(*group).orderBy("months_on_book")
    later = by_month.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    known = months.join(ends, [*group, "months_on_book"], "left").fillna(0, ["loans", "defaults"])
    known = known.withColumn("at_risk", F.sum("loans").over(later))
    survived = F.product(1 - F.col("defaults") / F.col("at_risk")).over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return known.select(*group, "months_on_book", "at_risk", "defaults", (1 - survived).alias("default_risk"))


def default_risk_by_months_on_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk that a loan has seriously defaulted after so many months, per agency and year of its first month."""
    return default_risk(performance_with_updates(
        spark, tables_dir, ["loan_seq_no", "report_period", "cur_delinquency", "zero_balance_code"]))


def portfolio_by_month(performance: DataFrame, loans: DataFrame) -> DataFrame:
    """Number, share and balance of the loans at each delinquency stage, by agency and month.

    ``performance`` holds tagged rows with their ``month``.  A loan's balance is its latest positive one so far, or else
    the ``original_upb`` of its record in ``loans``, or else 0.
    """
    original = loans.groupBy(*H.KEY).agg(F.max(read_double("original_upb")).alias("original"))
    months = H.monthly(performance.select(*H.KEY, "month", H.delinquency_status().alias("status"), H.positive_balance().alias("balance")),
                       F.min("status").alias("status"), F.max("balance").alias("balance"))
    so_far = Window.partitionBy(*H.KEY).orderBy("month")
    placed = months.withColumn("balance", F.last("balance", ignorenulls=True).over(so_far)).join(original, H.KEY, "left")
    counts = placed.groupBy("agency_name", "month", "status").agg(
        F.count("*").alias("loans"), F.sum(F.coalesce("balance", "original", F.lit(0.0))).alias("balance"))
    return counts.select("agency_name", month_start("month").alias("month"), F.get(F.array(*map(F.lit, H.STATUSES)), "status").alias("status"),
                         "loans", (F.col("loans") / F.sum("loans").over(Window.partitionBy("agency_name", "month"))).alias("share"), "balance")


def delinquency_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many loans, and how much money, are current, late, defaulted or paid off in each month."""
    performance = performance_with_updates(
        spark, tables_dir, ["loan_seq_no", "report_period", "cur_delinquency", "zero_balance_code", "cur_actual_upb"])
    return portfolio_by_month(performance, LoanFeeds.from_tables(spark, tables_dir).tagged_loans(["loan_seq_no", "original_upb"]))


def months_sql(columns: str, update: bool = False) -> str:
    """Both feeds' rows with a readable month, as months since year 0."""
    fannie = ("CASE WHEN regexp_matches(report_period, '^(0[1-9]|1[0-2])/01/[0-9]{4}$') "
              "THEN CAST(substr(report_period, 7, 4) AS INTEGER) * 12 + CAST(substr(report_period, 1, 2) AS INTEGER) - 1 END")
    freddie = ("CASE WHEN regexp_matches(report_period, '^[0-9]{4}(0[1-9]|1[0-2])$') "
               "THEN CAST(substr(report_period, 1, 4) AS INTEGER) * 12 + CAST(substr(report_period, 5, 2) AS INTEGER) - 1 END")
    parts = [("fannie", "fannie_performance", fannie), ("freddie", "freddie_performance", freddie)]
    if update:
        parts.append(("fannie", "fannie_performance_update", fannie))
    return "SELECT * FROM (" + " UNION ALL ".join(
        f"SELECT '{agency}' AS agency_name, {month} AS month, {columns} FROM {table}" for agency, table, month in parts
    ) + ") WHERE month IS NOT NULL"


_LATE = sqltext.integer("cur_delinquency")
_CODES = sqltext.in_list(L.DEFAULT_ZERO_BALANCE_CODES)

# A row's stage, after its rank: the smallest holds for a month.
_STAGE = f"""CASE WHEN zero_balance_code IN ({_CODES}) THEN '0loss'
  WHEN zero_balance_code IS NOT NULL THEN '1closed' WHEN cur_delinquency = 'R' OR {_LATE} >= 3 THEN '290+'
  WHEN {_LATE} = 2 THEN '360' WHEN {_LATE} = 1 THEN '430' WHEN {_LATE} <= 0 THEN '5current' ELSE '6unknown' END"""

# Moves between the stages of neighbouring months.
DELINQUENCY_ROLL_RATES_SQL = f"""
WITH p AS ({months_sql('loan_seq_no, cur_delinquency, zero_balance_code')}),
s AS (SELECT agency_name, loan_seq_no, month, min({_STAGE}) AS status FROM p GROUP BY ALL),
t AS (SELECT a.agency_name, CAST(a.month // 12 AS INTEGER) AS year, substr(a.status, 2) AS from_status,
  substr(b.status, 2) AS to_status, count(*) AS transitions
  FROM s a JOIN s b ON a.agency_name = b.agency_name AND a.loan_seq_no = b.loan_seq_no AND b.month = a.month + 1 GROUP BY ALL)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY agency_name, year, from_status) AS rate FROM t
"""

# Months whose servicer differs from that of the loan's latest earlier month with one.
SERVICER_TRANSFER_REPORT_SQL = """
WITH p AS (SELECT loan_seq_no, report_period, servicer_name FROM fannie_performance
  UNION ALL SELECT loan_seq_no, report_period, servicer_name FROM fannie_performance_update),
m AS (SELECT loan_seq_no, make_date(CAST(substr(report_period, 7, 4) AS INTEGER), CAST(substr(report_period, 1, 2) AS INTEGER), 1)
  AS transfer_month, min(servicer_name) AS to_servicer FROM p
  WHERE servicer_name IS NOT NULL AND regexp_matches(report_period, '^(0[1-9]|1[0-2])/01/[0-9]{4}$') GROUP BY ALL),
l AS (SELECT *, lag(to_servicer) OVER (PARTITION BY loan_seq_no ORDER BY transfer_month) AS from_servicer FROM m)
SELECT loan_seq_no, transfer_month, from_servicer, to_servicer FROM l WHERE from_servicer <> to_servicer
"""


def _losses_sql() -> str:
    amount = lambda c: f"coalesce({sqltext.number(c)}, 0)"
    fannie = (f"CASE WHEN {sqltext.number('net_sale_proceeds')} IS NOT NULL THEN b + {' + '.join(map(amount, FANNIE_COSTS))}"
              f" - {' - '.join(map(amount, FANNIE_PROCEEDS))} END")
    parts = []
    for agency, loss in ((L.FANNIE, fannie), (L.FREDDIE, sqltext.number("actual_loss"))):
        layout = ", ".join(L.FEEDS[f"{agency}_performance"][1])
        fmt, year, month = (("^(0[1-9]|1[0-2])/01/[0-9]{4}$", 7, 1) if agency == L.FANNIE else ("^[0-9]{4}(0[1-9]|1[0-2])$", 1, 5))
        parts.append(f"""SELECT '{agency}' AS agency_name, CAST(m // 12 AS INTEGER) AS year, b, CASE WHEN b IS NOT NULL THEN {loss} END AS l
FROM (WITH p AS (SELECT DISTINCT {layout}, CAST(substr(report_period, {year}, 4) AS INTEGER) * 12
    + CAST(substr(report_period, {month}, 2) AS INTEGER) - 1 AS m FROM {agency}_performance WHERE regexp_matches(report_period, '{fmt}')),
  e AS (SELECT *, row_number() OVER () AS e FROM p WHERE zero_balance_code IN ({_CODES})),
  q AS (SELECT loan_seq_no, m, {sqltext.number('cur_actual_upb')} AS upb FROM p)
  SELECT e.*, (SELECT arg_max(upb, m * 1e12 + upb) FROM q WHERE q.loan_seq_no = e.loan_seq_no AND q.m <= e.m AND upb > 0) AS b FROM e)""")
    return f"""SELECT agency_name, year, count(*) AS liquidations, count(l) AS known_losses, sum(b) FILTER (WHERE l IS NOT NULL) AS balance,
sum(l) AS loss, sum(l) / sum(b) FILTER (WHERE l IS NOT NULL) AS severity FROM ({' UNION ALL '.join(parts)}) GROUP BY ALL"""


# Losses on distinct liquidation rows, with the latest positive balance looked up for each.
LIQUIDATION_LOSSES_SQL = _losses_sql()

# Loans followed and defaulted for each month on book, each counted anew, and the product over the months so far.
DEFAULT_RISK_SQL = f"""
WITH p AS ({months_sql('loan_seq_no, cur_delinquency, zero_balance_code', update=True)}),
l AS (SELECT agency_name, min(month) AS f, max(month) AS t, min(month) FILTER (WHERE {sqltext.default_event()}) AS d
  FROM p GROUP BY agency_name, loan_seq_no),
k AS (SELECT agency_name, CAST(f // 12 AS INTEGER) AS year, coalesce(d, t) - f AS followed, d IS NOT NULL AS bad FROM l),
g AS (SELECT agency_name, year, unnest(range(0, max(followed) + 1)) AS months_on_book FROM k GROUP BY agency_name, year),
c AS (SELECT g.agency_name, g.year, CAST(months_on_book AS INTEGER) AS months_on_book, count(*) AS at_risk,
  count(*) FILTER (WHERE bad AND followed = months_on_book) AS defaults
  FROM g JOIN k ON k.agency_name = g.agency_name AND k.year = g.year AND k.followed >= months_on_book GROUP BY ALL)
SELECT *, 1 - product(1 - defaults / at_risk) OVER (PARTITION BY agency_name, year ORDER BY months_on_book) AS default_risk FROM c
"""

# Stages of all loans in each month, with the latest positive balance looked up for each loan and month.
DELINQUENCY_BY_MONTH_SQL = f"""
WITH p AS ({months_sql('loan_seq_no, cur_delinquency, zero_balance_code, cur_actual_upb', update=True)}),
s AS (SELECT agency_name, loan_seq_no, month, min({_STAGE}) AS status FROM p GROUP BY ALL),
b AS (SELECT agency_name, loan_seq_no, month, max({sqltext.number('cur_actual_upb')}) AS upb FROM p GROUP BY ALL HAVING upb > 0),
o AS (SELECT agency_name, loan_seq_no, max({sqltext.number('original_upb')}) AS upb
  FROM (SELECT 'fannie' AS agency_name, loan_seq_no, original_upb FROM fannie_acquisition
    UNION ALL SELECT 'freddie', loan_seq_no, original_upb FROM freddie_origination) GROUP BY ALL),
a AS (SELECT s.*, coalesce(b.upb, o.upb, 0) AS upb FROM s
  ASOF LEFT JOIN b ON s.agency_name = b.agency_name AND s.loan_seq_no = b.loan_seq_no AND s.month >= b.month
  LEFT JOIN o ON s.agency_name = o.agency_name AND s.loan_seq_no = o.loan_seq_no)
SELECT agency_name, make_date(month // 12, month % 12 + 1, 1) AS month, substr(status, 2) AS status, count(*) AS loans,
  count(*) / sum(count(*)) OVER (PARTITION BY agency_name, a.month) AS share, sum(upb) AS balance
FROM a GROUP BY agency_name, a.month, status
"""
