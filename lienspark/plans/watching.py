"""Early warning: the chance that a loan still being paid seriously defaults within a year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lienspark import layouts as L
from lienspark.functions import read_int
from lienspark.operators import history as H
from lienspark.operators import models as M
from lienspark.operators.features import with_label
from lienspark.operators.labels import is_default_event
from lienspark.plans import sqltext
from lienspark.plans.feeds import LoanFeeds
from lienspark.plans.histories import months_sql
from lienspark.plans.integrate import harmonized_loans
from lienspark.sources import storage
from lienspark.sources.models import save_model

#: Months over which defaults are foreseen.
AHEAD = 12
#: What a loan's history tells in a month: months since its first, how late it is, how late it was at most over the last
#: year and ever, months in which it was late, months since then, and its balance against the first one.
HISTORY_FEATURES = ["age", "late", "late_this_year", "late_ever", "late_months", "since_late", "balance_left"]
#: Stands for missing numbers, below all real ones.
MISSING = -1


def month_of(text: str) -> int:
    """Months since year 0 of a month such as '2014-12'."""
    year, month = map(int, text.split("-"))
    return year * 12 + month - 1


def active_loans(performance: DataFrame, as_of: int) -> DataFrame:
    """Loans still being paid in ``as_of`` and in the same month of earlier years, with their history up to then.

    ``performance`` holds tagged rows with their ``month``.  The label tells whether a default event follows within a
    year.  All of it comes from windows over each loan's months, which are sorted once.
    """
    late = F.greatest(read_int("cur_delinquency"), F.lit(0))
    months = H.monthly(
        performance.select(*H.KEY, "month", late.alias("late"), is_default_event().alias("event"), H.positive_balance().alias("balance"),
                           F.col("zero_balance_code").isNotNull().alias("ended")),
        F.max("late").alias("late"), F.max("event").alias("event"), F.max("ended").alias("ended"), F.max("balance").alias("balance"))
    by_month = Window.partitionBy(*H.KEY).orderBy("month")
    so_far, this_year = by_month.rangeBetween(Window.unboundedPreceding, 0), by_month.rangeBetween(1 - AHEAD, 0)
    was_late = F.col("late") > 0
    seen = months.select(
        *H.KEY, "month", F.coalesce("late", F.lit(MISSING)).alias("late"),
        F.max(F.col("event") | F.col("ended")).over(so_far).alias("over"),
        F.when(F.max("event").over(by_month.rangeBetween(1, AHEAD)), "Y").otherwise("N").alias(L.LABEL_COLUMN),
        (F.col("month") - F.min("month").over(so_far)).alias("age"),
        F.max("late").over(this_year).alias("late_this_year"), F.max("late").over(so_far).alias("late_ever"),
        F.count_if(was_late).over(so_far).alias("late_months"),
        (F.col("month") - F.max(F.when(was_late, F.col("month"))).over(so_far)).alias("since_late"),
        (F.last("balance", ignorenulls=True).over(so_far) / F.first("balance", ignorenulls=True).over(so_far)).alias("balance_left"))
    return seen.filter((F.col("month") <= as_of) & ((as_of - F.col("month")) % 12 == 0) & ~F.col("over")).drop("over")


def watch_active_loans(spark: SparkSession, tables_dir: str, as_of: str = "2014-12") -> DataFrame:
    """Chance that each loan active in ``as_of`` seriously defaults within a year, and whether it did.

    The forest learns from the loans active a year or more before, whose following year is known by then, and is saved.
    Loans without a record are judged by their history alone.
    """
    feeds, now = LoanFeeds.from_tables(spark, tables_dir), month_of(as_of)
    attributes = [c for c in [*L.NUMERIC_FEATURES, *L.CATEGORICAL_FEATURES] if c != "agency_name"]
    records = harmonized_loans(feeds).groupBy(*H.KEY).agg(F.max(F.struct(*attributes)).alias("loan"))
    columns = ["loan_seq_no", "report_period", "cur_delinquency", "zero_balance_code", "cur_actual_upb"]
    performance = feeds.tagged_performance(columns).withColumn("month", H.report_month())
    numeric = [*L.NUMERIC_FEATURES, *HISTORY_FEATURES]
    path = storage.work_dir(spark, "active_loans")
    (active_loans(performance, now).join(records, H.KEY, "left").select(*H.KEY, "month", L.LABEL_COLUMN, *HISTORY_FEATURES, "loan.*")
     .fillna(MISSING, numeric).write.parquet(path))
    rows = with_label(spark.read.parquet(path))
    model = M.fit_pipeline(rows.filter(F.col("month") <= now - AHEAD), M.random_forest(), numeric=numeric)
    save_model(model, storage.work_dir(spark, "watching_model"))
    return M.scored(model, rows.filter(F.col("month") == now), "probability").select(
        *H.KEY, F.col("score").alias("probability"), F.col(L.LABEL_COLUMN).alias("defaulted"))


# Loans being paid in December 2014, and whether a default event follows within a year.
ACTIVE_LOANS_SQL = f"""
WITH p AS (SELECT *, {sqltext.default_event()} AS event FROM ({months_sql('loan_seq_no, cur_delinquency, zero_balance_code')})),
now AS (SELECT {month_of('2014-12')} AS m)
SELECT agency_name, loan_seq_no, CASE WHEN bool_or(event AND month BETWEEN m + 1 AND m + 12) THEN 'Y' ELSE 'N' END AS defaulted
FROM p, now GROUP BY agency_name, loan_seq_no
HAVING bool_or(month = m) AND NOT bool_or(month <= m AND (event OR zero_balance_code IS NOT NULL))
"""
