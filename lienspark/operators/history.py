"""The monthly history of each loan, as one array that later steps read in order.

Performance rows arrive late, repeated and in conflict.  :func:`loan_months` reduces every loan's month to one value, the
smallest, whatever the order of the rows.  Distinct months and values are combined before the shuffle, so repeated rows
cost nothing there, and a loan's array is no longer than its life in months, but for conflicting values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lienspark import layouts as L
from lienspark.functions import month_number, read_double, read_int

KEY = ["agency_name", "loan_seq_no"]

#: Performance rows that one task sorts at most, about.
PARTITION_ROWS = 300_000

#: Delinquency stages; if a loan's rows for a month differ, the first of these holds.
STATUSES = ["loss", "closed", "90+", "60", "30", "current", "unknown"]


def report_month() -> Column:
    """Reporting month of a tagged performance row as months since year 0, or NULL."""
    return F.coalesce(*[F.when(F.col("agency_name") == agency, month_number("report_period", fmt))
                        for agency, fmt in L.REPORT_PERIOD_FORMAT.items()])


def delinquency_status() -> Column:
    """Place of a performance row's stage in STATUSES."""
    late = read_int("cur_delinquency")
    found = (F.when(F.col("zero_balance_code").isin(L.DEFAULT_ZERO_BALANCE_CODES), "loss")
             .when(F.col("zero_balance_code").isNotNull(), "closed")
             .when((F.col("cur_delinquency") == L.REO_CODE) | (late >= 3), "90+")
             .when(late == 2, "60").when(late == 1, "30").when(late <= 0, "current").otherwise("unknown"))
    return F.array_position(F.array(*map(F.lit, STATUSES)), found).cast("int") - 1


def in_order(values: Column) -> Column:
    """Aggregate of distinct (month, value) structs into an ascending array; NULLs are left out."""
    return F.array_sort(F.collect_set(values))


def one_a_month(history: str) -> Column:
    """The first entry of each month in an ascending array."""
    return F.filter(history, lambda m, i: (i == 0) | (F.get(F.col(history), i - 1)["month"] != m["month"]))


def loan_months(rows: DataFrame, value: Column, keys: list[str] = KEY) -> DataFrame:
    """``history`` of each loan: structs of ``month`` and the smallest ``value`` of that month, in order.

    ``rows`` carries ``month``; rows where it or the value is NULL are ignored.
    """
    kept = rows.select(*keys, "month", value.alias("value")).filter("month IS NOT NULL AND value IS NOT NULL")
    return (kept.groupBy(*keys).agg(in_order(F.struct("month", "value")).alias("history"))
            .withColumn("history", one_a_month("history")))


def monthly(rows: DataFrame, *values: Column, partition_rows: int = PARTITION_ROWS) -> DataFrame:
    """One row for each loan and month, with aggregates over that month's rows.

    A loan's months stay in one partition, so windows over them and joins by loan move nothing again.  There are as many
    partitions as the session uses, or more for many rows, so that none grows with the input.
    """
    partitions = -(-rows.count() // partition_rows)
    more = [partitions] if partitions > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    return rows.filter("month IS NOT NULL").repartition(*more, *KEY).groupBy(*KEY, "month").agg(*values)


def steps(history: str = "history") -> Column:
    """Each entry of a history with the one after it, as structs of ``before`` and ``after``."""
    return F.transform(F.slice(history, 2, F.greatest(F.size(history), F.lit(1))),
                       lambda m, i: F.struct(F.get(F.col(history), i).alias("before"), m.alias("after")))


def latest_until(history: Column, month: Column) -> Column:
    """Value of the last entry up to ``month``, or NULL."""
    return F.try_element_at(F.filter(history, lambda m: m["month"] <= month), F.lit(-1))["value"]


def positive_balance() -> Column:
    """``cur_actual_upb`` if it reads as a positive amount, else NULL."""
    balance = read_double("cur_actual_upb")
    return F.when(balance > 0, balance)
