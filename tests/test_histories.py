"""Monthly histories with late, repeated and conflicting rows made up for the tests."""

import datetime
import random

from pyspark.sql import functions as F

from lienspark import layouts as L
from lienspark.operators import history as H
from lienspark.plans import histories


def performance(spark, rows):
    """Tagged Fannie rows: loan, month text, delinquency, termination code, balance, servicer."""
    df = spark.createDataFrame(rows, "loan_seq_no string, report_period string, cur_delinquency string, "
                                     "zero_balance_code string, cur_actual_upb string, servicer_name string")
    return df.withColumn("agency_name", F.lit("fannie")).withColumn("month", H.report_month())


ROWS = [
    ("1", "01/01/2010", "0", None, "100", "A"), ("1", "02/01/2010", "1", None, "99", "A"), ("1", "02/01/2010", "3", None, "98", None),
    ("1", "03/01/2010", "0", "09", None, "B"), ("1", "3/01/2010", "0", None, "5", "Z"), ("1", "05/01/2010", "X", None, "-1", "A"),
    ("2", "12/01/2010", " 2 ", None, "7", "b"), ("2", "01/01/2011", "R", "01", "0", "B"), ("2", "01/01/2011", "0", "01", "0", "a"),
    ("3", None, "0", None, "1", "A"),
]


def test_conflicting_rows_of_a_month_take_the_first_stage(spark):
    rows = ROWS + random.Random(1).choices(ROWS, k=20)
    random.Random(2).shuffle(rows)
    got = {tuple(r) for r in histories.roll_rates(performance(spark, rows)).collect()}
    assert got == {("fannie", 2010, "current", "90+", 1, 1.0), ("fannie", 2010, "90+", "loss", 1, 1.0),
                   ("fannie", 2010, "60", "closed", 1, 1.0)}


def test_transfers_bridge_months_without_a_servicer(spark):
    got = {tuple(r) for r in histories.servicer_transfers(performance(spark, ROWS + ROWS)).collect()}
    day = datetime.date
    assert got == {("1", day(2010, 3, 1), "A", "B"), ("1", day(2010, 5, 1), "B", "A"), ("2", day(2011, 1, 1), "b", "B")}


def test_losses_take_the_latest_positive_balance(spark):
    base = dict.fromkeys(L.FANNIE_PERFORMANCE_COLUMNS)
    end = base | {"loan_seq_no": "1", "report_period": "06/01/2012", "zero_balance_code": "03", "net_sale_proceeds": "60", "foreclosure_costs": "5"}
    rows = [base | {"loan_seq_no": "1", "report_period": f"{month}/01/2012", "cur_actual_upb": upb}
            for month, upb in (("03", "90"), ("04", "80"), ("04", "85"), ("05", "0"), ("07", "200"))]
    rows += [end, end, end | {"servicer_name": "other"}, end | {"net_sale_proceeds": "C"}, end | {"loan_seq_no": "2"}, end | {"zero_balance_code": "01"}]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], L.string_schema(L.FANNIE_PERFORMANCE_COLUMNS))
    got = sorted(map(tuple, histories.liquidations(df, "fannie").select("year", "balance", "loss").collect()), key=str)
    assert got == [(2012, 85.0, 30.0), (2012, 85.0, 30.0), (2012, 85.0, None), (2012, None, None)]


def test_default_risk_lets_paid_off_loans_leave(spark):
    rng, rows, loans = random.Random(6), [], []
    for loan in range(40):
        months, bad = rng.randrange(1, 9), rng.random() < 0.4
        loans.append((months - 1, bad))
        rows += [(str(loan), f"{1 + k:02d}/01/2010", "3" if bad and k == months - 1 else "0", None, None, None) for k in range(months)]
        if bad:  # later months don't lengthen the follow-up
            rows.append((str(loan), "12/01/2010", "5", None, None, None))
    risk, expected = 1.0, {}
    for k in range(max(m for m, _ in loans) + 1):
        at_risk, defaults = sum(m >= k for m, _ in loans), sum(m == k and bad for m, bad in loans)
        risk *= 1 - defaults / at_risk
        expected[k] = (at_risk, defaults, round(1 - risk, 12))
    got = histories.default_risk(performance(spark, rows + rows[:9])).collect()
    assert {r.months_on_book: (r.at_risk, r.defaults, round(r.default_risk, 12)) for r in got} == expected


def test_more_rows_get_more_partitions(spark):
    rows = spark.range(3000).selectExpr("if(id % 2 = 0, 'fannie', 'freddie') agency_name", "string(id) loan_seq_no", "int(id % 7) month")
    session = int(spark.conf.get("spark.sql.shuffle.partitions"))
    months = H.monthly(rows, F.count("*").alias("rows"), partition_rows=3000 // (3 * session))
    assert months.rdd.getNumPartitions() >= 3 * session
    assert months.count() == 3000


def test_balances_are_gathered_for_liquidated_loans_only(spark):
    found = histories.liquidations(performance(spark, ROWS).drop("agency_name", "month").withColumns(
        {c: F.lit(None).cast("string") for c in histories.FANNIE_COSTS + histories.FANNIE_PROCEEDS}), "fannie")
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.year, r.balance) for r in found.collect()) == [(2010, 99.0)]
