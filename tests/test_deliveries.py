"""Jobs that run again after new deliveries, and feeds that arrive as text files."""

import pytest
from pyspark.sql import functions as F

from lienspark import layouts as L
from lienspark.functions import year_from_month
from lienspark.operators.clean import approx_median
from lienspark.plans import upsert
from lienspark.sources import storage
from lienspark.sources.tables import read_table


def test_labels_take_in_later_months_late_rows_and_new_loans(spark, sf0001, tmp_path):
    for name, (agency, _) in L.FEEDS.items():
        rows = read_table(spark, sf0001, name)
        if name in L.PERFORMANCE_FEEDS.values():
            early = year_from_month("report_period", L.REPORT_PERIOD_FORMAT[agency]) <= 2012
            rows = rows.filter(early & (F.crc32("loan_seq_no") % 7 != 0))
        else:
            rows = rows.filter(F.crc32("loan_seq_no") % 5 != 0)
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    base = storage.work_dir(spark, "labels-test")
    first = upsert.upsert_loan_labels(spark, str(tmp_path), base).collect()
    second = upsert.upsert_loan_labels(spark, sf0001, base).collect()
    fresh = upsert.upsert_loan_labels(spark, sf0001).collect()
    assert len(first) < len(second) and sorted(second) == sorted(fresh)


def test_months_with_a_line_break_and_wide_rank_errors(spark):
    months = spark.createDataFrame([("03/2007",), ("03/2007\n",)], "month string")
    assert [r[0] for r in months.select(year_from_month("month", "MM/yyyy")).collect()] == [2007, None]
    value, count = approx_median(spark.range(1, 11), "id", 0.4)
    assert count == 10 and abs(value - 5) <= 4
