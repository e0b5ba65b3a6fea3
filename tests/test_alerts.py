"""Delinquency alerts over several deliveries; the rows are made up."""

import datetime
import random
import shutil

from pyspark.sql import functions as F

from lienspark import layouts as L
from lienspark.streaming.alerts import current_alerts, run_delinquency_alerts
from lienspark.streaming.sources import performance_stream, performance_table_stream, table_stream


def deliver(spark, rows, folder, name):
    df = spark.createDataFrame(rows, "loan_seq_no string, report_period string, cur_delinquency string")
    df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in L.FREDDIE_PERFORMANCE_COLUMNS]).write.parquet(f"{folder}/{name}")


def run(spark, folder):
    stream = performance_stream(spark, {"freddie": f"{folder}/in/*"})
    run_delinquency_alerts(spark, stream, f"{folder}/table", f"{folder}/checkpoint", 2, compact_every=2)
    rows = current_alerts(spark, f"{folder}/table").collect()
    assert len(rows) == len(set(rows))
    return {(r.loan_seq_no, r.alert_month) for r in rows}


def test_late_rows_correct_earlier_alerts(spark, tmp_path):
    day = datetime.date
    first = [("a", f"2010{m:02d}", "1") for m in (2, 3, 4, 8, 9, 10)] + [("b", "201012", "R"), ("b", "201101", " 02"), ("b", "201102", "0"), ("c", "2010", "3")]
    deliver(spark, first, tmp_path / "in", "1")
    assert run(spark, str(tmp_path)) == {("a", day(2010, 4, 1)), ("a", day(2010, 10, 1))}
    assert run(spark, str(tmp_path)) == {("a", day(2010, 4, 1)), ("a", day(2010, 10, 1))}  # nothing new arrived
    deliver(spark, [("a", "201001", "4"), ("b", "201102", "1"), ("a", "201009", "0")], tmp_path / "in", "2")
    assert run(spark, str(tmp_path)) == {("a", day(2010, 3, 1)), ("a", day(2010, 10, 1)), ("b", day(2011, 2, 1))}
    deliver(spark, [("a", f"2010{m:02d}", "1") for m in (5, 6, 7)], tmp_path / "in", "3")
    assert run(spark, str(tmp_path)) == {("a", day(2010, 3, 1)), ("b", day(2011, 2, 1))}


def test_alerts_do_not_depend_on_batches(spark, tmp_path):
    rng = random.Random(1)
    rows = [(str(loan), f"201{y}{m:02d}", rng.choice("0112X")) for loan in range(20) for y in range(2) for m in range(1, 13)]
    rng.shuffle(rows)
    for name, parts in (("one", 1), ("many", 4)):
        for k in range(parts):
            deliver(spark, rows[k::parts], tmp_path / name / "in", str(k))
    assert run(spark, str(tmp_path / "one")) == run(spark, str(tmp_path / "many")) != set()


def test_tables_stream_from_one_file_or_from_a_folder(spark, tmp_path):
    rows = [(loan, f"2010{m:02d}", "1") for loan in "abc" for m in (1, 2, 3)]
    deliver(spark, rows, tmp_path, "freddie_performance.parquet")
    fannie = spark.createDataFrame([("a", f"{m:02d}/01/2010", "1") for m in (4, 5, 6)], "loan_seq_no string, report_period string, cur_delinquency string")
    fannie.select(*[F.col(c) if c in fannie.columns else F.lit(None).cast("string").alias(c) for c in L.FANNIE_PERFORMANCE_COLUMNS]).coalesce(1).write.parquet(f"{tmp_path}/made")
    shutil.copy(next((tmp_path / "made").glob("*.parquet")), tmp_path / "fannie_performance.parquet")
    run_delinquency_alerts(spark, performance_table_stream(spark, str(tmp_path)), f"{tmp_path}/table", f"{tmp_path}/checkpoint", 2)
    expected = [("fannie", "a", datetime.date(2010, 6, 1)), *[("freddie", loan, datetime.date(2010, 3, 1)) for loan in "abc"]]
    assert sorted(current_alerts(spark, f"{tmp_path}/table").collect()) == expected


def test_many_small_files_share_a_micro_batch(spark, tmp_path):
    spark.range(0, 90, 1, 9).write.parquet(f"{tmp_path}/numbers.parquet")
    for core_bytes, expected in ((1, [10] * 9), (2**20, [90])):
        sizes = []
        stream = table_stream(spark, str(tmp_path), "numbers", core_bytes)
        (stream.writeStream.option("checkpointLocation", f"{tmp_path}/{core_bytes}").trigger(availableNow=True)
         .foreachBatch(lambda batch, _: sizes.append(batch.count())).start().awaitTermination())
        assert sizes == expected
