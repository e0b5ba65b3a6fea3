"""Streaming jobs equal their batch results across restarts; plans stay JVM-side and pruned."""

import os

from pyspark.sql import functions as F

from lienspark import layouts as L
from lienspark.plans.feeds import LoanFeeds
from lienspark.plans.integrate import integrate
from lienspark.plans.reports import default_rate_by_agency_year
from lienspark.streaming import jobs, labels, requests
from lienspark.streaming.sources import parquet_stream, performance_stream


def perf_rows(spark, rows, agency):
    layout = L.FEEDS[L.PERFORMANCE_FEEDS[agency]][1]
    full = [tuple({"loan_seq_no": k, "report_period": "200701", "cur_delinquency": d,
                   "zero_balance_code": z}.get(c) for c in layout) for k, d, z in rows]
    return spark.createDataFrame(full, L.string_schema(layout))


def test_label_stream_restarts_and_equals_batch(spark, tmp_path):
    landing = {"fannie": str(tmp_path / "fannie"), "freddie": str(tmp_path / "freddie")}
    loans = spark.createDataFrame([("fannie", "A"), ("fannie", "B"), ("freddie", "A")],
                                  "agency_name string, loan_seq_no string")
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    perf_rows(spark, [("A", "0", None), ("A", "3", None), ("C", "R", None)], "fannie").write.parquet(
        landing["fannie"] + "/p1")
    perf_rows(spark, [("A", "0", None)], "freddie").write.parquet(landing["freddie"] + "/p1")
    labels.run_default_labels(spark, performance_stream(spark, {a: p + "/*" for a, p in landing.items()}),
                              loans, table, checkpoint, compact_every=1)
    perf_rows(spark, [("A", "4", None), ("B", "0", "09"), ("A", "3", None)], "fannie").write.parquet(
        landing["fannie"] + "/p2")
    perf_rows(spark, [("A", "0", None)], "fannie").write.parquet(landing["fannie"] + "/p3")
    labels.run_default_labels(spark, performance_stream(spark, {a: p + "/*" for a, p in landing.items()}),
                              loans, table, checkpoint, compact_every=2)
    snapshots = [n for n in os.listdir(os.path.join(table, "log", "snapshots"))]
    assert snapshots
    got = {(r.agency_name, r.loan_seq_no): (r.serious_delinquency, r.event_rows, r.has_loan)
           for r in labels.current_labels(spark, table).collect()}
    assert got == {("fannie", "A"): ("Y", 3, True), ("fannie", "B"): ("Y", 1, True),
                   ("fannie", "C"): ("Y", 1, False), ("freddie", "A"): ("N", 0, True)}


def test_request_counts_count_late_rows_in_their_hour(spark, tmp_path):
    rows = [(1, "A", "2019-01-01 10:05:00", "2019-01-01 10:05:01"),
            (2, "A", "2019-01-01 10:50:00", "2019-01-03 09:00:00"),
            (3, None, "2019-01-01 10:59:59", "2019-01-01 11:00:00"),
            (4, "b", "2019-01-01 11:00:00", "2019-01-01 11:00:01")]
    df = spark.createDataFrame(rows, "request_id bigint, applicant_id string, requested_at string, received_at string") \
        .select("request_id", "applicant_id", F.to_timestamp("requested_at").alias("requested_at"),
                F.to_timestamp("received_at").alias("received_at"))
    landing, table, checkpoint = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "c")
    schema = "request_id bigint, applicant_id string, requested_at timestamp, received_at timestamp"
    df.filter("request_id != 2").write.parquet(landing + "/a")
    requests.run_request_counts(spark, parquet_stream(spark, landing + "/*", schema), table, checkpoint,
                                compact_every=1)
    df.filter("request_id = 2").write.parquet(landing + "/b")
    requests.run_request_counts(spark, parquet_stream(spark, landing + "/*", schema), table, checkpoint,
                                compact_every=1)
    got = {str(r.window_start): (r.requests, r.late_requests, r.applicants)
           for r in requests.current_request_counts(spark, table).collect()}
    assert got == {"2019-01-01 10:00:00": (3, 1, 1), "2019-01-01 11:00:00": (1, 0, 1)}


def test_flagship_plan_is_jvm_side_and_pruned(spark, sf001):
    plan = default_rate_by_agency_year(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    feeds = LoanFeeds.from_tables(spark, sf001)
    text = integrate(feeds).select("agency_name", "serious_delinquency")._jdf.queryExecution() \
        .executedPlan().toString()
    perf_scans = [line for line in text.splitlines() if "performance.parquet" in line]
    assert perf_scans
    for line in perf_scans:
        schema = line.split("ReadSchema: ")[1]
        assert "servicer_name" not in schema and "report_period" not in schema and "loan_age" not in schema


def test_rate_stream_counts_each_default_once_across_compactions(spark, tmp_path):
    landing = {"fannie": str(tmp_path / "fannie"), "freddie": str(tmp_path / "freddie")}
    loan_rows = spark.createDataFrame(
        [("fannie", "A", 2001, 2), ("fannie", "B", 2001, 1), ("fannie", "C", 2002, 1), ("freddie", "A", 2001, 1)],
        "agency_name string, loan_seq_no string, originate_year int, rows bigint")
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    pieces = [("fannie", [("A", "3", None)]), ("fannie", [("A", "5", None), ("C", "0", None)]),
              ("freddie", [("A", "0", None)]), ("fannie", [("B", "0", "03"), ("A", "R", None)])]
    for i, (agency, rows) in enumerate(pieces):
        perf_rows(spark, rows, agency).write.parquet(f"{landing[agency]}/p{i}")
        perf_rows(spark, [("Z", "0", None)], "freddie" if agency == "fannie" else "fannie") \
            .write.parquet(f"{landing['freddie' if agency == 'fannie' else 'fannie']}/q{i}")
        labels.run_default_rates(spark, performance_stream(spark, {a: p + "/*" for a, p in landing.items()}),
                                 loan_rows, table, checkpoint, compact_every=1)
    got = {(r.agency_name, r.originate_year): (r.loans, r.defaults)
           for r in labels.current_rates(spark, loan_rows, table).collect()}
    assert got == {("fannie", 2001): (3, 3), ("fannie", 2002): (1, 0), ("freddie", 2001): (1, 0)}


def test_each_request_is_answered_once(spark, tmp_path):
    rows = [(i, "HOT" if i % 3 else ("C" if i % 2 else None), f"2019-01-01 0{i % 10}:00:00") for i in range(30)]
    df = spark.createDataFrame(rows, "request_id bigint, applicant_id string, t string") \
        .select("request_id", "applicant_id", F.to_timestamp("t").alias("requested_at"),
                F.to_timestamp("t").alias("received_at"))
    verdicts = spark.createDataFrame([("HOT", "NO DEFAULT", None), ("C", None, "credit_score")],
                                     "applicant_id string, verdict string, reason string")
    schema = "request_id bigint, applicant_id string, requested_at timestamp, received_at timestamp"
    landing = str(tmp_path / "in")
    for part, (wanted, total) in enumerate((("request_id < 15", 15), ("request_id >= 15", 30))):
        df.filter(wanted).write.parquet(f"{landing}/{part}")
        out = requests.run_request_scoring(spark, parquet_stream(spark, landing + "/*", schema), verdicts,
                                           str(tmp_path / "t"), str(tmp_path / "c"))
        assert out.count() == total
    answers = {r.request_id: (r.verdict, r.reason) for r in out.collect()}
    assert len(answers) == 30
    assert answers[1] == ("NO DEFAULT", None)
    assert answers[3] == (None, "credit_score")
    assert answers[0] == (None, "unknown applicant")


def test_labelled_table_is_stored_partitioned(spark, sf0001):
    from lienspark.plans.integrate import integrate_loan_feeds

    stored = integrate_loan_feeds(spark, sf0001)
    files = stored.inputFiles()
    assert files and all("/agency_name=" in f and "/originate_year=" in f for f in files)
    assert stored.columns == L.INTEGRATED_COLUMNS


def test_a_micro_batch_takes_a_file_for_each_core(spark, sf0001, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    landing = {agency: f"{tmp_path}/{agency}" for agency in L.PERFORMANCE_FEEDS}
    for agency, table in L.PERFORMANCE_FEEDS.items():
        spark.read.parquet(f"{sf0001}/{table}.parquet").select(*L.FEEDS[table][1]).repartition(cores).write.parquet(landing[agency])
    jobs.stream_default_labels(spark, sf0001, landing, f"{tmp_path}/labels", 2)
    jobs.stream_default_rates(spark, sf0001, landing, f"{tmp_path}/rates", 2)
    assert [len(list((tmp_path / name / "checkpoint" / "commits").glob("[0-9]*"))) for name in ("labels", "rates")] == [1, 1]
