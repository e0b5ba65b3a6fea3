"""A per-loan default label table kept current by merging performance months into it.

Layout under ``base``:

* ``events/``       default-event ids, staged anew by each run, partitioned by the month they merge in
* ``labels/through=M`` the label table (every loan-feed id, 'Y' or 'N') with all months up to M applied
* ``merges/month=M``   the ids a later month turns to 'Y', one committed folder per merged month

Each merge is an upsert by key that only ever sets 'Y': it writes the
month's defaulted ids to its own folder (a rerun adds an identical attempt,
so repeating a merge changes nothing), and the commit marker of an attempt
records the month as merged, so a restarted run skips it.  A merge touches only its
month's rows; the current table is the newest label snapshot with the ids
of every later merged month set to 'Y', folded with one left join when
read.  Each run ends by writing that fold as a new snapshot, so reads stay
proportional to the table, not to the number of months merged so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienspark import layouts as L
from lienspark.functions import month_key
from lienspark.operators.labels import is_default_event
from lienspark.plans import sqltext
from lienspark.plans.feeds import LoanFeeds
from lienspark.sources import storage

KEY = ["agency_name", "loan_seq_no"]
INITIAL = 0
EVENTS_SCHEMA = "agency_name string, loan_seq_no string, merge_month int"
LABELS_SCHEMA = "agency_name string, loan_seq_no string, serious_delinquency string"


def _merge_month(cutoff: int, last_month: int):
    month = F.coalesce(
        *[F.when(F.col("agency_name") == a, month_key("report_period", L.REPORT_PERIOD_FORMAT[a]))
          for a in (L.FANNIE, L.FREDDIE)])
    return (F.when(month.isNull(), F.lit(last_month))
             .when(month <= cutoff, F.lit(INITIAL))
             .otherwise(month))


def merged_months(spark: SparkSession, base: str) -> list[int]:
    root = f"{base}/merges"
    return sorted(int(n.split("=")[1]) for n in storage.list_names(spark, root)
                  if n.startswith("month=") and storage.committed_attempt(spark, f"{root}/{n}"))


def _labels_through(feeds: LoanFeeds, events: DataFrame, month: int) -> DataFrame:
    """Every loan of the feeds, 'Y' if it has an event that merges in ``month`` or earlier."""
    defaulted = events.filter(F.col("merge_month") <= month).select(*KEY).distinct().withColumn("_y", F.lit(True))
    return (feeds.tagged_loans(["loan_seq_no"]).distinct().join(defaulted, on=KEY, how="left")
                 .select(*KEY, F.when(F.col("_y"), F.lit("Y")).otherwise(F.lit("N")).alias(L.LABEL_COLUMN)))


def run_label_merges(spark: SparkSession, tables_dir: str, base: str, cutoff: int = 201012) -> None:
    """Bring the labels up to date with the feeds, which hold everything delivered so far.

    The months merged already (at first, those up to ``cutoff``) are labelled in one pass, which takes in new loans
    and late rows; every later month is then merged in turn.
    """
    feeds = LoanFeeds.from_tables(spark, tables_dir)
    perf = feeds.tagged_performance()
    period = F.coalesce(*[F.when(F.col("agency_name") == a, month_key("report_period", L.REPORT_PERIOD_FORMAT[a]))
                          for a in (L.FANNIE, L.FREDDIE)])
    months = {r["m"] for r in perf.select(period.alias("m")).filter(F.col("m") > cutoff).distinct().collect()}
    covered = max([cutoff, latest_labels(spark, base)[0], *merged_months(spark, base)])
    last = max([*months, cutoff + 1])
    staged = (perf.filter(is_default_event())
                  .select(*KEY, _merge_month(cutoff, last).alias("merge_month"))
                  .distinct())
    storage.write_versioned(staged.hint("rebalance", "merge_month"), f"{base}/events", partition_by=["merge_month"])
    events = storage.read_versioned(spark, f"{base}/events", EVENTS_SCHEMA)
    storage.write_attempt(_labels_through(feeds, events, covered), f"{base}/labels/through={covered}")
    for month in sorted(m for m in months | {last} if m > covered):
        merge_month(spark, base, events, month)
    compact_labels(spark, base)


def latest_labels(spark: SparkSession, base: str) -> tuple[int, str | None]:
    """(last month covered, folder) of the newest committed label snapshot."""
    best = (-1, None)
    for name in storage.list_names(spark, f"{base}/labels"):
        if name.startswith("through="):
            path = storage.committed_attempt(spark, f"{base}/labels/{name}", newest=True)
            if path and int(name.split("=")[1]) > best[0]:
                best = (int(name.split("=")[1]), path)
    return best


def compact_labels(spark: SparkSession, base: str) -> None:
    """Write the current labels as a new snapshot covering every merged month."""
    through, _ = latest_labels(spark, base)
    months = [m for m in merged_months(spark, base) if m > through]
    if months:
        storage.write_attempt(current_labels(spark, base), f"{base}/labels/through={max(months)}")


def merge_month(spark: SparkSession, base: str, events: DataFrame, month: int) -> None:
    """Upsert one month: write the ids it turns to 'Y' as that month's committed merge.

    Staged events are distinct per month, so a merge is one pruned scan of
    the month's partition and a write, with no shuffle.
    """
    ids = events.filter(F.col("merge_month") == month).select(*KEY)
    storage.write_attempt(ids, f"{base}/merges/month={month}")


def current_labels(spark: SparkSession, base: str) -> DataFrame:
    """The label table with every committed merge applied."""
    through, snapshot = latest_labels(spark, base)
    if snapshot is None:
        raise FileNotFoundError(f"no label table under {base}")
    labels = spark.read.schema(LABELS_SCHEMA).parquet(snapshot)
    paths = [storage.committed_attempt(spark, f"{base}/merges/month={m}")
             for m in merged_months(spark, base) if m > through]
    if not paths:
        return labels
    merged = (spark.read.schema("agency_name string, loan_seq_no string").parquet(*paths)
                   .distinct().withColumn("_y", F.lit(True)))
    return (labels.join(merged, on=KEY, how="left")
                  .select(*KEY, F.when(F.col("_y"), F.lit("Y")).otherwise(F.col(L.LABEL_COLUMN))
                          .alias(L.LABEL_COLUMN)))


def upsert_loan_labels(spark: SparkSession, tables_dir: str, base: str | None = None,
                       cutoff: int = 201012) -> DataFrame:
    """Job: build or resume the label table under ``base`` and return its current contents."""
    base = storage.work_dir(spark, "loan_labels") if base is None else base.rstrip("/")
    run_label_merges(spark, tables_dir, base, cutoff)
    return current_labels(spark, base)


# One label per distinct loan-feed id: 'Y' when its agency's performance feed has a default event.
UPSERT_LOAN_LABELS_SQL = (
    "WITH l AS (SELECT DISTINCT 'fannie' AS agency_name, loan_seq_no FROM fannie_acquisition "
    "UNION SELECT DISTINCT 'freddie', loan_seq_no FROM freddie_origination), "
    "d AS (SELECT DISTINCT 'fannie' AS agency_name, loan_seq_no FROM fannie_performance WHERE {event} "
    "UNION SELECT DISTINCT 'freddie', loan_seq_no FROM freddie_performance WHERE {event}) "
    "SELECT l.agency_name, l.loan_seq_no, CASE WHEN d.loan_seq_no IS NULL THEN 'N' ELSE 'Y' END AS serious_delinquency "
    "FROM l LEFT JOIN d ON l.agency_name = d.agency_name AND l.loan_seq_no = d.loan_seq_no"
).format(event=sqltext.default_event())
