"""How the default model does in use: on later loans, on the applicants it judged, and as applicants change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienspark import layouts as L
from lienspark.operators import history as H
from lienspark.operators import models as M
from lienspark.operators import scoring as S
from lienspark.operators.clean import complete_rows, fill_constants, impute_median, lower_median, missing_columns
from lienspark.operators.features import with_label
from lienspark.operators.labels import is_default_event
from lienspark.operators.metrics import roc_areas
from lienspark.plans import sqltext
from lienspark.plans.feeds import LoanFeeds
from lienspark.plans.histories import later_fannie_performance
from lienspark.plans.integrate import harmonized_loans
from lienspark.plans.modelling import training_input
from lienspark.plans.scoring import PREPARE_APPLICANTS_SQL, train_scoring_model
from lienspark.sources import storage
from lienspark.sources.models import load_model, save_model
from lienspark.sources.tables import read_table

#: Least share of a group in the stability index, so that new and vanished groups count without being infinite.
LEAST_SHARE = 0.0001
#: Cut points that deal numeric features into groups of equal size.
CUTS = 9


def loans_known_by(feeds: LoanFeeds, year: int) -> DataFrame:
    """Training rows with the final label, and with ``known``: the label as far as reported by the end of ``year``.

    Missing credit scores get the median of the loans up to that year.
    """
    performance = feeds.tagged_performance().withColumn("month", H.report_month())
    defaults = performance.filter(is_default_event()).groupBy(*H.KEY).agg(F.min("month").alias("first_event"), F.lit(True).alias("ever"))
    loans = harmonized_loans(feeds).join(defaults, H.KEY, "left").withColumns({
        L.LABEL_COLUMN: F.when(F.col("ever"), "Y").otherwise("N"),
        "known": F.when(F.col("first_event") < (year + 1) * 12, "Y").otherwise("N")})
    median = lower_median(harmonized_loans(feeds).filter(F.col("originate_year") <= year), "credit_score")
    rows = fill_constants(loans.select(*L.TRAINING_COLUMNS, "known"), {"mip": 0})
    rows = rows if median is None else impute_median(rows, "credit_score", median)
    return rows.filter(complete_rows(L.TRAINING_COLUMNS))


def evaluate_on_later_vintages(spark: SparkSession, tables_dir: str, year: int = 2010) -> DataFrame:
    """Train the forest on what was known at the end of ``year``, and judge it on the loans of each later year.

    The fitted encoding and forest are saved as one model folder.
    """
    path = storage.work_dir(spark, "loans_known")
    loans_known_by(LoanFeeds.from_tables(spark, tables_dir), year).write.parquet(path)
    rows = spark.read.parquet(path)
    train = with_label(rows.filter(F.col("originate_year") <= year).withColumn(L.LABEL_COLUMN, F.col("known")).drop("known"))
    model = M.fit_pipeline(train, M.random_forest())
    save_model(model, storage.work_dir(spark, "vintage_forest"))
    judged = M.scored(model, with_label(rows.filter(F.col("originate_year") > year)), "probability").select("originate_year", "label", "score")
    defaults = F.count_if(F.col("label") == 1)
    quality = judged.groupBy("originate_year").agg(
        F.count("*").alias("loans"), defaults.alias("defaults"), (defaults / F.count("*")).alias("default_rate"),
        F.avg("score").alias("mean_probability"))
    return quality.join(roc_areas(judged, "score", ["originate_year"]), "originate_year")


def cut_points(rows: DataFrame, columns: list[str], cuts: int = CUTS) -> dict[str, list[float]]:
    """Exact values at equally spaced ranks of each column, all in one pass; columns have no NULLs."""
    n = rows.count()
    if not n:
        return {c: [] for c in columns}
    # Half a rank below the wanted one, so that rounding can't pass it by.
    shares = ", ".join(f"{(-(-i * n // (cuts + 1)) - 0.5) / n!r}D" for i in range(1, cuts + 1))
    found = rows.agg(*[F.expr(f"percentile_disc(array({shares})) WITHIN GROUP (ORDER BY {c})").alias(c) for c in columns]).first()
    return {c: sorted(set(found[c])) for c in columns}


def stability_index(expected: DataFrame, actual: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """How far each feature's distribution in ``actual`` differs from that in ``expected``, and how often it is missing.

    Numeric values are grouped by cut points of equal shares of ``expected``, others by the value as text; NULL is a
    group of its own.
    """
    points = cut_points(expected, numeric)
    below = lambda c: sum([(F.col(c) > F.lit(p)).cast("int") for p in points[c]], F.when(F.col(c).isNotNull(), 0))
    groups = {c: below(c) for c in numeric} | {c: F.col(c) for c in categorical}
    names = [*numeric, *categorical]

    def shares(rows: DataFrame, name: str) -> DataFrame:
        placed = rows.select(F.explode(F.array(*[F.struct(
            F.lit(c).alias("feature"), groups[c].isNull().alias("missing"), F.coalesce(groups[c].cast("string"), F.lit("")).alias("value"))
            for c in names])).alias("g"))
        counts = placed.groupBy("g").count()
        return counts.select("g", (F.col("count") / F.lit(rows.count())).alias(name))

    both = shares(expected, "t").join(shares(actual, "a"), "g", "full")
    t, a = (F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(LEAST_SHARE)) for c in ("t", "a"))
    return both.groupBy(F.col("g.feature").alias("feature")).agg(
        F.sum((a - t) * F.log(a / t)).alias("psi"), F.coalesce(F.sum(F.when(F.col("g.missing"), F.col("a"))), F.lit(0.0)).alias("missing_rate"))


def drifting_features() -> tuple[list[str], list[str]]:
    """Numeric and other features that vary among applicants."""
    return L.NUMERIC_FEATURES, [c for c in L.APPLICANT_CATEGORICAL_FEATURES if c not in L.APPLICANT_FIXED]


def applicant_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far applicants differ from the loans that the model was trained on, feature by feature."""
    return stability_index(training_input(spark, tables_dir), S.prepare_applicants(read_table(spark, tables_dir, "applicants")),
                           *drifting_features())


def latest_applications(applicants: DataFrame) -> DataFrame:
    """The latest application of every applicant; one without a time is the earliest."""
    row = F.struct("submitted_at", *[c for c in applicants.columns if c not in ("applicant_id", "submitted_at")])
    return applicants.groupBy("applicant_id").agg(F.max(row).alias("row")).select("applicant_id", "row.*")


def backtest(funded: DataFrame, applicants: DataFrame, performance: DataFrame, model) -> DataFrame:
    """Each loan made to an applicant, with the model's verdict on the application and how the loan went.

    ``performance`` holds the later performance rows.  An unknown applicant, or one who can't be scored, has no verdict.
    """
    loans = funded.select("loan_seq_no", "applicant_id").distinct()
    scored = M.scored(model, S.prepare_applicants(latest_applications(S.lookup_applicants(applicants, loans))), "probability")
    verdicts = scored.filter(missing_columns(L.SCORING_REQUIRED_NUMERICS).isNull()).select(
        "applicant_id", F.col("score").alias("probability"), F.when(F.col("prediction") == 1, L.VERDICTS[1.0]).otherwise(L.VERDICTS[0.0]).alias("verdict"))
    defaulted = performance.filter(is_default_event()).select("loan_seq_no").distinct().withColumn("_bad", F.lit(True))
    return loans.join(verdicts, "applicant_id", "left").join(defaulted, "loan_seq_no", "left").select(
        "loan_seq_no", "applicant_id", "probability", "verdict", F.when(F.col("_bad"), "Y").otherwise("N").alias(L.LABEL_COLUMN))


def backtest_verdicts(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Check the verdicts given to applicants against how their loans went; also stores a summary for each verdict."""
    model = load_model(train_scoring_model(spark, tables_dir) if model_path is None else model_path)
    base = storage.work_dir(spark, "backtest")
    backtest(read_table(spark, tables_dir, "funded_applications"), read_table(spark, tables_dir, "applicants"),
             later_fannie_performance(spark, tables_dir), model).write.parquet(f"{base}/loans")
    found = spark.read.parquet(f"{base}/loans")
    defaults = F.count_if(F.col(L.LABEL_COLUMN) == "Y")
    found.groupBy("verdict").agg(F.count("*").alias("loans"), defaults.alias("defaults"),
                                 (defaults / F.count("*")).alias("default_rate")).write.parquet(f"{base}/summary")
    return found


def _drift_sql() -> str:
    numeric, categorical = drifting_features()
    stacked = lambda names, kind, table: " UNION ALL ".join(f"SELECT '{c}' AS feature, CAST({c} AS {kind}) AS v FROM {table}" for c in names)
    ranks = ", ".join(f"({i} * n + 9) // 10" for i in range(1, 10))
    below = "CASE WHEN v IS NOT NULL THEN CAST((SELECT count(*) FROM cuts WHERE cuts.feature = x.feature AND cuts.v < x.v) AS VARCHAR) END"
    side = lambda table: (f"SELECT feature, {below} AS g FROM ({stacked(numeric, 'DOUBLE', table)}) x "
                          f"UNION ALL {stacked(categorical, 'VARCHAR', table)}")
    share = lambda table: f"SELECT feature, g, count(*) / (SELECT count(*) FROM {table}) AS s FROM ({side(table)}) GROUP BY ALL"
    return f"""WITH t AS ({sqltext.training()}), a AS ({PREPARE_APPLICANTS_SQL}), size AS (SELECT count(*) AS n FROM t),
ranked AS (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY v) AS r FROM ({stacked(numeric, 'DOUBLE', 't')})),
cuts AS (SELECT DISTINCT feature, v FROM ranked, size WHERE r IN ({ranks})),
both_sides AS (SELECT coalesce(p.feature, q.feature) AS feature, coalesce(p.g, q.g) AS g, greatest(coalesce(p.s, 0), {LEAST_SHARE}) AS p,
  greatest(coalesce(q.s, 0), {LEAST_SHARE}) AS q, coalesce(q.s, 0) AS seen
  FROM ({share('t')}) p FULL JOIN ({share('a')}) q ON p.feature = q.feature AND p.g IS NOT DISTINCT FROM q.g)
SELECT feature, sum((q - p) * ln(q / p)) AS psi, coalesce(sum(seen) FILTER (WHERE g IS NULL), 0) AS missing_rate FROM both_sides GROUP BY feature"""


# Stability index of each feature, with cut points found by ranking all training values.
APPLICANT_DRIFT_SQL = _drift_sql()
