"""From probabilities to decisions: the cut-off of verdicts, the reasons for a score, and which model is live."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lienspark import layouts as L
from lienspark.operators import models as M
from lienspark.operators import scoring as S
from lienspark.operators.clean import complete_rows
from lienspark.operators.features import with_label
from lienspark.operators.metrics import curve_areas
from lienspark.operators.sampling import split_side
from lienspark.plans.feeds import LoanFeeds
from lienspark.plans.histories import later_fannie_performance
from lienspark.plans.modelling import training_input
from lienspark.plans.monitoring import backtest, latest_applications
from lienspark.plans.scoring import fit_scoring_model
from lienspark.plans.training_table import store_training_table
from lienspark.sources import storage
from lienspark.sources.models import live_models, put_live, save_model
from lienspark.sources.tables import read_table

#: The cut-off of verdicts if nothing can be learnt about it.
USUAL_CUTOFF = 50


def by_score(scored: DataFrame) -> DataFrame:
    """Number of ``rows`` for each side, label and score, so that each score is worked out once and not for every cut-off."""
    return scored.groupBy("side", "label", "score").agg(F.count("*").alias("rows"))


def cutoff_counts(scored: DataFrame) -> dict[str, list[tuple]]:
    """For each ``side``, one tuple of tp, fp, fn, tn and f1 for each cut-off from 0 to 99 percent.

    ``scored`` has ``side``, ``label`` and ``score``.  Rows are first counted by how many cut-offs their score exceeds,
    so at most 202 counts a side reach the driver.
    """
    cutoffs = F.array(*[F.lit(percent / 100) for percent in range(100)])
    exceeded = F.size(F.filter(cutoffs, lambda c: F.col("score") > c)).alias("exceeded")
    counts = {}
    for side, label, above, rows in by_score(scored).groupBy("side", "label", exceeded).agg(F.sum("rows")).collect():
        counts.setdefault(side, {})[label, above] = rows
    found = {}
    for side, rows in counts.items():
        total = {label: sum(n for (own, _), n in rows.items() if own == label) for label in (0, 1)}
        for percent in range(100):
            fp, tp = (sum(n for (own, above), n in rows.items() if own == label and above > percent) for label in (0, 1))
            wrong = fp + total[1] - tp
            found.setdefault(side, []).append((tp, fp, total[1] - tp, total[0] - fp, 2 * tp / (2 * tp + wrong) if tp + wrong else None))
    return found


def best_cutoff(counts: list[tuple]) -> int:
    """The cut-off with the highest f1, the lowest on a tie; the usual one without defaults."""
    if not counts or counts[0][0] + counts[0][2] == 0:
        return USUAL_CUTOFF
    return max(range(len(counts)), key=lambda percent: (counts[percent][4], -percent))


def choose_verdict_cutoff(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """What each cut-off of the default probability brings on unseen loans, and which one suits the training loans best.

    The applicant model is saved with that cut-off among its settings.
    """
    rows = training_input(spark, tables_dir)
    model = fit_scoring_model(rows)
    counts = cutoff_counts(M.scored(model, with_label(rows).withColumn("side", split_side()), "probability"))
    chosen = best_cutoff(counts.get("train", []))
    save_model(model, storage.work_dir(spark, "cutoff_model") if path is None else path, settings={"cutoff_percent": chosen})
    unseen = counts.get("test", [(0, 0, 0, 0, None)] * 100)
    return spark.createDataFrame([(percent, *row, percent == chosen) for percent, row in enumerate(unseen)],
                                 "cutoff_percent int, tp bigint, fp bigint, fn bigint, tn bigint, f1 double, chosen boolean")


def typical_values(rows: DataFrame) -> dict[str, object]:
    """The lower median of each numeric feature that applicants fill in, and the most frequent value of each other one."""
    others = [c for c in L.APPLICANT_CATEGORICAL_FEATURES if c not in L.APPLICANT_FIXED]
    return rows.agg(*[F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})").alias(c) for c in L.NUMERIC_FEATURES],
                    *[F.mode(F.col(c).cast("string"), deterministic=True).alias(c) for c in others]).first().asDict()


def explain(prepared: DataFrame, model: PipelineModel, typical: dict[str, object]) -> DataFrame:
    """How each feature moves an applicant's probability of default, against the feature's typical value.

    Every applicant, of whom ``prepared`` has one row, is scored as they are and once more for each feature, with only
    that feature changed.  Applicants with a missing number can't be scored and are left out.
    """
    kinds = dict(prepared.dtypes)
    features = [*L.NUMERIC_FEATURES, *L.APPLICANT_CATEGORICAL_FEATURES]
    variant = lambda changed: F.struct(F.lit(changed).alias("feature"), *[
        (F.lit(typical[c]).cast(kinds[c]) if c == changed else F.col(c)).alias(c) for c in features])
    variants = prepared.filter(complete_rows(L.SCORING_REQUIRED_NUMERICS)).select(
        "applicant_id", F.explode(F.array(variant(None), *map(variant, typical))).alias("v")).select("applicant_id", "v.*")
    own = Window.partitionBy("applicant_id")
    scored = M.scored(model, variants, "probability").select("applicant_id", "feature", "score").withColumn(
        "probability", F.max(F.when(F.col("feature").isNull(), F.col("score"))).over(own))
    text = F.create_map(*[F.lit(x) for c, value in typical.items() for x in (c, str(value).removesuffix(".0"))])
    return (scored.filter("feature IS NOT NULL").withColumn("effect", F.col("probability") - F.col("score"))
            .select("applicant_id", "feature", F.element_at(text, F.col("feature")).alias("typical_value"), "probability", "effect",
                    F.row_number().over(own.orderBy(F.desc("effect"), "feature")).alias("rank")))


def explain_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which answers raise or lower each applicant's predicted chance of default, and by how much."""
    rows = training_input(spark, tables_dir)
    latest = S.prepare_applicants(latest_applications(read_table(spark, tables_dir, "applicants")))
    return explain(latest, fit_scoring_model(rows), typical_values(rows))


def promote_retrained_model(spark: SparkSession, tables_dir: str, registry: str | None = None) -> DataFrame:
    """Retrain the applicant model with a new delivery of payment history; it goes live only if it beats the current one.

    Both are judged on the loans made to applicants and saved under ``registry``, where the replaced model stays.
    """
    registry = storage.work_dir(spark, "models") if registry is None else registry.rstrip("/")
    feeds, later = LoanFeeds.from_tables(spark, tables_dir), later_fannie_performance(spark, tables_dir)
    funded, applicants = (read_table(spark, tables_dir, name) for name in ("funded_applications", "applicants"))
    found = []
    for name, known in (("current", feeds), ("retrained", replace(feeds, fannie_performance=feeds.fannie_performance.unionByName(later)))):
        rows, _ = store_training_table(spark, tables_dir, feeds=known)
        model = fit_scoring_model(rows)
        location = save_model(model, storage.new_version_path(f"{registry}/{name}"))
        judged = with_label(backtest(funded, applicants, later, model))
        quality = curve_areas(judged, "probability").first()
        found.append((name, rows.filter(F.col(L.LABEL_COLUMN) == "Y").count(), quality.positives + quality.negatives,
                      quality.area_under_roc, location))
    better = (found[1][3] or 0) > (found[0][3] or 0)
    if not live_models(registry):
        put_live(found[0][4], registry)
    if better:
        put_live(found[1][4], registry)
    return spark.createDataFrame([(*row[:4], (row[0] == "retrained") == better) for row in found],
                                 "model string, labelled_defaults bigint, test_rows bigint, area_under_roc double, live boolean")
