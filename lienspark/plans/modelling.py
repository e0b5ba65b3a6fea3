"""Training, tuning and evaluation jobs on the stored training table.

Every job reads the training table once it is stored (so repeated passes
-- class counts, sampling, fitting, evaluation -- scan a columnar copy
rather than re-running the integration joins), splits it by key, fits
encodings and models on the training side only, and evaluates on the
held-out side with exact metrics.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienspark import layouts as L
from lienspark.functions import decode_prediction
from lienspark.operators import models as M
from lienspark.operators.clean import drop_incomplete
from lienspark.operators.features import category_levels, encoded_array, fit_encoding, with_label
from lienspark.operators.metrics import confusion_metrics, curve_areas, model_quality
from lienspark.operators.sampling import (
    fold_column,
    oversample,
    split_side,
    train_test_split,
    undersample,
    with_class_weights,
)
from lienspark.plans import sqltext
from lienspark.plans.training_table import store_training_table
from lienspark.sources import storage
from lienspark.sources.jdbc import read_whole_table
from lienspark.sources.models import load_model, save_model

QUALITY_COLUMNS = ["area_under_roc", "area_under_pr", "accuracy", "f1", "weighted_f1"]


def training_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training table of ``tables_dir``, stored once and read back."""
    table, _ = store_training_table(spark, tables_dir)
    return table


def fixed_score(df: DataFrame) -> DataFrame:
    """Label, the fixed risk score 850 - credit_score and the cut-off prediction credit_score < 620."""
    return (with_label(df)
            .withColumn("score", (F.lit(850) - F.col("credit_score")).cast("double"))
            .withColumn("prediction", F.when(F.col("credit_score") < 620, 1.0).otherwise(0.0)))


def fixed_score_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area of the fixed credit-score risk score against the default label."""
    return curve_areas(fixed_score(training_input(spark, tables_dir)), "score") \
        .select("positives", "negatives", "area_under_roc")


def fixed_score_pr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision-recall area of the fixed credit-score risk score."""
    return curve_areas(fixed_score(training_input(spark, tables_dir)), "score").select("area_under_pr")


def fixed_cutoff_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts, accuracy and F1 of the credit_score < 620 cut-off."""
    return confusion_metrics(fixed_score(training_input(spark, tables_dir)))


def cutoff_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict text of the cut-off prediction for every training row."""
    rows = fixed_score(training_input(spark, tables_dir))
    return rows.select("loan_seq_no", "prediction", decode_prediction("prediction").alias("verdict"))


def undersampled_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every default and a seeded share of non-defaults (about 1.2 per default)."""
    return undersample(training_input(spark, tables_dir))


def oversampled_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-defaults once and defaults repeated until the classes match."""
    return oversample(training_input(spark, tables_dir))


def split_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side ('train' or 'test') of every training row, by key."""
    rows = training_input(spark, tables_dir)
    return rows.select("loan_seq_no", "agency_name", split_side().alias("side"))


def training_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Levels of each categorical feature over the training rows."""
    return category_levels(training_input(spark, tables_dir))


def encoded_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature vector (as an array) and 0/1 label of every training row, encoding fitted on all rows."""
    rows = with_label(training_input(spark, tables_dir))
    encoding = fit_encoding(rows)
    return encoded_array(encoding.transform(rows)).select("loan_seq_no", "agency_name", "label", "features")


def _split_labelled(spark: SparkSession, tables_dir: str):
    rows = with_label(training_input(spark, tables_dir))
    train, test = train_test_split(rows)
    return train.persist(StorageLevel.MEMORY_AND_DISK), test


def _release(*frames: DataFrame) -> None:
    """Drop cached copies once a job's results no longer need them."""
    for df in frames:
        df.unpersist()


def _predictions(model, test: DataFrame, kind: str, score_name: str) -> DataFrame:
    out = M.scored(model, test, kind)
    return out.select("loan_seq_no", "agency_name", "label", F.col("score").alias(score_name), "prediction")


def forest_predictions(spark: SparkSession, tables_dir: str, with_agency: bool = True) -> DataFrame:
    """100-tree forest fitted on the training side; probability and prediction for the test side.

    The fitted encoding and forest are saved together as one model folder.
    """
    train, test = _split_labelled(spark, tables_dir)
    model = M.fit_pipeline(train, M.random_forest(), with_agency)
    _release(train)
    save_model(model, storage.work_dir(spark, "random_forest"))
    return _predictions(model, test, "probability", "probability")


def svm_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear SVM fitted on the training side; signed margin and prediction for the test side."""
    train, test = _split_labelled(spark, tables_dir)
    model = M.fit_pipeline(with_class_weights(train), M.linear_svm(weight_col="class_weight"))
    _release(train)
    save_model(model, storage.work_dir(spark, "linear_svm"))
    return _predictions(model, test, "margin", "raw_score")


def logistic_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression fitted on the training side; probability and prediction for the test side."""
    train, test = _split_labelled(spark, tables_dir)
    model = M.fit_pipeline(train, M.logistic_regression())
    _release(train)
    return _predictions(model, test, "probability", "probability")


def forest_feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every encoded feature slot in the fitted 100-tree forest."""
    train, _ = _split_labelled(spark, tables_dir)
    model = M.fit_pipeline(train, M.random_forest())
    _release(train)
    rows = M.forest_importances(model)
    return spark.createDataFrame(rows, "position int, feature string, importance double")


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear SVM, random forest and logistic regression on one shared split, with test quality."""
    train, test = _split_labelled(spark, tables_dir)
    test = test.persist(StorageLevel.MEMORY_AND_DISK)
    encoding = fit_encoding(train)
    train_enc = encoding.transform(with_class_weights(train)).persist(StorageLevel.MEMORY_AND_DISK)
    test_enc = encoding.transform(test).persist(StorageLevel.MEMORY_AND_DISK)
    results = []
    for name, estimator, kind in (("linear_svm", M.linear_svm(weight_col="class_weight"), "margin"),
                                  ("random_forest", M.random_forest(), "probability"),
                                  ("logistic", M.logistic_regression(), "probability")):
        model = estimator.fit(train_enc)
        scored = _score_encoded(model, test_enc, kind)
        q = model_quality(scored, "score")
        results.append((name, *[q[c] for c in QUALITY_COLUMNS], q["test_rows"]))
    _release(train, test, train_enc, test_enc)
    return spark.createDataFrame(results, "model string, area_under_roc double, area_under_pr double, "
                                          "accuracy double, f1 double, weighted_f1 double, test_rows bigint")


def _score_encoded(model, encoded: DataFrame, kind: str) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    out = model.transform(encoded)
    if kind == "margin":
        score = vector_to_array("rawPrediction")[1]
        return out.withColumn("score", score).withColumn("prediction", F.when(score > 0, 1.0).otherwise(0.0))
    score = vector_to_array("probability")[1]
    return out.withColumn("score", score).withColumn("prediction", F.when(score > 0.5, 1.0).otherwise(0.0))


def tune_random_forest(spark: SparkSession, tables_dir: str, grid: dict | None = None) -> DataFrame:
    """Mean 5-fold ROC area of every forest setting on the training side; the best is refitted and saved."""
    train, _ = _split_labelled(spark, tables_dir)
    encoding = fit_encoding(train)
    encoded = M.packed(encoding.transform(train).withColumn("fold", fold_column())).persist(StorageLevel.MEMORY_AND_DISK)
    cv = M.tune_forest(encoded, grid=grid)
    from pyspark.ml import PipelineModel

    save_model(PipelineModel(stages=list(encoding.stages) + [cv.bestModel]), storage.work_dir(spark, "tuned_forest"))
    _release(train, encoded)
    rows = []
    best = max(range(len(cv.avgMetrics)), key=lambda i: cv.avgMetrics[i])
    for i, (params, metric) in enumerate(zip(cv.getEstimatorParamMaps(), cv.avgMetrics)):
        named = {p.name: v for p, v in params.items()}
        rows.append((int(named["maxDepth"]), int(named["maxBins"]), int(named["numTrees"]), float(metric), i == best))
    return spark.createDataFrame(rows, "max_depth int, max_bins int, num_trees int, mean_roc double, is_best boolean")


def train_and_evaluate(spark: SparkSession, tables_dir: str, grid: dict | None = None) -> DataFrame:
    """Balanced training of a linear SVM and a tuned forest on the stored training table; held-out quality."""
    return evaluate_balanced_models(training_input(spark, tables_dir), storage.work_dir(spark, "train_and_evaluate"),
                                    grid)


def evaluate_balanced_models(rows: DataFrame, out_dir: str, grid: dict | None = None) -> DataFrame:
    """Balanced training of a linear SVM and a tuned forest on any training rows; held-out quality of each.

    ``rows`` has the training table's columns (read from Parquet, or from a
    database with :func:`lienspark.sources.jdbc.read_table_parallel`).  The
    training side is undersampled (about 1.2 non-defaults per default) and
    is the only data any encoding or model sees; both models are evaluated
    on the whole test side.  The encoding is saved with the best forest as
    one model folder under ``out_dir``, and with the SVM as another.
    """
    from pyspark.ml import PipelineModel

    spark = rows.sparkSession
    train, test = train_test_split(with_label(rows))
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    balanced = undersample(train).persist(StorageLevel.MEMORY_AND_DISK)
    balanced.count()
    _release(train)
    encoding = fit_encoding(balanced)
    train_enc = M.packed(encoding.transform(balanced).withColumn("fold", fold_column())).persist(StorageLevel.MEMORY_AND_DISK)
    test_enc = encoding.transform(test).persist(StorageLevel.MEMORY_AND_DISK)
    svm = M.linear_svm().fit(train_enc)
    save_model(PipelineModel(stages=list(encoding.stages) + [svm]), f"{out_dir}/linear_svm")
    cv = M.tune_forest(train_enc, grid=grid)
    save_model(PipelineModel(stages=list(encoding.stages) + [cv.bestModel]), f"{out_dir}/random_forest")
    results = []
    for name, model, kind in (("linear_svm", svm, "margin"), ("random_forest", cv.bestModel, "probability")):
        q = model_quality(_score_encoded(model, test_enc, kind), "score")
        results.append((name, *[q[c] for c in QUALITY_COLUMNS]))
    _release(balanced, train_enc, test_enc)
    return spark.createDataFrame(results, "model string, area_under_roc double, area_under_pr double, "
                                          "accuracy double, f1 double, weighted_f1 double")


def train_from_database(spark: SparkSession, url: str, table: str, properties: dict, out_dir: str | None = None,
                        grid: dict | None = None, num_partitions: int | None = None) -> DataFrame:
    """Train and evaluate as :func:`train_and_evaluate` does, from a stored table alone.

    The table has the training table's 18 columns.  It is read once, in
    parallel, without its incomplete rows, into a work folder that all later
    passes use.  Models are saved under ``out_dir``.
    """
    rows = read_whole_table(spark, url, table, properties, "credit_score",
                            num_partitions or spark.sparkContext.defaultParallelism)
    names = {c.lower(): c for c in rows.columns}  # some databases give names in upper case
    rows = drop_incomplete(rows.select(*[F.col(names[c]).alias(c) for c in L.TRAINING_COLUMNS]), L.TRAINING_COLUMNS)
    out_dir = storage.work_dir(spark, "train_from_database") if out_dir is None else out_dir
    copy = storage.work_dir(spark, "database_rows")
    rows.write.parquet(copy)
    rows = spark.read.parquet(copy)
    sizes = rows.agg(F.count_if(split_side() == "train").alias("train"), F.count_if(split_side() == "test").alias("test")).first()
    return evaluate_balanced_models(rows, out_dir, grid).withColumns({
        "train_rows": F.lit(sizes["train"]).cast("long"), "test_rows": F.lit(sizes["test"]).cast("long")})


def save_and_reload_model(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Fit the forest, save it with its encoding in place of any earlier copy, load it back, and score every training row with both."""
    rows = with_label(training_input(spark, tables_dir))
    train, _ = train_test_split(rows)
    model = M.fit_pipeline(train, M.random_forest())
    path = storage.work_dir(spark, "saved_model") if path is None else path
    save_model(model, path, overwrite=True)
    reloaded = load_model(path)
    first = M.scored(model, rows, "probability").select(*rows.columns, F.col("prediction").alias("_first"))
    second = M.scored(reloaded, first, "probability")
    return second.select("loan_seq_no", "agency_name", F.col("_first").alias("prediction"),
                         F.col("prediction").alias("reloaded_prediction"))


def _fixed_training_sql() -> str:
    return (f"SELECT *, CASE WHEN serious_delinquency = 'Y' THEN 1 ELSE 0 END AS label, "
            f"CAST(850 - credit_score AS DOUBLE) AS s, CASE WHEN credit_score < 620 THEN 1.0 ELSE 0.0 END AS prediction "
            f"FROM ({sqltext.training()})")


# ROC area of the fixed score, as the share of (positive, negative) pairs ranked correctly.
AREA_UNDER_ROC_SQL = (
    f"WITH t AS ({_fixed_training_sql()}), p AS (SELECT s, count(*) AS c FROM t WHERE label = 1 GROUP BY s), "
    f"n AS (SELECT s, count(*) AS c FROM t WHERE label = 0 GROUP BY s) "
    f"SELECT (SELECT CAST(count(*) AS BIGINT) FROM t WHERE label = 1) AS positives, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM t WHERE label = 0) AS negatives, "
    f"(SELECT sum(p.c * n.c * CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) FROM p, n) / "
    f"nullif((SELECT count(*) FROM t WHERE label = 1) * (SELECT count(*) FROM t WHERE label = 0), 0) AS area_under_roc"
)

# PR area of the fixed score by trapezoids over every distinct threshold.
AREA_UNDER_PR_SQL = (
    f"WITH t AS ({_fixed_training_sql()}), c AS (SELECT s, sum(label) AS pos, count(*) - sum(label) AS neg FROM t GROUP BY s), "
    f"k AS (SELECT s, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp FROM c), "
    f"r AS (SELECT s, tp / (SELECT sum(pos) FROM c) AS rec, tp / (tp + fp) AS prec FROM k), "
    f"q AS (SELECT rec, prec, coalesce(lag(rec) OVER (ORDER BY s DESC), 0) AS prev_rec, "
    f"coalesce(lag(prec) OVER (ORDER BY s DESC), prec) AS prev_prec FROM r) "
    f"SELECT CASE WHEN (SELECT sum(pos) FROM c) > 0 THEN sum((rec - prev_rec) * (prec + prev_prec) / 2) END AS area_under_pr FROM q"
)

# Confusion counts and F1 of the credit_score < 620 cut-off.
F_MEASURE_SQL = (
    f"WITH t AS ({_fixed_training_sql()}), c AS (SELECT "
    f"count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp, count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp, "
    f"count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn, count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn FROM t) "
    f"SELECT CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn, "
    f"(tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1, "
    f"(coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) * (tp + fn) + coalesce(2 * tn / nullif(2 * tn + fn + fp, 0), 0) * (tn + fp)) "
    f"/ nullif(tp + fp + fn + tn, 0) AS weighted_f1 FROM c"
)

# Verdict of the cut-off prediction per training row.
DECODE_PREDICTION_SQL = (
    f"SELECT loan_seq_no, prediction, CASE WHEN prediction = 1.0 THEN 'DEFAULT' WHEN prediction = 0.0 THEN 'NO DEFAULT' END AS verdict "
    f"FROM ({_fixed_training_sql()})"
)

_CATS = L.CATEGORICAL_FEATURES
# Levels of each categorical feature, most frequent first, ties by value.
INDEX_CATEGORIES_SQL = (
    f"WITH t AS ({sqltext.training()}), s AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM t" for c in _CATS)
    + "), g AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS rows FROM s GROUP BY ALL) "
    "SELECT column_name, value, rows, CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value COLLATE C ASC) - 1 AS INTEGER) AS level FROM g"
)

# Rows of the 70/30 split by key hash.
TRAIN_TEST_SPLIT_SQL = (
    f"SELECT loan_seq_no, agency_name, CASE WHEN ('0x' || substr(md5('split:0:' || agency_name || ':' || loan_seq_no), 1, 8))::BIGINT "
    f"/ 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS side FROM ({sqltext.training()})"
)
