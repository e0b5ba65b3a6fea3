"""Classifiers of the default label: random forest, linear SVM, logistic regression.

Each trainer fits the encoding and the classifier on the training side as
one ``PipelineModel``, so one saved folder holds everything needed to score
raw rows.  Scores are exposed as plain doubles: the probability of default
for the forest and logistic regression, the signed margin for the SVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lienspark import layouts as L
from lienspark.operators.features import encoding_stages, feature_names

# Search grid of the tuned forest.
FOREST_GRID = {"maxDepth": [2, 5, 10], "maxBins": [5, 10, 20], "numTrees": [5, 20, 50]}

#: Training rows that a task keeps in memory at most, about.
PARTITION_ROWS = 50_000


def categorical_features(with_agency: bool = True) -> list[str]:
    return list(L.CATEGORICAL_FEATURES) if with_agency else list(L.APPLICANT_CATEGORICAL_FEATURES)


def random_forest(num_trees: int = 100, max_depth: int = 5, max_bins: int = 32, seed: int = 42,
                  impurity: str = "gini") -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins, impurity=impurity,
                                  seed=seed, labelCol="label", featuresCol="features")


def linear_svm(max_iter: int = 10, reg_param: float = 0.1, weight_col: str | None = None) -> LinearSVC:
    svm = LinearSVC(maxIter=max_iter, regParam=reg_param, standardization=True, threshold=0.0,
                    labelCol="label", featuresCol="features")
    if weight_col:
        svm.setWeightCol(weight_col)
    return svm


def logistic_regression() -> LogisticRegression:
    return LogisticRegression(labelCol="label", featuresCol="features")


def spread(train: DataFrame, most: int = PARTITION_ROWS) -> DataFrame:
    """Deal training rows to more partitions if there are more than ``most`` in each on average.

    Classifiers keep rows in memory in a form many times larger than in a file, so file sizes don't tell how to cut them.
    """
    partitions = -(-train.count() // most)
    return train.repartition(partitions) if partitions > train.rdd.getNumPartitions() else train


def packed(train: DataFrame, most: int = PARTITION_ROWS) -> DataFrame:
    """Deal training rows to as few partitions as hold ``most`` each on average.

    A search fits many models, each by a string of short jobs, so every needless partition costs thousands of tasks.
    """
    return train.repartition(max(1, -(-train.count() // most)))


def fit_pipeline(train: DataFrame, classifier, with_agency: bool = True,
                 numeric: Sequence[str] = tuple(L.NUMERIC_FEATURES)) -> PipelineModel:
    """Fit encoding + classifier on the training rows (which carry ``label``)."""
    encoding = Pipeline(stages=encoding_stages(categorical_features(with_agency), numeric)).fit(train)
    return PipelineModel(stages=[*encoding.stages, classifier.fit(encoding.transform(spread(train)))])


def scored(model: PipelineModel, df: DataFrame, kind: str) -> DataFrame:
    """Apply a fitted pipeline; adds ``score`` (probability of default or margin) and ``prediction``."""
    out = model.transform(df)
    if kind == "margin":
        score = vector_to_array("rawPrediction")[1]
        prediction = F.when(score > 0, 1.0).otherwise(0.0)
    else:
        score = vector_to_array("probability")[1]
        prediction = F.when(score > 0.5, 1.0).otherwise(0.0)
    return out.withColumn("score", score).withColumn("prediction", prediction)


def forest_importances(model: PipelineModel, with_agency: bool = True,
                       numeric: Sequence[str] = tuple(L.NUMERIC_FEATURES)) -> list[tuple[int, str, float]]:
    """(position, feature name, importance) for every slot of the forest's feature vector."""
    forest = model.stages[-1]
    names = feature_names(model, numeric, categorical_features(with_agency))
    weights = forest.featureImportances.toArray()
    return [(i, names[i], float(weights[i]) if i < len(weights) else 0.0) for i in range(len(names))]


def tune_forest(train_encoded: DataFrame, fold_col: str = "fold", num_folds: int = 5,
                grid: dict | None = None, parallelism: int | None = None, seed: int = 42):
    """Cross-validated grid search of the forest by ROC area; returns the fitted ``CrossValidatorModel``.

    Folds come from ``fold_col`` (assigned by key, so copies of a loan share a
    fold); ``parallelism`` settings are fitted at a time, two for each core
    unless given, as their short jobs leave cores idle in between.  Each fit
    keeps its own copy of the training rows.
    """
    grid = FOREST_GRID if grid is None else grid
    rf = random_forest(seed=seed)
    builder = ParamGridBuilder()
    for name, values in grid.items():
        builder = builder.addGrid(rf.getParam(name), values)
    settings = builder.build()
    if parallelism is None:
        parallelism = min(len(settings), 2 * train_encoded.sparkSession.sparkContext.defaultParallelism)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC", numBins=0)
    cv = CrossValidator(estimator=rf, estimatorParamMaps=settings, evaluator=evaluator,
                        numFolds=num_folds, foldCol=fold_col, parallelism=parallelism, seed=seed)
    return cv.fit(train_encoded)
