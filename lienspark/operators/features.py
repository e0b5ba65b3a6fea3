"""Feature encoding shared by every model: category levels, one-hot blocks, one vector.

The encoding is a Spark ML pipeline fitted on training rows only:

1. one multi-column ``StringIndexer`` numbers each categorical column's
   levels, most frequent first (ties by value), with an extra level for
   values unseen at fitting time;
2. one multi-column ``OneHotEncoder`` (all levels kept) turns each index
   into a block of length levels + 1;
3. ``VectorAssembler`` puts the unscaled numeric columns first, then the
   blocks.

The label is not part of the pipeline: 'Y' is always 1.0 and 'N' 0.0, so a
saved model scores applicants that have no label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lienspark import layouts as L

UNSEEN = "__unseen__"


def with_label(df: DataFrame, label: str = L.LABEL_COLUMN) -> DataFrame:
    """Add ``label``: 1.0 for 'Y', 0.0 for 'N', whatever the class sizes."""
    return df.withColumn("label", F.when(F.col(label) == "Y", 1.0).when(F.col(label) == "N", 0.0))


def encoding_stages(categorical: Sequence[str] = tuple(L.CATEGORICAL_FEATURES),
                    numeric: Sequence[str] = tuple(L.NUMERIC_FEATURES)) -> list:
    index_cols = [f"{c}__index" for c in categorical]
    vector_cols = [f"{c}__onehot" for c in categorical]
    indexer = StringIndexer(inputCols=list(categorical), outputCols=index_cols,
                            stringOrderType="frequencyDesc", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=index_cols, outputCols=vector_cols, dropLast=False)
    assembler = VectorAssembler(inputCols=list(numeric) + vector_cols, outputCol="features", handleInvalid="keep")
    return [indexer, onehot, assembler]


def fit_encoding(train: DataFrame, categorical: Sequence[str] = tuple(L.CATEGORICAL_FEATURES),
                 numeric: Sequence[str] = tuple(L.NUMERIC_FEATURES)) -> PipelineModel:
    """Fit the encoding on training rows."""
    return Pipeline(stages=encoding_stages(categorical, numeric)).fit(train)


def encoded_array(df: DataFrame) -> DataFrame:
    """Replace the ``features`` vector by an array of doubles."""
    return df.withColumn("features", vector_to_array("features"))


def feature_names(model: PipelineModel, numeric: Sequence[str] = tuple(L.NUMERIC_FEATURES),
                  categorical: Sequence[str] = tuple(L.CATEGORICAL_FEATURES)) -> list[str]:
    """Name of every slot of the feature vector: numeric names, then 'column=value' per level."""
    indexer = model.stages[0]
    names = list(numeric)
    for column, labels in zip(categorical, indexer.labelsArray):
        names += [f"{column}={v}" for v in labels] + [f"{column}={UNSEEN}"]
    return names


def category_levels(df: DataFrame, columns: Sequence[str] = tuple(L.CATEGORICAL_FEATURES)) -> DataFrame:
    """Levels of each categorical column as the encoding numbers them.

    One row per (column_name, value): its row count and level (0 = most
    frequent, ties by value in binary order).  The columns are stacked into
    (name, value) pairs in one projection, counted with a partially
    aggregated group-by, and ranked within each column's (small) set of values.
    """
    pairs = ", ".join(f"'{c}', CAST({c} AS STRING)" for c in columns)
    stacked = df.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, value)")
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc())
    return counts.withColumn("level", (F.row_number().over(order) - 1).cast("int"))
