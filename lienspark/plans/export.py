"""The older export flow: an oversampled, headerless CSV training export and a forest trained from it."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienspark import layouts as L
from lienspark.functions import read_double, read_int
from lienspark.operators import models as M
from lienspark.operators.clean import drop_incomplete, fill_constants
from lienspark.operators.features import with_label
from lienspark.operators.metrics import model_quality
from lienspark.operators.sampling import label_counts, oversample, train_test_split
from lienspark.plans.feeds import LoanFeeds
from lienspark.plans.integrate import integrate
from lienspark.sources import storage
from lienspark.sources.csv_files import read_training_csv, write_training_csv
from lienspark.sources.models import save_model

EXPORT_SCHEMA = (
    "loan_seq_no string, loan_purpose string, channel string, original_ltv int, occupancy_status string, "
    "original_dti int, original_upb int, number_of_borrowers int, first_time_homebuyer_flag string, "
    "originate_year int, mip int, property_state string, number_of_units int, agency_name string, "
    "original_interest_rate double, credit_score int, property_type string, serious_delinquency string"
)


def export_rows(integrated: DataFrame, seed: int = 42) -> DataFrame:
    """Pruned labelled rows with mip filled, defaults oversampled when they are the smaller class."""
    rows = fill_constants(integrated.select(*L.EXPORT_COLUMNS), {"mip": 0})
    y, n = label_counts(rows)
    if not 0 < y < n:
        return rows
    return oversample(rows, seed=seed)


def write_export(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Write the oversampled export of ``tables_dir`` to ``path`` (which must not exist); returns it read back."""
    integrated = integrate(LoanFeeds.from_tables(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    write_training_csv(export_rows(integrated), path)
    integrated.unpersist()
    return spark.read.schema(EXPORT_SCHEMA).option("header", False).csv(path)


def build_oversampled_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: the oversampled headerless CSV export, as written."""
    return write_export(spark, tables_dir, storage.work_dir(spark, "oversampled_export"))


def read_exported_training_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: write the export, then read it back as named string columns."""
    path = storage.work_dir(spark, "oversampled_export")
    write_export(spark, tables_dir, path)
    return read_training_csv(spark, path)


def train_from_export(spark: SparkSession, export_path: str, seed: int = 42) -> DataFrame:
    """Fit a 100-tree forest on the export's 70% side (by loan id) and report held-out quality.

    Files without loan ids are split by the whole row, so that copies of a row stay together.
    The encoding and the forest are saved together as one model folder.
    """
    raw = read_training_csv(spark, export_path).drop("agency_name", "originate_year")
    numeric = {c: read_int(c) for c in L.NUMERIC_FEATURES if c not in L.DOUBLE_COLUMNS}
    numeric.update({c: read_double(c) for c in L.DOUBLE_COLUMNS})
    rows = with_label(drop_incomplete(raw.withColumns(numeric), [c for c in raw.columns if c != "loan_seq_no"]))
    row = F.md5(F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in raw.columns if c != "loan_seq_no"]))
    # Both sides come from a kept copy: planned anew for each metric, the parsing of all columns takes gigabytes of the driver.
    rows = rows.withColumn("_key", F.coalesce("loan_seq_no", row)).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = train_test_split(rows, key=("_key",))
    model = M.fit_pipeline(train, M.random_forest(seed=seed), with_agency=False)
    save_model(model, storage.work_dir(spark, "export_forest"))
    q = model_quality(M.scored(model, test, "probability"), "score")
    rows.unpersist()
    return spark.createDataFrame(
        [(q["area_under_roc"], q["area_under_pr"], q["accuracy"], q["f1"], q["weighted_f1"], q["test_rows"])],
        "area_under_roc double, area_under_pr double, accuracy double, f1 double, weighted_f1 double, test_rows bigint")


def train_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job: export the oversampled CSV, then train and evaluate the older forest from it."""
    path = storage.work_dir(spark, "oversampled_export")
    write_export(spark, tables_dir, path)
    return train_from_export(spark, path)
