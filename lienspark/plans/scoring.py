"""Applicant jobs: prepare, validate, look up and score applications with a saved model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from lienspark import layouts as L
from lienspark.operators import models as M
from lienspark.operators import scoring as S
from lienspark.operators.features import with_label
from lienspark.operators.profile import preview
from lienspark.operators.sampling import train_test_split
from lienspark.plans import sqltext
from lienspark.plans.modelling import training_input
from lienspark.sources import storage
from lienspark.sources.models import load_model, save_model
from lienspark.sources.tables import read_table


def fit_scoring_model(rows: DataFrame) -> PipelineModel:
    """The applicant model, fitted on the training side of the training table's ``rows``."""
    train, _ = train_test_split(with_label(rows))
    return M.fit_pipeline(train, M.random_forest(), with_agency=False)


def train_scoring_model(spark: SparkSession, tables_dir: str, path: str | None = None) -> str:
    """Fit the applicant model (100-tree forest on the 14 features without agency) and save it; returns its folder."""
    path = storage.work_dir(spark, "scoring_model") if path is None else path
    return save_model(fit_scoring_model(training_input(spark, tables_dir)), path)


def prepared_applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application forms mapped to feature columns."""
    return S.prepare_applicants(read_table(spark, tables_dir, "applicants"))


def validated_applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violated form rules of every application."""
    return S.validate_applicants(prepared_applicants(spark, tables_dir))


def applicant_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per form rule across all applications."""
    return S.validation_summary(prepared_applicants(spark, tables_dir))


def requested_applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicant records named by at least one scoring request."""
    return S.lookup_applicants(read_table(spark, tables_dir, "applicants"),
                               read_table(spark, tables_dir, "score_requests"))


def scored_applicants(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Every application with its verdict from the saved model (trained first when no folder is given)."""
    path = train_scoring_model(spark, tables_dir) if model_path is None else model_path
    model = load_model(path)
    return S.score_applicants(model, prepared_applicants(spark, tables_dir))


def scored_requested_applicants(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Applicants named in scoring requests, scored with the saved model."""
    path = train_scoring_model(spark, tables_dir) if model_path is None else model_path
    model = load_model(path)
    return S.score_applicants(model, S.prepare_applicants(requested_applicants(spark, tables_dir)))


def preview_predictions(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` scored applications by applicant id."""
    prepared = prepared_applicants(spark, tables_dir)
    # The other columns settle ties between applications of one applicant.
    first = preview(prepared, ["applicant_id", *[c for c in prepared.columns if c != "applicant_id"]], n)
    model = load_model(train_scoring_model(spark, tables_dir))
    return S.score_applicants(model, first).select("applicant_id", "prediction", "verdict").orderBy("applicant_id")


_NUM = {name: (field, kind) for field, (name, kind) in L.APPLICANT_NUMERIC_FIELDS.items()}


def _prepared_sql() -> str:
    cols = []
    for c in L.PREPARED_APPLICANT_COLUMNS:
        if c in _NUM:
            field, kind = _NUM[c]
            cols.append(f"{sqltext.integer(field) if kind == 'int' else sqltext.number(field)} AS {c}")
        elif c == "number_of_units":
            cols.append(f"{sqltext.integer('number_of_units')} AS number_of_units")
        elif c in L.APPLICANT_FIXED:
            cols.append(f"'{L.APPLICANT_FIXED[c]}' AS {c}")
        elif c == "first_time_homebuyer_flag":
            cols.append("first_buyer AS first_time_homebuyer_flag")
        else:
            cols.append(c)
    return f"SELECT {', '.join(cols)} FROM applicants"


# Application forms mapped to feature columns.
PREPARE_APPLICANTS_SQL = _prepared_sql()


def _rule_sql() -> list[tuple[str, str]]:
    def outside(c, lo, hi):
        return f"NOT coalesce({c} BETWEEN {lo} AND {hi}, false)"

    def not_in(c, values):
        return f"NOT coalesce({c} IN ({sqltext.in_list(values)}), false)"

    return [
        ("credit_score", outside("credit_score", 301, 850)),
        ("original_ltv", outside("original_ltv", 6, 105)),
        ("original_dti", outside("original_dti", 0, 65)),
        ("original_upb", "original_upb IS NULL"),
        ("mip", outside("mip", 0, 55)),
        ("original_interest_rate", "original_interest_rate IS NULL"),
        ("number_of_borrowers", not_in("number_of_borrowers", L.BORROWER_CODES)),
        ("number_of_units", outside("number_of_units", 1, 4)),
        ("property_state", not_in("property_state", L.STATE_CODES)),
        ("property_type", not_in("property_type", L.PROPERTY_TYPES)),
        ("occupancy_status", not_in("occupancy_status", L.OCCUPANCY_CODES)),
        ("first_time_homebuyer_flag", not_in("first_time_homebuyer_flag", L.HOMEBUYER_CODES)),
        ("first_name", "(first_name IS NULL OR regexp_matches(first_name, '^\\s*$'))"),
        ("last_name", "(last_name IS NULL OR regexp_matches(last_name, '^\\s*$'))"),
    ]


# Violated form rules per application.
VALIDATE_APPLICANTS_SQL = (
    f"WITH p AS ({_prepared_sql()}), v AS (SELECT applicant_id, concat_ws(',', "
    + ", ".join(f"CASE WHEN {cond} THEN '{field}' END" for field, cond in _rule_sql())
    + ") AS j FROM p) SELECT applicant_id, nullif(j, '') AS violations, j = '' AS is_valid FROM v"
)

# Failures per form rule, plus '*' for invalid applications.
VALIDATION_SUMMARY_SQL = (
    f"WITH p AS ({_prepared_sql()}) "
    + " UNION ALL ".join(f"SELECT '{field}' AS field, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS failures FROM p"
                         for field, cond in _rule_sql())
    + " UNION ALL SELECT '*', CAST(count(*) FILTER (WHERE "
    + " OR ".join(f"({cond})" for _, cond in _rule_sql()) + ") AS BIGINT) FROM p"
)

# Applicant rows whose id was requested.
LOOKUP_APPLICANTS_SQL = ("SELECT * FROM applicants WHERE applicant_id IN "
                         "(SELECT applicant_id FROM score_requests WHERE applicant_id IS NOT NULL)")
