"""Applicant forms: mapping to model features, validation, lookup and scoring."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lienspark import layouts as L
from lienspark.functions import decode_prediction, read_double, read_int
from lienspark.operators.clean import missing_columns
from lienspark.operators.models import scored


def prepare_applicants(applicants: DataFrame) -> DataFrame:
    """Map form fields to feature columns; numbers read leniently, codes kept exactly as typed."""
    return applicants.select(
        "applicant_id", "first_name", "last_name",
        F.lit(L.APPLICANT_FIXED["loan_purpose"]).alias("loan_purpose"),
        F.lit(L.APPLICANT_FIXED["channel"]).alias("channel"),
        read_int("ltv").alias("original_ltv"),
        F.col("occupancy_status"),
        read_int("dti").alias("original_dti"),
        read_int("upb").alias("original_upb"),
        F.col("number_of_borrowers"),
        F.col("first_buyer").alias("first_time_homebuyer_flag"),
        read_int("mip").alias("mip"),
        F.col("property_state"),
        read_int("number_of_units").alias("number_of_units"),
        read_double("interest_rate").alias("original_interest_rate"),
        read_int("credit_score").alias("credit_score"),
        F.col("property_type"),
    )


def _blank(c: str) -> Column:
    return F.col(c).isNull() | F.col(c).rlike(r"^\s*$")


def validation_rules() -> list[tuple[str, Column]]:
    """(field, failure condition) for every form rule, in report order; NULL always fails."""
    def outside(c, lo, hi):
        return ~F.coalesce(F.col(c).between(lo, hi), F.lit(False))

    def not_in(c, values):
        return ~F.coalesce(F.col(c).isin(list(values)), F.lit(False))

    return [
        ("credit_score", outside("credit_score", 301, 850)),
        ("original_ltv", outside("original_ltv", 6, 105)),
        ("original_dti", outside("original_dti", 0, 65)),
        ("original_upb", F.col("original_upb").isNull()),
        ("mip", outside("mip", 0, 55)),
        ("original_interest_rate", F.col("original_interest_rate").isNull()),
        ("number_of_borrowers", not_in("number_of_borrowers", L.BORROWER_CODES)),
        ("number_of_units", outside("number_of_units", 1, 4)),
        ("property_state", not_in("property_state", L.STATE_CODES)),
        ("property_type", not_in("property_type", L.PROPERTY_TYPES)),
        ("occupancy_status", not_in("occupancy_status", L.OCCUPANCY_CODES)),
        ("first_time_homebuyer_flag", not_in("first_time_homebuyer_flag", L.HOMEBUYER_CODES)),
        ("first_name", _blank("first_name")),
        ("last_name", _blank("last_name")),
    ]


def validate_applicants(prepared: DataFrame) -> DataFrame:
    """Each application's violated fields (comma-separated, rule order) and whether it is valid."""
    parts = [F.when(cond, F.lit(field)) for field, cond in validation_rules()]
    joined = F.concat_ws(",", *parts)
    violations = F.when(joined != F.lit(""), joined)
    return prepared.select("applicant_id", violations.alias("violations")) \
                   .withColumn("is_valid", F.col("violations").isNull())


def validation_summary(prepared: DataFrame) -> DataFrame:
    """Failures per rule (all rules, zero included) plus '*' for invalid rows, from one aggregate."""
    rules = validation_rules()
    any_fail = F.lit(False)
    for _, cond in rules:
        any_fail = any_fail | cond
    aggs = [F.count_if(cond).alias(f"__f{i}") for i, (_, cond) in enumerate(rules)]
    aggs.append(F.count_if(any_fail).alias("__all"))
    pairs = ", ".join([f"'{field}', __f{i}" for i, (field, _) in enumerate(rules)] + ["'*', __all"])
    return prepared.agg(*aggs).selectExpr(f"stack({len(rules) + 1}, {pairs}) AS (field, failures)")


def requested_ids(requests: DataFrame, key: str = "applicant_id") -> DataFrame:
    """Distinct non-NULL requested ids; the hot test applicant collapses to one row map-side."""
    return requests.select(key).filter(F.col(key).isNotNull()).distinct()


def lookup_applicants(applicants: DataFrame, requests: DataFrame, key: str = "applicant_id") -> DataFrame:
    """Applicant rows whose id was requested at least once (exact match); repeats of a row stay."""
    return applicants.join(requested_ids(requests, key), on=key, how="left_semi")


def score_applicants(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    """Prepared applicants beside the model's verdict.

    Unseen codes fall into each block's unseen slot and still score.  Rows
    with a NULL numeric feature get a NULL prediction and verdict and a
    ``reason`` naming those columns.
    """
    reason = missing_columns(L.SCORING_REQUIRED_NUMERICS)
    out = scored(model, prepared, "probability").withColumn("reason", reason)
    prediction = F.when(F.col("reason").isNull(), F.col("prediction"))
    return out.select(*L.PREPARED_APPLICANT_COLUMNS, prediction.alias("prediction"),
                      decode_prediction(prediction).alias("verdict"), "reason")
