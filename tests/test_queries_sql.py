"""Jobs against the plain-SQL statements that state what they return (DuckDB over the same tables)."""

import pytest

from lienspark.plans import (
    harmonizing as H,
    histories as HI,
    integrate as I,
    labelling as LB,
    modelling as MD,
    monitoring as MO,
    reports as R,
    scoring as SC,
    training_table as TT,
    upsert as U,
)
from tests.conftest import assert_same_rows, duckdb_views

CASES = [
    (R.default_rate_by_agency_year, R.DEFAULT_RATE_BY_AGENCY_YEAR_SQL),
    (R.default_rate_by_state, R.DEFAULT_RATE_BY_STATE_SQL),
    (R.default_rate_by_credit_band, R.DEFAULT_RATE_BY_CREDIT_BAND_SQL),
    (R.default_rate_by_servicer, R.DEFAULT_RATE_BY_SERVICER_SQL),
    (R.default_rate_by_vintage_quarter, R.DEFAULT_RATE_BY_VINTAGE_QUARTER_SQL),
    (R.duplicate_loan_records, R.DUPLICATE_LOAN_RECORDS_SQL),
    (R.unmatched_loans, R.UNMATCHED_LOANS_SQL),
    (R.null_profile_of_feeds, R.NULL_PROFILE_SQL),
    (R.default_rate_by_channel_purpose, R.DEFAULT_RATE_BY_CHANNEL_PURPOSE_SQL),
    (R.default_curves_by_vintage, R.DEFAULT_CURVES_BY_VINTAGE_SQL),
    (H.harmonize_fannie_feed, H.HARMONIZE_FANNIE_SQL),
    (H.harmonize_freddie_feed, H.HARMONIZE_FREDDIE_SQL),
    (H.cast_loan_columns, H.CAST_COLUMNS_SQL),
    (H.recode_freddie_channel, H.RECODE_VALUES_SQL),
    (H.freddie_unknown_codes, H.SENTINELS_TO_UNKNOWN_SQL),
    (H.freddie_null_sentinels, H.SENTINELS_TO_NULL_SQL),
    (H.first_payment_years, H.PARSE_FIRST_PAYMENT_YEAR_SQL),
    (H.normalized_borrowers, H.NORMALIZE_BORROWERS_SQL),
    (H.union_loan_feeds, H.UNION_COMMON_SQL),
    (H.fannie_with_underscores, H.UNDERSCORE_SPACES_SQL),
    (H.freddie_id_vintage, H.LOAN_ID_VINTAGE_SQL),
    (HI.delinquency_roll_rates, HI.DELINQUENCY_ROLL_RATES_SQL),
    (HI.servicer_transfer_report, HI.SERVICER_TRANSFER_REPORT_SQL),
    (HI.liquidation_losses, HI.LIQUIDATION_LOSSES_SQL),
    (HI.delinquency_by_month, HI.DELINQUENCY_BY_MONTH_SQL),
    (HI.default_risk_by_months_on_book, HI.DEFAULT_RISK_SQL),
    (MO.applicant_drift, MO.APPLICANT_DRIFT_SQL),
    (LB.default_event_rows, LB.DEFAULT_EVENTS_SQL),
    (LB.defaulted_loan_ids, LB.DEFAULTED_LOANS_SQL),
    (LB.labelled_loan_rows, LB.ATTACH_LABELS_SQL),
    (I.integrate_loan_feeds, I.INTEGRATED_LOANS_SQL),
    (TT.build_training_table, TT.BUILD_TRAINING_TABLE_SQL),
    (TT.incomplete_loans, TT.INCOMPLETE_LOANS_SQL),
    (TT.imputed_credit_scores, TT.IMPUTE_MEDIAN_SQL),
    (TT.training_class_counts, TT.CLASS_COUNTS_SQL),
    (MD.fixed_score_roc, MD.AREA_UNDER_ROC_SQL),
    (MD.fixed_score_pr, MD.AREA_UNDER_PR_SQL),
    (MD.fixed_cutoff_quality, MD.F_MEASURE_SQL),
    (MD.cutoff_verdicts, MD.DECODE_PREDICTION_SQL),
    (MD.training_levels, MD.INDEX_CATEGORIES_SQL),
    (MD.split_sides, MD.TRAIN_TEST_SPLIT_SQL),
    (SC.prepared_applicants, SC.PREPARE_APPLICANTS_SQL),
    (SC.validated_applicants, SC.VALIDATE_APPLICANTS_SQL),
    (SC.applicant_validation_summary, SC.VALIDATION_SUMMARY_SQL),
    (SC.requested_applicants, SC.LOOKUP_APPLICANTS_SQL),
]
ODD_CASES = CASES + [(U.upsert_loan_labels, U.UPSERT_LOAN_LABELS_SQL)]


def _name(case):
    return case[0].__name__


@pytest.mark.parametrize("case", CASES, ids=_name)
def test_job_matches_sql(spark, sf001, case):
    job, sql = case
    assert_same_rows(job(spark, sf001), duckdb_views(sf001), sql)


@pytest.mark.parametrize("case", ODD_CASES, ids=_name)
def test_job_matches_sql_on_odd_rows(spark, odd, case):
    job, sql = case
    assert_same_rows(job(spark, odd), duckdb_views(odd), sql)
