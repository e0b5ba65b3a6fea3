"""Fixed layouts, code maps and feature lists of the mortgage feeds.

Every agency feed arrives as positional, pipe-delimited text: the column
names below are applied by position, in file order, and every column is a
nullable string.  Agency differences that the pipeline cares about (date
formats, code maps, sentinels) are kept here as data so one set of
operators serves both agencies.
"""

from __future__ import annotations

from pyspark.sql import types as T

FANNIE = "fannie"
FREDDIE = "freddie"

# Fannie acquisition feed, 25 columns in file order.
FANNIE_ACQUISITION_COLUMNS = [
    "loan_seq_no", "channel", "seller_name", "original_interest_rate",
    "original_upb", "original_loan_term", "origination_date", "first_payment_date",
    "original_ltv", "original_cltv", "number_of_borrowers", "original_dti",
    "credit_score", "first_time_homebuyer_flag", "loan_purpose", "property_type",
    "number_of_units", "occupancy_status", "property_state", "postal_code",
    "mip", "product_type", "co_borrower_credit_score", "mortgage_insurance_type",
    "relocation_mortgage_indicator",
]

# Fannie performance feed, 31 columns in file order (spellings as delivered).
FANNIE_PERFORMANCE_COLUMNS = [
    "loan_seq_no", "report_period", "servicer_name", "cur_interest_rate",
    "cur_actual_upb", "loan_age", "mon_to_maturity", "adjusted_mon_to_maturity",
    "maturity_date", "msa", "cur_delinquency", "modification",
    "zero_balance_code", "zero_balance_date", "last_paid_installment_date", "foreclosure_date",
    "disposition_date", "foreclosure_costs", "property_preservation_repair_costs", "asset_recovery_costs",
    "miscellaneous_expenses", "associated_taxes", "net_sale_proceeds", "credit_enhancement_proceeds",
    "repurchase_make_whole_proceeds", "other_foreclousure_proceeds", "non_interest_bearing_upb",
    "principal_forgiveness_amount", "repurchase_make_whole_proceeds_flag",
    "foreclousure_principle_write_off_amount", "servicing_activity_indicator",
]

# Freddie origination feed, 26 columns in file order.
FREDDIE_ORIGINATION_COLUMNS = [
    "credit_score", "first_payment_date", "first_time_homebuyer_flag", "maturity_date",
    "msa", "mip", "number_of_units", "occupancy_status",
    "original_cltv", "original_dti", "original_upb", "original_ltv",
    "original_interest_rate", "channel", "prepayment_penalty_flag", "product_type",
    "property_state", "property_type", "postal_code", "loan_seq_no",
    "loan_purpose", "original_loan_term", "number_of_borrowers", "seller_name",
    "servicer_name", "super_conforming_flag",
]

# Freddie performance feed, 26 columns in file order.
FREDDIE_PERFORMANCE_COLUMNS = [
    "loan_seq_no", "report_period", "cur_actual_upb", "cur_delinquency",
    "loan_age", "mon_to_maturity", "repurchase", "modification",
    "zero_balance_code", "zero_balance_date", "cur_interest_rate", "cur_deferred_upb",
    "ddlpi", "mi_recoveries", "net_sale_proceeds", "non_mi_recoveries",
    "expenses", "legal_costs", "maintain_costs", "tax_insurance",
    "miscellaneous_expenses", "actual_loss", "modification_cost", "step_modification",
    "deferred_payment_modification", "estimated_ltv",
]

# Table name of each feed -> (agency, layout).
FEEDS = {
    "fannie_acquisition": (FANNIE, FANNIE_ACQUISITION_COLUMNS),
    "fannie_performance": (FANNIE, FANNIE_PERFORMANCE_COLUMNS),
    "freddie_origination": (FREDDIE, FREDDIE_ORIGINATION_COLUMNS),
    "freddie_performance": (FREDDIE, FREDDIE_PERFORMANCE_COLUMNS),
}
LOAN_FEEDS = {FANNIE: "fannie_acquisition", FREDDIE: "freddie_origination"}
PERFORMANCE_FEEDS = {FANNIE: "fannie_performance", FREDDIE: "freddie_performance"}


def string_schema(columns: list[str]) -> T.StructType:
    """All-string, nullable schema for a positional layout."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


# Numeric loan attributes and the type each is read into.
INT_COLUMNS = [
    "credit_score", "original_dti", "number_of_borrowers", "original_upb", "original_ltv",
    "original_cltv", "original_loan_term", "number_of_units", "mip",
]
DOUBLE_COLUMNS = ["original_interest_rate"]

# Month formats of first_payment_date (loan feeds) and report_period (performance feeds).
FIRST_PAYMENT_FORMAT = {FANNIE: "MM/yyyy", FREDDIE: "yyyyMM"}
REPORT_PERIOD_FORMAT = {FANNIE: "MM/01/yyyy", FREDDIE: "yyyyMM"}

# Default rule: delinquent at least this many months, REO code, or a loss-type termination code.
DELINQUENCY_THRESHOLD = 3
REO_CODE = "R"
DEFAULT_ZERO_BALANCE_CODES = ["02", "03", "09", "15", "16"]
# The older export's rule lacks the reperforming-sale code.
OLD_DEFAULT_ZERO_BALANCE_CODES = ["02", "03", "09", "15"]

# Freddie channel recode: third-party origination and "not available" become unknown.
FREDDIE_CHANNEL_MAP = {"T": "U", "9": "U"}
# Freddie "not available" codes of categorical columns, replaced by the unknown category.
FREDDIE_UNKNOWN_CODES = ["9", "99"]
FREDDIE_UNKNOWN_COLUMNS = [
    "number_of_borrowers", "first_time_homebuyer_flag", "loan_purpose",
    "occupancy_status", "property_type",
]
# Freddie numeric "not available" sentinels, per column.
FREDDIE_NULL_SENTINELS = {
    "credit_score": ["999", "9999"],
    "original_ltv": ["999"],
    "original_cltv": ["999"],
    "original_dti": ["999"],
    "mip": ["999", "000"],
    "number_of_units": ["9", "99"],
}
# With sentinel_scope='all' the sentinels apply to every string column.
ALL_COLUMN_NULL_SENTINELS = ["999", "9999", "000"]

# Columns of the labelled loan table, in order.
INTEGRATED_COLUMNS = [
    "loan_seq_no", "agency_name", "channel", "seller_name", "original_interest_rate",
    "original_upb", "original_loan_term", "first_payment_date", "original_ltv",
    "original_cltv", "number_of_borrowers", "original_dti", "credit_score",
    "first_time_homebuyer_flag", "loan_purpose", "property_type", "number_of_units",
    "occupancy_status", "property_state", "postal_code", "mip", "product_type",
    "originate_year", "serious_delinquency",
]
# Columns the training table drops.
PRUNED_COLUMNS = [
    "original_cltv", "product_type", "original_loan_term", "postal_code",
    "seller_name", "first_payment_date",
]
TRAINING_COLUMNS = [c for c in INTEGRATED_COLUMNS if c not in PRUNED_COLUMNS]
LABEL_COLUMN = "serious_delinquency"

# Model features, in vector order.
NUMERIC_FEATURES = [
    "original_dti", "credit_score", "original_upb", "mip", "number_of_units",
    "original_ltv", "original_interest_rate",
]
CATEGORICAL_FEATURES = [
    "loan_purpose", "number_of_borrowers", "channel", "occupancy_status",
    "first_time_homebuyer_flag", "property_state", "property_type", "agency_name",
]
APPLICANT_CATEGORICAL_FEATURES = [c for c in CATEGORICAL_FEATURES if c != "agency_name"]

# Column order of the older headerless CSV export (loan_seq_no first, then the old reader's 17).
EXPORT_COLUMNS = [
    "loan_seq_no", "loan_purpose", "channel", "original_ltv", "occupancy_status",
    "original_dti", "original_upb", "number_of_borrowers", "first_time_homebuyer_flag",
    "originate_year", "mip", "property_state", "number_of_units", "agency_name",
    "original_interest_rate", "credit_score", "property_type", "serious_delinquency",
]

# Applicant form fields -> feature columns.
APPLICANT_NUMERIC_FIELDS = {
    "ltv": ("original_ltv", "int"),
    "dti": ("original_dti", "int"),
    "upb": ("original_upb", "int"),
    "mip": ("mip", "int"),
    "interest_rate": ("original_interest_rate", "double"),
    "credit_score": ("credit_score", "int"),
}
APPLICANT_COLUMNS = [
    "applicant_id", "first_name", "last_name", "ltv", "occupancy_status", "dti", "upb",
    "number_of_borrowers", "first_buyer", "mip", "property_state", "number_of_units",
    "interest_rate", "credit_score", "property_type", "submitted_at",
]
PREPARED_APPLICANT_COLUMNS = [
    "applicant_id", "first_name", "last_name", "loan_purpose", "channel", "original_ltv",
    "occupancy_status", "original_dti", "original_upb", "number_of_borrowers",
    "first_time_homebuyer_flag", "mip", "property_state", "number_of_units",
    "original_interest_rate", "credit_score", "property_type",
]
# Numeric features whose absence blocks scoring, in the order reasons list them.
SCORING_REQUIRED_NUMERICS = [
    "original_ltv", "original_dti", "original_upb", "mip", "number_of_units",
    "original_interest_rate", "credit_score",
]
# The application form fixes these two features.
APPLICANT_FIXED = {"loan_purpose": "P", "channel": "R"}

# US state codes accepted by the application form: the 50 states and DC.
STATE_CODES = [
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "DC", "FL", "GA", "HI", "ID", "IL",
    "IN", "IA", "KS", "KY", "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT", "NE",
    "NV", "NH", "NJ", "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC", "SD",
    "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY",
]
PROPERTY_TYPES = ["SF", "PU", "CO", "MH", "CP"]
OCCUPANCY_CODES = ["P", "S", "I"]
HOMEBUYER_CODES = ["Y", "N"]
BORROWER_CODES = ["1", "2"]

# Verdict text of a 0/1 default prediction.
VERDICTS = {1.0: "DEFAULT", 0.0: "NO DEFAULT"}
