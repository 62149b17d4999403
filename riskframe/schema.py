"""Schemas and column groups for the lending tables."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FULLY_PAID = "Fully Paid"
CHARGED_OFF = "Charged Off"
RESOLVED_STATUSES = (FULLY_PAID, CHARGED_OFF)
RUNNING = "Current"
UNKNOWN_GRADE = "unknown"

# The columns of a loan export, in file order.
LOAN_COLUMNS = tuple("""
    id member_id loan_amnt funded_amnt funded_amnt_inv term int_rate installment grade sub_grade
    emp_title emp_length home_ownership annual_inc verification_status issue_d loan_status
    pymnt_plan url loan_desc purpose title zip_code addr_state dti delinq_2yrs earliest_cr_line
    inq_last_6mths mths_since_last_delinq mths_since_last_record open_acc pub_rec revol_bal
    revol_util total_acc initial_list_status out_prncp out_prncp_inv total_pymnt total_pymnt_inv
    total_rec_prncp total_rec_int total_rec_late_fee recoveries collection_recovery_fee
    last_pymnt_d last_pymnt_amnt next_pymnt_d last_credit_pull_d collections_12_mths_ex_med
    mths_since_last_major_derog policy_code application_type pub_rec_bankruptcies
    """.split())

# Fields available at application time, in application file order.
APPLICATION_FIELDS = tuple("""
    loan_amnt term int_rate installment annual_inc dti delinq_2yrs inq_last_6mths open_acc pub_rec
    revol_bal revol_util total_acc pub_rec_bankruptcies mths_since_last_delinq
    mths_since_last_record emp_length grade sub_grade home_ownership verification_status purpose
    addr_state issue_d earliest_cr_line
    """.split())
PERCENT_FIELDS = ("int_rate", "revol_util")
MONTH_FIELDS = ("issue_d", "earliest_cr_line")
CATEGORY_FIELDS = (
    "grade",
    "sub_grade",
    "home_ownership",
    "verification_status",
    "purpose",
    "addr_state",
)
TEXT_FIELDS = ("term", "emp_length", *PERCENT_FIELDS, *MONTH_FIELDS, *CATEGORY_FIELDS)
NUMBER_FIELDS = tuple(name for name in APPLICATION_FIELDS if name not in TEXT_FIELDS)

# Months since an event: null means that the event never happened, which is itself a signal.
EVENT_FIELDS = ("mths_since_last_delinq", "mths_since_last_record")

# Keys and free text, which carry no risk signal.
IDENTIFIER_COLUMNS = (
    "id",
    "member_id",
    "url",
    "loan_desc",
    "emp_title",
    "title",
    "zip_code",
)

# Recorded after loan origination, so using them as features would cause target leakage.
POST_OUTCOME_COLUMNS = tuple("""
    funded_amnt funded_amnt_inv out_prncp out_prncp_inv total_pymnt total_pymnt_inv
    total_rec_prncp total_rec_int total_rec_late_fee recoveries collection_recovery_fee
    last_pymnt_d last_pymnt_amnt next_pymnt_d last_credit_pull_d collections_12_mths_ex_med
    """.split())

# Input features shared by all models, in feature vector order.
NUMERIC_FEATURES = tuple("""
    loan_amnt term int_rate installment annual_inc dti delinq_2yrs inq_last_6mths open_acc pub_rec
    revol_bal revol_util total_acc pub_rec_bankruptcies has_mths_since_last_delinq
    mths_since_last_delinq has_mths_since_last_record emp_length_years credit_history_years
    loan_income_ratio monthly_income issue_year issue_month
    """.split())
CATEGORICAL_FEATURES = (*CATEGORY_FIELDS, "employment_category", "income_category")
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Features that can act as proxies for protected attributes.
PROXY_FEATURES = (
    "addr_state",
    "home_ownership",
    "emp_length_years",
    "employment_category",
)

# Employment length labels, indexed by years of employment.
EMPLOYMENT_LABELS = (
    "< 1 year",
    "1 year",
    *(f"{n} years" for n in range(2, 10)),
    "10+ years",
)

_KEY_COLUMNS = ("id", "member_id")
_TEXT_COLUMNS = TEXT_FIELDS + tuple("""
    emp_title loan_status pymnt_plan url loan_desc title zip_code initial_list_status
    last_pymnt_d next_pymnt_d last_credit_pull_d application_type
    """.split())


def _loan_field(name: str) -> StructField:
    if name in _KEY_COLUMNS:
        return StructField(name, LongType())
    return StructField(name, StringType() if name in _TEXT_COLUMNS else DoubleType())


def _log_schema(
    key_col: str, timestamp_cols: list[str], fields: list[StructField]
) -> StructType:
    timestamp_fields = [
        StructField(name, TimestampNTZType()) for name in timestamp_cols
    ]
    return StructType([StructField(key_col, LongType()), *timestamp_fields, *fields])


LOAN_SCHEMA = StructType([_loan_field(name) for name in LOAN_COLUMNS])
UPDATE_SCHEMA = _log_schema("update_id", ["as_of", "arrived_at"], LOAN_SCHEMA.fields)
APPLICATION_SCHEMA = _log_schema(
    "app_id", ["submitted_at"], [_loan_field(name) for name in APPLICATION_FIELDS]
)
REQUEST_SCHEMA = _log_schema(
    "request_id", ["received_at"], [StructField("body", StringType())]
)
BATCH_SCHEMA = _log_schema(
    "batch_id", ["received_at"], [StructField("body", StringType())]
)
RECORD_SCHEMA = (
    StructType()
    .add("file_name", StringType())
    .add("record_no", LongType())
    .add("arrived_at", TimestampNTZType())
    .add("record_text", StringType())
)
