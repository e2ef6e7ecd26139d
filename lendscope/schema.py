"""Loan field definitions, model features and the schemas of the lender's tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Loan fields, in the column order of the input CSV files.
FIELD_TYPES = {
    "target": INT,
    "name_contract_type": TEXT,
    "code_gender": TEXT,
    "flag_own_car": TEXT,
    "flag_own_realty": TEXT,
    "cnt_children": INT,
    "amt_income_total": DOUBLE,
    "amt_credit": DOUBLE,
    "amt_annuity": DOUBLE,
    "name_income_type": TEXT,
    "name_education_type": TEXT,
    "name_family_status": TEXT,
    "name_housing_type": TEXT,
    "days_birth": INT,
    "days_employed": INT,
    "flag_mobil": INT,
    "flag_emp_phone": INT,
    "flag_work_phone": INT,
    "flag_cont_mobile": INT,
    "flag_phone": INT,
    "cnt_fam_members": DOUBLE,
    "region_rating_client": INT,
    "region_rating_client_w_city": INT,
    "reg_region_not_live_region": INT,
    "reg_region_not_work_region": INT,
    "organization_type": TEXT,
    "flag_document_2": INT,
    "flag_document_3": INT,
    "flag_document_4": INT,
    "flag_document_5": INT,
    "flag_document_6": INT,
    "flag_document_7": INT,
    "flag_document_8": INT,
    "flag_document_9": INT,
    "flag_document_10": INT,
    "flag_document_11": INT,
    "flag_document_12": INT,
}

LOAN_SCHEMA = _schema(**FIELD_TYPES)
LOAN_FIELDS = tuple(FIELD_TYPES)
APPLICATION_FIELDS = tuple(name for name in LOAN_FIELDS if name != "target")
TEXT_FIELDS = tuple(name for name in LOAN_FIELDS if FIELD_TYPES[name] == TEXT)
NUMERIC_FIELDS = tuple(name for name in LOAN_FIELDS if FIELD_TYPES[name] != TEXT)
DOCUMENT_FIELDS = tuple(
    name for name in LOAN_FIELDS if name.startswith("flag_document_")
)

# Sentinel value of days_employed when there is no employment start date.
EMPLOYMENT_SENTINEL = 365243
DAYS_PER_YEAR = 365
# Edges of the four age buckets, in years. The last bucket includes its upper edge.
AGE_EDGES = (0, 25, 35, 55, 100)

# Domain ratios as (numerator, denominator). Despite their names, they are not multiplied by 100.
RATIOS = {
    "credit_income_percent": ("amt_credit", "amt_income_total"),
    "annuity_income_percent": ("amt_annuity", "amt_income_total"),
    "credit_term": ("amt_annuity", "amt_credit"),
    "days_employed_percent": ("days_employed", "days_birth"),
}

# The model's 40 features, in feature vector order.
RAW_NUMERIC_FEATURES = tuple(
    name for name in NUMERIC_FIELDS if name not in ("target", "days_birth")
)
INDEXED_FIELDS = (
    "name_contract_type",
    "code_gender",
    "flag_own_car",
    "flag_own_realty",
)
ONE_HOT_FIELDS = ("name_income_type", "name_education_type", "organization_type")
DERIVED_FEATURES = ("age", "days_employed_anom", "age_bucket", *RATIOS)
MODEL_FEATURES = (
    *RAW_NUMERIC_FEATURES,
    *INDEXED_FIELDS,
    *ONE_HOT_FIELDS,
    *DERIVED_FEATURES,
)

NUMERIC_FEATURES = (*RAW_NUMERIC_FEATURES, *DERIVED_FEATURES)
CATEGORY_FIELDS = (*INDEXED_FIELDS, *ONE_HOT_FIELDS)
DISCRETE_FEATURES = (*TEXT_FIELDS, "age_bucket", "days_employed_anom")

TABLE_SCHEMAS = {
    "loan_history": _schema(
        loan_id=BIGINT, branch_id=BIGINT, applied_at=TIME, **FIELD_TYPES
    ),
    "loan_lines": _schema(line_id=BIGINT, file_name=TEXT, line_no=INT, raw_line=TEXT),
    "application_feed": _schema(
        message_id=BIGINT,
        loan_id=BIGINT,
        branch_id=BIGINT,
        submitted_at=TIME,
        received_at=TIME,
        **{name: FIELD_TYPES[name] for name in APPLICATION_FIELDS},
    ),
    "loan_outcomes": _schema(
        report_id=BIGINT, loan_id=BIGINT, target=INT, reported_at=TIME
    ),
    "score_log": _schema(
        loan_id=BIGINT, scorer=TEXT, probability=DOUBLE, scored_at=TIME
    ),
    "model_terms": _schema(model_name=TEXT, feature=TEXT, category=TEXT, weight=DOUBLE),
}

# Sort keys for a loan's messages and reports. The row with the highest key is the latest version.
MESSAGE_ORDER = ("submitted_at", "message_id")
REPORT_ORDER = ("reported_at", "report_id")
