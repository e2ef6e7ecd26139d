"""Row-level loan features, and the validation rules for training and scoring.

The larger expressions are cached per process, since building them takes thousands of JVM calls.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.functions.defects import (
    ValidationRule,
    all_rules_pass,
    first_validation_error,
)
from lendscope.functions.numeric import (
    ColumnOrName,
    as_column,
    bucket,
    is_finite,
    safe_ratio,
)
from lendscope.schema import (
    AGE_EDGES,
    APPLICATION_FIELDS,
    DAYS_PER_YEAR,
    DOUBLE,
    EMPLOYMENT_SENTINEL,
    FIELD_TYPES,
    LOAN_FIELDS,
    MODEL_FEATURES,
    RATIOS,
)

REQUIRED_FIELDS = tuple(
    name for name in APPLICATION_FIELDS if name in (*MODEL_FEATURES, "days_birth")
)


def has_label() -> Column:
    """Check whether ``target`` is a valid label: repaid (0) or defaulted (1)."""
    return F.col("target").isin(0, 1)


def age() -> Column:
    """Return the applicant's unrounded age in years on the application date."""
    return F.col("days_birth") / -DAYS_PER_YEAR + 0.0


@cache
def age_bucket() -> Column:
    """Return the index (0 to 3) of the fixed age bucket, or null if the age is missing or out of range."""
    return bucket(age(), AGE_EDGES)


def is_employment_anomaly() -> Column:
    """Check whether ``days_employed`` equals the sentinel value. Returns null for null input."""
    return F.col("days_employed") == EMPLOYMENT_SENTINEL


def replace_placeholder(
    value: ColumnOrName, placeholder: float, replacement: float | None
) -> Column:
    """Replace values equal to ``placeholder`` with ``replacement``."""
    value = as_column(value)
    return F.when(value == placeholder, replacement).otherwise(value)


def _clean_field(field: str) -> Column:
    if field == "days_employed":
        return replace_placeholder(field, EMPLOYMENT_SENTINEL, 0)
    return F.col(field)


@cache
def ratio(name: str) -> Column:
    """Compute the named ratio in ``RATIOS`` from cleaned fields."""
    numerator, divisor = RATIOS[name]
    return safe_ratio(_clean_field(numerator), _clean_field(divisor))


def derived_features() -> dict[str, Column]:
    """Return expressions for the derived features and the cleaned ``days_employed``, all based on the raw fields."""
    return {
        "age": age(),
        "age_bucket": age_bucket(),
        "days_employed_anom": is_employment_anomaly(),
        "days_employed": _clean_field("days_employed"),
        **{name: ratio(name) for name in RATIOS},
    }


@cache
def _input_rules() -> tuple[ValidationRule, ...]:
    def is_present(field: str) -> Column:
        return is_finite(field) if FIELD_TYPES[field] == DOUBLE else F.isnotnull(field)

    sorted_ratios = sorted(
        RATIOS.values(), key=lambda fields: LOAN_FIELDS.index(fields[1])
    )
    return (
        *(
            ValidationRule(is_present(field), "missing_field", field)
            for field in REQUIRED_FIELDS
        ),
        *(
            ValidationRule(
                is_finite(F.try_divide(numerator, divisor)), "zero_divisor", divisor
            )
            for numerator, divisor in sorted_ratios
        ),
        ValidationRule(
            F.col("days_birth").between(-AGE_EDGES[-1] * DAYS_PER_YEAR, 0),
            "age_range",
            "days_birth",
        ),
    )


def _training_rules() -> tuple[ValidationRule, ...]:
    return (ValidationRule(has_label(), "bad_label", "target"), *_input_rules())


@cache
def is_scorable() -> Column:
    """Check whether a loan is valid for scoring. May return null, which filters treat as false."""
    return all_rules_pass(_input_rules())


@cache
def is_usable() -> Column:
    """Check whether a loan is valid for training. May return null, which filters treat as false."""
    return all_rules_pass(_training_rules())


@cache
def training_defect() -> Column:
    """Return the first failing training rule as a ``(reason, bad_field)`` struct, or null if the loan is valid."""
    return first_validation_error(_training_rules())
