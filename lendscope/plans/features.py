"""Reports on each feature engineering step and on feature drift in new applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.loans import training_defect
from lendscope.jobs.analysis import quarantine_unusable
from lendscope.models.slots import describe_slots, feature_vector
from lendscope.operators import drift, encoding
from lendscope.operators.association import compute_correlation_matrix
from lendscope.operators.loans import (
    get_latest_applications,
    engineer,
    prepare_training_rows,
    with_validation_error,
)
from lendscope.schema import (
    CATEGORY_FIELDS,
    DISCRETE_FEATURES,
    NUMERIC_FEATURES,
    ONE_HOT_FIELDS,
    RATIOS,
)
from lendscope.sources.scratch import create_scratch_folder
from lendscope.sources.tables import read_table, read_tables


def engineer_features(spark: SparkSession, tables: str) -> DataFrame:
    """Return each loan's label, age, age bucket, employment anomaly flag, cleaned job tenure and four domain ratios."""
    loans = engineer(read_table(spark, tables, "loan_history"))
    return loans.select(
        "loan_id",
        "label",
        "age",
        "age_bucket",
        "days_employed_anom",
        "days_employed",
        *RATIOS,
    )


def validate_training_rows(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid training rows and return each loan's validation status, with any failed rule and field."""
    loans = read_table(spark, tables, "loan_history")
    quarantine_unusable(loans, output or create_scratch_folder(spark, "validate"))
    validated_loans = with_validation_error(loans, training_defect())
    return validated_loans.select(
        "loan_id", F.isnull("reason").alias("usable"), "reason", "bad_field"
    )


def category_index(spark: SparkSession, tables: str) -> DataFrame:
    """Index the values of the model's categorical fields by descending frequency."""
    return encoding.build_frequency_index(
        read_table(spark, tables, "loan_history"), CATEGORY_FIELDS
    )


def encode_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Index each loan's categorical fields and one-hot encode higher-cardinality ones, dropping the last category."""
    indexed = encoding.index_categories(
        read_table(spark, tables, "loan_history"), CATEGORY_FIELDS
    )
    return indexed.rows.select(
        "loan_id",
        *(f"{field}_index" for field in CATEGORY_FIELDS),
        *(indexed.one_hot(field).alias(f"{field}_vec") for field in ONE_HOT_FIELDS),
    )


def assemble_features(spark: SparkSession, tables: str) -> DataFrame:
    """Return the label and 40-element feature vector of each valid loan."""
    training_rows = prepare_training_rows(
        read_table(spark, tables, "loan_history", spread=True)
    )
    indexed = encoding.index_categories(training_rows, CATEGORY_FIELDS)
    return indexed.rows.select(
        "loan_id", "label", feature_vector(indexed).alias("features")
    )


def feature_slots(spark: SparkSession, tables: str) -> DataFrame:
    """Return each feature vector slot's name, non-zero count, mean and standard deviation, to detect constant slots."""
    return describe_slots(
        prepare_training_rows(read_table(spark, tables, "loan_history", spread=True))
    )


def feature_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise correlations of numeric features over valid loans, to identify redundant features."""
    return compute_correlation_matrix(
        prepare_training_rows(read_table(spark, tables, "loan_history", spread=True)),
        NUMERIC_FEATURES,
    )


def unseen_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Find categories in new applications that are absent from the loan history, so a saved model can't encode them."""
    history, feed = read_tables(spark, tables, "loan_history", "application_feed")
    unseen = drift.find_unseen_categories(
        history, feed, CATEGORY_FIELDS, ["message_id", "loan_id", "received_at"]
    )
    return unseen.groupBy("field", "category").agg(
        F.count_distinct("message_id").alias("n_messages"),
        F.count_distinct("loan_id").alias("n_loans"),
        F.min("received_at").cast("date").alias("first_received"),
    )


def population_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each feature's population stability index (PSI) between the loan history and the latest applications."""
    history, feed = map(
        engineer, read_tables(spark, tables, "loan_history", "application_feed")
    )
    latest_applications = get_latest_applications(feed, [*DISCRETE_FEATURES, *RATIOS])
    return drift.compute_psi(
        history, latest_applications, DISCRETE_FEATURES, list(RATIOS)
    )
