"""Score applications with the stored models and update the training table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.numeric import is_finite
from lendscope.jobs.monitoring import weekly_model_report
from lendscope.jobs.refresh import update_training_table
from lendscope.jobs.scoring import (
    build_card,
    score_with_points_scorecard,
    score_with_stored_models,
    score_with_imputation,
    score_latest_messages,
)
from lendscope.models.terms import StoredModels
from lendscope.operators.loans import get_latest_applications, engineer, filter_labelled
from lendscope.operators.metrics import (
    CONFUSION_MATRIX_CELLS,
    accuracy,
    confusion_count_aggs,
    compute_decision_changes,
)
from lendscope.operators.selection import get_top_n_per_group
from lendscope.schema import MESSAGE_ORDER
from lendscope.sources.outputs import publish_table
from lendscope.sources.scratch import create_scratch_folder
from lendscope.sources.tables import read_table, read_tables


def score_stored_models(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score the latest version of every application with each stored model and write the scores to a table."""
    messages, terms = read_tables(spark, tables, "application_feed", "model_terms")
    return score_with_stored_models(
        messages, terms, output or create_scratch_folder(spark, "scores")
    )


def build_points_scorecard(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit a points scorecard on historical loans, save it for loan officers and score every application."""
    history, messages = read_tables(spark, tables, "loan_history", "application_feed")
    output = output or create_scratch_folder(spark, "card")
    build_card(history, f"{output}/card")
    return score_with_points_scorecard(messages, f"{output}/card", f"{output}/scores")


def monitor_live_models(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish each stored model's weekly coverage, score drift and performance against reported outcomes."""
    inputs = read_tables(
        spark,
        tables,
        "application_feed",
        "loan_outcomes",
        "loan_history",
        "model_terms",
    )
    return publish_table(
        weekly_model_report(*inputs), output or create_scratch_folder(spark, "monitor")
    )


def score_incomplete_applications(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate scores for incomplete applications by imputing missing values from historical loans."""
    history, messages, terms = read_tables(
        spark, tables, "loan_history", "application_feed", "model_terms"
    )
    return score_with_imputation(messages, terms, history).drop("margin")


def amendment_effects(spark: SparkSession, tables: str) -> DataFrame:
    """Count how often amendments change a model's decision, which can indicate applicants gaming the model."""
    messages, terms = read_tables(spark, tables, "application_feed", "model_terms")
    scored_versions = StoredModels(terms).score(
        engineer(messages), ["loan_id", *MESSAGE_ORDER]
    )
    return compute_decision_changes(scored_versions, ["model_name"], MESSAGE_ORDER)


def credit_at_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the requested credit and the amount expected to default by stored model and branch."""
    messages, terms = read_tables(spark, tables, "application_feed", "model_terms")
    credit = F.col("amt_credit")
    return (
        score_latest_messages(messages, terms, ["branch_id", "amt_credit"])
        .where(F.isnotnull("margin") & is_finite(credit) & (credit > 0))
        .groupBy("model_name", "branch_id")
        .agg(
            F.count("*").alias("n"),
            F.sum("probability").alias("expected_defaults"),
            F.sum(credit).alias("credit"),
            F.sum(credit * F.col("probability")).alias("credit_at_risk"),
        )
    )


def score_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """For each predicted default, return the three features whose risk contribution most exceeds the average."""
    messages, terms = read_tables(spark, tables, "application_feed", "model_terms")
    models = StoredModels(terms)
    return models.reasons(get_latest_applications(engineer(messages), models.inputs()))


def riskiest_per_branch(spark: SparkSession, tables: str, count: int = 10) -> DataFrame:
    """Return the ``count`` highest-risk applications per stored model and branch for review."""
    messages, terms = read_tables(spark, tables, "application_feed", "model_terms")
    scored = score_latest_messages(messages, terms, ["branch_id"]).where(
        F.isnotnull("margin")
    )
    group_keys = ["model_name", "branch_id"]
    ranked = get_top_n_per_group(
        scored, group_keys, [F.desc("margin"), F.asc("loan_id")], count, "risk_rank"
    )
    return ranked.select(*group_keys, "risk_rank", "loan_id", "probability")


def evaluate_stored_models(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each stored model's confusion matrix and accuracy on labelled historical loans."""
    models = StoredModels(read_table(spark, tables, "model_terms"))
    loans = engineer(filter_labelled(read_table(spark, tables, "loan_history")))
    metrics = (
        models.score(loans, ["loan_id", "label"])
        .groupBy("model_name")
        .agg(
            F.count_if(F.isnull("probability")).alias("n_unscored"),
            *confusion_count_aggs(),
            F.avg("probability").alias("mean_probability"),
        )
    )
    all_metrics = (
        models.names()
        .join(metrics, "model_name", "left")
        .fillna(0, ["n_unscored", *CONFUSION_MATRIX_CELLS])
    )
    return all_metrics.select(
        "model_name",
        "n_unscored",
        *CONFUSION_MATRIX_CELLS,
        accuracy(),
        "mean_probability",
    )


def merge_outcomes(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert reported outcomes into the training table and return each loan with its merge action."""
    history, messages, reports = read_tables(
        spark, tables, "loan_history", "application_feed", "loan_outcomes"
    )
    merged = update_training_table(
        history, messages, reports, output or create_scratch_folder(spark, "merge")
    )
    existing_loans = history.select(
        "loan_id", F.col("target").alias("old_target"), F.lit(True).alias("existed")
    )
    action = (
        F.when(F.isnull("existed"), "inserted")
        .when(F.col("target").eqNullSafe(F.col("old_target")), "kept")
        .otherwise("updated")
    )
    return merged.join(existing_loans, "loan_id", "left").select(
        "loan_id",
        "branch_id",
        "target",
        "days_birth",
        "organization_type",
        action.alias("merge_action"),
    )
