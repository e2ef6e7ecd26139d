"""Jobs that update the training table and the promoted model as new outcomes are reported."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.defects import is_false_or_null
from lendscope.functions.loans import has_label
from lendscope.functions.scores import log_loss
from lendscope.models.scorecard import Scorecard
from lendscope.models.store import save_model
from lendscope.models.studies import is_held_out
from lendscope.models.terms import StoredModels
from lendscope.models.trainer import fit_model
from lendscope.operators.joins import LookupTable, join_salted
from lendscope.operators.loans import (
    get_latest_applications,
    get_latest_outcomes,
    filter_labelled,
    prepare_training_rows,
)
from lendscope.schema import APPLICATION_FIELDS, TABLE_SCHEMAS
from lendscope.sources.outputs import OutputFolder, publish_table, read_published
from lendscope.sources.scratch import checkpoint
from lendscope.sources.tables import create_local_dataframe

# Clip probabilities so that a single confident misprediction can't decide which model is promoted.
_PROBABILITY_FLOOR = 1e-6


def _get_updates_and_inserts(
    loans: DataFrame, messages: DataFrame, outcomes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ``reported`` labels that differ from the stored ones, and the applications to insert."""
    # Join outcomes to only the ids and labels of the stored loans to avoid shuffling the wide table.
    stored_labels = loans.select("loan_id", "target", F.lit(True).alias("stored"))
    latest_labels = get_latest_outcomes(outcomes).select(
        "loan_id", F.col("target").alias("reported")
    )
    changes = checkpoint(
        latest_labels.join(stored_labels, "loan_id", "left").where(
            is_false_or_null(F.col("reported") == F.col("target"))
        )
    )

    updates = changes.where(F.isnotnull("stored")).select("loan_id", "reported")
    new_loan_labels = changes.where(F.isnull("stored")).select(
        "loan_id", F.col("reported").alias("target")
    )
    applications = get_latest_applications(messages, ["branch_id", *APPLICATION_FIELDS])
    inserts = applications.join(new_loan_labels, "loan_id").withColumnRenamed(
        "submitted_at", "applied_at"
    )
    return updates, inserts.select(*loans.columns)


def _get_rejected_reports(outcomes: DataFrame, merged_loans: DataFrame) -> DataFrame:
    bad_target_df = outcomes.where(is_false_or_null(has_label())).withColumn(
        "reason", F.lit("bad_target")
    )
    unmatched_df = join_salted(
        filter_labelled(outcomes),
        merged_loans.select("loan_id"),
        ["loan_id"],
        "left_anti",
    )
    return bad_target_df.unionByName(
        unmatched_df.withColumn("reason", F.lit("unknown_loan"))
    ).distinct()


def update_training_table(
    history: DataFrame, messages: DataFrame, outcomes: DataFrame, output_folder: str
) -> DataFrame:
    """Upsert each loan's latest valid outcome into the stored table ``loans``, and return that table.

    Existing loans get the new label; for new loans, the latest version of the application is inserted.
    The first run initialises the table from ``history``; later runs update the stored table and
    rewrite it only if something changed. Outcome reports with an invalid target or an unknown loan are
    published to ``rejected_reports``.
    """
    spark = history.sparkSession
    table_folder = f"{output_folder}/loans"
    existing_versions = OutputFolder(spark, table_folder).versions()
    loans = read_published(spark, table_folder) if existing_versions else history
    updates, inserts = _get_updates_and_inserts(loans, messages, outcomes)
    if not (existing_versions and updates.isEmpty() and inserts.isEmpty()):
        label = F.coalesce("reported", "target")
        updated_loans = (
            LookupTable(updates, ["loan_id"])
            .attach(loans, "left")
            .withColumn("target", label)
            .drop("reported")
        )
        loans = publish_table(updated_loans.unionByName(inserts), table_folder)
    publish_table(
        _get_rejected_reports(outcomes, loans), f"{output_folder}/rejected_reports"
    )
    return loans


def _combine_candidate_models(
    retrained_model: Scorecard, stored_terms: DataFrame
) -> DataFrame:
    """Union the terms of all models into one table, with model names of the form ``<origin>/<name>``."""
    new_terms = [("new/retrained", *term) for term in retrained_model.terms()]
    new_terms_df = create_local_dataframe(
        stored_terms.sparkSession, new_terms, TABLE_SCHEMAS["model_terms"].toDDL()
    )
    return new_terms_df.unionByName(
        stored_terms.withColumn("model_name", F.concat(F.lit("stored/"), "model_name"))
    )


def _split_origin_and_name() -> list[Column]:
    parts = F.split("model_name", "/", 2)
    return [parts[0].alias("origin"), parts[1].alias("model_name")]


def _evaluate_models(models: StoredModels, test_df: DataFrame) -> DataFrame:
    losses = (
        models.score(test_df, ["loan_id", "label"])
        .groupBy("model_name")
        .agg(
            F.count("probability").alias("n_scored"),
            F.avg(log_loss("probability", "label", _PROBABILITY_FLOOR)).alias(
                "log_loss"
            ),
        )
    )
    # Checkpoint to compute the losses once, so the published values match those used for model selection.
    return checkpoint(
        models.names().join(losses, "model_name", "left").fillna(0, ["n_scored"])
    )


def _select_best_model(metrics: DataFrame) -> str | None:
    sort_key = F.struct(
        "log_loss", F.col("model_name").startswith("new/"), "model_name"
    )
    return (
        metrics.where(F.isnotnull("log_loss"))
        .agg(F.min_by("model_name", sort_key))
        .first()[0]
    )


def refresh_model(
    history: DataFrame,
    messages: DataFrame,
    outcomes: DataFrame,
    terms: DataFrame,
    output_folder: str,
) -> DataFrame:
    """Merge outcomes, retrain, and promote the model with the lowest log-loss on held-out loans.

    The retrained model is saved as a new version in ``models``, and the ``comparison`` is published and
    returned. Ties go to a stored model. The best model's terms are published last, to ``promoted``, so a
    run that is interrupted or selects no model leaves the previously promoted model in place.
    """
    prepared_df = prepare_training_rows(
        update_training_table(history, messages, outcomes, output_folder)
    )
    retrained_model = fit_model(prepared_df.where(~is_held_out())).scorecard()
    save_model(history.sparkSession, retrained_model, f"{output_folder}/models")

    candidate_terms = _combine_candidate_models(retrained_model, terms)
    metrics = _evaluate_models(
        StoredModels(candidate_terms), prepared_df.where(is_held_out())
    )
    best_model_name = _select_best_model(metrics)
    is_best_model = F.col("model_name").eqNullSafe(best_model_name)
    summary = metrics.select(
        *_split_origin_and_name(),
        "n_scored",
        "log_loss",
        is_best_model.alias("promoted"),
    )
    comparison = publish_table(summary, f"{output_folder}/comparison")
    if best_model_name:
        promoted_terms = candidate_terms.where(is_best_model).select(
            *_split_origin_and_name(), "feature", "category", "weight"
        )
        publish_table(promoted_terms, f"{output_folder}/promoted")
    return comparison


def load_promoted_terms(spark: SparkSession, output_folder: str) -> DataFrame:
    """Load the model most recently promoted by ``refresh_model``, as a terms table for the scoring jobs."""
    return read_published(spark, f"{output_folder}/promoted")
