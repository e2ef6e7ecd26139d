"""Jobs that score the latest version of each new application."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendscope.functions.loans import REQUIRED_FIELDS
from lendscope.models.points import fit_points_scorecard, apply_points_scorecard
from lendscope.models.settings import FitSettings, convergence_settings
from lendscope.models.store import load_model, save_model
from lendscope.models.terms import StoredModels
from lendscope.models.trainer import ModelSpec, fit_model
from lendscope.operators.imputation import impute_incomplete_rows, compute_fill_values
from lendscope.operators.loans import (
    get_latest_applications,
    engineer,
    filter_labelled,
    prepare_training_rows,
)
from lendscope.schema import APPLICATION_FIELDS, CATEGORY_FIELDS
from lendscope.sources.outputs import publish_table, read_published

SCORE_COLUMNS = ("loan_id", "message_id", "probability", "prediction")


def train_and_save(
    loans: DataFrame, model_dir: str, settings: FitSettings = convergence_settings()
) -> str:
    """Fit the logistic model on the loans eligible for training, save it and return the saved version's path."""
    scorecard = fit_model(prepare_training_rows(loans), ModelSpec(settings)).scorecard()
    return save_model(loans.sparkSession, scorecard, model_dir)


def score_applications(
    messages: DataFrame, model_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Score applications with the model saved in ``model_dir`` and publish the scores.

    ``scores_dir`` defaults to ``<model_dir>/scores``.
    """
    # Score before deduplicating to the latest version, so that only a few narrow columns are shuffled.
    scored = load_model(messages.sparkSession, model_dir).score(messages)
    latest_scores = get_latest_applications(scored, SCORE_COLUMNS).select(
        *SCORE_COLUMNS
    )
    return publish_table(latest_scores, scores_dir or f"{model_dir}/scores")


def build_card(loans: DataFrame, scorecard_dir: str) -> DataFrame:
    """Fit a points scorecard on the labelled loans and publish it as a table."""
    return publish_table(
        fit_points_scorecard(engineer(filter_labelled(loans))).coalesce(1),
        scorecard_dir,
    )


def score_with_points_scorecard(
    messages: DataFrame, scorecard_dir: str, scores_dir: str
) -> DataFrame:
    """Apply the published scorecard to all applications, including those with missing fields, and publish the scores."""
    scored = apply_points_scorecard(
        engineer(messages), read_published(messages.sparkSession, scorecard_dir)
    )
    columns = ("loan_id", "message_id", "probability", "points")
    return publish_table(
        get_latest_applications(scored, columns).select(*columns), scores_dir
    )


def score_latest_messages(
    messages: DataFrame, terms: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Apply ``StoredModels.score`` to each loan's latest message, retaining ``message_id`` and ``extra_columns``."""
    models = StoredModels(terms)
    latest = get_latest_applications(
        engineer(messages), [*extra_columns, *models.inputs()]
    )
    return models.score(latest, ["loan_id", "message_id", *extra_columns])


def score_with_imputation(
    messages: DataFrame, terms: DataFrame, history: DataFrame
) -> DataFrame:
    """Like ``score_latest_messages``, but for loans missing a field that the default model requires.

    Missing fields are imputed with typical values from ``history`` and listed in the ``filled`` column.
    """
    numeric_fields = [name for name in REQUIRED_FIELDS if name not in CATEGORY_FIELDS]
    fill_values = compute_fill_values(history, numeric_fields, CATEGORY_FIELDS)
    imputed = impute_incomplete_rows(
        get_latest_applications(messages, APPLICATION_FIELDS), fill_values
    )
    return StoredModels(terms).score(
        engineer(imputed), ["loan_id", "message_id", "filled"]
    )


def score_with_stored_models(
    messages: DataFrame, terms: DataFrame, scores_dir: str
) -> DataFrame:
    """Score applications with every model in the ``terms`` table and publish the scores."""
    return publish_table(
        score_latest_messages(messages, terms).select("model_name", *SCORE_COLUMNS),
        scores_dir,
    )
