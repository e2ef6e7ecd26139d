"""Jobs that build an exploration report, a model, or both from a folder of loan files."""

from pyspark.sql import DataFrame, SparkSession

from lendscope.jobs.intake import load_files
from lendscope.models.pipeline import FittedPipeline, fit_logistic_pipeline
from lendscope.models.settings import FitSettings
from lendscope.models.store import save_model
from lendscope.operators.exploration import build_exploration_report, register_loan_view
from lendscope.operators.loans import prepare_training_rows, unusable
from lendscope.operators.metrics import compute_confusion_matrix
from lendscope.sources.outputs import publish_table


def _load_loans(spark: SparkSession, data_folder: str, output_folder: str) -> DataFrame:
    return load_files(spark, data_folder, f"{output_folder}/lines").accepted


def _publish_report(loans: DataFrame, output_folder: str) -> DataFrame:
    return publish_table(
        build_exploration_report(register_loan_view(loans)), f"{output_folder}/report"
    )


def quarantine_unusable(loans: DataFrame, output_folder: str) -> DataFrame:
    """Publish loans that fail training validation to ``unusable``, with the rejection reason."""
    return publish_table(unusable(loans), f"{output_folder}/unusable")


def _fit(
    loans: DataFrame, output_folder: str, settings: FitSettings
) -> tuple[FittedPipeline, DataFrame]:
    quarantine_unusable(loans, output_folder)
    train_df = prepare_training_rows(loans)
    return fit_logistic_pipeline(train_df, settings), train_df


def explore_files(
    spark: SparkSession, data_folder: str, report_folder: str
) -> DataFrame:
    """Load loan files and return their exploration report.

    Publishes ``lines`` (typed and quarantined) and ``report`` to ``report_folder``, and registers the
    loaded loans as the SQL view ``data_view``.
    """
    return _publish_report(
        _load_loans(spark, data_folder, report_folder), report_folder
    )


def train_from_files(
    spark: SparkSession,
    data_folder: str,
    model_folder: str,
    settings: FitSettings = FitSettings(),
) -> DataFrame:
    """Load loan files, fit and save the model, and return the training rows scored by the saved model.

    The loaded and quarantined records are published to ``<model_folder>/training``.
    """
    training_folder = f"{model_folder}/training"
    model, train_df = _fit(
        _load_loans(spark, data_folder, training_folder), training_folder, settings
    )
    return (
        FittedPipeline.read(spark, save_model(spark, model, model_folder))
        .scorecard()
        .score_usable(train_df)
    )


def analyse_files(
    spark: SparkSession,
    data_folder: str,
    output_folder: str,
    settings: FitSettings = FitSettings(),
) -> DataFrame:
    """Load and report on loan files, fit the model, and return its confusion matrix on the training rows.

    Publishes ``lines``, ``report``, ``unusable``, ``coefficients`` and ``scores`` to ``output_folder``.
    """
    loans = _load_loans(spark, data_folder, output_folder)
    _publish_report(loans, output_folder)
    model, train_df = _fit(loans, output_folder, settings)
    scorecard = model.scorecard()
    publish_table(
        scorecard.coefficient_table(spark).coalesce(1), f"{output_folder}/coefficients"
    )
    return compute_confusion_matrix(
        publish_table(scorecard.score_usable(train_df), f"{output_folder}/scores")
    )
