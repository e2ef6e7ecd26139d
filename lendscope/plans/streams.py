"""Run the streaming jobs on all available input. Rerunning with the same ``output`` resumes from the checkpoint."""

from pyspark.sql import DataFrame, SparkSession

from lendscope.sources.loan_files import restore_deliveries, watch_restored_deliveries
from lendscope.sources.outputs import OutputFolder
from lendscope.sources.scratch import create_scratch_folder
from lendscope.sources.tables import read_table, read_table_stream
from lendscope.streaming.intake import FeatureWriter, FileLoader
from lendscope.streaming.learning import LabelledExamples, ModelUpdater
from lendscope.streaming.monitors import (
    ClassDistribution,
    DailyIntake,
    FieldProfile,
    RollingAccuracy,
)
from lendscope.streaming.scoring import LiveScores


def _folder(spark: SparkSession, output: str | None) -> str:
    return output or create_scratch_folder(spark, "stream")


def _read_application_stream(spark: SparkSession, tables: str) -> DataFrame:
    return read_table_stream(spark, tables, "application_feed")


def _read_outcome_stream(spark: SparkSession, tables: str) -> DataFrame:
    return read_table_stream(spark, tables, "loan_outcomes")


def stream_load_lines(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Replay the archived files as a file stream and return loaded and quarantined row counts per file.

    The first run restores the archive to an inbox folder; resumed runs reuse those files.
    """
    loader = FileLoader(spark, _folder(spark, output))
    inbox = OutputFolder(spark, f"{loader.folder}/inbox")
    if not inbox.versions():
        with inbox.publishing() as path:
            restore_deliveries(read_table(spark, tables, "loan_lines"), path)
    return loader.catch_up(watch_restored_deliveries(spark, inbox.current().path))


def stream_engineer_features(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build the feature table from deduplicated application messages, deriving the same features as training."""
    return FeatureWriter(spark, _folder(spark, output)).catch_up(
        _read_application_stream(spark, tables)
    )


def stream_class_share(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain loan counts per class, handling new, duplicate and corrected outcome reports."""
    return ClassDistribution(spark, _folder(spark, output)).catch_up(
        _read_outcome_stream(spark, tables)
    )


def stream_field_profile(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute missing value counts and summary statistics for the numeric fields of all application messages."""
    return FieldProfile(spark, _folder(spark, output)).catch_up(
        _read_application_stream(spark, tables)
    )


def stream_daily_anomalies(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Count messages, employment sentinel values, invalid ages and late arrivals per branch and day."""
    return DailyIntake(spark, _folder(spark, output)).catch_up(
        _read_application_stream(spark, tables)
    )


def stream_rolling_accuracy(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute each scorer's confusion matrix and accuracy over seven-day windows sliding by one day."""
    job = RollingAccuracy(
        spark, _folder(spark, output), read_table(spark, tables, "loan_history")
    )
    return job.catch_up(read_table_stream(spark, tables, "score_log"))


def stream_score_upsert(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest score per loan and stored model as applications arrive."""
    job = LiveScores(
        spark, _folder(spark, output), read_table(spark, tables, "model_terms")
    )
    return job.catch_up(_read_application_stream(spark, tables))


def stream_label_applications(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build labelled examples by joining application messages to outcomes reported within 180 days."""
    job = LabelledExamples(spark, _folder(spark, output))
    examples = job.catch_up(
        _read_application_stream(spark, tables), _read_outcome_stream(spark, tables)
    )
    return examples.select(
        "message_id", "report_id", "loan_id", "label", "days_to_report"
    )


def stream_model_update(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Update the model with newly labelled applications and return its initial and updated coefficients."""
    job = ModelUpdater(
        spark,
        _folder(spark, output),
        read_table(spark, tables, "loan_history", spread=True),
    )
    return job.catch_up(
        _read_application_stream(spark, tables), _read_outcome_stream(spark, tables)
    )
