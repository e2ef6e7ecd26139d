"""Versioned model storage. Each save creates a new version; partially written versions are never loaded."""

from pyspark.sql import SparkSession

from lendscope.models.pipeline import FittedPipeline
from lendscope.models.scorecard import SCORECARD_FILE, Scorecard
from lendscope.sources.filesystem import Location
from lendscope.sources.outputs import OutputFolder, resolve_current_path

Model = Scorecard | FittedPipeline


def save_model(spark: SparkSession, model: Model, folder: str) -> str:
    """Publish ``model`` as the current version in ``folder`` and return that version's path."""
    with OutputFolder(spark, folder).publishing() as path:
        model.write(spark, path)
    return path


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load the current model from ``folder``, or a specific version if given that version's path."""
    path = resolve_current_path(spark, folder)
    names = Location(spark, path).names()
    if SCORECARD_FILE in names:
        return Scorecard.read(spark, path)
    if "metadata" in names:
        return FittedPipeline.read(spark, path)
    raise FileNotFoundError(f"No model has been saved in {folder}.")
