"""Expressions that convert log-odds to probabilities, predictions and losses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.functions.numeric import ColumnOrName, as_column

DECISION_THRESHOLD = 0.5


def sigmoid(margin: ColumnOrName) -> Column:
    """Convert the log-odds ``margin`` to a probability."""
    return 1 / (1 + F.exp(-as_column(margin)))


def log_odds(probability: ColumnOrName) -> Column:
    """Convert a probability strictly between 0 and 1 to log-odds."""
    return F.log(probability) - F.log1p(-as_column(probability))


def predict(probability: ColumnOrName) -> Column:
    """Return 1 if the probability of default exceeds 0.5, 0 if it doesn't, and null if it is null."""
    return (as_column(probability) > DECISION_THRESHOLD).cast("int")


def score_columns(margin: ColumnOrName) -> dict[str, Column]:
    """Build the ``probability`` and ``prediction`` columns from the log-odds ``margin``."""
    probability = sigmoid(margin)
    return {"probability": probability, "prediction": predict(probability)}


def log_loss(probability: ColumnOrName, label: ColumnOrName, floor: float) -> Column:
    """Compute per-row log-loss, clipping the true class probability to at least ``floor``."""
    probability = as_column(probability)
    true_class_prob = F.when(as_column(label) == 1, probability).otherwise(
        1 - probability
    )
    return -F.log(F.when(true_class_prob < floor, floor).otherwise(true_class_prob))


def margin_log_loss(margin: ColumnOrName, label: ColumnOrName) -> Column:
    """Compute log-loss from log-odds. Numerically stable without clipping, even if the probability rounds to 0 or 1."""
    wrong_class_margin = as_column(margin) * (1 - 2 * as_column(label))
    return (wrong_class_margin + F.abs(wrong_class_margin)) / 2 + F.log1p(
        F.exp(-F.abs(wrong_class_margin))
    )
