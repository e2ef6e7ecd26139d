"""Recalibrate predicted probabilities to match observed defaults using Platt scaling (Platt, 1999)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.scores import log_odds, margin_log_loss
from lendscope.models.per_group import fit_per_group
from lendscope.sources.scratch import checkpoint_to_parquet


def fit_recalibration(scored: DataFrame, key: str) -> DataFrame:
    """Fit Platt scaling per ``key``, where the calibrated odds are ``odds_factor * odds ** slope``.

    Probabilities of exactly 0 or 1 have no finite log-odds and are excluded.
    """
    probability = F.col("probability")
    valid_scores = scored.where((probability > 0) & (probability < 1))
    margins = checkpoint_to_parquet(
        valid_scores.select(key, "label", log_odds(probability).alias("margin"))
    )
    baseline_loss = margins.groupBy(key).agg(
        F.avg(margin_log_loss("margin", "label")).alias("log_loss_before")
    )
    calibrations = fit_per_group(margins, key, ["margin"]).join(baseline_loss, key)
    return calibrations.select(
        key,
        "n",
        F.get("coefficients", 0).alias("slope"),
        F.exp("intercept").alias("odds_factor"),
        "log_loss_before",
        F.col("log_loss").alias("log_loss_after"),
    )
