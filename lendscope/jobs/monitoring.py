"""Weekly drift and performance monitoring of the stored models on new applications."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.numeric import bucket
from lendscope.jobs.scoring import score_latest_messages
from lendscope.models.terms import StoredModels
from lendscope.operators import drift, ranking
from lendscope.operators.joins import LookupTable
from lendscope.operators.loans import get_latest_outcomes, engineer, select_labels
from lendscope.sources.scratch import checkpoint_to_parquet

_MODEL_WEEK_KEYS = ["model_name", "week_start"]
_NUM_SCORE_BINS = 10


def _score_bin_counts() -> Column:
    score_bin = bucket(
        "probability", [k / _NUM_SCORE_BINS for k in range(_NUM_SCORE_BINS + 1)]
    )
    return F.array(*(F.count_if(score_bin == k) for k in range(_NUM_SCORE_BINS)))


def _compute_coverage_and_drift(
    scores: DataFrame, baseline_scores: DataFrame
) -> DataFrame:
    count_exprs = (
        F.count("*").alias("n"),
        F.count("probability").alias("n_scored"),
        _score_bin_counts().alias("n_new"),
    )
    baseline = LookupTable(
        baseline_scores.groupBy("model_name").agg(_score_bin_counts().alias("n_old")),
        ["model_name"],
    )
    weekly_counts = baseline.attach(
        scores.groupBy(*_MODEL_WEEK_KEYS).agg(*count_exprs), "left"
    )
    bin_counts = weekly_counts.select(
        *_MODEL_WEEK_KEYS,
        "n",
        "n_scored",
        F.inline_outer(F.arrays_zip("n_old", "n_new"))
    )
    return bin_counts.groupBy(*_MODEL_WEEK_KEYS, "n", "n_scored").agg(
        drift.psi().alias("score_psi")
    )


def _compute_performance_metrics(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    labelled_df = scores.where(F.isnotnull("margin")).join(
        select_labels(get_latest_outcomes(outcomes)), "loan_id"
    )
    # Rank loans by margin, since margins still differ when their probabilities round to 1.
    ranking_df = labelled_df.selectExpr(
        *_MODEL_WEEK_KEYS, "label", "margin AS probability", "probability AS stated"
    )
    n_labelled = F.sum(F.col("defaults") + F.col("repaid"))
    return (
        ranking.build_threshold_table(
            ranking_df, _MODEL_WEEK_KEYS, F.sum("stated").alias("expected")
        )
        .groupBy(*_MODEL_WEEK_KEYS)
        .agg(
            n_labelled.alias("n_labelled"),
            (F.sum("defaults") / n_labelled).alias("default_rate"),
            (F.sum("expected") / n_labelled).alias("mean_probability"),
            ranking.auc().alias("auc"),
        )
    )


def weekly_model_report(
    messages: DataFrame, outcomes: DataFrame, history: DataFrame, terms: DataFrame
) -> DataFrame:
    """Report coverage, drift and performance for each stored model and week.

    Each loan is assigned to the week (starting Monday) of its latest message. ``score_psi`` compares
    the week's probabilities with those of the historical loans, using ten equal-width bins. The last
    three columns cover the ``n_labelled`` loans that have both a score and a reported outcome.
    """
    week_start = F.trunc(F.coalesce("submitted_at", "received_at").cast("date"), "week")
    scores = checkpoint_to_parquet(
        score_latest_messages(
            messages.withColumn("week_start", week_start), terms, ["week_start"]
        )
    )
    weekly_stats = _compute_coverage_and_drift(
        scores, StoredModels(terms).score(engineer(history), ["loan_id"])
    )
    return weekly_stats.join(
        _compute_performance_metrics(scores, outcomes), _MODEL_WEEK_KEYS, "left"
    ).fillna(0, "n_labelled")
