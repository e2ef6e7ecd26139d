"""Reports that evaluate external scorers against the outcomes of the historical loans they scored."""

from pyspark.sql import Column, DataFrame, SparkSession

from lendscope.functions.loans import age_bucket
from lendscope.models.recalibration import fit_recalibration
from lendscope.operators import metrics, ranking
from lendscope.operators.loans import select_labels, filter_valid_scores, with_labels
from lendscope.operators.selection import get_latest_records
from lendscope.sources.tables import read_table

_SCORER = ["scorer"]


def _read_labelled_scores(
    spark: SparkSession, tables: str, *loan_columns: Column | str
) -> DataFrame:
    scores = filter_valid_scores(read_table(spark, tables, "score_log"))
    return with_labels(scores, read_table(spark, tables, "loan_history"), *loan_columns)


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each scorer's confusion matrix, filling empty cells with zero."""
    return metrics.compute_confusion_matrix(
        _read_labelled_scores(spark, tables), _SCORER
    ).drop("label_rows", "accuracy")


def classification_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each scorer's accuracy, majority-class baseline, precision, recall, F1 and log loss."""
    return metrics.compute_classification_metrics(
        _read_labelled_scores(spark, tables), _SCORER
    )


def error_rates_by_group(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each scorer's error rates by gender and age bucket, to detect disparities between groups."""
    scores = _read_labelled_scores(
        spark, tables, "code_gender", age_bucket().alias("age_bucket")
    )
    return metrics.compute_error_rates(scores, [*_SCORER, "code_gender", "age_bucket"])


def calibration_table(spark: SparkSession, tables: str) -> DataFrame:
    """Compare predicted probabilities with observed default rates in ten equal-width bins per scorer."""
    return metrics.compute_calibration(_read_labelled_scores(spark, tables), _SCORER)


def recalibrate_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a recalibration of each scorer's probabilities to observed defaults and report the improvement."""
    return fit_recalibration(_read_labelled_scores(spark, tables), "scorer")


def ranking_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each scorer's exact AUC, KS statistic and average precision."""
    return ranking.compute_ranking_metrics(
        _read_labelled_scores(spark, tables), _SCORER
    )


def approx_ranking_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each scorer's AUC and KS statistic to within 0.004 without sorting, for frequent monitoring."""
    return ranking.estimate_ranking_metrics(
        _read_labelled_scores(spark, tables), _SCORER
    )


def ranking_uncertainty(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a confidence interval for each scorer's AUC, to distinguish real differences from noise."""
    return ranking.compute_auc_interval(_read_labelled_scores(spark, tables), _SCORER)


def roc_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each scorer's true positive rate, false positive rate and accuracy at every threshold."""
    return ranking.compute_roc_curve(_read_labelled_scores(spark, tables), _SCORER)


def cheapest_cutoffs(spark: SparkSession, tables: str) -> DataFrame:
    """Find each scorer's minimum-cost threshold when a false negative costs 1, 2, 5, 10 or 20 false positives."""
    return ranking.find_min_cost_thresholds(
        _read_labelled_scores(spark, tables), _SCORER, [1, 2, 5, 10, 20]
    )


def gains_table(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the cumulative share of defaults each scorer captures by score decile, highest risk first."""
    return ranking.compute_cumulative_gains(
        _read_labelled_scores(spark, tables), _SCORER
    )


def scorer_swap_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Compute swap sets and their default rates from each pair of scorers' latest decisions on the same loans."""
    scores = filter_valid_scores(read_table(spark, tables, "score_log"))
    decisions = metrics.collect_decisions_per_loan(
        get_latest_records(scores, ["loan_id", "scorer"], ["scored_at", "probability"])
    )
    return metrics.compute_swap_sets(
        decisions.join(
            select_labels(read_table(spark, tables, "loan_history")), "loan_id"
        )
    )
