"""Evaluation metrics for predicted classes and probabilities.

Scored rows have a 0/1 ``label`` and a ``probability`` of label 1. Every metric is a single aggregation
with map-side partial aggregates, so large groups don't cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.numeric import ColumnOrName, sum_columns, bucket
from lendscope.functions.scores import log_loss, predict

# The cells of the confusion matrix as (label, prediction).
CONFUSION_MATRIX_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def confusion_count_aggs() -> list[Column]:
    """Return aggregates counting ``tp``, ``fp``, ``fn`` and ``tn``. Rows without a probability are excluded."""
    actual = F.col("label")
    predicted = predict("probability")
    return [
        F.count_if((actual == label) & (predicted == prediction)).alias(cell)
        for cell, (label, prediction) in CONFUSION_MATRIX_CELLS.items()
    ]


def _total(*cells: str) -> Column:
    return sum_columns(map(F.col, cells))


def accuracy() -> Column:
    """Compute accuracy from the ``confusion_count_aggs`` columns; null if there are no predictions."""
    return F.try_divide(_total("tp", "tn"), _total(*CONFUSION_MATRIX_CELLS)).alias(
        "accuracy"
    )


def compute_confusion_matrix(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the confusion matrix as four rows per group.

    Each row has the cell count ``n``, the label total ``label_rows`` and the group's ``accuracy``.
    """
    cells = [
        F.struct(
            F.lit(label).alias("label"),
            F.lit(prediction).alias("prediction"),
            F.col(cell).alias("n"),
            (_total("tp", "fn") if label else _total("fp", "tn")).alias("label_rows"),
        )
        for cell, (label, prediction) in CONFUSION_MATRIX_CELLS.items()
    ]
    return (
        scores.groupBy(*keys)
        .agg(*confusion_count_aggs())
        .select(*keys, F.inline(F.array(*cells)), accuracy())
    )


def compute_classification_metrics(
    scores: DataFrame, keys: Sequence[str] = (), eps: float = 1e-15
) -> DataFrame:
    """Compute accuracy, majority-class baseline accuracy, precision, recall, F1 and log loss per group."""
    mean_loss = F.avg(log_loss("probability", "label", eps)).alias("log_loss")
    tp = F.col("tp")
    n = _total(*CONFUSION_MATRIX_CELLS)
    counts = scores.groupBy(*keys).agg(*confusion_count_aggs(), mean_loss)
    return counts.select(
        *keys,
        n.alias("n"),
        accuracy(),
        F.try_divide(F.greatest(_total("tp", "fn"), _total("fp", "tn")), n).alias(
            "majority_accuracy"
        ),
        F.try_divide(tp, _total("tp", "fp")).alias("precision_score"),
        F.try_divide(tp, _total("tp", "fn")).alias("recall_score"),
        F.try_divide(2 * tp, 2 * tp + _total("fp", "fn")).alias("f1_score"),
        "log_loss",
    )


def compute_error_rates(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the flag rate, false positive rate and false negative rate per group."""
    n = _total(*CONFUSION_MATRIX_CELLS)
    counts = scores.groupBy(*keys).agg(*confusion_count_aggs())
    return counts.select(
        *keys,
        n.alias("n"),
        F.try_divide(_total("tp", "fp"), n).alias("flag_rate"),
        F.try_divide("fp", _total("fp", "tn")).alias("false_positive_rate"),
        F.try_divide("fn", _total("tp", "fn")).alias("false_negative_rate"),
        accuracy(),
    )


def compute_calibration(
    scores: DataFrame, keys: Sequence[ColumnOrName], num_bands: int = 10
) -> DataFrame:
    """Compare predicted and observed default rates per group and equal-width probability ``band``."""
    probability = F.col("probability")
    label = F.col("label")
    band = bucket(probability, [k / num_bands for k in range(num_bands + 1)]).alias(
        "band"
    )
    return scores.groupBy(*keys, band).agg(
        F.count("*").alias("n"),
        F.sum(label).alias("defaults"),
        F.avg(probability).alias("mean_probability"),
        F.avg(label).alias("default_rate"),
        F.avg((probability - label) ** 2).alias("brier"),
    )


def compute_decision_changes(
    scores: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Summarize, per group, how decisions changed between the first and last version of each ``loan_id``.

    Versions are sorted by ``order_by``. A loan is included, and counted in ``n_amended``, only if it has
    multiple versions and both the first and the last have a score.
    """
    version = F.struct(*order_by, "probability")
    loans = scores.groupBy(*keys, "loan_id").agg(
        F.min(version).alias("first"), F.max(version).alias("last")
    )
    before = F.col("first.probability")
    after = F.col("last.probability")
    amended = loans.where(
        (F.col("first") != F.col("last")) & before.isNotNull() & after.isNotNull()
    )
    return amended.groupBy(*keys).agg(
        F.count("*").alias("n_amended"),
        F.count_if(predict(before) > predict(after)).alias("n_cleared"),
        F.count_if(predict(before) < predict(after)).alias("n_newly_flagged"),
        F.avg(after - before).alias("mean_change"),
    )


def collect_decisions_per_loan(scores: DataFrame) -> DataFrame:
    """Collect each loan's ``decisions`` into an array sorted by scorer. Expects one score per loan and scorer."""
    decision = F.struct("scorer", predict("probability").alias("prediction"))
    return scores.groupBy("loan_id").agg(
        F.sort_array(F.collect_list(decision)).alias("decisions")
    )


def compute_swap_sets(loans: DataFrame) -> DataFrame:
    """Compute the loan count and default rate for each pair of scorers and combination of their decisions.

    ``loans`` must have ``decisions`` and ``label`` columns. Loans are pre-aggregated by ``decisions``,
    so scorer pairs are generated once per distinct array rather than once per loan.
    """
    decision_counts = loans.groupBy("decisions").agg(
        F.count("*").alias("n"), F.sum("label").alias("defaults")
    )
    remaining_decisions = F.slice("decisions", F.col("place") + 2, F.size("decisions"))
    return (
        decision_counts.select("*", F.posexplode("decisions").alias("place", "a"))
        .withColumn("b", F.explode(remaining_decisions))
        .groupBy(
            *(
                F.col(side)[name].alias(f"{name}_{side}")
                for name in ("scorer", "prediction")
                for side in "ab"
            )
        )
        .agg(F.sum("n").alias("n"), F.sum("defaults").alias("defaults"))
        .withColumn("default_rate", F.col("defaults") / F.col("n"))
    )
