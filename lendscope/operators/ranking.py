"""Metrics for how well scores rank defaulted loans above repaid loans across all thresholds.

All metrics derive from a threshold table with one row per distinct probability, in descending order.
It counts ``defaults`` and ``repaid`` loans at each threshold, above it (``_before``) and in the
whole group (``_total``).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.numeric import clamp
from lendscope.functions.sql_text import constant
from lendscope.operators.quantiles import band
from lendscope.operators.running import running_totals, running_totals_by_window
from lendscope.operators.skew import grouped_for_sketches

_CLASSES = ("defaults", "repaid")
# Z-score for a two-sided 95% confidence interval.
_Z_95 = 1.96


def _count_by_threshold(
    scored_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    label = F.col("label")
    return scored_df.groupBy(*keys, F.col("probability").alias("threshold")).agg(
        F.count_if(label == 1).alias("defaults"),
        F.count_if(label == 0).alias("repaid"),
        *aggregates,
    )


def build_threshold_table(
    scored_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Build each group's threshold table from ``label`` and ``probability``, with any extra ``aggregates``."""
    return running_totals(
        _count_by_threshold(scored_df, keys, *aggregates),
        keys,
        [F.desc("threshold")],
        _CLASSES,
    )


def _flagged_count(class_name: str) -> Column:
    return F.col(f"{class_name}_before") + F.col(class_name)


def _flagged_share(class_name: str) -> Column:
    return F.try_divide(_flagged_count(class_name), f"{class_name}_total")


def _share_ranked_higher(class_name: str) -> Column:
    return F.try_divide(
        F.col(f"{class_name}_before") + F.col(class_name) / 2, f"{class_name}_total"
    )


def _class_weighted_mean(class_name: str, value: Column) -> Column:
    return F.try_divide(F.sum(F.col(class_name) * value), F.sum(class_name))


def _sum_class_counts(suffix: str = "") -> Column:
    return F.col(f"defaults{suffix}") + F.col(f"repaid{suffix}")


def threshold_count_aggs() -> list[Column]:
    """Return threshold table aggregates for the row count ``n`` and the label 1 count ``defaults``."""
    return [F.sum(_sum_class_counts()).alias("n"), F.sum("defaults").alias("defaults")]


def auc() -> Column:
    """Return the AUC aggregate over a threshold table.

    AUC is the probability that a defaulted loan scores above a repaid loan, with ties counted as half.
    """
    return clamp(
        _class_weighted_mean("repaid", _share_ranked_higher("defaults")), 0.0, 1.0
    )


def ks() -> Column:
    """Return the Kolmogorov-Smirnov aggregate over a threshold table: the maximum of ``abs(TPR - FPR)``."""
    return F.max(F.abs(_flagged_share("defaults") - _flagged_share("repaid")))


def compute_ranking_metrics(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact ``auc``, ``ks`` and ``average_precision`` per group; null unless both labels occur."""
    precision = _flagged_count("defaults") / (
        _flagged_count("defaults") + _flagged_count("repaid")
    )
    average_precision = F.when(
        F.sum("repaid") > 0, _class_weighted_mean("defaults", precision)
    )
    return (
        build_threshold_table(scored_df, keys)
        .groupBy(*keys)
        .agg(
            *threshold_count_aggs(),
            auc().alias("auc"),
            ks().alias("ks"),
            average_precision.alias("average_precision"),
        )
    )


def compute_roc_curve(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute one ROC point per group and distinct probability, flagging rows at or above that ``threshold``."""
    tp = _flagged_count("defaults")
    fp = _flagged_count("repaid")
    return build_threshold_table(scored_df, keys).select(
        *keys,
        "threshold",
        tp.alias("tp"),
        fp.alias("fp"),
        _flagged_share("defaults").alias("tpr"),
        _flagged_share("repaid").alias("fpr"),
        ((tp + F.col("repaid_total") - fp) / _sum_class_counts("_total")).alias(
            "accuracy"
        ),
    )


def find_min_cost_thresholds(
    scored_df: DataFrame, keys: Sequence[str], miss_costs: Sequence[int]
) -> DataFrame:
    """Find the ``threshold`` with the lowest ``cost`` per group and ``miss_cost``, preferring the higher on a tie.

    A false positive (repaid, at or above the threshold) costs 1, and a false negative costs ``miss_cost``.
    ``saving`` is relative to a baseline of flagging no loans. If no threshold improves on the baseline,
    the baseline is returned with a null threshold.
    """
    tp = _flagged_count("defaults")
    fp = _flagged_count("repaid")
    miss_cost = F.col("miss_cost")
    cost = fp + miss_cost * (F.col("defaults_total") - tp)
    saving = miss_cost * tp - fp
    candidate = F.struct(
        saving.alias("saving"),
        "threshold",
        tp.alias("tp"),
        fp.alias("fp"),
        cost.alias("cost"),
    )
    # Lowering the threshold to a score with no defaults only adds cost.
    thresholds_df = build_threshold_table(scored_df, keys).where(
        (F.col("defaults") > 0) | (_sum_class_counts("_before") == 0)
    )
    candidates_df = thresholds_df.withColumn(
        "miss_cost", F.explode(constant(miss_costs))
    )
    best_df = candidates_df.groupBy(*keys, "miss_cost").agg(
        F.max(candidate).alias("best")
    )
    has_saving = F.col("best.saving") > 0
    tp, fp, saving = (
        F.when(has_saving, F.col(f"best.{name}")).otherwise(0).alias(name)
        for name in ("tp", "fp", "saving")
    )
    cost = (F.col("best.cost") + F.least("best.saving", F.lit(0))).alias("cost")
    threshold = F.when(has_saving, F.col("best.threshold")).alias("threshold")
    return best_df.select(*keys, "miss_cost", threshold, tp, fp, cost, saving)


def compute_cumulative_gains(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the cumulative share of defaults (``captured``) and the ``lift`` per group and risk decile."""
    deciles_df = (
        build_threshold_table(scored_df, keys)
        .groupBy(
            *keys,
            band(_sum_class_counts("_before"), _sum_class_counts("_total"), 10).alias(
                "decile"
            ),
        )
        .agg(F.min("threshold").alias("min_probability"), *threshold_count_aggs())
    )
    group_window = Window.partitionBy(*keys)
    total_defaults = F.sum("defaults").over(group_window)
    return deciles_df.withColumns(
        {
            "captured": F.try_divide(
                F.sum("defaults").over(group_window.orderBy("decile")), total_defaults
            ),
            "lift": F.try_divide(
                F.col("defaults") / F.col("n"),
                total_defaults / F.sum("n").over(group_window),
            ),
        }
    )


def compute_auc_interval(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``auc``, its ``std_error`` and a 95% confidence interval per group.

    Groups with fewer than two rows of either label are dropped. The standard error follows DeLong,
    DeLong and Clarke-Pearson (1988) and needs no resampling. It uses each label's variance of placement
    values, where a row's placement is the share of the other label ranked above it.
    """

    def compute_variance_component(class_name: str, other_class: str) -> Column:
        placement = _share_ranked_higher(other_class)
        placement_variance = (
            _class_weighted_mean(class_name, placement**2)
            - _class_weighted_mean(class_name, placement) ** 2
        )
        return F.try_divide(placement_variance, F.sum(class_name) - 1)

    variance = compute_variance_component(
        "defaults", "repaid"
    ) + compute_variance_component("repaid", "defaults")
    metrics_df = (
        build_threshold_table(scored_df, keys)
        .groupBy(*keys)
        .agg(
            *threshold_count_aggs(),
            auc().alias("auc"),
            F.sqrt(clamp(variance, 0.0, 0.25)).alias("std_error"),
        )
    )
    margin_of_error = _Z_95 * F.col("std_error")
    return metrics_df.where(F.col("defaults").between(2, F.col("n") - 2)).select(
        *keys,
        "n",
        "auc",
        "std_error",
        clamp(F.col("auc") - margin_of_error, 0.0, 1.0).alias("auc_low"),
        clamp(F.col("auc") + margin_of_error, 0.0, 1.0).alias("auc_high"),
    )


def estimate_ranking_metrics(
    scored_df: DataFrame, keys: Sequence[str], num_quantiles: int = 400
) -> DataFrame:
    """Compute ``auc_estimate`` and ``ks_estimate`` per group in one pass, each within ``1.5 / num_quantiles``.

    The threshold table is built from ``num_quantiles`` evenly spaced quantiles of each label's scores.
    Unlike fixed bins, quantiles stay accurate even when the scores are tightly clustered.
    """
    ranks = constant((i + 0.5) / num_quantiles for i in range(num_quantiles))
    quantiles_df = grouped_for_sketches(scored_df, *keys, "label").agg(
        F.count("*").alias("rows"),
        F.percentile_approx("probability", ranks, 4 * num_quantiles).alias("quantiles"),
    )
    group_window = Window.partitionBy(*keys)
    quantile_scores_df = quantiles_df.withColumns(
        {
            "n": F.sum("rows").over(group_window),
            "n_defaults": F.sum(F.col("rows") * F.col("label")).over(group_window),
        }
    ).withColumn("probability", F.explode("quantiles"))

    group_cols = [*keys, "n", "n_defaults"]
    return (
        running_totals_by_window(
            _count_by_threshold(quantile_scores_df, group_cols),
            keys,
            [F.desc("threshold")],
            _CLASSES,
        )
        .groupBy(*group_cols)
        .agg(auc().alias("auc_estimate"), ks().alias("ks_estimate"))
        .withColumnRenamed("n_defaults", "defaults")
    )
