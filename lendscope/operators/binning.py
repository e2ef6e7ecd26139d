"""Feature binning to separate defaulted from repaid loans. The label column is ``target``."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.numeric import clamp
from lendscope.functions.sql_text import constant, array_from_template, identifier
from lendscope.operators.columns import (
    complete,
    replace_positions_with_names,
    unpivot_columns,
    unpivot_numeric,
)
from lendscope.operators.quantiles import compute_exact_quantiles
from lendscope.operators.rates import count_defaults_by_group
from lendscope.operators.running import running_totals
from lendscope.sources.scratch import checkpoint

# Values with a frequency below 1 / RAREST_BIN are pooled, which caps a feature at about this many bins.
RAREST_BIN = 100
# Each side of a split must contain at least 1 / SMALLEST_BUCKET of the loans.
SMALLEST_BUCKET = 20
_LEAST_GAIN = 1e-6
# Upper bounds on gain are scaled by this factor so that rounding error can't prune a split.
_ROUNDING_MARGIN = 1 + 1e-5
# The split search groups values into log-scale pre-bins (cells) covering magnitudes from 2**-_DOUBLINGS to
# 2**_DOUBLINGS, so a column of any size has at most 262,145. Pre-bins affect only the cost, never the result.
_CELLS_PER_DOUBLING = 2048
_DOUBLINGS = 32

# Maps each continuous feature to its distinct cut points in ascending order.
Cuts = Mapping[str, Sequence[float]]


def compute_decile_cuts(rows: DataFrame, columns: Sequence[str]) -> Cuts:
    """Compute the exact deciles of each column. A column with no values has no cut points."""
    cuts = dict.fromkeys(columns, ())
    deciles_df = compute_exact_quantiles(
        unpivot_numeric(rows, columns),
        ["position"],
        "value",
        [f"cut_{k}" for k in range(9)],
    )
    return cuts | {
        columns[position]: sorted(set(values))
        for position, *values in deciles_df.collect()
    }


def _bin_interval(feature: str, cuts: Sequence[float]) -> Column:
    """Return the bounds of the right-closed interval containing the value; both are null for a null value."""
    bounds = F.concat(F.lit([-math.inf]), constant(cuts), F.lit([math.inf]))
    comparisons = (
        f"int({identifier(feature)} > double('{cut!r}'))" for cut in (*cuts, math.inf)
    )
    bin_index = F.expr(" + ".join(comparisons))
    null_text = F.lit(None).cast("string").alias("text")
    return F.struct(
        null_text,
        F.get(bounds, bin_index).alias("above"),
        F.get(bounds, bin_index + 1).alias("up_to"),
    )


def compute_woe_bins(
    rows: DataFrame, discrete_cols: Sequence[str], continuous_cols: Sequence[str]
) -> DataFrame:
    """Compute the loan count, class shares and weight of ``evidence`` (WoE) for default per ``feature`` and bin.

    A bin is one ``value`` of a discrete feature, its ``pooled`` rare values, a decile interval
    (``above``, ``up_to``] of a continuous feature, or null. Additive smoothing adds one loan to each
    bin, split between the classes in their overall proportions. This keeps the WoE finite and shrinks
    it towards zero.
    """
    features = [*discrete_cols, *continuous_cols]
    cuts = compute_decile_cuts(rows, continuous_cols)
    discrete_bins = array_from_template(
        "struct(string({0}) AS text, double(NULL) AS above, double(NULL) AS up_to)",
        discrete_cols,
    )
    binned_df = unpivot_columns(
        rows,
        F.concat(discrete_bins, F.array(*map(_bin_interval, cuts, cuts.values()))),
        ["target"],
    )
    counts_df = checkpoint(
        count_defaults_by_group(
            binned_df, ["position", "value.text", "value.above", "value.up_to"]
        )
    )
    n_rows, n_defaults = (
        counts_df.where("position = 0")
        .agg(F.sum("n"), F.sum("defaults"))
        .fillna(0)
        .first()
    )

    is_rare = F.isnotnull("text") & (F.col("n") * RAREST_BIN < n_rows)
    value = F.when(~is_rare, F.col("text")).alias("value")
    grouped_bins = counts_df.groupBy(
        "position", value, is_rare.alias("pooled"), "above", "up_to"
    )
    bin_counts_df = grouped_bins.agg(
        F.sum("n").alias("n"), F.sum("defaults").alias("defaults")
    )
    n_bins = F.count("*").over(Window.partitionBy("position"))

    def compute_smoothed_share(count: Column, class_total: int) -> Column:
        return (F.try_divide(count, F.lit(class_total)) * n_rows + 1) / (
            n_bins + n_rows
        )

    shares = {
        "default_share": compute_smoothed_share(F.col("defaults"), n_defaults),
        "repaid_share": compute_smoothed_share(
            F.col("n") - F.col("defaults"), n_rows - n_defaults
        ),
    }
    woe = F.log(F.col("default_share") / F.col("repaid_share"))
    return replace_positions_with_names(
        bin_counts_df.withColumns(shares).withColumn("evidence", woe),
        features,
        "feature",
    )


def information_value(bins_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's ``n_bins`` and ``information_value`` from the output of ``compute_woe_bins``.

    The information value is null unless both classes are present.
    """
    iv = F.sum((F.col("default_share") - F.col("repaid_share")) * F.col("evidence"))
    iv_df = bins_df.groupBy("feature").agg(
        F.count("*").alias("n_bins"), iv.alias("information_value")
    )
    return complete(iv_df, "feature", features, ["n_bins"])


def _prebin_index(value: Column) -> Column:
    """Return the pre-bin index, which is monotonically non-decreasing in ``value``."""
    log_magnitude = (
        F.log2(clamp(F.abs(value), 2.0**-_DOUBLINGS, 2.0**_DOUBLINGS)) + _DOUBLINGS
    )
    return (F.signum(value) * log_magnitude * _CELLS_PER_DOUBLING).cast("int")


def _with_node_counts(
    prebins_df: DataFrame,
    node: str,
    start_counts: Sequence[Column],
    end_counts: Sequence[Column],
) -> DataFrame:
    """Add the node's loan and default counts on either side of each pre-bin's lower boundary.

    ``start_counts`` and ``end_counts`` are cumulative, so their difference gives the node's totals.
    """
    (n_start, defaults_start), (n_end, defaults_end) = start_counts, end_counts
    split_counts = {
        "n_lower": F.col("n_before") - n_start,
        "n_upper": n_end - F.col("n_before"),
        "defaults_lower": F.col("defaults_before") - defaults_start,
        "defaults_upper": defaults_end - F.col("defaults_before"),
    }
    node_df = prebins_df.withColumns({"node": F.lit(node), **split_counts})
    return node_df.select(
        "position", "node", "cell", "n", "defaults", "n_total", *split_counts
    )


def _evaluate_split(n: Column | int, defaults: Column | int) -> dict[str, Column]:
    """Compute the gain and child counts of a split ``n`` loans and ``defaults`` defaults into its pre-bin."""
    lower = F.col("n_lower") + n, F.col("defaults_lower") + defaults
    upper = F.col("n_upper") - n, F.col("defaults_upper") - defaults
    # Use a common denominator for the impurities so that tied gains compare equal in floating point.
    imbalance = lower[1].cast("double") * upper[0] - upper[1].cast("double") * lower[0]
    gain = F.try_divide(
        imbalance * imbalance,
        lower[0].cast("double") * upper[0] * (lower[0] + upper[0]),
    )
    split_counts = {
        "n_lower": lower[0],
        "n_upper": upper[0],
        "defaults_lower": lower[1],
        "defaults_upper": upper[1],
    }
    return {"gain": gain, **split_counts}


def _meets_min_bucket_size(n_lower: Column, n_upper: Column) -> Column:
    return F.least(n_lower, n_upper) * SMALLEST_BUCKET >= F.col("n_total")


def _filter_candidate_prebins(prebins_df: DataFrame) -> DataFrame:
    """Return the pre-bins that may contain their node's best split.

    The gain is convex in the defaulted and repaid counts below a split. Within a pre-bin it is therefore
    bounded by the best of four extreme points: none of the pre-bin below the split, only its defaulted
    loans, only its repaid loans, or all of it. A pre-bin is pruned if a split at the lower boundary of
    another pre-bin exceeds that bound.
    """
    n, defaults, n_lower, n_upper = map(F.col, ["n", "defaults", "n_lower", "n_upper"])
    extreme_points = [(0, 0), (defaults, defaults), (n - defaults, 0), (n, defaults)]
    boundary_gain, *other_gains = (
        _evaluate_split(*point)["gain"] for point in extreme_points
    )
    thresholds_df = (
        prebins_df.where(_meets_min_bucket_size(n_lower, n_upper))
        .groupBy("position", "node")
        .agg(F.max(boundary_gain).alias("bar"))
    )
    feasible_df = prebins_df.where(_meets_min_bucket_size(n_lower + n, n_upper)).join(
        F.broadcast(thresholds_df), ["position", "node"], "left"
    )
    meets_threshold = F.greatest(
        boundary_gain, *other_gains
    ) * _ROUNDING_MARGIN >= F.greatest("bar", F.lit(_LEAST_GAIN))
    # The bound doesn't hold for a pre-bin that extends beyond the node.
    crosses_node_boundary = (n_lower < 0) | (n_upper < n)
    return feasible_df.where(meets_threshold | crosses_node_boundary).drop(
        "bar", "n", "defaults"
    )


def _find_best_splits(values_df: DataFrame, prebins_df: DataFrame) -> DataFrame:
    """Find each node's best split by evaluating every value in its candidate pre-bins."""
    join_keys = ["position", "cell"]
    candidates_df = F.broadcast(checkpoint(_filter_candidate_prebins(prebins_df)))
    counts_df = count_defaults_by_group(
        values_df.join(candidates_df, join_keys, "left_semi"), [*join_keys, "value"]
    )
    cumulative_df = running_totals(
        checkpoint(counts_df), join_keys, [F.asc("value")], ["n", "defaults"]
    )
    splits_df = cumulative_df.select(
        *join_keys, F.col("value").alias("edge"), "n_before", "defaults_before"
    ).join(candidates_df, join_keys)
    metrics = _evaluate_split(F.col("n_before"), F.col("defaults_before"))
    is_valid = _meets_min_bucket_size(F.col("n_lower"), F.col("n_upper")) & (
        F.col("gain") > _LEAST_GAIN
    )
    best_split = F.max_by(
        F.struct("edge", *metrics), F.struct("gain", -F.col("edge"))
    ).alias("best")
    best_splits_df = (
        splits_df.withColumns(metrics)
        .where(is_valid)
        .groupBy("position", "node")
        .agg(best_split)
    )
    return best_splits_df.select("position", "node", "best.*")


def learn_bin_edges(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Learn each numeric column's bin edges with a depth-2 tree: the root ('all') split and its two child splits.

    An edge is an observed value that splits the loans below it from the rest. Its ``gain`` is the impurity
    decrease, where a node's impurity is ``defaults * repaid / n``. The search is exact, and ties go to the
    smallest value. Loans are first counted per pre-bin, and individual values are shuffled only for the
    pre-bins that can't be pruned from those counts.
    """
    # Checkpoint the input: the next three passes must read identical rows for their counts to be consistent.
    loans_df = checkpoint(
        rows.select(*map(identifier, dict.fromkeys([*columns, "target"])))
    )
    values_df = unpivot_numeric(loans_df, columns, ["target"]).withColumn(
        "cell", _prebin_index(F.col("value"))
    )
    counts_df = count_defaults_by_group(values_df, ["position", "cell"])
    prebins_df = checkpoint(
        running_totals(
            checkpoint(counts_df), ["position"], [F.asc("cell")], ["n", "defaults"]
        )
    )
    zero_counts = [F.lit(0), F.lit(0)]
    total_counts = [F.col("n_total"), F.col("defaults_total")]
    root_splits_df = checkpoint(
        _find_best_splits(
            values_df, _with_node_counts(prebins_df, "all", zero_counts, total_counts)
        )
    )

    # Safe to broadcast: there is one root split per column.
    root_counts_df = root_splits_df.selectExpr(
        "position", "n_lower AS root_n", "defaults_lower AS root_defaults"
    )
    joined_df = prebins_df.join(F.broadcast(root_counts_df), "position")
    lower_counts = [F.col("root_n"), F.col("root_defaults")]
    lower_df = _with_node_counts(joined_df, "lower", zero_counts, lower_counts)
    upper_df = _with_node_counts(joined_df, "upper", lower_counts, total_counts)
    child_splits_df = _find_best_splits(values_df, lower_df.unionByName(upper_df))
    return replace_positions_with_names(
        root_splits_df.unionByName(child_splits_df), columns, "feature"
    )
