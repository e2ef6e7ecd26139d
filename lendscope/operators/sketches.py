"""Single-pass estimates from fixed-size mergeable sketches. Only sketches are shuffled, never raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from lendscope.functions.numeric import finite_or_null
from lendscope.functions.sql_text import constant, array_from_template
from lendscope.operators.columns import (
    replace_positions_with_names,
    complete_column_summary,
    unpivot_columns,
    unpivot_numeric,
)
from lendscope.operators.skew import grouped_for_sketches

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14
# This KLL sketch size keeps the rank error below 0.4%.
_KLL_SIZE = 800
_TASKS_PER_MERGE = 1_000


def _partially_merge_sketches(
    rows: DataFrame, key: str, **sketches: Column
) -> GroupedData:
    """Aggregate sketches per ``key`` and batch of tasks, then group by ``key`` for the final merge.

    Merging in two stages prevents a single task from merging the sketches of all input tasks.
    """
    batches = rows.withColumn(
        "_tasks", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
    ).groupBy(key, "_tasks")
    return batches.agg(
        *(sketch.alias(name) for name, sketch in sketches.items())
    ).groupBy(key)


def estimate_percentiles(
    rows: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate each percentile ``pct`` per numeric column, with a rank error of at most ``rank_error * n``."""
    estimates = F.percentile_approx(
        "value", [pct / 100 for pct in percentiles], math.ceil(1 / rank_error)
    )
    percentiles_df = (
        grouped_for_sketches(unpivot_numeric(rows, columns), "position")
        .agg(
            F.count("*").alias("n"),
            F.map_from_arrays(constant(percentiles), estimates).alias("estimates"),
        )
        .select("position", "n", F.explode("estimates").alias("pct", "estimate"))
    )
    return replace_positions_with_names(
        percentiles_df.select("position", "pct", "n", "estimate"), columns, "feature"
    )


def estimate_distinct(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-null count ``n`` and a HyperLogLog ``distinct_estimate`` per column of any type."""
    hashes = array_from_template("if({0} IS NULL, NULL, xxhash64({0}))", columns)
    sketch = F.hll_sketch_agg("value", _HLL_BITS)
    partial_sketches = _partially_merge_sketches(
        unpivot_columns(rows, hashes), "position", n=F.count("value"), ids=sketch
    )
    n = F.sum("n")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("ids"))
    estimates_df = partial_sketches.agg(
        n.alias("n"), F.least(estimate, n).alias("distinct_estimate")
    )
    return complete_column_summary(estimates_df, columns, ["n", "distinct_estimate"])


def estimate_frequent(
    rows: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find the frequent values of each numeric column.

    Returns every value with a share of at least ``min_share``, and none below ``0.8 * min_share``.
    The sketch's count error is at most ``3.5 * n / max_items_tracked``, here below ``0.1 * min_share * n``,
    so a cutoff of ``0.9 * min_share`` satisfies both bounds.
    """
    cutoff_share = 0.9 * min_share
    max_items_tracked = math.ceil(50 / min_share)
    sketch = F.expr(f"approx_top_k_accumulate(value, {max_items_tracked})")
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {math.ceil(1.25 / min_share)})"
    )
    frequent_df = (
        _partially_merge_sketches(
            unpivot_numeric(rows, columns), "position", n=F.count("*"), sketch=sketch
        )
        .agg(F.sum("n").alias("n"), top_k.alias("top"))
        .select(
            "position", "n", F.inline("top").alias("frequent_value", "count_estimate")
        )
        .where(F.col("count_estimate") >= cutoff_share * F.col("n"))
    )
    return replace_positions_with_names(
        frequent_df.select("position", "frequent_value", "n", "count_estimate"), columns
    )


def build_monthly_sketches(
    rows: DataFrame, time_col: str, id_col: str, amount_col: str
) -> DataFrame:
    """Build a row count ``n``, an HLL sketch of ``id_col`` and a KLL sketch of ``amount_col`` per ``month``."""
    dated_df = rows.where(F.isnotnull(time_col)).withColumn(
        "month", F.trunc(F.col(time_col).cast("date"), "month")
    )
    amounts = finite_or_null(amount_col)
    sketches = {
        "ids": F.hll_sketch_agg(id_col, _HLL_BITS),
        "amounts": F.kll_sketch_agg_double(amounts, _KLL_SIZE),
    }
    return _partially_merge_sketches(
        dated_df, "month", n=F.count("*"), n_amounts=F.count(amounts), **sketches
    ).agg(
        F.sum("n").alias("n"),
        F.sum("n_amounts").alias("n_amounts"),
        F.hll_union_agg("ids").alias("id_sketch"),
        F.kll_merge_agg_double("amounts", _KLL_SIZE).alias("amount_sketch"),
    )


def roll_up_monthly_sketches(sketches_df: DataFrame) -> DataFrame:
    """Roll up ``build_monthly_sketches`` output to ``n``, ``distinct_estimate`` and ``median`` per month, year and 'all'."""
    year, month = F.year("month"), F.month("month")
    periods = F.array(
        F.format_string("%04d-%02d", year, month),
        F.format_string("%04d", year),
        F.lit("all"),
    )
    median = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("amount_sketch", _KLL_SIZE), F.lit(0.5)
    )
    return (
        sketches_df.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n").alias("n"),
            F.hll_sketch_estimate(F.hll_union_agg("id_sketch")).alias(
                "distinct_estimate"
            ),
            F.when(F.sum("n_amounts") > 0, median).alias("median"),
        )
    )
