"""Running totals within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.operators.joins import join_null_safe
from lendscope.sources.scratch import checkpoint


def running_totals_by_window(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], counts: Sequence[str]
) -> DataFrame:
    """Compute ``running_totals`` with a plain window, for groups that are known to be small."""
    ordered_window = Window.partitionBy(*keys).orderBy(*order)
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_sums = {
        f"{name}_before": F.sum(name).over(cumulative_window) - F.col(name)
        for name in counts
    }
    totals = {f"{name}_total": F.sum(name).over(group_window) for name in counts}
    return rows.withColumns(preceding_sums | totals)


def running_totals(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], counts: Sequence[str]
) -> DataFrame:
    """Add ``<count>_before`` (sum over the group's preceding rows) and ``<count>_total`` (the group total).

    ``keys`` and ``order`` together must uniquely identify a row, so aggregate ties first.

    A window would sort each whole group in one task. Instead the rows are range-partitioned, running
    totals are computed within each partition, and offsets from the other partitions are added.
    """
    # Range boundaries are sampled, so checkpoint to give both downstream uses the same partitioning.
    partitioned_df = checkpoint(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    num_partitions = partitioned_df.rdd.getNumPartitions()
    if num_partitions <= 1:
        return running_totals_by_window(
            partitioned_df.drop("_range"), keys, order, counts
        )

    partition_keys = [*keys, "_range"]
    subtotals_df = partitioned_df.groupBy(*partition_keys).agg(
        F.lit(1).alias("_pieces"), *(F.sum(c).alias(c) for c in counts)
    )
    offsets_df = running_totals_by_window(
        subtotals_df, keys, [F.asc("_range")], [*counts, "_pieces"]
    )
    # Only a partition's first and last group can span partitions, so for any input this filter
    # leaves at most two rows per shuffle partition to broadcast.
    offsets_df = offsets_df.where(F.col("_pieces_total") > 1).select(
        *partition_keys,
        *(F.col(f"{name}_before").alias(f"_{name}_before") for name in counts),
        *(
            (F.col(f"{name}_total") - F.col(name)).alias(f"_{name}_total")
            for name in counts
        ),
    )

    local_totals_df = running_totals_by_window(
        partitioned_df.repartitionById(num_partitions, "_range"),
        partition_keys,
        order,
        counts,
    )
    sum_cols = [f"{name}_{suffix}" for suffix in ("before", "total") for name in counts]
    return join_null_safe(
        local_totals_df, F.broadcast(offsets_df), partition_keys, "left"
    ).select(
        *rows.columns,
        *(
            (F.col(name) + F.coalesce(f"_{name}", F.lit(0))).alias(name)
            for name in sum_cols
        ),
    )
