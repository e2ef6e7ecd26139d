"""Row selection: latest record per key, top N per group and deterministic sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.sources.scratch import checkpoint


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order`` values. Nulls sort lowest.

    Rows are partially aggregated before the shuffle, so a key with many versions does not cause skew.
    """
    payload = F.struct(*(name for name in df.columns if name not in keys))
    latest_df = df.groupBy(*keys).agg(
        F.max_by(payload, F.struct(*order)).alias("_latest")
    )
    return latest_df.select(
        *(name if name in keys else f"_latest.{name}" for name in df.columns)
    )


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order``, numbered from 1 in ``rank_col``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark applies the limit in each
    task before the shuffle, so a skewed group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def sample_rows(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Return a uniform sample of exactly ``size`` rows, or all rows if there are fewer.

    Selects the rows whose unique ``key`` has the lowest seeded hash, so the sample doesn't depend on
    row order or partitioning. Prefiltering on the hash leaves only slightly more than ``size`` rows to sort.
    """
    row_count = df.count()
    if row_count <= size:
        return df
    key_hash = F.xxhash64(F.lit(seed), key)
    oversample_size = size + 6 * math.sqrt(size) + 10
    while True:
        max_hash = min(int(oversample_size / row_count * 2**64), 2**64 - 1) - 2**63
        candidates_df = checkpoint(df.where(key_hash <= max_hash).hint("rebalance"))
        if candidates_df.count() >= size:
            return candidates_df.orderBy(key_hash, key).limit(size)
        oversample_size *= 2
