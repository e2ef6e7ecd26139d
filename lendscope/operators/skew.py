"""Data skew detection and mitigation.

Adaptive query execution detects skew by compressed size. That misses a row duplicated millions of
times, as the duplicates compress to almost nothing. This module detects hot keys by row count instead.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lendscope.functions.numeric import ColumnOrName
from lendscope.functions.sql_text import constant

SALT = "_salt"
# A hot key has at least 1 / MAX_HOT_KEYS of the rows, which also caps the number of hot keys.
MAX_HOT_KEYS = 1_000
MIN_HOT_ROWS = 10_000
_COUNTED_SHARE = 0.01
# A hot key gets one salt bucket per 1 / _PARTS of all rows, which also bounds lookup row replication.
_PARTS = 20_000
_MAX_SKETCHING_TASKS = 10_000


def grouped_for_sketches(rows: DataFrame, *keys: ColumnOrName) -> GroupedData:
    """Cap the partition count before ``groupBy``, since one task merges all the sketches of a group."""
    return rows.coalesce(_MAX_SKETCHING_TASKS).groupBy(*keys)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Return a mapping from each hot key's hash to its estimated share of the rows.

    Estimation errors affect performance only: every row is joined either way.
    """
    top_k = F.call_function(
        "approx_top_k", F.xxhash64(*keys), F.lit(MAX_HOT_KEYS), F.lit(10 * MAX_HOT_KEYS)
    )
    ((sample_size, frequent_keys),) = (
        grouped_for_sketches(rows.sample(_COUNTED_SHARE, seed=0))
        .agg(F.count("*"), top_k)
        .collect()
    )
    min_count = max(sample_size / MAX_HOT_KEYS, MIN_HOT_ROWS * _COUNTED_SHARE)
    return {
        key_hash: count / sample_size
        for key_hash, count in frequent_keys
        if count >= min_count
    }


def salt_join_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys: Mapping[int, float] | None = None,
    name: str = SALT,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides and the keys of an inner or left join, adding salt column ``name`` if ``rows`` has hot keys.

    Rows with a hot key are salted by input partition, and their lookup rows are replicated for every salt value.
    """
    hot_keys = find_hot_keys(rows, keys) if hot_keys is None else hot_keys
    if not hot_keys:
        return rows, lookup_df, list(keys)
    # Equal numbers only have the same hash if they have the same type.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    )
    num_salts_by_hash = F.map_from_arrays(
        constant(hot_keys),
        constant(math.ceil(share * _PARTS) for share in hot_keys.values()),
    )
    num_salts = F.when(
        key_hash.isin(list(hot_keys)), num_salts_by_hash[key_hash]
    ).otherwise(1)
    salted_df = rows.withColumn(name, F.spark_partition_id() % num_salts)
    replicated_lookup_df = lookup_df.withColumn(
        name, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df, replicated_lookup_df, [*keys, name]
