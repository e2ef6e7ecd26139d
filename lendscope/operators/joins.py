"""Null-safe and skew-aware joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.numeric import sum_columns
from lendscope.operators.skew import SALT, find_hot_keys, salt_join_keys
from lendscope.sources.scratch import checkpoint

MAX_BROADCAST_BYTES = 64 << 20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null keys match as they do in ``groupBy``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def _is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast threshold.

    A broadcast join needs no shuffle, so scanning for hot keys would be wasted work.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def join_salted(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join to a lookup of any size, salting the hot keys of ``rows`` to spread them across tasks."""
    if _is_auto_broadcastable(lookup):
        return rows.join(lookup, list(keys), how)
    salted_rows, replicated_lookup, salted_keys = salt_join_keys(rows, lookup, keys)
    return salted_rows.join(replicated_lookup, salted_keys, how).drop(SALT)


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, salting keys that are hot on either or both sides."""
    if _is_auto_broadcastable(left) and _is_auto_broadcastable(right):
        return left.join(right, list(keys))
    right_salt = f"{SALT}_right"
    right_hot_keys = find_hot_keys(right, keys)
    left, right, left_keys = salt_join_keys(left, right, keys)
    right, left, right_keys = salt_join_keys(
        right, left, keys, right_hot_keys, right_salt
    )
    return left.join(right, list(dict.fromkeys(left_keys + right_keys))).drop(
        SALT, right_salt
    )


def _size_in_bytes(df: DataFrame) -> int:
    string_sizes = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = sum_columns([F.lit(8 * (len(df.columns) + 1)), *string_sizes])
    return df.agg(F.sum(row_bytes)).first()[0] or 0


class LookupTable:
    """A checkpointed lookup table with a flat schema, whose measured size determines the join strategy."""

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self.table, self.keys = checkpoint(table), keys
        self._small = _size_in_bytes(self.table) <= MAX_BROADCAST_BYTES

    def attach(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join to ``rows`` on null-safe keys, by broadcast if the table is small, otherwise by salted sort-merge."""
        if self._small:
            return join_null_safe(rows, F.broadcast(self.table), self.keys, how)
        salted_rows, replicated_lookup, salted_keys = salt_join_keys(
            rows, self.table, self.keys
        )
        return join_null_safe(
            salted_rows, replicated_lookup.hint("merge"), salted_keys, how
        ).drop(SALT)
