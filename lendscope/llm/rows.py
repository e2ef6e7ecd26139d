"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.numeric import ColumnOrName
from lendscope.operators.joins import LookupTable


def deterministic_uniform(*keys: ColumnOrName, seed: int) -> Column:
    """Return a pseudo-random value in [0, 1) that depends only on ``keys`` and ``seed``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)


def document_key() -> dict[str, Column]:
    """Return a compact composite key that identifies documents even when ``doc_id`` is null or duplicated."""
    return {
        "doc_id": F.col("doc_id").cast("long"),
        "text_hash": F.xxhash64(F.col("text").cast("string")),
    }


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    how: str = "left",
) -> DataFrame:
    """Join a flat lookup table on ``join_keys``: a broadcast join if it is small, otherwise a salted shuffle join.

    The columns of ``df`` are returned inside a ``row`` struct to avoid name collisions.
    """
    return LookupTable(lookup_df, list(join_keys)).attach(
        df.select(F.struct("*").alias("row"), *alias_columns(join_keys)), how
    )


def unpack_row(df: DataFrame, extra_columns: Mapping[str, Column]) -> DataFrame:
    """Expand the ``row`` struct and append ``extra_columns``, replacing any columns of the same name."""
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in field_names),
        *alias_columns(extra_columns)
    )
