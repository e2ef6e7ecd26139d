"""Categorical encoding: the most frequent category gets index 0, with ties broken in code point order."""

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.numeric import one_hot
from lendscope.functions.sql_text import constant, array_from_template
from lendscope.operators.columns import replace_positions_with_names, unpivot_columns
from lendscope.operators.joins import LookupTable
from lendscope.operators.running import running_totals

# Maximum number of categories to inline as array literals. Above this, indexes are looked up with a hash join.
MAX_INLINE_CATEGORIES = 500

# Maps each field to its categories in index order.
Vocabulary = Mapping[str, Sequence[str]]


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    non_null_df = unpivot_columns(
        df, array_from_template("string({0})", columns)
    ).where(F.isnotnull("value"))
    return non_null_df.groupBy("position", F.col("value").alias("category")).agg(
        F.count("*").alias("n")
    )


def build_frequency_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` and index ``category_no`` per string column and category, at any cardinality."""
    counts_df = _value_counts(df, columns).withColumn("categories", F.lit(1))
    ranked_df = running_totals(
        counts_df, ["position"], [F.desc("n"), F.asc("category")], ["categories"]
    )
    category_no = F.col("categories_before").cast("int").alias("category_no")
    return replace_positions_with_names(
        ranked_df.select("position", "category", "n", category_no), columns
    )


def count_categories(df: DataFrame, columns: Sequence[str]) -> dict[str, Counter]:
    """Count each column's values, cast to strings, in one scan.

    This collects every category to the driver and is intended for models, which store them all anyway.
    """
    counts = {name: Counter() for name in columns}
    for position, category, n in _value_counts(df, columns).collect():
        counts[columns[position]][category] = n
    return counts


def sort_by_frequency(counts: Mapping[str, int]) -> list[str]:
    """Return the categories with nonzero counts, sorted by descending frequency and then by code point."""
    return sorted(
        (category for category in counts if counts[category]),
        key=lambda c: (-counts[c], c),
    )


class IndexingResult(NamedTuple):
    """A DataFrame with a ``<field>_index`` column per text field, and each field's cardinality."""

    rows: DataFrame
    sizes: Mapping[str, int]

    def one_hot(self, field: str) -> Column:
        """One-hot encode the field, with the last category encoded as all zeros. Nulls stay null."""
        return one_hot(f"{field}_index", max(self.sizes[field] - 1, 0))


def index_categories(
    df: DataFrame, columns: Sequence[str], max_inline: int = MAX_INLINE_CATEGORIES
) -> IndexingResult:
    """Learn the categories of the string ``columns`` and add an index column for each. Nulls stay null."""
    count_rows = _value_counts(df, columns).take(max_inline + 1)
    if len(count_rows) > max_inline:
        return _index_by_join(df, columns)

    index_cols, sizes = {}, {}
    for position, field in enumerate(columns):
        categories = sort_by_frequency(
            {row.category: row.n for row in count_rows if row.position == position}
        )
        rank = F.array_position(
            constant(categories).cast("array<string>"), F.col(field)
        )
        index_cols[f"{field}_index"], sizes[field] = (rank - 1).cast("int"), len(
            categories
        )
    return IndexingResult(df.withColumns(index_cols), sizes)


def _index_by_join(df: DataFrame, columns: Sequence[str]) -> IndexingResult:
    index_df = build_frequency_index(df, columns)
    sizes = dict.fromkeys(columns, 0) | dict(
        index_df.groupBy("field").count().collect()
    )
    for field in columns:
        lookup_df = (
            index_df.where(F.col("field") == field)
            .select("category", "category_no")
            .toDF(field, f"{field}_index")
        )
        df = LookupTable(lookup_df, [field]).attach(df, "left")
    return IndexingResult(df, sizes)
