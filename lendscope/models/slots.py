"""Feature vector layout: 40 features, of which the three one-hot fields span multiple slots."""

from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.sql_text import constant
from lendscope.functions.statistics import mean, sample_stddev
from lendscope.operators.columns import (
    to_double_array,
    replace_positions_with_names,
    unpivot_numeric,
)
from lendscope.operators.encoding import (
    IndexingResult,
    Vocabulary,
    build_frequency_index,
)
from lendscope.schema import (
    CATEGORY_FIELDS,
    DERIVED_FEATURES,
    INDEXED_FIELDS,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    ONE_HOT_FIELDS,
    RAW_NUMERIC_FEATURES,
)


class FeatureSlot(NamedTuple):
    """One position in the feature vector. For a one-hot slot, ``category`` is the value it encodes."""

    feature: str
    category: str | None = None


INTERCEPT = FeatureSlot("intercept")


def get_feature_slots(vocabulary: Vocabulary) -> list[FeatureSlot]:
    """Return the slots of the feature vector, in order."""
    return [
        FeatureSlot(feature, category)
        for feature in MODEL_FEATURES
        for category in (
            vocabulary[feature][:-1] if feature in ONE_HOT_FIELDS else [None]
        )
    ]


def feature_vector(loans: IndexingResult) -> Column:
    """Build the feature vector of an engineered, scorable loan as an array of unscaled doubles."""
    return F.concat(
        to_double_array(
            [*RAW_NUMERIC_FEATURES, *(f"{field}_index" for field in INDEXED_FIELDS)]
        ),
        *map(loans.one_hot, ONE_HOT_FIELDS),
        to_double_array(DERIVED_FEATURES),
    )


def _category_slots(frequency_index: DataFrame, n_rows: int) -> DataFrame:
    """Compute categorical slot statistics from ``build_frequency_index`` output. Unset slots count as 0."""
    is_one_hot = F.col("field").isin(*ONE_HOT_FIELDS)
    n = F.col("n")
    value = F.when(is_one_hot, 1.0).otherwise(F.col("category_no"))
    total = F.sum(n * value)
    sum_squares = F.sum(n * value * value)
    return frequency_index.groupBy(
        F.col("field").alias("feature"),
        F.when(is_one_hot, F.col("category")).alias("category"),
        F.when(is_one_hot, F.col("category_no")).alias("offset"),
    ).agg(
        F.sum(F.when(value != 0, n).otherwise(0)).alias("n_nonzero"),
        F.try_divide(total, F.lit(n_rows)).alias("mean"),
        F.sqrt(
            F.try_divide(
                sum_squares * n_rows - total * total, F.lit(n_rows * (n_rows - 1.0))
            )
        ).alias("stddev"),
    )


def describe_slots(rows: DataFrame) -> DataFrame:
    """Return each slot's name, non-zero count, mean and sample standard deviation over engineered, scorable loans."""
    frequency_index = build_frequency_index(rows, CATEGORY_FIELDS)
    field_counts = (
        frequency_index.groupBy("field").agg(F.count("*"), F.sum("n")).collect()
    )
    one_hot_widths = {
        field: cardinality - 1
        for field, cardinality, _ in field_counts
        if field in ONE_HOT_FIELDS
    }
    widths = [one_hot_widths.get(feature, 1) for feature in MODEL_FEATURES]

    aggregates = F.count_if(F.col("value") != 0), mean("value"), sample_stddev("value")
    position_stats = (
        unpivot_numeric(rows, NUMERIC_FEATURES).groupBy("position").agg(*aggregates)
    )
    numeric_stats = replace_positions_with_names(
        position_stats.toDF("position", "n_nonzero", "mean", "stddev"),
        NUMERIC_FEATURES,
        "feature",
    )
    categorical_stats = _category_slots(
        frequency_index, max((n_rows for *_, n_rows in field_counts), default=0)
    )
    slots = categorical_stats.unionByName(
        numeric_stats, allowMissingColumns=True
    ).fillna(0, "offset")

    def lookup_by_feature(values: Iterable[int]) -> Column:
        return F.map_from_arrays(constant(MODEL_FEATURES), constant(values))[
            F.col("feature")
        ]

    slot = (lookup_by_feature(accumulate([0, *widths[:-1]])) + F.col("offset")).alias(
        "slot"
    )
    without_last_categories = slots.where(F.col("offset") < lookup_by_feature(widths))
    return without_last_categories.select(
        slot, "feature", "category", "n_nonzero", "mean", "stddev"
    )
