"""Transformations that prepare raw loans and applications for reporting and modelling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.defects import is_false_or_null
from lendscope.functions.loans import (
    derived_features,
    has_label,
    is_usable,
    training_defect,
)
from lendscope.operators.joins import join_salted
from lendscope.operators.selection import get_latest_records
from lendscope.schema import MESSAGE_ORDER, REPORT_ORDER


def engineer(loans: DataFrame) -> DataFrame:
    """Clean ``days_employed`` and add the derived features, plus ``label`` if there is a ``target`` column."""
    label_cols = {"label": F.col("target")} if "target" in loans.columns else {}
    return loans.withColumns(label_cols | derived_features())


def filter_labelled(loans: DataFrame) -> DataFrame:
    """Return the rows whose target is 0 or 1."""
    return loans.where(has_label())


def with_validation_error(df: DataFrame, error: Column) -> DataFrame:
    """Expand the ``error`` struct into ``reason`` and ``bad_field``, evaluating it once per row."""
    return df.withColumn("_defect", error).select("*", "_defect.*").drop("_defect")


def unusable(loans: DataFrame) -> DataFrame:
    """Return the loans that are invalid for training, with their ``reason`` and ``bad_field``."""
    # Invalid rows are sparse across partitions, so rebalance to avoid tiny tasks and small output files.
    return with_validation_error(
        loans.where(is_false_or_null(is_usable())).hint("rebalance"), training_defect()
    )


def prepare_training_rows(loans: DataFrame) -> DataFrame:
    """Return the loans that are valid for training, with engineered features."""
    return engineer(loans.where(is_usable()))


def get_latest_applications(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from each loan's latest message, pruning unused columns from the scan and shuffle."""
    required_cols = dict.fromkeys(["loan_id", *MESSAGE_ORDER, *columns])
    return get_latest_records(
        messages.select(*required_cols), ["loan_id"], MESSAGE_ORDER
    )


def get_latest_outcomes(reports: DataFrame) -> DataFrame:
    """Return each loan's latest report among those with a valid target."""
    return get_latest_records(filter_labelled(reports), ["loan_id"], REPORT_ORDER)


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Return the logged scores whose probability is in [0, 1]."""
    return score_log.where(F.col("probability").between(0.0, 1.0))


def select_labels(loans: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``loan_id``, ``label`` and any additional ``columns`` for each labelled loan."""
    return filter_labelled(loans).select(
        "loan_id", F.col("target").alias("label"), *columns
    )


def with_labels(
    scores: DataFrame, loans: DataFrame, *loan_columns: Column | str
) -> DataFrame:
    """Join each score to its loan's ``label`` and any ``loan_columns``, dropping scores without a label."""
    return join_salted(scores, select_labels(loans, *loan_columns), ["loan_id"])
