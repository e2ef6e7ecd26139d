"""Scoring with logistic regression models stored as terms: one weight per feature or feature category."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.numeric import finite_or_null
from lendscope.functions.scores import score_columns
from lendscope.functions.sql_text import constant, literal
from lendscope.models.slots import INTERCEPT
from lendscope.operators.joins import LookupTable
from lendscope.operators.selection import get_top_n_per_group
from lendscope.schema import NUMERIC_FEATURES, TEXT_FIELDS

NUMERIC_INPUTS = (*NUMERIC_FEATURES, "days_birth")
# Maximum number of terms to inline in the query. Above this, the terms are joined to the loans.
MAX_INLINE_TERMS = 2_000
_UNKNOWN_FEATURE = "?"


class Term(NamedTuple):
    """A model coefficient: log-odds of default per unit of a numeric feature, or for a text field's category."""

    feature: str
    category: str | None
    weight: float


def _build_contribution_sql(feature: str, terms: Sequence[Term]) -> str:
    null_sql = "double(NULL)"
    if not all(
        term.weight is not None and math.isfinite(term.weight) for term in terms
    ):
        return null_sql
    if feature in TEXT_FIELDS:
        weights = {
            term.category: term.weight for term in terms if term.category is not None
        }
        weight_map_sql = (
            f"map_from_arrays({literal(weights.keys())}, {literal(weights.values())})"
        )
        return f"coalesce({weight_map_sql}[{feature}], 0D)" if weights else "0D"
    if feature == INTERCEPT.feature or feature in NUMERIC_INPUTS:
        value_sql = "1D" if feature == INTERCEPT.feature else f"double({feature})"
        return (
            "("
            + " + ".join(f"{value_sql} * {literal(term.weight)}" for term in terms)
            + ")"
        )
    return null_sql


def _build_contribution_sql_by_feature(terms: Iterable[Term]) -> dict[str, str]:
    """Build the SQL for each feature's log-odds contribution to one model, sorted so the sum is deterministic."""
    by_feature = defaultdict(list)
    for term in terms:
        by_feature[term.feature].append(term)
    return {
        feature: _build_contribution_sql(feature, by_feature[feature])
        for feature in sorted(by_feature)
    }


def compute_margin(terms: Iterable[Term]) -> Column:
    """Compute one model's log-odds of default from a loan's engineered features."""
    return F.expr(" + ".join(_build_contribution_sql_by_feature(terms).values()))


def _build_contribution_columns(terms: Iterable[Term]) -> list[Column]:
    sql_by_feature = _build_contribution_sql_by_feature(terms)
    contributions = F.expr(f"array({', '.join(sql_by_feature.values())})")
    return [
        constant(sql_by_feature.keys()).alias("features"),
        contributions.alias("amounts"),
    ]


def _sum_contributions() -> Column:
    return F.aggregate("amounts", F.lit(0.0), lambda acc, x: acc + x)


def _with_scores(df: DataFrame, margin: Column) -> DataFrame:
    return df.withColumn("margin", finite_or_null(margin)).withColumns(
        score_columns("margin")
    )


class StoredModels:
    """The models stored in a table with columns ``model_name``, ``feature``, ``category`` and ``weight``."""

    def __init__(
        self, terms: DataFrame, max_inline_terms: int = MAX_INLINE_TERMS
    ) -> None:
        self._terms = terms.select("model_name", *Term._fields)
        self._inline = defaultdict(list)
        term_rows = self._terms.take(max_inline_terms + 1)
        if len(term_rows) <= max_inline_terms:
            for name, *term in term_rows:
                self._inline[name].append(Term(*term))

    def names(self) -> DataFrame:
        """Return the distinct ``model_name`` values."""
        return self._terms.select("model_name").distinct()

    def inputs(self) -> list[str]:
        """Return the feature columns that scoring may read."""
        used_features = {
            term.feature for terms in self._inline.values() for term in terms
        }
        return [
            name
            for name in (*TEXT_FIELDS, *NUMERIC_INPUTS)
            if name in used_features or not self._inline
        ]

    def score(self, loans_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Score each feature-engineered loan with each model.

        Returns ``keep_cols``, ``model_name``, ``margin``, ``probability`` and ``prediction``. Rows that match
        on ``keep_cols`` must be exact duplicates and may be deduplicated. The score is null if the loan is
        missing a numeric feature that the model requires.
        """
        if self._inline:
            margins_df = self._per_model(
                loans_df,
                keep_cols,
                lambda terms: [compute_margin(terms).alias("margin")],
            )
            return _with_scores(margins_df, F.col("margin"))
        return _with_scores(
            self._breakdown_by_join(loans_df, keep_cols), _sum_contributions()
        ).drop("features", "amounts")

    def reasons(
        self, loans_df: DataFrame, top_n: int = 3, min_excess: float = 1e-6
    ) -> DataFrame:
        """For each predicted default, return the features whose contributions most exceed the model's average.

        ``loans_df`` must be feature-engineered and unique on ``loan_id``.
        """
        keep_cols = ["loan_id"]
        join_keys = ["model_name", "place"]
        breakdown_df = (
            self._per_model(loans_df, keep_cols, _build_contribution_columns)
            if self._inline
            else self._breakdown_by_join(loans_df, keep_cols)
        )
        contributions_df = (
            _with_scores(breakdown_df, _sum_contributions())
            .where(F.isnotnull("margin"))
            .select(
                "model_name",
                "loan_id",
                "prediction",
                "features",
                F.posexplode("amounts").alias("place", "amount"),
            )
        )
        baseline_df = contributions_df.groupBy(*join_keys).agg(
            F.avg("amount").alias("usual")
        )
        flagged_df = contributions_df.where(F.col("prediction") == 1).withColumn(
            "feature", F.get("features", "place")
        )
        # Safe to broadcast for inlined models: the baseline has at most one row per term.
        joined_df = (
            flagged_df.join(F.broadcast(baseline_df), join_keys)
            if self._inline
            else LookupTable(baseline_df, join_keys).attach(flagged_df)
        )
        excess_df = joined_df.withColumn(
            "excess", F.col("amount") - F.col("usual")
        ).where(F.col("excess") > min_excess)
        order_by = [F.desc("excess"), F.asc("feature")]
        ranked_df = get_top_n_per_group(
            excess_df, ["model_name", "loan_id"], order_by, top_n, "reason_no"
        )
        return ranked_df.select(
            "model_name", "loan_id", "reason_no", "feature", "excess"
        )

    def _per_model(
        self,
        loans_df: DataFrame,
        keep_cols: Sequence[str],
        build_columns: Callable[[list[Term]], list[Column]],
    ) -> DataFrame:
        model_structs = (
            F.struct(F.lit(name).alias("model_name"), *build_columns(terms))
            for name, terms in self._inline.items()
        )
        return loans_df.select(*keep_cols, F.inline(F.array(*model_structs)))

    def _breakdown_by_join(
        self, loans_df: DataFrame, keep_cols: Sequence[str]
    ) -> DataFrame:
        def build_input_struct(
            feature: str, value: Column, category: Column | None = None
        ) -> Column:
            text = F.lit(category).cast("string")
            return F.struct(
                F.lit(feature).alias("input"),
                text.alias("text"),
                value.cast("double").alias("x"),
            )

        # Give every loan a NaN sentinel input. Invalid terms join to it and propagate NaN to the sum.
        inputs = F.array(
            build_input_struct(_UNKNOWN_FEATURE, F.lit(math.nan)),
            *(
                build_input_struct(name, F.lit(1))
                for name in (INTERCEPT.feature, *TEXT_FIELDS)
            ),
            *(build_input_struct(name, F.lit(1), F.col(name)) for name in TEXT_FIELDS),
            *(
                build_input_struct(
                    name, F.coalesce(finite_or_null(name), F.lit(math.nan))
                )
                for name in NUMERIC_INPUTS
            ),
        )
        feature = F.col("feature")
        is_text = F.col("feature").isin(*TEXT_FIELDS)
        is_valid = (
            is_text | feature.isin(INTERCEPT.feature, *NUMERIC_INPUTS)
        ) & finite_or_null("weight").isNotNull()
        terms_df = self._terms.fillna(math.nan, ["weight"]).select(
            "model_name",
            F.when(is_valid, feature).otherwise(_UNKNOWN_FEATURE).alias("input"),
            F.when(is_valid & is_text, F.col("category")).alias("text"),
            F.when(is_valid & is_text & F.isnull("category"), 0.0)
            .otherwise(F.col("weight"))
            .alias("weight"),
        )
        # Add zero-weight terms so a text field with no matching category contributes 0 instead of being dropped.
        zero_terms_df = (
            terms_df.where(F.isnotnull("text"))
            .select("model_name", "input", F.lit(None), F.lit(0.0))
            .distinct()
        )

        inputs_df = loans_df.dropDuplicates(list(keep_cols)).select(
            *keep_cols, F.inline(inputs)
        )
        return (
            LookupTable(terms_df.union(zero_terms_df), ["input", "text"])
            .attach(inputs_df)
            .groupBy(*keep_cols, "model_name", "input")
            .agg(F.sum(F.col("weight") * F.col("x")).alias("amount"))
            .groupBy(*keep_cols, "model_name")
            .agg(
                F.sort_array(F.collect_list(F.struct("input", "amount"))).alias("parts")
            )
            .selectExpr(
                *keep_cols,
                "model_name",
                "parts.input AS features",
                "parts.amount AS amounts",
            )
        )
