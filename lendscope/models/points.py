"""Points-based scorecard: a logistic model on binned features that a loan officer can score by hand."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.numeric import sum_columns
from lendscope.functions.scores import sigmoid
from lendscope.functions.sql_text import identifier, literal
from lendscope.models.design import logistic_terms
from lendscope.models.newton import HessianOperator, LossEvaluation, NewtonSolver
from lendscope.models.settings import require_both_labels, convergence_settings
from lendscope.operators.batches import (
    serialize_batches,
    reduce_batches,
    deserialize_batches,
)
from lendscope.operators.binning import compute_woe_bins, information_value
from lendscope.operators.moments import as_matrix
from lendscope.schema import DISCRETE_FEATURES, RATIOS
from lendscope.sources.scratch import cached
from lendscope.sources.tables import create_local_dataframe

BASE = "base"
MIN_INFORMATION_VALUE = 0.02
# A score of 600 corresponds to 50:1 odds of repayment, with 20 points to double the odds (PDO).
_POINTS_PER_LOG_ODDS = 20 / math.log(2)
_POINTS_AT_EVEN_ODDS = 600 - _POINTS_PER_LOG_ODDS * math.log(50)
_SCORECARD_SCHEMA = "feature STRING, value STRING, pooled BOOLEAN, above DOUBLE, up_to DOUBLE, points DOUBLE"


class _ScorecardBin(NamedTuple):
    """A bin from ``binning.compute_woe_bins``. ``amount`` is its weight of evidence (WoE) or its points."""

    feature: str
    value: str | None
    pooled: bool
    above: float | None
    up_to: float | None
    amount: float

    def test_sql(self) -> str:
        column = identifier(self.feature)
        if self.value is not None:
            return f"string({column}) = {literal(self.value)}"
        if self.up_to is not None:
            return f"{column} > double('{self.above!r}') AND {column} <= double('{self.up_to!r}')"
        return f"{column} IS NOT NULL" if self.pooled else f"{column} IS NULL"


def _feature_contributions(bins: Iterable[_ScorecardBin]) -> dict[str, Column]:
    """Build each feature's lookup from value to bin ``amount``. Unmatched values fall back to the pooled bin."""
    cases = defaultdict(list)
    for bin_ in sorted(bins, key=lambda bin_: (bin_.feature, bin_.pooled)):
        cases[bin_.feature].append(
            f"WHEN {bin_.test_sql()} THEN {literal(bin_.amount)}"
        )
    return {
        feature: F.expr(f"CASE {' '.join(clauses)} ELSE 0D END")
        for feature, clauses in cases.items()
    }


def _fit(
    inputs: DataFrame, features: Sequence[str], n_repaid: int, n_defaulted: int
) -> np.ndarray:
    """Return the intercept and weights that minimise the summed log-loss plus half the sum of squared weights."""
    n = n_repaid + n_defaulted
    n_params = 1 + len(features)
    initial_theta = np.r_[math.log(n_defaulted / n_repaid), np.zeros(len(features))]
    solver = NewtonSolver(
        initial_theta, convergence_settings(1 / n, l1_share=0), np.ones(n_params, bool)
    )

    def evaluate_loss(serialized: DataFrame, theta: np.ndarray) -> LossEvaluation:
        def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
            values = np.vstack([np.ones(batch.num_rows), *as_matrix(batch, features)])
            losses, residuals, curvatures = logistic_terms(
                theta @ values, batch.column("label").to_numpy()
            )
            return np.r_[
                losses.sum(),
                values @ residuals,
                (values * curvatures @ values.T).ravel(),
            ]

        totals = reduce_batches(
            serialized,
            lambda payload: reduce(
                np.add, map(compute_batch_sums, deserialize_batches(payload))
            ),
            np.add,
        )
        hessian = totals[1 + n_params :].reshape(n_params, n_params)
        return LossEvaluation(
            totals[0],
            totals[1 : 1 + n_params],
            HessianOperator(hessian.dot, hessian.diagonal()),
        )

    with cached(serialize_batches(inputs)) as serialized:
        while not solver.done:
            solver.advance(
                evaluate_loss(serialized, solver.theta).averaged(n, solver.working)
            )
    return solver.optimum()


def fit_points_scorecard(loans: DataFrame) -> DataFrame:
    """Fit a scorecard on engineered, labelled loans: 'base' points plus points per bin of each predictive feature."""
    label_counts = dict(loans.groupBy("label").count().collect())
    require_both_labels(label_counts.get(0, 0), label_counts.get(1, 0))
    bins = compute_woe_bins(loans, DISCRETE_FEATURES, list(RATIOS))
    feature_iv = information_value(bins, [*DISCRETE_FEATURES, *RATIOS])
    selected_bins = bins.join(
        feature_iv.where(F.col("information_value") >= MIN_INFORMATION_VALUE), "feature"
    )
    woe_bins = [
        _ScorecardBin(*row)
        for row in selected_bins.select(
            *_ScorecardBin._fields[:-1], "evidence"
        ).collect()
    ]

    woe_exprs = _feature_contributions(woe_bins)
    inputs = loans.select(
        "label", *(expr.alias(feature) for feature, expr in woe_exprs.items())
    )
    intercept, *weights = (
        -_POINTS_PER_LOG_ODDS
        * _fit(inputs, list(woe_exprs), label_counts[0], label_counts[1])
    ).tolist()
    points_per_woe = dict(zip(woe_exprs, weights))
    base_bin = _ScorecardBin(
        BASE, None, False, None, None, _POINTS_AT_EVEN_ODDS + intercept
    )
    points_bins = [
        bin_._replace(amount=bin_.amount * points_per_woe[bin_.feature])
        for bin_ in woe_bins
    ]
    return create_local_dataframe(
        loans.sparkSession, [base_bin, *points_bins], _SCORECARD_SCHEMA
    )


def apply_points_scorecard(loans: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Add ``probability`` of default and ``points`` to engineered loans. Bins not in the scorecard score zero."""
    bins = [_ScorecardBin(*row) for row in scorecard.collect()]
    (base_points,) = (bin_.amount for bin_ in bins if bin_.feature == BASE)
    points = sum_columns(
        [
            F.lit(base_points),
            *_feature_contributions(
                bin_ for bin_ in bins if bin_.feature != BASE
            ).values(),
        ]
    )
    probability = sigmoid(
        (_POINTS_AT_EVEN_ODDS - F.col("points")) / _POINTS_PER_LOG_ODDS
    )
    return loans.withColumn("points", points).withColumn("probability", probability)
