"""Batched training of elastic-net logistic regression models to convergence.

Experiments such as cross-validation fit dozens of models on overlapping rows. The models share every
pass over the data, so a whole experiment scans the table about as often as a single fit. The objective
and optimum match Spark ML's ``LogisticRegression``.
"""

import math
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.models.design import PART, Design, EvaluationPoint, WeightedRows, measure
from lendscope.models.newton import HessianOperator, LossEvaluation, NewtonSolver
from lendscope.models.scorecard import Scorecard
from lendscope.models.settings import (
    FitSettings,
    require_both_labels,
    convergence_settings,
)
from lendscope.models.slots import get_feature_slots
from lendscope.models.summary import FeatureSummary
from lendscope.operators.batches import serialize_batches
from lendscope.schema import MODEL_FEATURES
from lendscope.sources.scratch import cached

# Limits the size of the partial aggregates that each task holds and returns.
_MODELS_PER_PASS = 32


@dataclass(frozen=True)
class ModelSpec:
    """A model specification: the ``parts`` to train on (all if None) and the features to exclude.

    With ``balanced``, both classes get the same total weight regardless of class imbalance.
    """

    settings: FitSettings = convergence_settings()
    parts: tuple[int, ...] | None = None
    without: tuple[str, ...] = ()
    balanced: bool = False


@dataclass(frozen=True, eq=False)
class FitResult:
    """A fitted model with standardized coefficients, its training row count and its training loss."""

    design: Design
    theta: np.ndarray
    n: int
    log_loss: float
    objective: float

    def scorecard(self) -> Scorecard:
        """Convert the model to a scorecard on the original feature scales."""
        coefficients = self.theta[1:] * self.design.scales + 0.0
        intercept = self.theta[0] - coefficients @ self.design.means
        return Scorecard(
            self.design.vocabulary, coefficients.tolist(), float(intercept)
        )


def build_fit_result(solver: NewtonSolver, design: Design, n: int) -> FitResult:
    """Build a ``FitResult`` from a finished solver."""
    return FitResult(
        design, solver.optimum(), n, float(solver.log_loss), float(solver.objective)
    )


@dataclass(frozen=True)
class Trainer:
    """Fits models on one table of ``part``, ``label`` and feature columns. Create one with ``trainer_for``."""

    summary: FeatureSummary
    packed: DataFrame

    def label_counts(self, parts: Collection[int] | None = None) -> list[int]:
        """Return the number of repaid and defaulted loans in ``parts``."""
        return self._counts(parts).sum(axis=0).tolist()

    def _counts(self, parts: Collection[int] | None) -> np.ndarray:
        if parts is None:
            return self.summary.counts
        return self.summary.counts * np.isin(self.summary.parts, list(parts))[:, None]

    def _weights(
        self, parts: Collection[int] | None, balanced: bool = False
    ) -> np.ndarray:
        """Return sample weights by part and label, normalized to sum to 1 over the rows in ``parts``."""
        counts = self._counts(parts)
        divisor = 2 * counts.sum(axis=0) if balanced else counts.sum()
        return (counts > 0) / np.maximum(divisor, 1)

    def _start(
        self, parts: tuple[int, ...] | None, balanced: bool
    ) -> tuple[WeightedRows, np.ndarray, LossEvaluation]:
        """Return the training set, its optimal intercept-only model and that model's loss, without a scan."""
        require_both_labels(*self.label_counts(parts))
        weights = self._weights(parts, balanced)
        design, label_covariance = self.summary.slot_statistics(weights)
        rate = weights[:, 1] @ self.summary.counts[:, 1]
        theta = np.r_[math.log(rate / (1 - rate)), np.zeros(len(design.means))]
        variance = np.array([rate * (1 - rate)])
        evaluation = LossEvaluation(
            loss=-rate * math.log(rate) - (1 - rate) * math.log1p(-rate),
            gradient=np.r_[0, -label_covariance * design.scales],
            curvature=HessianOperator(lambda vector: variance * vector, variance),
        )
        return WeightedRows(design, self.summary.parts, weights), theta, evaluation

    def _measure(self, points: Sequence[EvaluationPoint]) -> list[LossEvaluation]:
        return [
            evaluation
            for group in batched(points, _MODELS_PER_PASS)
            for evaluation in measure(self.packed, group)
        ]

    def fit(self, specs: Sequence[ModelSpec]) -> list[FitResult]:
        """Fit all models. Each learns categories, scales and weights from its own parts only."""
        initial_states = {
            key: self._start(*key)
            for key in {(spec.parts, spec.balanced) for spec in specs}
        }
        runs = []
        for spec in specs:
            subset, theta, evaluation = initial_states[spec.parts, spec.balanced]
            feature_mask = [
                slot.feature not in spec.without
                for slot in get_feature_slots(subset.design.vocabulary)
            ]
            solver = NewtonSolver(theta, spec.settings, np.array([True, *feature_mask]))
            solver.advance(evaluation)
            runs.append((subset, solver))

        while active_runs := [
            (subset, solver) for subset, solver in runs if not solver.done
        ]:
            points = [
                EvaluationPoint(subset, solver.theta, solver.working)
                for subset, solver in active_runs
            ]
            for (_, solver), evaluation in zip(active_runs, self._measure(points)):
                solver.advance(evaluation)
        return [
            build_fit_result(solver, subset.design, sum(self.label_counts(spec.parts)))
            for spec, (subset, solver) in zip(specs, runs)
        ]

    def log_losses(
        self, trials: Sequence[tuple[FitResult, Collection[int]]]
    ) -> list[float]:
        """Compute the mean log-loss of each (fit, parts) pair in one pass; 0 if the parts have no rows."""
        points = [
            EvaluationPoint(
                WeightedRows(fit.design, self.summary.parts, self._weights(parts)),
                fit.theta,
                np.union1d([0], np.flatnonzero(fit.theta)),
            )
            for fit, parts in trials
        ]
        return [float(evaluation.loss) for evaluation in self._measure(points)]


def select_model_inputs(rows: DataFrame, part: Column | None = None) -> DataFrame:
    """Select the training columns. ``part`` assigns each row to one of a few subsets, such as folds or years."""
    return rows.select(
        (F.lit(0) if part is None else part).cast("int").alias(PART),
        "label",
        *MODEL_FEATURES,
    )


@contextmanager
def trainer_for(rows: DataFrame, part: Column | None = None) -> Iterator[Trainer]:
    """Yield a trainer for valid, feature-engineered loans, which stay cached until the context exits."""
    with cached(serialize_batches(select_model_inputs(rows, part))) as serialized_df:
        yield Trainer(FeatureSummary(serialized_df), serialized_df)


def fit_model(rows: DataFrame, spec: ModelSpec = ModelSpec()) -> FitResult:
    """Fit a single model on valid, feature-engineered loans."""
    with trainer_for(rows) as trainer:
        return trainer.fit([spec])[0]
