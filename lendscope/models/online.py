"""Incrementally update a fitted model without rereading historical examples.

Historical examples are summarised by a second-order Taylor expansion of their log-loss around the current
coefficients. An update minimises the sum of this approximation, the exact log-loss of the new examples and
the penalty, then merges the new examples into the approximation around the new coefficients. The state grows
only linearly with the number of slots: it stores the full Hessian for the core slots and only the diagonal
for rare categories.
"""

import json
import math
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.models.design import PART, Design, EvaluationPoint, WeightedRows, measure
from lendscope.models.newton import HessianOperator, LossEvaluation, NewtonSolver
from lendscope.models.settings import FitSettings
from lendscope.models.trainer import (
    FitResult,
    ModelSpec,
    build_fit_result,
    select_model_inputs,
    trainer_for,
)
from lendscope.operators.batches import (
    serialize_batches,
    reduce_batches,
    deserialize_batches,
)
from lendscope.sources.filesystem import Location
from lendscope.sources.scratch import cached

STATE_FILE = "memory.json"
# The core consists of the intercept, the numeric slots and this many of the most frequent categories per one-hot field.
_CORE_CATEGORIES = 64
# Outlier threshold, in standard deviations of the initial training data.
_DAMPING_THRESHOLD = 20.0
_RETRACTED, _ADDED = -1, 1
# Maximum fraction of the Hessian that retractions can remove in one update, which bounds the step size.
_MAX_RETRACTED_FRACTION = 0.5
# A pass over serialised batches is fast enough that startup overhead would dominate much smaller tasks.
_EXAMPLES_PER_TASK = 250_000


class _DampedRows(WeightedRows):
    """Rows downweighted by the square of their largest absolute z-score once it exceeds ``_DAMPING_THRESHOLD``.

    Every example still contributes, but an extreme outlier has no more influence than one at the threshold.
    """

    def take(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        features, labels, weights = super().take(batch)
        z_scores = self.design.standardised(
            features, np.flatnonzero(self.design.category_index < 0)
        )
        return (
            features,
            labels,
            weights
            * np.minimum(_DAMPING_THRESHOLD / np.abs(z_scores).max(axis=0), 1) ** 2,
        )


def _with_sign(rows_cls: type[WeightedRows], design: Design, sign: int) -> WeightedRows:
    signs = np.array([_RETRACTED, _ADDED])
    return rows_cls(design, signs, np.outer(signs == sign, [1.0, 1.0]))


def _count_signs(packed: pa.RecordBatch) -> np.ndarray:
    signs = np.concatenate(
        [batch.column(PART).to_numpy() for batch in deserialize_batches(packed)]
    )
    return np.array([np.count_nonzero(signs == sign) for sign in (_ADDED, _RETRACTED)])


class LossApproximation(NamedTuple):
    """A quadratic approximation of the total log-loss, with a dense ``core`` Hessian block and a ``rare`` diagonal."""

    loss: float
    gradient: np.ndarray
    is_core: np.ndarray
    core: np.ndarray
    rare: np.ndarray

    @classmethod
    def of(cls, evaluation: LossEvaluation, design: Design) -> Self:
        """Build an approximation from a loss evaluation that covers all coefficients."""
        is_core = np.r_[True, design.category_index < _CORE_CATEGORIES]
        core = evaluation.curvature.matrix(np.flatnonzero(is_core))
        return cls(
            evaluation.loss,
            evaluation.gradient,
            is_core,
            core,
            evaluation.curvature.diagonal * ~is_core,
        )

    def _bend(self, vector: np.ndarray) -> np.ndarray:
        product = self.rare * vector
        product[self.is_core] = self.core @ vector[self.is_core]
        return product

    def measure(self, delta: np.ndarray) -> LossEvaluation:
        """Evaluate the approximate loss and its derivatives at offset ``delta`` from the expansion point."""
        hess_delta = self._bend(delta)
        diagonal = self.rare.copy()
        diagonal[self.is_core] = self.core.diagonal()
        loss = self.loss + (self.gradient + hess_delta / 2) @ delta
        return LossEvaluation(
            loss, self.gradient + hess_delta, HessianOperator(self._bend, diagonal)
        )

    def without(self, retracted: LossEvaluation, fraction: float) -> Self:
        """Subtract the loss and gradient of retracted examples.

        The Hessian is instead scaled by ``1 - fraction`` so that it stays positive semidefinite.
        """
        loss = self.loss - retracted.loss
        gradient = self.gradient - retracted.gradient
        return type(self)(
            loss,
            gradient,
            self.is_core,
            self.core * (1 - fraction),
            self.rare * (1 - fraction),
        )


@dataclass(frozen=True, eq=False)
class OnlineModel:
    """A model that supports incremental updates.

    The ``first`` fit fixes the vocabulary and feature scaling. ``memory`` approximates the historical
    loss around the ``current`` fit.
    """

    first: FitResult
    current: FitResult
    settings: FitSettings
    memory: LossApproximation

    @classmethod
    def train(cls, loans_df: DataFrame, settings: FitSettings) -> Self:
        """Fit the initial model on usable loans with engineered features."""
        with trainer_for(loans_df, F.lit(_ADDED)) as trainer:
            (fit,) = trainer.fit([ModelSpec(settings)])
            point = EvaluationPoint(
                _with_sign(WeightedRows, fit.design, _ADDED),
                fit.theta,
                np.arange(len(fit.theta)),
            )
            return cls(
                fit,
                fit,
                settings,
                LossApproximation.of(measure(trainer.packed, [point])[0], fit.design),
            )

    def updated(self, changes_df: DataFrame) -> Self:
        """Return the model after adding loans with ``sign`` 1 and retracting those with ``sign`` -1.

        ``changes_df`` must contain only usable loans with engineered features.
        """
        with cached(
            serialize_batches(select_model_inputs(changes_df, F.col("sign")))
        ) as packed:
            counts = reduce_batches(packed, _count_signs, np.add)
            if counts is None:
                return self
            parallelism = changes_df.sparkSession.sparkContext.defaultParallelism
            n_partitions = max(
                parallelism, math.ceil(counts.sum() / _EXAMPLES_PER_TASK)
            )
            return self._refitted(packed.coalesce(n_partitions), *counts.tolist())

    def _refitted(self, packed: DataFrame, n_added: int, n_retracted: int) -> Self:
        design = self.current.design
        start = self.current.theta
        n = self.current.n + n_added - n_retracted

        def evaluate_changes(theta: np.ndarray, *signs: int) -> list[LossEvaluation]:
            subsets = (_with_sign(_DampedRows, design, sign) for sign in signs)
            return measure(
                packed,
                [
                    EvaluationPoint(subset, theta, np.arange(len(theta)))
                    for subset in subsets
                ],
            )

        added, retracted = evaluate_changes(start, _ADDED, _RETRACTED)
        history = self.memory.without(
            retracted,
            min(n_retracted / max(self.current.n, 1), _MAX_RETRACTED_FRACTION),
        )
        solver = NewtonSolver(start, self.settings, np.ones(len(start), bool))
        while True:
            evaluated_theta = solver.theta
            total = history.measure(solver.theta - start).plus(added)
            solver.advance(total.averaged(max(n, 1), solver.working))
            if solver.done:
                break
            (added,) = evaluate_changes(solver.theta, _ADDED)
        recentred = LossApproximation.of(total, design).measure(
            solver.theta - evaluated_theta
        )
        return replace(
            self,
            current=build_fit_result(solver, design, n),
            memory=LossApproximation.of(recentred, design),
        )

    def drift(self) -> float:
        """Estimate the typical change in a loan's log-odds since the initial fit. Retrain when this approaches 1."""
        delta = self.current.theta - self.first.theta
        hessian = self.memory.measure(delta).curvature
        return float(
            np.sqrt(max(delta @ hessian.times(delta), 0) / hessian.diagonal[0])
        )

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the model and its loss approximation to a new folder at ``path``."""
        Location(spark, f"{path}/{STATE_FILE}").create_text(
            json.dumps(asdict(self), default=np.ndarray.tolist)
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Load a model saved by ``write``."""
        state = json.loads(Location(spark, f"{path}/{STATE_FILE}").read_text())
        vocabulary, means, stddevs = state["first"]["design"].values()
        design = Design(vocabulary, np.array(means), np.array(stddevs))
        first, current = (
            FitResult(
                **state[name]
                | {"design": design, "theta": np.array(state[name]["theta"])}
            )
            for name in ("first", "current")
        )
        loss, *arrays = state["memory"]
        return cls(
            first,
            current,
            FitSettings(**state["settings"]),
            LossApproximation(loss, *map(np.array, arrays)),
        )
