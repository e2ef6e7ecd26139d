"""Aggregate the logistic loss and its derivatives for multiple models in a single pass over the data.

A model is a parameter vector ``theta``: the intercept (the log-odds of the average loan), followed by one
standardised coefficient per feature slot. One-hot slots are never materialised. A loan sets at most one
per field, so their sums are aggregated by category and by pair of co-occurring categories.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lendscope.models.newton import HessianOperator, LossEvaluation
from lendscope.operators.batches import FAN_IN, reduce_batches, deserialize_batches
from lendscope.operators.encoding import Vocabulary
from lendscope.schema import CATEGORY_FIELDS, MODEL_FEATURES, ONE_HOT_FIELDS

PART = "part"
# Approximate limit on the values a reducer receives at once. Wide models use a smaller fan-in to stay near it.
_MAX_RECEIVED_CELLS = 16 << 20
_ONE_HOT_ROWS = [MODEL_FEATURES.index(name) for name in ONE_HOT_FIELDS]
# Values are clipped to this many standard deviations to keep the log-odds finite.
_MAX_MAGNITUDE = 1e300


@dataclass(frozen=True, eq=False)
class Design:
    """A model's feature encoding: the category vocabulary and each slot's mean and standard deviation."""

    vocabulary: Vocabulary
    means: np.ndarray
    stddevs: np.ndarray

    @cached_property
    def scales(self) -> np.ndarray:
        """Inverse standard deviation of each slot, or 0 for constant slots so they have no effect."""
        return np.divide(
            1, self.stddevs, out=np.zeros(len(self.stddevs)), where=self.stddevs > 0
        )

    @cached_property
    def _widths(self) -> list[int]:
        return [
            len(self.vocabulary[name]) - 1 if name in ONE_HOT_FIELDS else 1
            for name in MODEL_FEATURES
        ]

    @cached_property
    def _feature_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(MODEL_FEATURES)), self._widths)

    @cached_property
    def category_index(self) -> np.ndarray:
        """Category index of each one-hot slot, or -1 for all other slots."""
        index = np.concatenate([np.arange(width) for width in self._widths])
        return np.where(np.isin(self._feature_of, _ONE_HOT_ROWS), index, -1)

    def encode(self, batch: pa.RecordBatch) -> np.ndarray:
        """Encode a batch as a matrix with one row per feature, mapping categories to vocabulary indices."""
        features = np.empty((len(MODEL_FEATURES), batch.num_rows))
        for row, name in enumerate(MODEL_FEATURES):
            column = batch.column(name)
            if name in CATEGORY_FIELDS:
                categories = pa.array(self.vocabulary[name], column.dictionary.type)
                column = (
                    pc.index_in(column.dictionary, categories)
                    .fill_null(len(categories))
                    .take(column.indices)
                )
            features[row] = column.to_numpy(zero_copy_only=False)
        return features

    def standardised(self, features: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Standardise the given slots and prepend an intercept row of ones. The slots must not be one-hot."""
        with np.errstate(over="ignore"):
            values = (
                features[self._feature_of[slots]] - self.means[slots, None]
            ) * self.scales[slots, None]
        return np.vstack(
            [
                np.ones(features.shape[1]),
                values.clip(-_MAX_MAGNITUDE, _MAX_MAGNITUDE, out=values),
            ]
        )

    def slots_set(self, features: np.ndarray, slots: np.ndarray) -> list[np.ndarray]:
        """For each one-hot field, return the position in ``slots`` of each loan's category, or -1 if absent."""
        field_positions = []
        for row in _ONE_HOT_ROWS:
            field_indices = np.flatnonzero(self._feature_of[slots] == row)
            positions = np.full(self._widths[row] + 2, -1)
            positions[self.category_index[slots[field_indices]]] = field_indices
            field_positions.append(positions[features[row].astype(int)])
        return field_positions

    def project(self, features: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        """Compute the gradient: the sum of the residuals, then their dot product with each standardised slot."""
        sums = [
            (
                np.bincount(values.astype(int), residuals, width)[:width]
                if name in ONE_HOT_FIELDS
                else [product]
            )
            for name, width, values, product in zip(
                MODEL_FEATURES, self._widths, features, features @ residuals
            )
        ]
        total = residuals.sum()
        return np.r_[
            total,
            np.nan_to_num(np.concatenate(sums) - self.means * total) * self.scales,
        ]


@dataclass(frozen=True, eq=False)
class WeightedRows:
    """A model's sample weights: ``weights[i, label]`` applies to rows in ``parts[i]`` with that label."""

    design: Design
    parts: np.ndarray
    weights: np.ndarray

    def take(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the features, labels and weights of the rows with non-zero weight."""
        labels = batch.column("label").to_numpy()
        weights = self.weights[
            np.searchsorted(self.parts, batch.column(PART).to_numpy()), labels
        ]
        nonzero = weights != 0
        return (
            self.design.encode(batch if nonzero.all() else batch.filter(nonzero)),
            labels[nonzero],
            weights[nonzero],
        )


class EvaluationPoint(NamedTuple):
    """A point at which to evaluate the loss. ``theta`` must be zero outside the ``working`` set."""

    rows: WeightedRows
    theta: np.ndarray
    working: np.ndarray

    def is_one_hot(self) -> np.ndarray:
        """Return a mask of the one-hot slots in the working set."""
        return np.r_[False, self.rows.design.category_index >= 0][self.working]


def logistic_terms(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each row's log-loss and its first two derivatives with respect to the margin.

    The computation is numerically stable for extreme margins.
    """
    signs = 1 - 2 * labels
    losses = np.logaddexp(0, signs * margins)
    errors = np.exp(signs * margins - losses)
    return losses, signs * errors, errors * np.exp(-losses)


def _sum_by_key(
    keys: Sequence[np.ndarray], values: Sequence[np.ndarray]
) -> list[np.ndarray]:
    unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    return [unique_keys, np.bincount(inverse, np.concatenate(values), len(unique_keys))]


def _sum_batch(
    point: EvaluationPoint,
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> list[np.ndarray]:
    """Sum a batch's loss, gradient and Hessian blocks (dense-dense, category-dense and category pairs)."""
    design = point.rows.design
    one_hot = point.is_one_hot()
    dense = point.working[~one_hot]
    slots = point.working[one_hot] - 1
    values = design.standardised(features, dense[1:] - 1)
    positions = design.slots_set(features, slots)
    coefs = point.theta[slots + 1] * design.scales[slots]
    margins = (
        point.theta[dense] @ values
        - coefs @ design.means[slots]
        + sum(np.r_[coefs, 0][pos] for pos in positions)
    )
    losses, residuals, curvatures = (
        weights * term for term in logistic_terms(margins, labels)
    )

    weighted = values * curvatures
    by_category = np.zeros((len(slots), len(dense)))
    for pos in positions:
        if (pos >= 0).any():
            by_category += np.column_stack(
                [np.bincount(pos + 1, row, len(slots) + 1)[1:] for row in weighted]
            )
    field_pairs = [
        (first, second, (first >= 0) & (second >= 0))
        for first, second in combinations(positions, 2)
    ]
    pair_keys = [
        first[mask] * len(slots) + second[mask] for first, second, mask in field_pairs
    ]
    by_pair = _sum_by_key(pair_keys, [curvatures[mask] for _, _, mask in field_pairs])
    return [
        losses.sum(),
        design.project(features, residuals),
        weighted @ values.T,
        by_category,
        *by_pair,
    ]


def _add_sums(left: list[np.ndarray], right: list[np.ndarray]) -> list[np.ndarray]:
    return [
        *map(np.add, left[:-2], right[:-2]),
        *_sum_by_key(*zip(left[-2:], right[-2:])),
    ]


def _build_hessian(
    point: EvaluationPoint,
    dense_block: np.ndarray,
    by_category: np.ndarray,
    pair_keys: np.ndarray,
    by_pair: np.ndarray,
) -> HessianOperator:
    """Build a Hessian operator from sums over uncentred (0/1) one-hot slots.

    Centring those slots would destroy their sparsity, so it is applied to the vectors instead.
    """
    design = point.rows.design
    one_hot = point.is_one_hot()
    slots = point.working[one_hot] - 1
    means = design.means[slots]
    scales = design.scales[slots]
    category_diag = by_category[:, 0]
    first, second = np.divmod(pair_keys, len(slots))

    def matvec(vector: np.ndarray) -> np.ndarray:
        dense = vector[~one_hot]
        coefs = vector[one_hot] * scales
        product = np.empty(len(vector))
        dense[0] -= coefs @ means
        off_diag = sum(
            np.bincount(a, by_pair * coefs[b], len(slots))
            for a, b in ((first, second), (second, first))
        )
        product[~one_hot] = dense_block @ dense + coefs @ by_category
        product[one_hot] = (
            by_category @ dense + category_diag * coefs + off_diag - means * product[0]
        ) * scales
        return product

    diagonal = np.empty(len(one_hot))
    diagonal[~one_hot] = dense_block.diagonal()
    diagonal[one_hot] = (
        category_diag * (1 - 2 * means) + dense_block[0, 0] * means**2
    ) * scales**2
    return HessianOperator(matvec, diagonal)


def measure(
    packed: DataFrame, probes: Sequence[EvaluationPoint]
) -> list[LossEvaluation]:
    """Evaluate the loss at all points in one pass over serialised batches of ``part``, ``label`` and the features."""

    def aggregate(batch: pa.RecordBatch) -> list[list[np.ndarray]]:
        inputs_by_subset = {
            subset: subset.take(batch) for subset in {point.rows for point in probes}
        }
        return [_sum_batch(point, *inputs_by_subset[point.rows]) for point in probes]

    def merge(
        left: list[list[np.ndarray]], right: list[list[np.ndarray]]
    ) -> list[list[np.ndarray]]:
        return list(map(_add_sums, left, right))

    n_cells = sum(
        len(point.theta) + len(point.working) * len(MODEL_FEATURES) for point in probes
    )
    fan_in = max(2, min(FAN_IN, _MAX_RECEIVED_CELLS // n_cells))
    totals = reduce_batches(
        packed,
        lambda batch: reduce(merge, map(aggregate, deserialize_batches(batch))),
        merge,
        fan_in,
    )
    empty = np.zeros((len(MODEL_FEATURES), 0)), np.zeros(0), np.zeros(0)
    return [
        LossEvaluation(loss, gradient, _build_hessian(point, *blocks))
        for point, (loss, gradient, *blocks) in zip(
            probes, totals or [_sum_batch(point, *empty) for point in probes]
        )
    ]
