"""Feature counts and moments, grouped by ``part`` and ``label`` and computed in a single pass.

These are sufficient to derive the vocabulary and slot statistics of any training set made of whole
parts, so folds, years and class weights need no extra scan. Like a model, a summary grows with the
number of categories, not the number of loans.
"""

from collections import Counter
from collections.abc import Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendscope.models.design import PART, Design
from lendscope.operators.batches import reduce_batches, deserialize_batches
from lendscope.operators.encoding import sort_by_frequency
from lendscope.operators.moments import (
    Moments,
    as_matrix,
    merge_moments,
    compute_moments,
)
from lendscope.schema import (
    CATEGORY_FIELDS,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    ONE_HOT_FIELDS,
)

# Maps (part, label) to the numeric features' moments and each categorical field's value counts.
_Cells = dict[tuple[int, int], tuple[Moments, list[Counter]]]


class SlotStatistics(NamedTuple):
    """A training set's design and each slot's covariance with the label."""

    design: Design
    label_covariance: np.ndarray


def _count_batch_categories(column: pa.DictionaryArray, mask: np.ndarray) -> Counter:
    indices, counts = np.unique(column.indices.to_numpy()[mask], return_counts=True)
    return Counter(
        dict(zip(column.dictionary.take(indices).to_pylist(), counts.tolist()))
    )


def _summarise_batch(batch: pa.RecordBatch) -> _Cells:
    numeric_values = as_matrix(batch, NUMERIC_FEATURES)
    cells = {}
    keys = (
        2 * batch.column(PART).to_numpy().astype(np.int64)
        + batch.column("label").to_numpy()
    )
    for key in np.unique(keys).tolist():
        mask = keys == key
        counts = [
            _count_batch_categories(batch.column(name), mask)
            for name in CATEGORY_FIELDS
        ]
        cells[divmod(key, 2)] = (
            compute_moments(numeric_values.compress(mask, axis=1)),
            counts,
        )
    return cells


def _merge_summaries(left: _Cells, right: _Cells) -> _Cells:
    merged = {
        key: (
            merge_moments(left[key][0], right[key][0]),
            list(map(add, left[key][1], right[key][1])),
        )
        for key in left.keys() & right.keys()
    }
    return left | right | merged


def _compute_slot_stats(
    weights: np.ndarray,
    labels: np.ndarray,
    group_means: np.ndarray,
    variances: np.ndarray | float,
) -> np.ndarray:
    """Pool per-group statistics into a mean, standard deviation and label covariance. ``weights`` must sum to 1."""
    mean = group_means[0] + weights @ (group_means - group_means[0])
    deviations = group_means - mean
    return np.array(
        [
            [
                mean,
                np.sqrt(weights @ (variances + deviations**2)),
                weights @ (labels * deviations),
            ]
        ]
    )


def _compute_numeric_slot_stats(
    moments: Sequence[Moments], labels: np.ndarray, row_weights: np.ndarray
) -> dict[str, np.ndarray]:
    n, scales, means, comoments = map(np.array, zip(*moments))
    common_scales = scales.max(axis=0)
    factors = scales / common_scales
    scaled_means = means * factors
    variances = np.diagonal(comoments, axis1=1, axis2=2) * factors**2 / n[:, None]
    return {
        name: _compute_slot_stats(n * row_weights, labels, mean, variance) * scale
        for name, mean, variance, scale in zip(
            NUMERIC_FEATURES, scaled_means.T, variances.T, common_scales
        )
    }


def _compute_category_slot_stats(
    name: str, counts: Sequence[Counter], labels: np.ndarray, row_weights: np.ndarray
) -> tuple[list[str], np.ndarray]:
    """Return a field's categories in index order and its slot statistics. One-hot slots omit the last category."""
    category_index = {
        category: i for i, category in enumerate(sort_by_frequency(reduce(add, counts)))
    }
    groups = (
        (category_index[category], label, n * weight)
        for cell_counts, label, weight in zip(
            counts, labels.tolist(), row_weights.tolist()
        )
        for category, n in cell_counts.items()
    )
    indices, group_labels, group_weights = map(np.array, zip(*groups))
    if name not in ONE_HOT_FIELDS:
        return list(category_index), _compute_slot_stats(
            group_weights, group_labels, indices, 0.0
        )
    mean = np.bincount(indices, group_weights)[:-1]
    covariance = np.bincount(indices, group_weights * group_labels)[:-1] - mean * (
        group_weights @ group_labels
    )
    return list(category_index), np.column_stack(
        [mean, np.sqrt(mean * (1 - mean)), covariance]
    )


class FeatureSummary:
    """Summary statistics of serialized batches that contain ``part``, ``label`` and the features."""

    def __init__(self, serialized: DataFrame) -> None:
        cells = (
            reduce_batches(
                serialized,
                lambda payload: reduce(
                    _merge_summaries,
                    map(_summarise_batch, deserialize_batches(payload)),
                ),
                _merge_summaries,
            )
            or {}
        )
        self.parts = np.unique([part for part, _ in cells]).astype(int)
        part_index = {part: index for index, part in enumerate(self.parts.tolist())}
        self._cells = {
            (part_index[part], label): cells[part, label]
            for part, label in sorted(cells)
        }
        # Row counts by [index in `parts`, label].
        self.counts = np.zeros((len(self.parts), 2), int)
        for key, ((n, *_), _) in self._cells.items():
            self.counts[key] = n

    def slot_statistics(self, weights: np.ndarray) -> SlotStatistics:
        """Compute statistics of positively weighted rows. ``weights`` is shaped like ``counts`` and sums to 1 over loans."""
        keys = [key for key in self._cells if weights[key] > 0]
        labels = np.array([label for _, label in keys])
        row_weights = np.array([weights[key] for key in keys])
        moments, counts = zip(*(self._cells[key] for key in keys))

        vocabulary = {}
        slot_stats = _compute_numeric_slot_stats(moments, labels, row_weights)
        for name, field_counts in zip(CATEGORY_FIELDS, zip(*counts)):
            vocabulary[name], slot_stats[name] = _compute_category_slot_stats(
                name, field_counts, labels, row_weights
            )
        means, stddevs, covariances = np.concatenate(
            [slot_stats[name] for name in MODEL_FEATURES]
        ).T
        n = self.counts[weights > 0].sum()
        return SlotStatistics(
            Design(vocabulary, means, stddevs * np.sqrt(n / max(n - 1, 1))), covariances
        )
