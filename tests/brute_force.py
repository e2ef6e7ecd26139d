"""Reference model implementations on dense in-memory matrices, used to verify the Spark jobs."""

from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pandas as pd

from lendscope.plans.common_sql import usable
from lendscope.schema import (
    CATEGORY_FIELDS,
    INDEXED_FIELDS,
    MODEL_FEATURES,
    ONE_HOT_FIELDS,
)
from tests.comparing import run_sql


def load_usable_loans(data_dir: str, source: str = "loan_history") -> pd.DataFrame:
    """Load the usable rows of a table or subquery, with engineered features."""
    return run_sql(data_dir, usable(source)).to_pandas()


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def log_losses(margins: np.ndarray, labels: pd.Series) -> np.ndarray:
    return np.logaddexp(0, margins * (1 - 2 * labels.to_numpy()))


def auc(scores: np.ndarray, labels: pd.Series) -> float:
    """Compute ROC AUC by comparing every positive (defaulted) score with every negative (repaid) score."""
    return float(
        (
            np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean()
            + 1
        )
        / 2
    )


def _encode_features(
    loans: pd.DataFrame, vocabulary: dict[str, list[str]], without: Collection[str]
) -> dict:
    features = {}
    for name in (name for name in MODEL_FEATURES if name not in without):
        if name in ONE_HOT_FIELDS:
            features |= {
                (name, category): loans[name] == category
                for category in vocabulary[name][:-1]
            }
        elif name in INDEXED_FIELDS:
            features[name, None] = [
                [*vocabulary[name], value].index(value) for value in loans[name]
            ]
        else:
            features[name, None] = loans[name]
    return features


@dataclass
class ReferenceModel:
    vocabulary: dict[str, list[str]]
    without: Collection[str]
    slots: list[tuple]
    means: np.ndarray
    scales: np.ndarray
    theta: np.ndarray
    log_loss: float
    objective: float

    def margins(self, loans: pd.DataFrame) -> np.ndarray:
        feature_matrix = np.array(
            list(_encode_features(loans, self.vocabulary, self.without).values()), float
        ).T
        return self.theta[0] + (
            (feature_matrix - self.means) * self.scales * self.theta[1:]
        ).sum(axis=1)

    def coefficients(self) -> np.ndarray:
        """Return the intercept followed by the coefficients, on the original feature scale."""
        coefficients = self.theta[1:] * self.scales
        return np.r_[self.theta[0] - coefficients @ self.means, coefficients]


def fit_elastic_net(
    loans: pd.DataFrame,
    penalty: float = 0.01,
    l1_ratio: float = 0.8,
    without: Collection[str] = (),
    balanced: bool = False,
) -> ReferenceModel:
    """Fit elastic net logistic regression by accelerated proximal gradient, a solver the library doesn't use."""
    vocabulary = {
        name: [value for value, _ in Counter(sorted(loans[name])).most_common()]
        for name in CATEGORY_FIELDS
    }
    features = _encode_features(loans, vocabulary, without)
    feature_matrix = np.array(list(features.values()), float).T
    labels = loans.target.to_numpy()
    n = len(loans)
    weights = 0.5 / np.bincount(labels)[labels] if balanced else np.full(n, 1 / n)

    means = weights @ feature_matrix
    stddevs = np.sqrt(weights @ (feature_matrix - means) ** 2 * n / (n - 1))
    scales = 1 / np.where(np.ptp(feature_matrix, axis=0) > 0, stddevs, np.inf)
    x = np.c_[np.ones(n), (feature_matrix - means) * scales]
    penalty_mask = np.r_[0, np.ones(len(features))]
    l1 = penalty * l1_ratio * penalty_mask
    l2 = penalty * (1 - l1_ratio) * penalty_mask

    step = 4 / np.linalg.eigvalsh(x.T * weights @ x)[-1]
    theta = lookahead = np.zeros(len(penalty_mask))
    momentum_steps, max_delta = 0, np.inf
    while max_delta > 1e-12:
        prox_input = lookahead - step * (
            (weights * (sigmoid(x @ lookahead) - labels)) @ x
        )
        next_theta = (
            np.sign(prox_input)
            * np.maximum(np.abs(prox_input) - step * l1, 0)
            / (1 + step * l2)
        )
        max_delta = np.abs(next_theta - lookahead).max()
        momentum_steps = (
            0
            if (lookahead - next_theta) @ (next_theta - theta) > 0
            else momentum_steps + 1
        )
        theta, lookahead = next_theta, next_theta + momentum_steps / (
            momentum_steps + 3
        ) * (next_theta - theta)

    log_loss = float(weights @ log_losses(x @ theta, loans.target))
    objective = float(log_loss + l1 @ np.abs(theta) + l2 @ theta**2 / 2)
    return ReferenceModel(
        vocabulary, without, list(features), means, scales, theta, log_loss, objective
    )


def assert_ridge_optimum(
    features: np.ndarray, labels: pd.Series, coefficients: np.ndarray
) -> tuple[float, float]:
    """Assert that the ridge objective's gradient is near zero, and return the intercept and mean log loss.

    The objective is the total log loss plus half the sum of squared coefficients.
    """
    margins = features @ coefficients
    low = -1e3
    high = 1e3
    for _ in range(100):
        intercept = (low + high) / 2
        residuals = sigmoid(intercept + margins) - labels.to_numpy()
        low, high = (low, intercept) if residuals.sum() > 0 else (intercept, high)
    gradient = residuals @ features + coefficients
    assert np.all(
        np.abs(gradient) <= 1e-7 * (1 + np.abs(features).sum(axis=0))
    ), gradient
    return intercept, float(log_losses(intercept + margins, labels).mean())
