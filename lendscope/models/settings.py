"""Hyperparameters, errors and warnings for model training."""

from dataclasses import dataclass


@dataclass(frozen=True)
class FitSettings:
    """Hyperparameters of an elastic-net logistic regression.

    The fit minimises mean log-loss plus ``penalty * (l1_share * sum|b| + (1 - l1_share) / 2 * sum b^2)``,
    where each b is a coefficient times its slot's standard deviation. The intercept is not penalised.
    """

    penalty: float = 0.3
    l1_share: float = 0.8
    max_iterations: int = 10

    def __post_init__(self) -> None:
        if not (
            self.penalty >= 0 and 0 <= self.l1_share <= 1 and self.max_iterations > 0
        ):
            raise ValueError(
                f"Expected penalty >= 0, l1_share in [0, 1] and max_iterations > 0: {self}"
            )


def convergence_settings(penalty: float = 0.01, l1_share: float = 0.8) -> FitSettings:
    """Return settings with enough iterations to converge and, by default, weak regularisation.

    A feature enters the model only if its correlation with the label, times the label's standard
    deviation, exceeds ``penalty * l1_share``. Almost none do under the default ``FitSettings``.
    """
    return FitSettings(penalty, l1_share, max_iterations=200)


class MissingLabel(ValueError):
    """The training data does not contain both repaid and defaulted loans."""


class ConstantModelWarning(UserWarning):
    """Every coefficient is zero, so the model gives every loan the same probability."""


class ConvergenceError(RuntimeError):
    """A fit reached its iteration limit without converging, so no model was produced."""


def require_both_labels(n_repaid: int, n_defaulted: int) -> None:
    """Raise ``MissingLabel`` unless both classes are present."""
    if not (n_repaid and n_defaulted):
        raise MissingLabel(
            f"Training needs both labels, but the usable rows hold {n_repaid} repaid (0) "
            f"and {n_defaulted} defaulted (1) loans."
        )
