"""Proximal Newton solver for an elastic-net objective (Friedman, Hastie and Tibshirani, 2010).

The solver is the inexpensive part of training: it uses only aggregates, never individual loans. With
second-order information, a fit converges in about six passes over the data, versus 30 to 200 for a gradient method.
"""

import math
from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np

from lendscope.models.settings import FitSettings, ConvergenceError

# Convergence is quadratic, so after a step this small the remaining error is roughly its square.
_FINAL_STEP = 1e-4
_ROUNDING = 1e-12
# Working sets up to this size use direct linear solves; larger ones use only Hessian-vector products.
MAX_DIRECT_SLOTS = 256
# Limit on Hessian-vector products per step. At the limit, the inexact step is used and the next pass refines it.
_PRODUCTS_PER_STEP = 5_000


class HessianOperator(NamedTuple):
    """A matrix-free Hessian, represented by its matrix-vector product and its diagonal."""

    times: Callable[[np.ndarray], np.ndarray]
    diagonal: np.ndarray

    def within(self, indices: np.ndarray, factor: float = 1.0) -> Self:
        """Restrict the operator to the rows and columns at ``indices`` and scale it by ``factor``."""

        def matvec(vector: np.ndarray) -> np.ndarray:
            padded = np.zeros(len(self.diagonal))
            padded[indices] = vector
            return self.times(padded)[indices] * factor

        return type(self)(matvec, self.diagonal[indices] * factor)

    def plus(self, other: Self) -> Self:
        """Return the sum of the two operators."""
        return type(self)(
            lambda vector: self.times(vector) + other.times(vector),
            self.diagonal + other.diagonal,
        )

    def matrix(self, indices: np.ndarray) -> np.ndarray:
        """Materialise the rows and columns at ``indices`` as a dense matrix."""
        return np.array(list(map(self.within(indices).times, np.eye(len(indices)))))


class LossEvaluation(NamedTuple):
    """The weighted log-loss, its full gradient and its Hessian over the working set."""

    loss: float
    gradient: np.ndarray
    curvature: HessianOperator

    def plus(self, other: Self) -> Self:
        """Sum the losses, gradients and Hessians of two evaluations."""
        return type(self)(
            self.loss + other.loss,
            self.gradient + other.gradient,
            self.curvature.plus(other.curvature),
        )

    def averaged(self, n: int, working_set: np.ndarray) -> Self:
        """Convert sums over ``n`` rows to means and restrict the full Hessian to ``working_set``."""
        return type(self)(
            self.loss / n, self.gradient / n, self.curvature.within(working_set, 1 / n)
        )


def _minimise_directly(
    hessian: np.ndarray, rhs: np.ndarray, l1: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Minimise ``x'Hx / 2 - rhs'x + sum(l1 * |x|)``.

    Each iteration estimates the signs with a coordinate descent sweep, solves the linear system on the
    active set, and moves towards that solution until a penalised coefficient would change sign.
    """
    x = start.copy()
    for _ in range(20 * len(x)):
        x_prev = x.copy()
        for j, row in enumerate(hessian):
            partial_residual = rhs[j] - row @ x + row[j] * x[j]
            x[j] = (
                math.copysign(max(abs(partial_residual) - l1[j], 0), partial_residual)
                / row[j]
            )
        if np.abs(x - x_prev).max() < 1e-10:
            break
        active = np.flatnonzero(x)
        current = x[active]
        solution = np.linalg.solve(
            hessian[np.ix_(active, active)], rhs[active] - l1[active] * np.sign(current)
        )
        sign_flips = (solution * current < 0) & (l1[active] > 0)
        x[active] += np.min(
            current[sign_flips] / (current - solution)[sign_flips], initial=1
        ) * (solution - current)
    return x + 0.0


def _minimise_proximal_gradient(
    hessian: HessianOperator, rhs: np.ndarray, l1: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Minimise ``x'Hx / 2 - rhs'x + sum(l1 * |x|)`` without materialising the Hessian.

    Uses accelerated proximal gradient steps with adaptive restarts (O'Donoghue and Candès, 2015).
    """
    lipschitz, momentum = hessian.diagonal, 1.0
    x = y = start
    hess_x = hess_y = hessian.times(start)
    for _ in range(_PRODUCTS_PER_STEP):
        unthresholded = y + (rhs - hess_y) / lipschitz
        x_next = np.sign(unthresholded) * np.maximum(
            np.abs(unthresholded) - l1 / lipschitz, 0
        )
        step = x_next - y
        hess_x_next = hessian.times(x_next)
        if np.abs(step).max() < 1e-11:
            break
        if step @ (hess_x_next - hess_y) > lipschitz @ step**2:
            lipschitz = 2 * lipschitz
            continue
        if lipschitz @ (step * (x_next - x)) < 0:
            momentum = 1.0
        momentum_next = (1 + math.sqrt(1 + 4 * momentum**2)) / 2
        beta = (momentum - 1) / momentum_next
        y = x_next + beta * (x_next - x)
        hess_y = hess_x_next + beta * (hess_x_next - hess_x)
        x = x_next
        hess_x = hess_x_next
        momentum = momentum_next
    return x + 0.0


class NewtonSolver:
    """Proximal Newton solver for one model. Evaluate the loss at ``theta`` and call ``advance`` until ``done``."""

    def __init__(
        self, start: np.ndarray, settings: FitSettings, allowed_mask: np.ndarray
    ) -> None:
        penalised = np.arange(len(start)) > 0
        self._l1 = penalised * settings.penalty * settings.l1_share
        self._l2 = penalised * settings.penalty * (1 - settings.l1_share)
        self._allowed = allowed_mask
        self._passes_left = settings.max_iterations
        self._accepted = start
        self.theta = start
        self.working = np.flatnonzero(~penalised | (start != 0))
        self.log_loss = self.objective = math.inf
        self.converged = False

    @property
    def done(self) -> bool:
        """Whether the solver has converged or reached the iteration limit."""
        return self.converged or self._passes_left < 0

    def optimum(self) -> np.ndarray:
        """Return the fitted coefficients, or raise ``ConvergenceError`` if the solver has not converged."""
        if not self.converged:
            raise ConvergenceError(
                "A fit stopped short of its optimum; raise max_iterations or the penalty."
            )
        return self.theta

    def _penalty(self, theta: np.ndarray) -> float:
        return self._l1 @ np.abs(theta) + self._l2 @ theta**2 / 2

    def advance(self, evaluation: LossEvaluation) -> None:
        """Take a Newton step from ``theta``, or backtrack halfway if the last step increased the objective."""
        self._passes_left -= 1
        objective = evaluation.loss + self._penalty(self.theta)
        if objective <= self.objective + _ROUNDING:
            self._accepted, self.log_loss, self.objective = (
                self.theta,
                evaluation.loss,
                objective,
            )
            self._step(evaluation)
        else:
            self.theta = (self.theta + self._accepted) / 2

    def _step(self, evaluation: LossEvaluation) -> None:
        working_set = self.working
        coefs = self.theta[self.working]
        gradient = evaluation.gradient[working_set]
        # A small damping term keeps the system non-singular when slots are collinear and there is no L2 penalty.
        damping, hessian = 1e-10, evaluation.curvature
        ridge = self._l2[working_set] + damping
        regularised_hessian = hessian.plus(
            HessianOperator(lambda vector: ridge * vector, ridge)
        )
        subproblem = (
            hessian.times(coefs) + damping * coefs - gradient,
            self._l1[working_set],
            coefs,
        )
        if len(working_set) <= MAX_DIRECT_SLOTS:
            new_coefs = _minimise_directly(
                regularised_hessian.matrix(np.arange(len(working_set))), *subproblem
            )
        else:
            new_coefs = _minimise_proximal_gradient(regularised_hessian, *subproblem)
        self.theta = np.zeros(len(self.theta))
        self.theta[working_set] = new_coefs

        # KKT condition: a zero coefficient is optimal if and only if its absolute gradient is at most its L1 penalty.
        # Slots near or above that bound join the working set, so the Hessian includes them from the next pass on.
        abs_grad = np.abs(evaluation.gradient) * self._allowed
        abs_grad[working_set] = 0
        step = new_coefs - coefs
        self.converged = bool(
            np.abs(step).max() < _FINAL_STEP
            and np.all(abs_grad <= self._l1 + _ROUNDING)
        )
        if self.converged:
            self.log_loss += gradient @ step + step @ hessian.times(step) / 2
            self.objective = self.log_loss + self._penalty(self.theta)
        self.working = np.union1d(
            working_set, np.flatnonzero(abs_grad > 0.7 * self._l1)
        )
