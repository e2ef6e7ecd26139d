"""Fit one small logistic regression per group, for any number of groups of any size.

Each fit minimises the group's summed log-loss plus half the sum of its squared coefficients; the
intercept is not penalised. All groups use the same damped Newton method. Small groups are fitted
within a task, thousands at a time. Large groups stay distributed, and Spark aggregates the loss,
gradient and Hessian for each step.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.numeric import sum_columns, clamp
from lendscope.functions.scores import margin_log_loss, sigmoid
from lendscope.models.design import logistic_terms
from lendscope.models.settings import ConvergenceError

MAX_TASK_ROWS = 100_000
# A large group must also exceed total_rows / MAX_LARGE_GROUPS rows, which bounds the number of large groups.
MAX_LARGE_GROUPS = 500_000
# Typical groups converge in about six steps. An outlier adds about five more per order of magnitude.
_MAX_STEPS = 2_000
# An input this large saturates the probability for any non-negligible coefficient, and its square won't overflow.
_MAX_INPUT_MAGNITUDE = 1e100
# A group has converged when a step changes no row's log-odds by more than roughly this amount.
_STEP_TOLERANCE = 1e-4


class _GroupLossStats(NamedTuple):
    """Per-group loss, gradient and Hessian at given parameters, and each input's maximum magnitude (``reach``)."""

    loss: np.ndarray
    gradient: np.ndarray
    hessian: np.ndarray
    reach: np.ndarray


def _minimise(
    groups: pa.Table,
    n_params: int,
    evaluate_loss: Callable[[np.ndarray, np.ndarray], _GroupLossStats],
) -> pa.Table:
    """Append the fitted parameters (``b0``, ``b1``, ...) and ``loss`` to groups with ``n`` and ``defaults`` columns.

    ``evaluate_loss`` receives the indices of the unconverged groups and one parameter vector for each.
    """
    n = groups["n"].to_numpy()
    defaults = groups["defaults"].to_numpy()
    ridge = np.r_[0.0, np.ones(n_params - 1)]
    theta = np.outer(np.log(defaults / (n - defaults)), 1 - ridge)
    best_theta = theta.copy()
    best_objective = np.full(len(n), np.inf)
    loss = np.zeros(len(n))
    is_active = np.ones(len(n), bool)

    for _ in range(_MAX_STEPS):
        active_idx = np.flatnonzero(is_active)
        if not active_idx.size:
            break
        stats = evaluate_loss(active_idx, theta[active_idx])
        objective = stats.loss + theta[active_idx] ** 2 @ ridge / 2
        improved = objective <= best_objective[active_idx] * (1 + 1e-10)
        rejected_idx = active_idx[~improved]
        accepted_idx = active_idx[improved]
        theta[rejected_idx] = (theta[rejected_idx] + best_theta[rejected_idx]) / 2

        stats = _GroupLossStats(*(values[improved] for values in stats))
        best_theta[accepted_idx], best_objective[accepted_idx] = (
            theta[accepted_idx],
            objective[improved],
        )
        hessian = stats.hessian.reshape(-1, n_params, n_params)
        hessian = hessian + np.eye(n_params) * (ridge + 1e-13 * (1 + hessian))
        step = np.linalg.solve(
            hessian, (stats.gradient + ridge * theta[accepted_idx])[..., None]
        )[..., 0]
        theta[accepted_idx] -= step
        loss[accepted_idx] = stats.loss - (stats.gradient * step).sum(axis=1)
        converged = (np.abs(step) * stats.reach <= _STEP_TOLERANCE) | (
            np.abs(step) <= 1e-10 * np.abs(theta[accepted_idx])
        )
        is_active[accepted_idx] = ~converged.all(axis=1)

    if is_active.any():
        raise ConvergenceError(
            f"No optimum was reached for the groups {groups['key'].filter(is_active).to_pylist()}."
        )
    for name, values in {**_coefficient_columns(theta), "loss": loss}.items():
        groups = groups.append_column(name, pa.array(values))
    return groups


def _coefficient_columns(theta: np.ndarray) -> dict[str, np.ndarray]:
    return {f"b{i}": values for i, values in enumerate(theta.T)}


def _fit_in_task(rows: pa.Table) -> pa.Table:
    """Fit a hash bucket of complete groups in memory, aggregating each step over runs of equal keys."""
    rows = rows.sort_by("key")
    runs = pc.run_end_encode(rows["key"].combine_chunks(), run_end_type=pa.int64())
    n = np.diff(runs.run_ends, prepend=0)
    labels = rows["label"].to_numpy().astype(np.int64)
    defaults = np.add.reduceat(labels, np.cumsum(n) - n)
    trainable_idx = np.flatnonzero((defaults > 0) & (defaults < n))
    inputs = np.array(
        [np.ones(len(labels)), *rows.drop_columns(["key", "label", "bundle"]).columns]
    )

    def evaluate_loss(active_idx: np.ndarray, theta: np.ndarray) -> _GroupLossStats:
        mask = np.isin(np.arange(len(n)), trainable_idx[active_idx])
        sizes = n[mask]
        x = inputs.compress(np.repeat(mask, n), axis=1)
        y = labels[np.repeat(mask, n)]
        offsets = np.cumsum(sizes) - sizes
        losses, residuals, curvatures = logistic_terms(
            (x * np.repeat(theta.T, sizes, axis=1)).sum(axis=0), y
        )
        weighted = x * curvatures
        return _GroupLossStats(
            np.add.reduceat(losses, offsets),
            np.add.reduceat(x * residuals, offsets, axis=1).T,
            np.vstack(
                [np.add.reduceat(weighted * values, offsets, axis=1) for values in x]
            ).T,
            np.maximum.reduceat(np.abs(x), offsets, axis=1).T,
        )

    return _minimise(
        pa.table({"key": runs.values, "n": n, "defaults": defaults}).take(
            trainable_idx
        ),
        len(inputs),
        evaluate_loss,
    )


def _fit_distributed(
    rows: DataFrame, groups: pa.Table, features: Sequence[str]
) -> DataFrame:
    """Fit the large ``groups``. Each step broadcasts the parameters and collects one aggregated row per group."""
    spark = rows.sparkSession
    p = F.col("p")
    q = F.col("q")
    inputs = [F.lit(1.0), *map(F.col, features)]
    margin = sum_columns(F.col(f"b{i}") * x for i, x in enumerate(inputs))
    residual = F.when(F.col("label") == 1, -q).otherwise(p)
    weight = p * q
    aggregates = [
        F.sum(margin_log_loss("margin", "label")).alias("loss"),
        F.array(*(F.sum(residual * x) for x in inputs)).alias("gradient"),
        F.array(*(F.sum(weight * (x * y)) for x in inputs for y in inputs)).alias(
            "hessian"
        ),
        F.array(*(F.max(F.abs(x)) for x in inputs)).alias("reach"),
    ]

    def evaluate_loss(active_idx: np.ndarray, theta: np.ndarray) -> _GroupLossStats:
        params = pa.table(
            {
                "key": groups["key"].take(active_idx),
                "place": active_idx,
                **_coefficient_columns(theta),
            }
        )
        scored = rows.join(
            F.broadcast(spark.createDataFrame(params)), "key"
        ).withColumn("margin", margin)
        scored = scored.withColumns(
            {"p": sigmoid("margin"), "q": sigmoid(-F.col("margin"))}
        )
        stats = scored.groupBy("place").agg(*aggregates).toArrow().sort_by("place")
        return _GroupLossStats(
            *(np.stack(stats[name].to_numpy()) for name in _GroupLossStats._fields)
        )

    return spark.createDataFrame(_minimise(groups, len(inputs), evaluate_loss))


def fit_per_group(
    rows: DataFrame,
    key: str,
    features: Sequence[str],
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Fit a logistic regression for each non-null ``key`` that has both labels.

    Returns ``n``, ``defaults``, ``intercept``, ``coefficients`` and ``log_loss`` per key.
    ``rows`` must have a 0/1 ``label`` and finite ``features``, and is scanned more than once. If a
    group fails to converge, the job fails with an error that names it.
    """
    spark = rows.sparkSession
    indices = range(1, len(features) + 1)
    input_cols = [f"x{i}" for i in indices]
    coefficient_cols = [f"b{i}" for i in indices]
    clamped = (
        clamp(
            F.col(feature).cast("double"), -_MAX_INPUT_MAGNITUDE, _MAX_INPUT_MAGNITUDE
        )
        for feature in features
    )
    inputs = (value.alias(name) for value, name in zip(clamped, input_cols))
    rows = rows.where(F.isnotnull(key)).select(
        F.col(key).alias("key"), "label", *inputs
    )

    groups = rows.groupBy("key").agg(
        F.count("*").alias("n"), F.sum("label").alias("defaults")
    )
    total_rows = rows.count()
    large_groups = groups.where(
        F.col("n") > max(max_task_rows, total_rows // MAX_LARGE_GROUPS)
    ).toArrow()

    n_buckets = max(
        4 * spark.sparkContext.defaultParallelism, total_rows // max_task_rows
    )
    double_fields = ", ".join(
        f"{name} DOUBLE" for name in ("b0", *coefficient_cols, "loss")
    )
    fits = (
        rows.join(F.broadcast(spark.createDataFrame(large_groups)), "key", "left_anti")
        .withColumn("bundle", F.pmod(F.xxhash64("key"), F.lit(n_buckets)))
        .groupBy("bundle")
        .applyInArrow(
            _fit_in_task,
            f"key {rows.dtypes[0][1]}, n BIGINT, defaults BIGINT, {double_fields}",
        )
    )
    trainable_groups = large_groups.filter(
        (pc.field("defaults") > 0) & (pc.field("defaults") < pc.field("n"))
    )
    if trainable_groups.num_rows:
        fits = fits.unionByName(_fit_distributed(rows, trainable_groups, input_cols))

    return fits.select(
        F.col("key").alias(key),
        "n",
        "defaults",
        F.col("b0").alias("intercept"),
        F.array(*coefficient_cols).alias("coefficients"),
        (F.col("loss") / F.col("n")).alias("log_loss"),
    )
