"""Holdout evaluation, backtesting, ablation and hyperparameter tuning for the loan default model.

All functions take engineered, scorable loans, as returned by ``operators.loans.prepare_training_rows``.
"""

from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.scores import margin_log_loss, predict, sigmoid
from lendscope.models.scorecard import Scorecard
from lendscope.models.settings import convergence_settings
from lendscope.models.slots import get_feature_slots
from lendscope.models.trainer import ModelSpec, fit_model, trainer_for
from lendscope.operators import ranking
from lendscope.schema import CATEGORY_FIELDS, DOCUMENT_FIELDS, RATIOS
from lendscope.sources.tables import create_local_dataframe

FEATURE_GROUPS = {
    "none": (),
    "ratios": tuple(RATIOS),
    "age": ("age", "age_bucket"),
    "employment": ("days_employed", "days_employed_anom", "days_employed_percent"),
    "documents": DOCUMENT_FIELDS,
    "categories": CATEGORY_FIELDS,
}


def is_held_out() -> Column:
    """Return whether a loan is in the 20% holdout set. The split is deterministic by ``loan_id``."""
    return F.col("loan_id") % 5 == 0


def evaluate_by_group(rows: DataFrame, group: Column, margin: Column) -> DataFrame:
    """Compute prediction and ranking metrics for the log-odds ``margin``, grouped by the named column ``group``."""
    scored = rows.select(group, "label", margin.alias("margin")).withColumn(
        "probability", sigmoid("margin")
    )
    keys = scored.columns[:1]
    thresholds = ranking.build_threshold_table(
        scored,
        keys,
        F.sum("probability").alias("expected"),
        F.sum(margin_log_loss("margin", "label")).alias("loss"),
        F.count_if(predict("probability") == F.col("label")).alias("right"),
    )
    n = F.sum(F.col("defaults") + F.col("repaid"))
    return thresholds.groupBy(*keys).agg(
        *ranking.threshold_count_aggs(),
        (F.sum("defaults") / n).alias("default_rate"),
        (F.sum("expected") / n).alias("mean_probability"),
        (F.sum("loss") / n).alias("log_loss"),
        (F.sum("right") / n).alias("accuracy"),
        ranking.auc().alias("auc"),
    )


def evaluate_holdout(rows: DataFrame) -> DataFrame:
    """Fit on the training split and return ``evaluate_by_group`` metrics per ``subset`` ('train' and 'test')."""
    model = fit_model(rows.where(~is_held_out())).scorecard()
    return evaluate_by_group(
        rows,
        F.when(is_held_out(), "test").otherwise("train").alias("subset"),
        model.margin(),
    )


def backtest(rows: DataFrame, time_col: str = "applied_at") -> DataFrame:
    """For each ``test_year``, evaluate a model fitted on the ``n_train`` loans from earlier years."""
    dated = rows.where(F.isnotnull(time_col)).withColumn("test_year", F.year(time_col))
    year = F.col("test_year")
    with trainer_for(dated, year) as trainer:
        years = trainer.summary.parts.tolist()
        splits = {test_year: tuple(years[:i]) for i, test_year in enumerate(years)}
        splits = {
            test_year: train_years
            for test_year, train_years in splits.items()
            if all(trainer.label_counts(train_years))
        }
        fits = dict(
            zip(
                splits,
                trainer.fit(
                    [ModelSpec(parts=train_years) for train_years in splits.values()]
                ),
            )
        )

    def lookup_by_year(values: Mapping[int, Column | int], data_type: str) -> Column:
        return F.coalesce(
            F.lit(None).cast(data_type),
            *(F.when(year == test_year, v) for test_year, v in values.items()),
        )

    margin = lookup_by_year(
        {test_year: fit.scorecard().margin() for test_year, fit in fits.items()},
        "double",
    )
    n_train = lookup_by_year(
        {test_year: fit.n for test_year, fit in fits.items()}, "bigint"
    )
    return evaluate_by_group(
        dated.where(year.isin(list(fits))), year, margin
    ).withColumn("n_train", n_train)


def regularisation_path(rows: DataFrame, penalties: Sequence[float]) -> DataFrame:
    """Return the minimum objective, its log-loss term and the number of non-zero coefficients for each penalty."""
    with trainer_for(rows) as trainer:
        fits = trainer.fit(
            [ModelSpec(convergence_settings(penalty)) for penalty in penalties]
        )
    results = [
        (penalty, fit.n, fit.objective, fit.log_loss, np.count_nonzero(fit.theta[1:]))
        for penalty, fit in zip(penalties, fits)
    ]
    schema = "penalty DOUBLE, n BIGINT, objective DOUBLE, log_loss DOUBLE, n_active INT"
    return create_local_dataframe(rows.sparkSession, results, schema)


def ablate_feature_groups(
    rows: DataFrame, groups: Mapping[str, tuple[str, ...]] = FEATURE_GROUPS
) -> DataFrame:
    """Refit the model without each feature group in turn and report the objective and log-loss."""
    with trainer_for(rows) as trainer:
        fits = trainer.fit(
            [ModelSpec(without=features) for features in groups.values()]
        )
    results = []
    for (name, features), fit in zip(groups.items(), fits):
        n_slots = sum(
            slot.feature not in features
            for slot in get_feature_slots(fit.design.vocabulary)
        )
        results.append((name, fit.n, n_slots, fit.objective, fit.log_loss))
    schema = "left_out STRING, n BIGINT, n_slots INT, objective DOUBLE, log_loss DOUBLE"
    return create_local_dataframe(rows.sparkSession, results, schema)


class TuningResult(NamedTuple):
    """Validation log-loss for each hyperparameter combination, and the best model refitted on all rows."""

    results: DataFrame
    best_model: Scorecard


def cross_validate(
    rows: DataFrame,
    penalties: Sequence[float],
    l1_shares: Sequence[float],
    n_folds: int = 3,
) -> TuningResult:
    """Grid-search penalties and L1 ratios, with folds assigned by ``loan_id``. Ties go to the simpler model."""
    grid = list(product(penalties, l1_shares))
    trials = list(product(grid, range(n_folds)))
    with trainer_for(rows, F.pmod("loan_id", F.lit(n_folds))) as trainer:
        specs = [
            ModelSpec(
                convergence_settings(*params),
                tuple(
                    train_fold for train_fold in range(n_folds) if train_fold != fold
                ),
            )
            for params, fold in trials
        ]
        fold_losses = trainer.log_losses(
            [(fit, [fold]) for fit, (_, fold) in zip(trainer.fit(specs), trials)]
        )
        fold_sizes = [sum(trainer.label_counts([fold])) for fold in range(n_folds)]
        losses = dict(
            zip(
                grid,
                np.average(
                    np.reshape(fold_losses, (len(grid), n_folds)),
                    axis=1,
                    weights=fold_sizes,
                ),
            )
        )
        best_params = max(grid, key=lambda params: (-losses[params], params))
        (best_fit,) = trainer.fit([ModelSpec(convergence_settings(*best_params))])

    results = [
        (*params, best_fit.n, losses[params], params == best_params) for params in grid
    ]
    schema = (
        "penalty DOUBLE, l1_share DOUBLE, n BIGINT, log_loss DOUBLE, is_best BOOLEAN"
    )
    return TuningResult(
        create_local_dataframe(rows.sparkSession, results, schema), best_fit.scorecard()
    )
