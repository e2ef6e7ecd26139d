"""Reports that train the loan default model to convergence, evaluate and tune it, and score applications."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.jobs.refresh import refresh_model
from lendscope.jobs.scoring import score_applications, train_and_save
from lendscope.models import studies
from lendscope.models.per_group import fit_per_group
from lendscope.models.pipeline import fit_boosted_trees
from lendscope.models.store import save_model
from lendscope.models.trainer import ModelSpec, fit_model
from lendscope.operators.loans import prepare_training_rows
from lendscope.sources.scratch import create_scratch_folder, checkpoint_to_parquet
from lendscope.sources.tables import read_table, read_tables

_SCORED_LOAN = ("loan_id", "label", "probability", "prediction")


def _read_training_rows(
    spark: SparkSession, tables: str, spread: bool = True
) -> DataFrame:
    return prepare_training_rows(read_table(spark, tables, "loan_history", spread))


def model_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """Return the converged model's named coefficients, with the odds ratio per standard deviation of each slot."""
    fit = fit_model(_read_training_rows(spark, tables))
    return fit.scorecard().coefficient_table(spark, odds_ratio=np.exp(fit.theta))


def penalty_path(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the regularisation path from the default penalty down, showing when features enter and the gain in fit."""
    return studies.regularisation_path(
        _read_training_rows(spark, tables), [0.3, 0.1, 0.03, 0.01, 0.003, 0.001]
    )


def feature_group_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Measure each feature group's importance by ablation, refitting the model without it."""
    return studies.ablate_feature_groups(_read_training_rows(spark, tables))


def holdout_evaluation(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the model's metrics on the holdout and training sets."""
    subset_metrics = studies.evaluate_holdout(_read_training_rows(spark, tables))
    return subset_metrics.select(
        "subset", "n", "defaults", "log_loss", "accuracy", "auc"
    )


def backtest_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Run an out-of-time backtest: for each year, train on all earlier loans and evaluate on that year's loans."""
    return studies.backtest(_read_training_rows(spark, tables)).select(
        "test_year",
        "n_train",
        F.col("n").alias("n_test"),
        "default_rate",
        "mean_probability",
        "log_loss",
        "auc",
    )


def cross_validate_penalty(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compare penalties and L1 ratios by three-fold cross-validation, then refit and save the best model."""
    tuning = studies.cross_validate(
        _read_training_rows(spark, tables), [0.3, 0.03, 0.003], [0.2, 0.8]
    )
    save_model(
        spark, tuning.best_model, output or create_scratch_folder(spark, "model")
    )
    return tuning.results


def class_weighted_model(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a model with balanced class weights, so that it predicts defaults, and score the training rows."""
    loans = _read_training_rows(spark, tables)
    return (
        fit_model(loans, ModelSpec(balanced=True))
        .scorecard()
        .score_usable(loans)
        .select(*_SCORED_LOAN)
    )


def tree_challenger(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train and save boosted trees as a non-linear challenger to the logistic model, then score the holdout set."""
    loans = _read_training_rows(spark, tables)
    tree_model = fit_boosted_trees(loans.where(~studies.is_held_out()))
    save_model(spark, tree_model, output or create_scratch_folder(spark, "model"))
    return tree_model.score_usable(loans.where(studies.is_held_out())).select(
        *_SCORED_LOAN
    )


def branch_models(spark: SparkSession, tables: str) -> DataFrame:
    """Fit one model per branch and return its odds ratios for age, payment burden and job tenure."""
    features_by_alias = {
        "odds_age": "age",
        "odds_annuity": "annuity_income_percent",
        "odds_employed": "days_employed_percent",
    }
    loans = checkpoint_to_parquet(
        _read_training_rows(spark, tables, spread=False).select(
            "branch_id", "label", *features_by_alias.values()
        )
    )
    return fit_per_group(loans, "branch_id", list(features_by_alias.values())).select(
        "branch_id",
        "n",
        "defaults",
        *(
            F.exp(F.get("coefficients", index)).alias(name)
            for index, name in enumerate(features_by_alias)
        ),
        "log_loss",
    )


def score_with_saved_model(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train, save and reload a model, then score the latest version of each application."""
    model_folder = output or create_scratch_folder(spark, "model")
    train_and_save(read_table(spark, tables, "loan_history", spread=True), model_folder)
    return score_applications(
        read_table(spark, tables, "application_feed"), model_folder
    )


def retrain_and_promote(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Retrain on the merged outcomes, compare with the stored models on the holdout set and promote the best."""
    history = read_table(spark, tables, "loan_history", spread=True)
    refresh_inputs = read_tables(
        spark, tables, "application_feed", "loan_outcomes", "model_terms"
    )
    return refresh_model(
        history, *refresh_inputs, output or create_scratch_folder(spark, "refresh")
    )
