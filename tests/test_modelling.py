"""Test the modelling reports against brute-force reference fits on edge case data."""

import random

import numpy as np
import pytest

from lendscope.models.settings import MissingLabel
from lendscope.models.store import load_model
from lendscope.plans import modelling, scorers
from lendscope.plans.common_sql import (
    LATEST_APPLICATIONS,
    LABELLED_SCORES,
    stored_score_ctes,
    usable,
)
from lendscope.plans.scoring_sql import MERGED_LOANS
from lendscope.schema import CATEGORY_FIELDS, DOCUMENT_FIELDS, RATIOS
from tests import made_up
from tests.brute_force import (
    assert_ridge_optimum,
    auc,
    fit_elastic_net,
    log_losses,
    sigmoid,
    load_usable_loans,
)
from tests.comparing import assert_same_rows, collect_rows, run_sql

CONVERGENCE_TOLERANCE = 1e-6


@pytest.fixture(scope="module")
def loans(awkward):
    return load_usable_loans(awkward)


def make_score_rows(margins: np.ndarray, *columns) -> list[tuple]:
    return list(
        zip(*columns, sigmoid(margins).tolist(), (margins > 0).astype(int).tolist())
    )


@pytest.mark.parametrize("data", ["tiny", "awkward"])
def test_coefficients_match_reference(spark, request, data):
    tables = request.getfixturevalue(data)
    model = fit_elastic_net(load_usable_loans(tables))
    slots = [("intercept", None), *model.slots]
    expected = zip(
        range(-1, len(slots)), *zip(*slots), model.coefficients(), np.exp(model.theta)
    )
    assert np.count_nonzero(model.theta) > 5
    assert_same_rows(
        collect_rows(modelling.model_coefficients(spark, tables)), expected, 1e-5
    )


def test_regularisation_path_matches_reference(spark, awkward, loans):
    models = {
        penalty: fit_elastic_net(loans, penalty)
        for penalty in (0.3, 0.1, 0.03, 0.01, 0.003, 0.001)
    }
    expected = [
        (
            penalty,
            len(loans),
            model.objective,
            model.log_loss,
            int(np.count_nonzero(model.theta[1:])),
        )
        for penalty, model in models.items()
    ]
    assert_same_rows(
        collect_rows(modelling.penalty_path(spark, awkward)),
        expected,
        CONVERGENCE_TOLERANCE,
    )


def test_feature_group_importance_matches_reference(spark, awkward, loans):
    groups = {
        "none": (),
        "ratios": RATIOS,
        "age": ("age", "age_bucket"),
        "employment": ("days_employed", "days_employed_anom", "days_employed_percent"),
        "documents": DOCUMENT_FIELDS,
        "categories": CATEGORY_FIELDS,
    }
    models = {
        name: fit_elastic_net(loans, without=features)
        for name, features in groups.items()
    }
    expected = [
        (name, len(loans), len(m.slots), m.objective, m.log_loss)
        for name, m in models.items()
    ]
    assert_same_rows(
        collect_rows(modelling.feature_group_importance(spark, awkward)),
        expected,
        CONVERGENCE_TOLERANCE,
    )


def test_holdout_evaluation_matches_reference(spark, awkward, loans):
    subsets = {
        "train": loans[loans.loan_id % 5 != 0],
        "test": loans[loans.loan_id % 5 == 0],
    }
    model = fit_elastic_net(subsets["train"])
    expected = []
    assert set(subsets["test"].code_gender) - set(model.vocabulary["code_gender"])
    for name, subset in subsets.items():
        margins = model.margins(subset)
        labels = subset.target
        metrics = (
            log_losses(margins, labels).mean(),
            ((margins > 0) == labels).mean(),
            auc(margins, labels),
        )
        expected.append((name, len(subset), int(labels.sum()), *metrics))
    assert_same_rows(
        collect_rows(modelling.holdout_evaluation(spark, awkward)),
        expected,
        CONVERGENCE_TOLERANCE,
    )


def test_backtest_matches_reference(spark, awkward, loans):
    years, expected = loans.applied_at.dt.year, []
    for year in (2022, 2023):
        train = loans[years < year]
        test = loans[years == year]
        margins = fit_elastic_net(train).margins(test)
        labels = test.target
        metrics = (
            labels.mean(),
            sigmoid(margins).mean(),
            log_losses(margins, labels).mean(),
            auc(sigmoid(margins), labels),
        )
        expected.append((year, len(train), len(test), *metrics))
    assert_same_rows(
        collect_rows(modelling.backtest_by_year(spark, awkward)), expected, 1e-5
    )


def test_cross_validation_saves_the_best_model(spark, awkward, loans, tmp_path):
    folds = [loans.loan_id % 3 == fold for fold in range(3)]

    def compute_cv_loss(*params):
        margins = [
            fit_elastic_net(loans[~fold], *params).margins(loans[fold])
            for fold in folds
        ]
        return sum(
            log_losses(m, loans.target[fold]).sum() for m, fold in zip(margins, folds)
        ) / len(loans)

    cv_losses = {
        (penalty, l1_ratio): compute_cv_loss(penalty, l1_ratio)
        for penalty in (0.3, 0.03, 0.003)
        for l1_ratio in (0.2, 0.8)
    }
    best_params = min(cv_losses, key=cv_losses.get)
    expected = [
        (*params, len(loans), loss, params == best_params)
        for params, loss in cv_losses.items()
    ]
    assert_same_rows(
        collect_rows(modelling.cross_validate_penalty(spark, awkward, str(tmp_path))),
        expected,
        1e-5,
    )

    model = load_model(spark, str(tmp_path))
    assert [model.intercept, *model.coefficients] == pytest.approx(
        fit_elastic_net(loans, *best_params).coefficients(), rel=1e-4
    )


def test_class_weighted_model_matches_reference(spark, awkward, loans):
    expected = make_score_rows(
        fit_elastic_net(loans, balanced=True).margins(loans),
        loans.loan_id,
        loans.target,
    )
    assert_same_rows(
        collect_rows(modelling.class_weighted_model(spark, awkward)),
        expected,
        CONVERGENCE_TOLERANCE,
    )


def test_saved_model_scores_latest_applications(spark, awkward, loans):
    latest_keys = run_sql(
        awkward, f"SELECT loan_id, message_id FROM {LATEST_APPLICATIONS}"
    )
    valid = load_usable_loans(
        awkward, f"(SELECT *, 0 AS target FROM {LATEST_APPLICATIONS})"
    )
    scores = {
        row[:2]: row
        for row in make_score_rows(
            fit_elastic_net(loans).margins(valid), valid.loan_id, valid.message_id
        )
    }
    expected = [
        scores.get(key, (*key, None, None)) for key in collect_rows(latest_keys)
    ]
    assert len(scores) < len(expected) and "Newcomer" in set(valid.organization_type)
    assert_same_rows(
        collect_rows(modelling.score_with_saved_model(spark, awkward)),
        expected,
        CONVERGENCE_TOLERANCE,
    )


def test_promotes_model_with_lowest_holdout_loss(spark, awkward):
    merged = load_usable_loans(awkward, f"({MERGED_LOANS})")
    train = merged[merged.loan_id % 5 != 0]
    test = merged[merged.loan_id % 5 == 0]
    new_loss = np.minimum(
        log_losses(fit_elastic_net(train).margins(test), test.target), -np.log(1e-6)
    ).mean()
    holdout_sql = f"""(
        SELECT * FROM ({MERGED_LOANS})
        WHERE loan_id % 5 = 0 AND loan_id IN (SELECT loan_id FROM ({usable(f"({MERGED_LOANS})")}))
    )"""
    stored_losses_sql = f"""
        WITH {stored_score_ctes(holdout_sql)}
        SELECT 'stored', model_name, count(probability),
            avg(-ln(greatest(if(target = 1, probability, 1 - probability), 1e-6))) FILTER (probability IS NOT NULL)
        FROM scores GROUP BY model_name
    """
    candidates = [
        ("new", "retrained", len(test), new_loss),
        *collect_rows(run_sql(awkward, stored_losses_sql)),
    ]
    min_loss = min(row[3] for row in candidates if row[3] is not None)
    expected = [(*row, bool(row[3] == min_loss)) for row in candidates]
    assert_same_rows(
        collect_rows(modelling.retrain_and_promote(spark, awkward)),
        expected,
        CONVERGENCE_TOLERANCE,
    )


def test_branch_models_reach_ridge_optimum(spark, awkward, loans):
    branches = {
        branch: group
        for branch, group in loans.groupby("branch_id")
        if group.target.nunique() == 2
    }
    actual = collect_rows(modelling.branch_models(spark, awkward))
    assert sorted(row[0] for row in actual) == sorted(branches)
    for branch, n, defaults, *odds_ratios, log_loss in actual:
        group = branches[branch]
        features = group[
            ["age", "annuity_income_percent", "days_employed_percent"]
        ].to_numpy()
        _, loss = assert_ridge_optimum(features, group.target, np.log(odds_ratios))
        assert (n, defaults, log_loss) == (
            len(group),
            group.target.sum(),
            pytest.approx(loss, rel=CONVERGENCE_TOLERANCE),
        )


def test_recalibration_reaches_ridge_optimum(spark, awkward):
    labelled_scores = run_sql(
        awkward, f"FROM {LABELLED_SCORES} WHERE probability NOT IN (0, 1)"
    ).to_pandas()
    two_class_groups = {
        scorer: group
        for scorer, group in labelled_scores.groupby("scorer")
        if group.target.nunique() == 2
    }
    actual = collect_rows(scorers.recalibrate_scores(spark, awkward))
    assert sorted(row[0] for row in actual) == sorted(two_class_groups)
    for scorer, n, slope, odds_factor, loss_before, loss_after in actual:
        group = two_class_groups[scorer]
        logits = np.log(group.probability / (1 - group.probability)).to_numpy()
        intercept, loss = assert_ridge_optimum(
            logits[:, None], group.target, np.array([slope])
        )
        expected = (
            len(group),
            np.exp(intercept),
            log_losses(logits, group.target).mean(),
            loss,
        )
        assert (n, odds_factor, loss_before, loss_after) == pytest.approx(
            expected, rel=CONVERGENCE_TOLERANCE
        )


def test_tree_challenger_performs_comparably_to_logistic_model(spark, small, tmp_path):
    baseline = {
        row.subset: row for row in modelling.holdout_evaluation(spark, small).collect()
    }
    scores = modelling.tree_challenger(spark, small, str(tmp_path)).toPandas()
    assert len(scores) == baseline["test"].n and (scores.loan_id % 5 == 0).all()
    assert (
        auc(scores.probability.to_numpy(), scores.label) >= baseline["test"].auc - 0.03
    )
    assert scores.probability.mean() == pytest.approx(
        baseline["train"].defaults / baseline["train"].n, abs=0.02
    )
    assert (scores.prediction == (scores.probability > 0.5)).all()

    history = spark.read.parquet(f"{small}/loan_history.parquet").where(
        "loan_id % 5 = 0"
    )
    rescored = (
        load_model(spark, str(tmp_path)).score(history).select(*scores.columns).dropna()
    )
    assert_same_rows(collect_rows(rescored), scores.itertuples(index=False))


@pytest.mark.parametrize(
    "report",
    [
        modelling.model_coefficients,
        modelling.penalty_path,
        modelling.feature_group_importance,
        modelling.holdout_evaluation,
        modelling.cross_validate_penalty,
        modelling.class_weighted_model,
        modelling.tree_challenger,
        modelling.score_with_saved_model,
        modelling.retrain_and_promote,
    ],
)
@pytest.mark.parametrize("data", ["lone", "empty"])
def test_training_requires_both_labels(spark, request, report, data):
    with pytest.raises(MissingLabel, match="both labels"):
        report(spark, request.getfixturevalue(data))


@pytest.mark.parametrize(
    "report",
    [modelling.backtest_by_year, modelling.branch_models, scorers.recalibrate_scores],
)
@pytest.mark.parametrize("data", ["lone", "empty"])
def test_groups_without_both_labels_are_skipped(spark, request, report, data):
    assert report(spark, request.getfixturevalue(data)).collect() == []


def test_training_succeeds_with_one_loan_per_class(spark, tmp_path):
    rng = random.Random(1)
    history = [
        made_up.make_loan(rng, loan_id=target, target=target) for target in (0, 1)
    ]
    tables = made_up.write_tables(tmp_path, {"loan_history": history})
    loans = load_usable_loans(tables)
    expected = make_score_rows(
        fit_elastic_net(loans).margins(loans), loans.loan_id, loans.target
    )
    assert_same_rows(
        collect_rows(modelling.class_weighted_model(spark, tables)),
        expected,
        CONVERGENCE_TOLERANCE,
    )
