"""Report tests with inputs small or simple enough to calculate the expected results by hand."""

import math
import random
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendscope.functions.numeric import clamp
from lendscope.models.points import fit_points_scorecard, apply_points_scorecard
from lendscope.models.settings import MissingLabel
from lendscope.operators import association, binning, profile, ranking, rates
from lendscope.operators.loans import engineer, filter_labelled
from lendscope.plans.scoring import build_points_scorecard
from lendscope.schema import DISCRETE_FEATURES, RATIOS
from lendscope.sources.outputs import read_published
from lendscope.sources.tables import create_local_dataframe, read_table
from tests import made_up
from tests.brute_force import assert_ridge_optimum
from tests.comparing import assert_same_rows, collect_rows


@pytest.mark.parametrize("parts", [1, 6, 10, 15])
def test_constant_column_has_null_correlation_and_zero_stddev(spark, parts):
    columns = (
        "int(id % 7 = 0) AS target",
        "0.1D AS constant",
        "if(id % 7 = 0, id, NULL) AS of_defaulters",
    )
    df = spark.range(997, numPartitions=parts).selectExpr(*columns)
    correlations_df = association.compute_target_correlation(
        df, ["constant", "of_defaulters"]
    )
    assert [row.correlation for row in correlations_df.collect()] == [None, None]
    assert profile.describe(df, ["constant"]).first().stddev == 0


@pytest.mark.parametrize("huge", [1e200, 1.7e308])
def test_statistics_do_not_overflow_on_extreme_values(spark, huge):
    df = create_local_dataframe(
        spark, [(huge, 1), (huge, 0), (1.0, 0), (2.0, 0)], "amount DOUBLE, target INT"
    )
    stats = profile.describe(df, ["amount"]).first()
    assert (stats.mean, stats.stddev) == pytest.approx((huge / 2, huge / math.sqrt(3)))
    assert association.compute_target_correlation(
        df, ["amount"]
    ).first().correlation == pytest.approx(3**-0.5)
    assert association.compute_correlation_matrix(
        df, df.columns
    ).first().correlation == pytest.approx(3**-0.5)


def test_clamp_returns_null_for_nan(spark):
    df = create_local_dataframe(
        spark, zip([math.nan, None, math.inf, -3.0, 0.5]), "x DOUBLE"
    )
    assert collect_rows(df.select(clamp("x", 0.0, 1.0))) == list(
        zip([None, None, 1.0, 0.0, 0.5])
    )


def test_information_value_pools_rare_values_and_smooths_by_class_size(spark):
    loans = (
        [("a", 1)] * 30
        + [("a", 0)] * 70
        + [("b", 0)] * 80
        + [(f"note {n}", n % 2) for n in range(20)]
    )
    bins_df = binning.compute_woe_bins(
        create_local_dataframe(spark, loans, "home STRING, target INT"), ["home"], []
    )
    expected_counts = [("a", False, 100, 30), ("b", False, 80, 0), (None, True, 20, 10)]
    assert_same_rows(
        collect_rows(bins_df.select("value", "pooled", "n", "defaults")),
        expected_counts,
    )

    # The default rate is 20%, so smoothing adds pseudocounts of 0.2 defaults and 0.8 non-defaults to each bin.
    bad_dist = np.array([30.2, 0.2, 10.2]) / 40.6
    good_dist = np.array([70.8, 80.8, 10.8]) / 162.4
    expected = [("home", 3, (bad_dist - good_dist) @ np.log(bad_dist / good_dist))]
    assert_same_rows(
        collect_rows(binning.information_value(bins_df, ["home"])), expected
    )


def test_information_value_is_negligible_for_random_labels(spark, small):
    loans_df = filter_labelled(read_table(spark, small, "loan_history"))
    random_labels_df = engineer(
        loans_df.withColumn(
            "target", (F.pmod(F.xxhash64("loan_id"), 10) == 0).cast("int")
        )
    )
    bins_df = binning.compute_woe_bins(
        random_labels_df, DISCRETE_FEATURES, list(RATIOS)
    )
    information_values_df = binning.information_value(
        bins_df, [*DISCRETE_FEATURES, *RATIOS]
    )
    assert max(row.information_value for row in information_values_df.collect()) < 0.02


def test_later_outcomes_and_amendments_preserve_earlier_vintage_points(spark):
    def compute_curve(applications, outcomes):
        application_rows = [
            (loan_id, datetime(2025, month, 9)) for loan_id, month in applications
        ]
        outcome_rows = [
            (report_id, *outcome[:2], datetime(2025, outcome[2], 20))
            for report_id, outcome in enumerate(outcomes)
        ]
        curve_df = rates.compute_vintage_curves(
            create_local_dataframe(
                spark, application_rows, "loan_id BIGINT, submitted_at TIMESTAMP_NTZ"
            ),
            create_local_dataframe(
                spark,
                outcome_rows,
                "report_id BIGINT, loan_id BIGINT, target INT, reported_at TIMESTAMP_NTZ",
            ),
        )
        assert {row.vintage for row in curve_df.collect()} == {date(2025, 1, 1)}
        return sorted(collect_rows(curve_df.drop("vintage")))

    # Applications are (loan_id, month); outcomes are (loan_id, target, month).
    applications = [(1, 1), (2, 1), (3, 1), (4, 1)]
    outcomes = [(1, 1, 2), (2, 0, 2), (2, 1, 2)]
    expected_through_february = [(0, 4, 0, 0, 0.0), (1, 4, 2, 2, 50.0)]
    assert compute_curve(applications, outcomes) == expected_through_february
    updated_curve = compute_curve(
        [*applications, (1, 3)], [*outcomes, (1, 1, 4), (2, 0, 4), (3, 0, 4)]
    )
    assert updated_curve == [
        *expected_through_february,
        (2, 4, 2, 2, 50.0),
        (3, 4, 3, 1, 25.0),
    ]


def test_min_cost_threshold_is_null_when_no_cutoff_reduces_cost(spark):
    scored_df = create_local_dataframe(
        spark, [(0.9, 0), (0.8, 0), (0.7, 1), (0.1, 0)], "probability DOUBLE, label INT"
    )
    expected = [(1, None, 0, 0, 1, 0), (2, None, 0, 0, 2, 0), (5, 0.7, 1, 2, 2, 3)]
    assert_same_rows(
        collect_rows(ranking.find_min_cost_thresholds(scored_df, [], [1, 2, 5])),
        expected,
    )


def test_bin_edges_separate_classes_and_break_ties_by_lower_edge(spark):
    df = spark.range(30).selectExpr(
        "double(id) AS age", "int(id BETWEEN 10 AND 19) AS target"
    )
    expected = [
        ("age", "all", 10.0, 5 / 3, 10, 20, 0, 10),
        ("age", "upper", 20.0, 5.0, 10, 10, 10, 0),
    ]
    assert_same_rows(collect_rows(binning.learn_bin_edges(df, ["age"])), expected)


def test_points_scorecard_with_single_predictive_feature(spark):
    def make_loans_df(genders, targets):
        base_loan = made_up.make_loan(random.Random(0))
        rows = (
            base_loan | {"code_gender": gender, "target": target}
            for gender, target in zip(genders, targets)
        )
        return engineer(
            spark.createDataFrame(made_up.to_arrow_table("loan_history", rows))
        )

    targets = [1] * 10 + [0] * 90 + [1] * 40 + [0] * 60
    scorecard_df = fit_points_scorecard(
        make_loans_df(["F"] * 100 + ["M"] * 100, targets)
    )
    points = {(row.feature, row.value): row.points for row in scorecard_df.collect()}
    base, female_points, male_points = (
        points.pop(key)
        for key in [("base", None), ("code_gender", "F"), ("code_gender", "M")]
    )
    scores = apply_points_scorecard(
        make_loans_df(["F", "M", "X", None], targets), scorecard_df
    ).collect()
    assert not points and [row.points for row in scores] == pytest.approx(
        [base + female_points, base + male_points, base, base]
    )
    odds = np.array([(1 - row.probability) / row.probability for row in scores])
    assert [row.points for row in scores] == pytest.approx(
        600 + 20 * np.log2(odds / 50)
    )

    woe = np.log(np.array([10.25, 40.25]) / 50.5 / (np.array([90.75, 60.75]) / 151.5))
    weight = np.log(odds[0] / odds[1]) / (woe[1] - woe[0])
    intercept, _ = assert_ridge_optimum(
        np.repeat(woe, 100)[:, None], pd.Series(targets), np.array([weight])
    )
    assert intercept == pytest.approx(-np.log(odds[2]))


def test_saved_scorecard_scores_every_application(spark, awkward, tmp_path):
    scores_df = build_points_scorecard(spark, awkward, str(tmp_path))
    applications_df = (
        read_table(spark, awkward, "application_feed").select("loan_id").distinct()
    )
    assert_same_rows(
        collect_rows(scores_df.where("probability BETWEEN 0 AND 1").select("loan_id")),
        collect_rows(applications_df),
    )

    # The intercept is unpenalized, so at the optimum the training loans' mean probability equals their default rate.
    training_df = engineer(filter_labelled(read_table(spark, awkward, "loan_history")))
    rescored_df = apply_points_scorecard(
        training_df, read_published(spark, f"{tmp_path}/card")
    )
    assert rescored_df.agg(F.avg(F.col("probability") - F.col("label"))).first()[
        0
    ] == pytest.approx(0, abs=1e-7)


@pytest.mark.parametrize("data", ["lone", "empty"])
def test_points_scorecard_requires_both_labels(spark, request, data):
    with pytest.raises(MissingLabel):
        build_points_scorecard(spark, request.getfixturevalue(data))
