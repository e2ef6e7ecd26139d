"""The two training implementations and the scoring methods agree with each other on small and large inputs."""

import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from lendscope.functions.scores import margin_log_loss
from lendscope.jobs.scoring import train_and_save
from lendscope.models import newton, pipeline
from lendscope.models.online import OnlineModel
from lendscope.models.per_group import fit_per_group
from lendscope.models.settings import (
    ConstantModelWarning,
    FitSettings,
    ConvergenceError,
    convergence_settings,
)
from lendscope.models.slots import describe_slots
from lendscope.models.store import load_model, save_model
from lendscope.models.terms import StoredModels
from lendscope.models.trainer import ModelSpec, fit_model
from lendscope.operators.loans import engineer, prepare_training_rows
from lendscope.operators.metrics import compute_classification_metrics
from lendscope.operators.ranking import compute_ranking_metrics
from lendscope.plans.features import assemble_features
from lendscope.sources.tables import create_local_dataframe, read_table
from tests import made_up
from tests.brute_force import fit_elastic_net
from tests.comparing import assert_same_rows, collect_rows

SCORE_COLUMNS = ("loan_id", "probability", "prediction")


@pytest.fixture(scope="module")
def history(spark, awkward):
    return read_table(spark, awkward, "loan_history")


@pytest.fixture(scope="module")
def rows(history):
    return prepare_training_rows(history)


@pytest.fixture(scope="module")
def fit(rows):
    return fit_model(rows)


@pytest.fixture(scope="module")
def fitted_pipeline(rows):
    return pipeline.fit_pipeline(
        rows,
        LogisticRegression(regParam=0.01, elasticNetParam=0.8, maxIter=500, tol=1e-12),
    )


def usable(spark, loans):
    return prepare_training_rows(
        spark.createDataFrame(made_up.to_arrow_table("loan_history", loans))
    )


def test_pipeline_builds_documented_feature_vector(
    spark, awkward, rows, fitted_pipeline
):
    vectors_df = PipelineModel(fitted_pipeline.model.stages[:-1]).transform(rows)
    actual_df = vectors_df.select(
        "loan_id", "label", vector_to_array(F.col("features"))
    )
    assert_same_rows(
        collect_rows(actual_df), collect_rows(assemble_features(spark, awkward))
    )


def test_fit_model_matches_spark_ml_optimum(rows, fit, fitted_pipeline):
    actual_df, expected_df = (
        model.score_usable(rows).select(*SCORE_COLUMNS)
        for model in (fit.scorecard(), fitted_pipeline)
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df), 1e-4)


def test_scorecard_scores_match_pipeline_scores(spark, awkward, fitted_pipeline):
    applications_df = read_table(spark, awkward, "application_feed")
    scorecard_df = fitted_pipeline.scorecard().score(applications_df)
    pipeline_df = fitted_pipeline.score(applications_df)
    assert_same_rows(
        collect_rows(scorecard_df.select(*SCORE_COLUMNS)),
        collect_rows(pipeline_df.select(*SCORE_COLUMNS)),
    )


def test_save_overwrites_model_and_preserves_scores(
    spark, history, fit, fitted_pipeline, tmp_path
):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
    for model in (fit.scorecard(), fitted_pipeline):
        save_model(spark, model, str(tmp_path))
        before_df, after_df = (
            m.score(history).select(*SCORE_COLUMNS)
            for m in (model, load_model(spark, str(tmp_path)))
        )
        assert_same_rows(collect_rows(after_df), collect_rows(before_df), 0)


def test_metrics_match_spark_ml_evaluators(rows, fit):
    scored_df = (
        fit.scorecard()
        .score_usable(rows)
        .withColumn("prediction", F.col("prediction").cast("double"))
    )
    accuracy = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(
        scored_df.drop("probability")
    )
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(scored_df)
    assert compute_classification_metrics(scored_df).first().accuracy == pytest.approx(
        accuracy
    )
    assert compute_ranking_metrics(scored_df, []).first().auc == pytest.approx(auc)


def test_partitioning_does_not_change_the_fit(rows, fit):
    assert fit_model(rows.repartition(5)).theta == pytest.approx(fit.theta, abs=1e-10)


def test_default_penalty_warns_and_predicts_mean_label(rows):
    with pytest.warns(ConstantModelWarning):
        model = pipeline.fit_logistic_pipeline(rows).scorecard()
    assert 1 / (1 + np.exp(-model.intercept)) == pytest.approx(
        rows.agg(F.avg("label")).first()[0]
    )


@pytest.mark.filterwarnings("error::lendscope.models.settings.ConstantModelWarning")
def test_default_penalty_retains_strong_predictor(spark):
    rng = random.Random(2)
    fixed_categories = {
        "name_income_type": "Salaried",
        "name_education_type": "School",
        "organization_type": "Farm",
    }
    loans_df = usable(
        spark,
        [
            made_up.make_loan(rng, target=i % 2, flag_phone=i % 2, **fixed_categories)
            for i in range(200)
        ],
    )
    model = pipeline.fit_logistic_pipeline(loans_df)
    nonzero_coefficients_df = (
        model.scorecard()
        .coefficient_table(spark)
        .where("slot >= 0 AND coefficient != 0")
    )
    assert [row.feature for row in nonzero_coefficients_df.collect()] == ["flag_phone"]
    assert (
        compute_classification_metrics(model.score_usable(loans_df)).first().accuracy
        == 1
    )


def test_boosted_trees_accept_binary_field_with_many_distinct_values(spark):
    rng = random.Random(3)
    loans_df = usable(
        spark,
        [made_up.make_loan(rng, code_gender=f"spelling {i % 70}") for i in range(70)],
    )
    scored_df = pipeline.fit_boosted_trees(loans_df, trees=2).score_usable(loans_df)
    assert scored_df.where("probability BETWEEN 0 AND 1").count() == 70


@pytest.mark.parametrize(
    "classifier, train, values_per_loan",
    [
        (
            GBTClassifier,
            lambda df: pipeline.fit_boosted_trees(df, trees=1),
            37 + 2 + 2 + 59,
        ),
        (
            LogisticRegression,
            lambda df: pipeline.fit_logistic_pipeline(df, FitSettings(penalty=0.01)),
            40,
        ),
    ],
)
def test_pipeline_trains_on_all_rows_with_bounded_partition_size(
    spark, monkeypatch, classifier, train, values_per_loan
):
    rng = random.Random(16)
    loans_df = usable(
        spark,
        [
            made_up.make_loan(rng, loan_id=i, organization_type=f"trade {i % 60}")
            for i in range(1500)
        ],
    )
    expected = collect_rows(
        train(loans_df).score_usable(loans_df).select(*SCORE_COLUMNS)
    )
    partition_sizes = []
    original_fit = classifier._fit

    def fit_and_record_partition_sizes(estimator, training_df):
        partition_sizes.extend(
            n for _, n in training_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_fit(estimator, training_df)

    monkeypatch.setattr(classifier, "_fit", fit_and_record_partition_sizes)
    monkeypatch.setattr(pipeline, "MAX_VALUES_PER_TASK", 10_000)
    model = train(loans_df.coalesce(1))
    assert sum(partition_sizes) == 1500
    assert max(partition_sizes) * values_per_loan <= 10_000
    assert_same_rows(
        collect_rows(model.score_usable(loans_df).select(*SCORE_COLUMNS)), expected
    )


def test_constant_feature_has_zero_stddev_regardless_of_partitioning(spark):
    rng = random.Random(14)
    loans_df = usable(
        spark, [made_up.make_loan(rng, cnt_fam_members=0.1) for _ in range(1500)]
    ).cache()
    expected = fit_elastic_net(loans_df.toPandas()).theta
    for num_partitions in range(1, 18):
        fit = fit_model(
            loans_df.repartition(num_partitions),
            ModelSpec(FitSettings(penalty=0.01, max_iterations=9)),
        )
        assert np.count_nonzero(fit.design.stddevs == 0) == 2
        assert fit.theta == pytest.approx(expected, abs=1e-6)
    constant_slots_df = describe_slots(loans_df.repartition(15)).where("stddev = 0")
    assert {row.feature for row in constant_slots_df.collect()} == {
        "flag_mobil",
        "cnt_fam_members",
    }
    loans_df.unpersist()


def test_unconverged_fit_raises_and_saves_nothing(history, tmp_path):
    with pytest.raises(ConvergenceError):
        train_and_save(
            history, str(tmp_path), FitSettings(penalty=0.001, max_iterations=1)
        )
    assert not list(tmp_path.iterdir())


def test_hessian_free_solver_matches_direct_solver(rows, fit, monkeypatch):
    monkeypatch.setattr(newton, "MAX_DIRECT_SLOTS", 0)
    assert fit_model(rows).theta == pytest.approx(fit.theta, abs=1e-6)


@pytest.mark.filterwarnings("ignore::lendscope.models.settings.ConstantModelWarning")
def test_supports_feature_with_25000_categories(spark, tmp_path):
    rng = random.Random(15)
    base_df = usable(spark, [made_up.make_loan(rng, loan_id=i) for i in range(1000)])
    employer_id = (F.col("copy") * 1000 + F.col("loan_id")) % 25_000
    loans_df = base_df.withColumn("copy", F.explode(F.lit(list(range(26))))).withColumn(
        "organization_type", F.hex(employer_id)
    )
    num_slots = 37 + 2 + 2 + 24_999

    assert sorted(
        row.slot for row in describe_slots(loans_df).select("slot").collect()
    ) == list(range(num_slots))
    assert (
        len(pipeline.fit_logistic_pipeline(loans_df).scorecard().coefficients)
        == num_slots
    )
    model = OnlineModel.train(loans_df, convergence_settings(0.005))
    assert np.count_nonzero(model.first.theta) > 1000
    model.updated(loans_df.where("copy = 3").withColumn("sign", F.lit(1))).write(
        spark, str(tmp_path)
    )
    assert OnlineModel.read(spark, str(tmp_path)).current.n == 27_000
    assert (tmp_path / "memory.json").stat().st_size < 300 * num_slots


@pytest.mark.parametrize(
    "settings", [{"penalty": -1}, {"l1_share": 1.5}, {"max_iterations": 0}]
)
def test_rejects_invalid_fit_settings(settings):
    with pytest.raises(ValueError):
        FitSettings(**settings)


def test_join_based_scoring_matches_inline_scoring(spark, awkward, history):
    terms_df = read_table(spark, awkward, "model_terms")
    loans_df = engineer(history)
    inlined = StoredModels(terms_df)
    joined = StoredModels(terms_df, max_inline_terms=1)
    duplicated_df = loans_df.union(loans_df)
    assert_same_rows(
        collect_rows(joined.score(duplicated_df, ["loan_id"])),
        collect_rows(inlined.score(loans_df, ["loan_id"])),
    )
    assert_same_rows(
        collect_rows(joined.reasons(loans_df)), collect_rows(inlined.reasons(loans_df))
    )


def test_empty_model_terms_produce_no_scores(spark, awkward, history):
    empty_terms_df = read_table(spark, awkward, "model_terms").limit(0)
    assert (
        StoredModels(empty_terms_df).score(engineer(history), ["loan_id"]).collect()
        == []
    )


def test_distributed_group_fit_matches_single_task_fit(rows):
    loans_df = rows.withColumn(
        "label", F.when(F.col("branch_id") == 100, 0).otherwise(F.col("label"))
    )
    single_task_fits, distributed_fits = (
        collect_rows(
            fit_per_group(loans_df, "branch_id", ["age", "credit_term"], limit)
        )
        for limit in (10_000, 20)
    )
    assert_same_rows(distributed_fits, single_task_fits, 1e-7)


@pytest.mark.parametrize("amount", [1e12, 1e300, -1e300])
def test_group_fit_converges_with_extreme_outlier(spark, amount):
    rng = random.Random(16)
    inliers = [
        (x, int(x + rng.gauss(0, 1) > 0)) for x in (rng.gauss(0, 1) for _ in range(50))
    ]
    groups = [
        inliers,
        [*inliers, (amount, int(amount > 0))],
        [*inliers, (amount, int(amount < 0))],
    ]
    records = [(key, *row) for key, group in enumerate(groups) for row in group]
    fits_df = fit_per_group(
        create_local_dataframe(spark, records, "key INT, x DOUBLE, label INT"),
        "key",
        ["x"],
    )
    baseline_coef, concordant_coef, discordant_coef = (
        row.coefficients[0] for row in sorted(fits_df.collect())
    )
    assert baseline_coef > 0.5 and (concordant_coef, discordant_coef) == pytest.approx(
        (baseline_coef, 0), abs=1e-6
    )


def with_sign(loans_df, sign):
    return loans_df.withColumn("sign", F.lit(sign))


def test_online_updates_approximate_refit_and_can_be_retracted(spark):
    rng = random.Random(4)
    loans_df = usable(spark, [made_up.make_loan(rng, loan_id=i) for i in range(4000)])
    initial_df = loans_df.where("loan_id < 3000")
    new_df = loans_df.where("loan_id >= 3000")
    initial_model = OnlineModel.train(initial_df, convergence_settings())
    updated_model = initial_model.updated(with_sign(new_df, 1))
    reverted_model = updated_model.updated(with_sign(new_df, -1))

    def compute_margin_mae(left, right):
        return loans_df.agg(
            F.avg(F.abs(left.scorecard().margin() - right.scorecard().margin()))
        ).first()[0]

    refit = fit_model(loans_df)
    assert (updated_model.current.n, reverted_model.current.n) == (4000, 3000)
    assert compute_margin_mae(updated_model.current, refit) < 0.1 * compute_margin_mae(
        initial_model.first, refit
    )
    assert compute_margin_mae(
        reverted_model.current, initial_model.first
    ) < 0.1 * compute_margin_mae(initial_model.first, refit)


def test_online_updates_approximate_refit_under_concept_drift(spark):
    rng = random.Random(17)
    loans = [made_up.make_loan(rng, loan_id=i) for i in range(9000)]
    # From loan 1000 on, flag_phone almost fully determines the target, and age is no longer predictive.
    for loan in loans[1000:]:
        loan["target"] = int(rng.random() < (0.9 if loan["flag_phone"] else 0.05))
    model = OnlineModel.train(usable(spark, loans[:1000]), convergence_settings())
    for start in range(1000, 7000, 2000):
        model = model.updated(with_sign(usable(spark, loans[start : start + 2000]), 1))

    fits = model.first, model.current, fit_model(usable(spark, loans[:7000]))
    loss_exprs = (
        F.avg(margin_log_loss(fit.scorecard().margin(), "label")) for fit in fits
    )
    stale_loss, updated_loss, refit_loss = (
        usable(spark, loans[7000:]).agg(*loss_exprs).first()
    )
    assert (
        abs(updated_loss - refit_loss) < 0.02 * (stale_loss - refit_loss)
        and model.drift() > 1
    )


def test_feature_is_scaled_correctly_when_squares_overflow(spark):
    rng = random.Random(12)
    outliers = [
        made_up.make_loan(rng, cnt_fam_members=1.7e308, target=1) for _ in range(9)
    ]
    model = fit_model(
        usable(spark, [*outliers, *(made_up.make_loan(rng) for _ in range(500))])
    ).scorecard()
    weights = {term.feature: term.weight for term in model.terms()}
    assert (
        1 < weights["cnt_fam_members"] * 1.7e308 < 9
        and weights["age"] < 0
        and np.isfinite(weights["intercept"])
    )


def test_online_update_counts_extreme_outlier_without_distorting_coefficients(spark):
    rng = random.Random(13)
    initial_model = OnlineModel.train(
        usable(spark, [made_up.make_loan(rng) for _ in range(500)]),
        convergence_settings(),
    )
    for amount in (1e7, 1e9, 1e15, 1e300):
        outlier_df = usable(
            spark, [made_up.make_loan(rng, amt_annuity=amount, target=0)]
        )
        updated_model = initial_model.updated(with_sign(outlier_df, 1))
        reverted_model = updated_model.updated(with_sign(outlier_df, -1))
        assert (updated_model.current.n, reverted_model.current.n) == (501, 500)
        assert updated_model.current.theta == pytest.approx(
            initial_model.first.theta, abs=0.01
        )
        assert reverted_model.current.theta == pytest.approx(
            initial_model.first.theta, abs=1e-4
        )
