"""Test that results are unaffected by executor loss."""

import pytest

from lendscope.models import trainer
from lendscope.operators.loans import prepare_training_rows
from lendscope.plans import profiling, profiling_sql, scorers, scorers_sql
from lendscope.sources.tables import read_table
from tests.comparing import assert_matches_sql


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle output and cached blocks, as the loss of every executor would."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (profiling.credit_outliers, profiling_sql.CREDIT_OUTLIERS),
        (scorers.roc_curve, scorers_sql.ROC_CURVE),
    ],
    ids=["outliers", "roc"],
)
def test_intermediate_results_survive_executor_loss(spark, awkward, report, sql):
    result = report(spark, awkward)
    result.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(result, awkward, sql)


def test_fit_model_survives_executor_loss_before_every_pass(
    spark, awkward, monkeypatch
):
    df = prepare_training_rows(read_table(spark, awkward, "loan_history", spread=True))
    measure = trainer.measure
    baseline_model = trainer.fit_model(df)

    def measure_after_executor_loss(*args):
        simulate_executor_loss(spark)
        return measure(*args)

    monkeypatch.setattr(trainer, "measure", measure_after_executor_loss)
    assert trainer.fit_model(df).theta == pytest.approx(baseline_model.theta, abs=1e-10)
