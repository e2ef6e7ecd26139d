"""Tests for the physical plan properties that determine report performance on large tables."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame

from lendscope.operators.exploration import (
    compute_exploration_aggregates,
    build_exploration_report,
)
from lendscope.operators.loans import prepare_training_rows
from lendscope.plans import (
    deliveries,
    estimates,
    features,
    profiling,
    risk,
    scorers,
    scoring,
)
from lendscope.schema import MODEL_FEATURES
from lendscope.sources.tables import read_table

# HotSpot does not JIT-compile larger methods, which makes a stage several times slower.
MAX_COMPILED_METHOD_BYTES = 8000


def explain_executed_plan(df: DataFrame, mode: str) -> str:
    """Run the query and return its explain output, so the plan reflects adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_final_plan(df: DataFrame) -> str:
    return re.sub(
        r"(?m)^([ :]*)\+- == Initial Plan ==\n(\1 .*\n)*",
        "",
        explain_executed_plan(df, "simple"),
    )


@pytest.fixture
def configure(spark):
    overridden_keys = []

    def set_conf(key: str, value: str) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.mark.parametrize(
    "report",
    [
        deliveries.audit_raw_files,
        deliveries.infer_file_types,
        profiling.class_share,
        profiling.branch_share,
        profiling.missing_patterns,
        profiling.profile_loan_fields,
        profiling.profile_text_fields,
        estimates.approx_quantiles,
        estimates.approx_distinct_values,
        risk.default_rate_by_category,
        risk.category_association,
        risk.segment_default_cube,
        risk.branch_monthly_trend,
        risk.target_correlation,
    ],
)
def test_report_scans_once_without_python_udfs_or_cross_joins(spark, tiny, report):
    plan = get_final_plan(report(spark, tiny))
    assert plan.count("FileScan") == 1
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan)


def test_exploration_scans_loans_once(spark, tiny):
    loans_df = read_table(spark, tiny, "loan_history")
    assert (
        get_final_plan(compute_exploration_aggregates(loans_df)).count("FileScan") == 1
    )
    assert "FileScan" not in get_final_plan(build_exploration_report(loans_df))


def test_feature_engineering_avoids_shuffle_and_prunes_columns(spark, tiny):
    plan = explain_executed_plan(features.engineer_features(spark, tiny), "formatted")
    assert "Exchange" not in plan
    assert re.search("ReadSchema: struct<(.*)>", plan)[1].count(":") == 7


def test_validation_filters_are_pushed_down_to_scan(spark, tiny):
    plan = explain_executed_plan(
        prepare_training_rows(read_table(spark, tiny, "loan_history")), "formatted"
    )
    pushed_filters = re.search("PushedFilters: (.*)", plan)[1]
    assert all(
        predicate in pushed_filters
        for predicate in (
            "In(target",
            "IsNotNull(code_gender)",
            "GreaterThanOrEqual(days_birth",
        )
    )


def test_riskiest_per_branch_applies_group_limit_before_shuffle(spark, tiny):
    assert re.search(
        "WindowGroupLimit .* 10, Partial",
        get_final_plan(scoring.riskiest_per_branch(spark, tiny)),
    )


def test_hot_loan_id_triggers_aqe_skew_join(spark, awkward, configure, tmp_path):
    for name in ("score_log", "loan_history"):
        read_table(spark, awkward, name).repartition(8).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    assert "skew=true" in get_final_plan(scorers.confusion_matrix(spark, str(tmp_path)))


def model_inputs(spark, tables):
    return prepare_training_rows(read_table(spark, tables, "loan_history")).select(
        "label", *MODEL_FEATURES
    )


@pytest.mark.parametrize(
    "report",
    [
        model_inputs,
        features.validate_training_rows,
        features.assemble_features,
        profiling.missing_patterns,
        profiling.profile_loan_fields,
        scoring.evaluate_stored_models,
        scoring.score_reasons,
        scoring.score_incomplete_applications,
    ],
)
def test_codegen_methods_stay_under_jit_size_limit(spark, tiny, report):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        explain_executed_plan(report(spark, tiny), "codegen"),
    )
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
