"""Operators return the same results on their large-input and small-input code paths."""

import operator
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lendscope.operators import joins, skew
from lendscope.operators.batches import (
    serialize_batches,
    reduce_batches,
    deserialize_batches,
)
from lendscope.operators.encoding import index_categories
from lendscope.operators.profile import count_null_patterns, profile_table
from lendscope.operators.quantiles import compute_exact_quantiles
from lendscope.operators.running import running_totals, running_totals_by_window
from lendscope.plans import (
    features,
    features_sql,
    profiling,
    profiling_sql,
    scorers,
    scorers_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from lendscope.sources import scratch
from lendscope.sources.tables import create_local_dataframe, read_table
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows


def test_running_totals_spread_skewed_group_across_partitions(spark):
    df = spark.range(9000).selectExpr(
        "if(id % 3 > 0, NULL, id % 50) AS key", "id", "id % 7 AS n"
    )
    args = (["key"], [F.desc("id")], ["n"])
    totals_df = running_totals(df, *args)
    assert_same_rows(
        collect_rows(totals_df), collect_rows(running_totals_by_window(df, *args))
    )
    partition_sizes = Counter(
        row.task
        for row in totals_df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 9000 / 4


def test_quantiles_are_exact_regardless_of_distribution(spark):
    rng = random.Random(10)
    groups = {
        "even": [rng.random() for _ in range(150_001)],
        "ascending": [float(i) for i in range(60_000)],
        "heavy tail": [rng.paretovariate(0.3) for _ in range(20_002)],
        "mostly tied": [
            rng.choice([0.0, 0.0, 1.0, rng.gauss()]) for _ in range(20_003)
        ],
        "few": [3.0, 1.0],
        None: [5.0],
    }
    df = create_local_dataframe(
        spark,
        [(key, x) for key, values in groups.items() for x in values],
        "key STRING, x DOUBLE",
    )
    actual_df = compute_exact_quantiles(
        df, ["key"], "x", [f"cut_{k}" for k in range(1, 10)]
    )
    sorted_groups = {key: sorted(values) for key, values in groups.items()}
    expected = [
        (key, *(x[(k * len(x) - 1) // 10] for k in range(1, 10)))
        for key, x in sorted_groups.items()
    ]
    assert_same_rows(collect_rows(actual_df), expected, 0)


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (profiling.credit_outliers, profiling_sql.CREDIT_OUTLIERS),
        (features.unseen_categories, features_sql.UNSEEN_CATEGORIES),
        (scoring.merge_outcomes, scoring_sql.MERGE_OUTCOMES),
    ],
    ids=["outliers", "unseen", "merge"],
)
def test_reports_match_sql_when_lookups_are_too_large_to_broadcast(
    spark, awkward, monkeypatch, report, sql
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 100)
    assert_matches_sql(report(spark, awkward), awkward, sql)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.usefixtures("too_large_to_broadcast")
def test_salted_join_spreads_duplicate_rows_across_partitions(spark, how):
    df = spark.range(90_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, id, id % 3) AS key"
    )
    lookup_df = (
        spark.range(0, 90_000, 2)
        .selectExpr("int(id) AS key", "id % 7 AS found")
        .hint("merge")
    )
    assert len(skew.find_hot_keys(df, ["key"])) == 2
    salted_rows = collect_rows(
        joins.join_salted(df, lookup_df, ["key"], how).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert Counter(row[:-1] for row in salted_rows) == Counter(
        collect_rows(df.join(lookup_df, "key", how))
    )
    assert max(Counter(salted_rows).values()) < 30_000 / 3


@pytest.mark.usefixtures("too_large_to_broadcast")
def test_many_to_many_join_spreads_hot_keys_from_either_side_across_partitions(spark):
    left_df = spark.range(60_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 1, id) AS key"
    )
    right_df = (
        spark.range(60_000, numPartitions=12)
        .selectExpr("if(id % 3 = 0, 2, id) AS key")
        .hint("merge")
    )
    row_counts = Counter(
        collect_rows(
            joins.join_many_to_many(left_df, right_df, ["key"]).withColumn(
                "task", F.spark_partition_id()
            )
        )
    )
    assert Counter((key,) for key, _ in row_counts.elements()) == Counter(
        collect_rows(left_df.join(right_df, "key"))
    )
    assert max(row_counts.values()) < 20_000 / 2


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (scorers.error_rates_by_group, scorers_sql.ERROR_RATES_BY_GROUP),
        (scorers.roc_curve, scorers_sql.ROC_CURVE),
        (streams.stream_rolling_accuracy, streams_sql.STREAM_ROLLING_ACCURACY),
        (streams.stream_label_applications, streams_sql.STREAM_LABEL_APPLICATIONS),
    ],
    ids=["errors", "roc", "accuracy", "examples"],
)
@pytest.mark.usefixtures("too_large_to_broadcast")
def test_salting_preserves_results(spark, awkward, monkeypatch, report, sql):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 100)
    assert skew.find_hot_keys(read_table(spark, awkward, "score_log"), ["loan_id"])
    assert_matches_sql(report(spark, awkward), awkward, sql)


def test_join_based_category_indexing_matches_inline_indexing(spark, awkward):
    columns = ["code_gender", "organization_type"]
    loans_df = read_table(spark, awkward, "loan_history").select("loan_id", *columns)
    inlined = index_categories(loans_df, columns)
    joined = index_categories(loans_df, columns, max_inline=3)
    assert joined.sizes == inlined.sizes
    assert_same_rows(collect_rows(joined.rows), collect_rows(inlined.rows))


def test_reduce_batches_merges_partitions_by_tree_reduction(spark):
    df = spark.range(1000, numPartitions=20)
    assert reduce_batches(df, len, operator.add, fan_in=3) == 1000
    assert reduce_batches(df.where("id < 0"), len, operator.add, fan_in=3) is None


def test_counts_null_patterns_in_wide_table(spark):
    columns = [f"c{i}" for i in range(130)]
    df = spark.range(3).selectExpr(
        *(f"if({i} % 63 = 0 AND id > 0, NULL, 1) AS {c}" for i, c in enumerate(columns))
    )
    assert_same_rows(
        collect_rows(count_null_patterns(df, columns)),
        [("", 0, 1, 100 / 3), ("c0,c63,c126", 3, 2, 200 / 3)],
    )


def test_profile_table_handles_arbitrary_column_names(spark):
    df = create_local_dataframe(
        spark, [("a", 1), (None, 3)], "`a.b` STRING, value BIGINT"
    )
    expected = [
        ("value", 0, 0.0, 2, 2.0, 2**0.5, 1.0, 3.0),
        ("a.b", 1, 50.0, 0, None, None, None, None),
    ]
    assert_same_rows(collect_rows(profile_table(df)), expected)


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch.create_scratch_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.left.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.get_checkpoint_folder(spark)


def test_batch_serialization_preserves_columns_types_and_nulls(spark):
    records = [
        (1, 0.5, "a", None, True, 2**60, None),
        (None, -1e308, None, 2**31 - 1, None, None, 3.0),
    ]
    df = create_local_dataframe(
        spark,
        records * 3,
        "a INT, b DOUBLE, c STRING, d INT, e BOOLEAN, f BIGINT, g DOUBLE",
    ).coalesce(1)
    (serialized,) = serialize_batches(df).toArrow().to_batches()
    (batch,) = deserialize_batches(serialized)
    assert batch.schema.names == df.columns
    assert batch.drop_columns("c").schema.types == df.drop("c").toArrow().schema.types
    assert [tuple(row.values()) for row in batch.to_pylist()] == records * 3
