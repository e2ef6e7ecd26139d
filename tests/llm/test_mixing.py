"""Test source targets against hand-computed values, and check that sampling approximates them reproducibly."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lendscope.llm.mixing import (
    mix,
    source_targets,
    weights_by_name,
    round_robin_weights,
)
from lendscope.llm.reports import source_mix
from lendscope.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.made_up import DOCUMENT_SCHEMA, with_conflicting_columns, write_tables

DOCUMENT_WITH_SOURCE_SCHEMA = f"{DOCUMENT_SCHEMA}, source STRING"


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 1, "b": 9, "c": 90, "d": 0, None: 20}
    documents = create_local_dataframe(
        spark,
        [(0, "w " * size, source) for source, size in sizes.items()],
        DOCUMENT_WITH_SOURCE_SCHEMA,
    )
    # Source b starts below its cap of 27 but exceeds it once the excess from a and d is redistributed.
    expected = [
        ("a", 5.0, 3.0),
        ("b", 2.0, 27.0),
        ("c", 1.0, 30.0),
        ("d", 5.0, 0.0),
        (None, 2.0, 60.0),
    ]
    targets = source_targets(documents, round_robin_weights([5, 2, 1]))
    assert_same_rows(
        collect_rows(targets.select("source", "weight", "target")), expected
    )


def test_rates_are_capped_when_budget_cannot_be_met(spark):
    documents = create_local_dataframe(
        spark,
        [(1, "w w", "wanted"), (2, "w " * 50, "unwanted")],
        DOCUMENT_WITH_SOURCE_SCHEMA,
    )
    targets = source_targets(documents, weights_by_name({"wanted": 1}))
    assert_same_rows(
        collect_rows(targets.select("source", "rate")),
        [("wanted", 3.0), ("unwanted", 0.0)],
    )


def test_copy_counts_match_sampling_rate_regardless_of_partitioning(spark):
    source = F.when(F.col("id") < 2000, "few").otherwise("many").alias("source")
    documents = spark.range(10_000).select(
        F.col("id").alias("doc_id"), F.lit("w w").alias("text"), source
    )
    targets = source_targets(documents, weights_by_name({}, others=1))
    mixed = collect_rows(mix(documents, targets).select("doc_id", "copy"))
    copy_counts = Counter(doc_id for doc_id, _ in mixed)
    upsampled, downsampled = (
        [copy_counts[doc_id] for doc_id in ids]
        for ids in (range(2000), range(2000, 10_000))
    )

    assert (set(upsampled), set(downsampled)) == ({2, 3}, {0, 1})
    assert (sum(upsampled), sum(downsampled)) == pytest.approx((5000, 5000), rel=0.03)
    assert_same_rows(
        collect_rows(mix(documents.repartition(3), targets).select("doc_id", "copy")),
        mixed,
    )
    assert set(
        collect_rows(mix(documents, targets, seed=1).select("doc_id", "copy"))
    ) != set(mixed)


def test_mix_preserves_nulls_duplicates_and_extra_columns(spark):
    rows = [(None, "w", None), (None, "w", None), (1, None, None), (1, "", None)]
    documents = with_conflicting_columns(
        create_local_dataframe(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA)
    )
    mixed = mix(
        documents, source_targets(documents, weights_by_name({None: 1}), budget=2)
    )
    expected = [(*row, "extra", "extra", copy) for row in rows for copy in (1, 2)]
    assert_same_rows(
        collect_rows(mixed.select("doc_id", "text", "source", "rate", "`a.b`", "copy")),
        expected,
    )


def test_report_preserves_duplicate_rows(spark, tmp_path):
    report = source_mix(spark, write_tables(tmp_path, {"documents": [(1, "w w")] * 4}))
    assert (
        collect_rows(report.select("size", "source_size", "taken")) == [(2, 8, 2)] * 4
    )


def test_report_samples_whole_documents_without_python_udfs(spark, odd_corpus, capsys):
    report = source_mix(spark, odd_corpus)
    assert all(
        row.taken == row.size * row.copies and row.copies <= 3
        for row in report.collect()
    )
    report.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
