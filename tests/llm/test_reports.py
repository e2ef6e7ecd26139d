"""Test corpus reports against DuckDB where an equivalent SQL query exists, and on empty tables."""

import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendscope.llm import reports, reports_sql
from lendscope.operators import joins, skew
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.made_up import run_sql
from tests.test_lost_executors import simulate_executor_loss


@pytest.fixture(params=["small", "odd_corpus"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def assert_columns_match(result, expected: pa.Table) -> None:
    actual = result.select(*expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_rows(actual), collect_rows(expected))


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        pytest.param(reports.source_mix, reports_sql.SOURCE_TARGETS, id="mix"),
        pytest.param(reports.warc_round_trip, reports_sql.WARC_RECORDS, id="warc"),
        pytest.param(
            reports.top_inner_products, reports_sql.TOP_INNER_PRODUCTS, id="search"
        ),
    ],
)
def test_report_matches_sql(spark, tables, report, sql):
    assert_columns_match(report(spark, tables), run_sql(tables, sql))


def test_token_counts_and_unigram_scores_match_sql(spark, tables):
    ids = run_sql(tables, "SELECT doc_id FROM documents")["doc_id"].to_pylist()
    held_out = pa.table(
        {
            "doc_id": [
                doc_id for doc_id in ids if zlib.crc32(str(doc_id).encode()) % 5 == 1
            ]
        }
    )
    scores = reports.language_model_scores(spark, tables)
    assert_columns_match(
        scores, run_sql(tables, reports_sql.UNIGRAM_SCORES, held_out=held_out)
    )
    assert_same_rows(
        collect_rows(scores.where("held_out").select("doc_id")), collect_rows(held_out)
    )


def test_url_rules_match_sql(spark, tables):
    rule_verdicts = reports.url_verdicts(spark, tables).withColumn(
        "verdict", F.when(F.isnotnull("rule"), F.col("verdict"))
    )
    assert_columns_match(rule_verdicts, run_sql(tables, reports_sql.URL_RULE_MATCHES))


@pytest.mark.parametrize(
    "report",
    [
        reports.source_mix,
        reports.document_languages,
        reports.warc_round_trip,
        reports.language_model_scores,
        reports.top_inner_products,
        reports.quality_scores,
        reports.near_duplicate_groups,
        reports.benchmark_leaks,
        reports.url_verdicts,
    ],
)
def test_report_returns_no_rows_for_empty_tables(spark, no_corpus, report):
    assert report(spark, no_corpus).collect() == []


@pytest.mark.parametrize("report", [reports.near_duplicate_groups, reports.source_mix])
def test_results_are_unchanged_by_executor_loss_and_disabled_broadcast_joins(
    spark, odd_corpus, monkeypatch, report
):
    expected = collect_rows(report(spark, odd_corpus))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
    salted = report(spark, odd_corpus)
    simulate_executor_loss(spark)
    assert_same_rows(collect_rows(salted), expected)
