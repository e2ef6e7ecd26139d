"""Test that sketches and samples match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from lendscope.operators.selection import sample_rows
from lendscope.plans import estimates, profiling, scorers
from lendscope.plans.common_sql import (
    format_each,
    engineer_features_sql,
    finite_or_null,
    unpivot_numeric_sql,
)
from lendscope.plans.scorers_sql import RANKING_QUALITY
from lendscope.schema import LOAN_FIELDS, RATIOS
from lendscope.sources.tables import read_table
from tests.comparing import collect_rows, run_sql

AMOUNT_COLUMNS = ("amt_income_total", "amt_credit", "amt_annuity")


@pytest.fixture(params=["small", "awkward", "lone", "hollow", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


def load_sorted_values(
    tables_dir: str, source: str, columns: list[str]
) -> dict[str, list[float]]:
    sql = f"SELECT field, list_sort(list(value)) FROM ({unpivot_numeric_sql(source, columns)}) GROUP BY field"
    return dict(collect_rows(run_sql(tables_dir, sql)))


def assert_rank_near(
    sorted_values: list[float], estimate: float, quantile: float, relative_error: float
) -> None:
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    assert min_rank <= max_rank, "the estimate is none of the values"
    tolerance = relative_error * len(sorted_values) + 1
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_approx_quantiles_within_error_bounds(spark, tables):
    exact = load_sorted_values(
        tables,
        f"({engineer_features_sql('loan_history')})",
        [*AMOUNT_COLUMNS, "age", "days_employed", *RATIOS],
    )
    actual = estimates.approx_quantiles(spark, tables).collect()
    assert sorted(row[:2] for row in actual) == [
        (f, pct) for f in sorted(exact) for pct in (1, 5, 25, 50, 75, 95, 99)
    ]
    for feature, pct, n, estimate in actual:
        assert n == len(exact[feature])
        assert_rank_near(exact[feature], estimate, pct / 100, 0.001)


def test_approx_distinct_values_within_error_bounds(spark, tables):
    template = "SELECT '{0}', count({0}), count(DISTINCT {0}) FROM loan_history"
    exact = sorted(
        collect_rows(
            run_sql(
                tables,
                format_each(template, ["branch_id", *LOAN_FIELDS], " UNION ALL "),
            )
        )
    )
    actual = sorted(estimates.approx_distinct_values(spark, tables).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    for (_, n, estimate), (_, _, distinct_count) in zip(actual, exact):
        assert (
            estimate == pytest.approx(distinct_count, rel=0.05, abs=2)
            and min(n, 1) <= estimate <= n
        )


def test_approx_frequent_values_within_error_bounds(spark, tables):
    exact = load_sorted_values(
        tables, "loan_history", [*AMOUNT_COLUMNS, "days_birth", "days_employed"]
    )
    actual = {
        row[:2]: row
        for row in estimates.approx_frequent_values(spark, tables).collect()
    }
    for field, values in exact.items():
        for value, count in Counter(values).items():
            if row := actual.pop((field, value), None):
                assert row.n == len(values) and count >= 0.004 * row.n
                assert abs(row.count_estimate - count) <= 0.001 * row.n
            else:
                assert count < 0.005 * len(values)
    assert not actual


def test_approx_monthly_summaries_within_error_bounds(spark, tables):
    sql = f"""
        SELECT period, count(*), count(DISTINCT branch_id), list_sort(list(credit) FILTER (credit IS NOT NULL))
        FROM (
            SELECT branch_id, {finite_or_null("amt_credit")} AS credit,
                unnest([strftime(applied_at, '%Y-%m'), strftime(applied_at, '%Y'), 'all']) AS period
            FROM loan_history WHERE applied_at IS NOT NULL
        )
        GROUP BY period ORDER BY period
    """
    exact = collect_rows(run_sql(tables, sql))
    actual = sorted(estimates.approx_monthly_summaries(spark, tables).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    for row, (_, _, branch_count, credit_amounts) in zip(actual, exact):
        assert row.branches_estimate == pytest.approx(branch_count, rel=0.05, abs=2)
        if credit_amounts:
            assert_rank_near(credit_amounts, row.median_credit, 0.5, 0.02)
        else:
            assert row.median_credit is None


def test_approx_ranking_quality_within_error_bounds(spark, tables):
    exact = sorted(collect_rows(run_sql(tables, RANKING_QUALITY)))
    actual = sorted(scorers.approx_ranking_quality(spark, tables).collect())
    assert [tuple(row) for row in actual] == [
        pytest.approx(row[:5], abs=0.004) for row in exact
    ]


def test_working_sample_matches_table_distribution(spark, tables):
    result = profiling.working_sample(spark, tables)
    population = collect_rows(
        run_sql(
            tables,
            f"SELECT {', '.join(result.columns)}, year(applied_at) FROM loan_history",
        )
    )
    sampled_rows = set(collect_rows(result))
    sample = [row for row in population if row[:-1] in sampled_rows]
    assert result.count() == len(sample) == min(10_000, len(population))
    for column_index in (1, 2, 5):
        sample_counts, population_counts = (
            Counter(row[column_index] for row in rows) for rows in (sample, population)
        )
        for value, count in population_counts.items():
            assert sample_counts[value] / len(sample) == pytest.approx(
                count / len(population), abs=0.025
            )


def test_sample_depends_on_seed_not_partitioning(spark, awkward):
    ids = read_table(spark, awkward, "loan_history").select("loan_id")
    baseline = set(sample_rows(ids, "loan_id", 50).collect())
    assert len(baseline) == 50
    assert baseline == set(sample_rows(ids.repartition(7), "loan_id", 50).collect())
    assert baseline != set(sample_rows(ids, "loan_id", 50, seed=1).collect())
