"""Test that the bin edge search matches an exhaustive search while ranking only a fraction of the values."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from lendscope.operators import binning
from lendscope.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows, collect_rows


def find_best_edge(loans: list[tuple], total_count: int) -> tuple | None:
    """Find the highest-gain split of ``(value, target)`` pairs by exhaustive search, using exact arithmetic."""

    def impurity(n: int, defaults: int) -> Fraction:
        return Fraction(defaults * (n - defaults), n)

    counts = Counter(value for value, _ in loans)
    defaults = Counter(value for value, target in loans if target == 1)
    lower = (0, 0)
    parent = (counts.total(), defaults.total())
    edges = []
    for edge in sorted(counts):
        upper = parent[0] - lower[0], parent[1] - lower[1]
        if min(lower[0], upper[0]) * 20 >= total_count:
            gain = impurity(*parent) - impurity(*lower) - impurity(*upper)
            edges.append((edge, float(gain), lower[0], upper[0], lower[1], upper[1]))
        lower = lower[0] + counts[edge], lower[1] + defaults[edge]
    return max(
        (edge for edge in edges if edge[1] > 1e-6),
        key=lambda edge: edge[1],
        default=None,
    )


def find_tree_edges(feature: str, values: list, targets: list) -> list[tuple]:
    loans = [
        (value, target)
        for value, target in zip(values, targets)
        if value is not None and math.isfinite(value)
    ]
    if not (root := find_best_edge(loans, len(loans))):
        return []
    lower = find_best_edge([loan for loan in loans if loan[0] < root[0]], len(loans))
    upper = find_best_edge([loan for loan in loans if loan[0] >= root[0]], len(loans))
    return [
        (feature, node, *edge)
        for node, edge in [("all", root), ("lower", lower), ("upper", upper)]
        if edge
    ]


@pytest.mark.parametrize(
    ("size", "shift"), [(0, 0), (1, 0), (4, 1), (30, 1), (3000, 0), (3000, 1)]
)
def test_bin_edges_match_exhaustive_search_across_distributions(spark, size, shift):
    rng = random.Random(11)
    transforms = {
        "either_sign": lambda x: x,
        "heavy_tail": lambda x: math.exp(30 * x),
        "one_cell": lambda x: 1e9 + x,
        "few_cells": lambda x: -1 + x / 1000,
        "many_cells": lambda x: 1 + x / 100,
        "tiny": lambda x: x * 1e-300,
        "huge": lambda x: x * 1e300,
        "tied": lambda x: float(round(x)),
        "dominated": lambda x: rng.choice([0.05, 0.05 + x / 10_000]),
        "gaps": lambda x: rng.choice(
            [None, math.nan, math.inf, -math.inf, 0.0, -0.0, x, x]
        ),
        "constant": lambda x: 1.0,
        "absent": lambda x: None,
    }
    targets = [[1, 0, 0, None, 0][i % 5] for i in range(size)]
    loans = [
        (target, *(fn(rng.gauss(shift * (target == 1))) for fn in transforms.values()))
        for target in targets
    ]
    loans += loans[: size // 3]
    df = create_local_dataframe(
        spark,
        loans,
        ", ".join(["target INT", *(f"{name} DOUBLE" for name in transforms)]),
    )

    expected = []
    for column_index, name in enumerate(transforms, start=1):
        expected += find_tree_edges(
            name, [loan[column_index] for loan in loans], [loan[0] for loan in loans]
        )
    assert bool(expected) == (size > 1)
    assert_same_rows(
        collect_rows(binning.learn_bin_edges(df, list(transforms))), expected, 0
    )


def test_edge_search_ranks_small_fraction_of_distinct_values(spark, monkeypatch):
    row_counts = []
    running_totals = binning.running_totals

    def spy_running_totals(df, *args):
        row_counts.append(df.count())
        return running_totals(df, *args)

    monkeypatch.setattr(binning, "running_totals", spy_running_totals)
    ids = spark.range(200_000, numPartitions=4)
    loans = ids.selectExpr("20 + id / 4000 AS age", "int(rand(1) < id / 1e6) AS target")
    assert binning.learn_bin_edges(loans, ["age"]).count() == 3
    assert sum(row_counts) < 200_000 / 5
