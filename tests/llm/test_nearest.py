"""Test pruned nearest-neighbour search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from lendscope.llm.nearest import (
    count_blocks,
    search_block,
    segment_statistics,
    prune_candidates,
    top_k,
)
from lendscope.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.made_up import with_conflicting_columns


def squared_distances(vectors: np.ndarray) -> np.ndarray:
    return ((vectors[:, None] - vectors) ** 2).sum(axis=2)


@pytest.mark.parametrize("width", [1, 7, 64, 100])
def test_lower_bounds_tighten_per_level_and_never_exceed_exact_distance(width):
    vectors = np.random.default_rng(width).normal(size=(30, width))
    bounds = np.array(
        [squared_distances(level) for level in (*segment_statistics(vectors), vectors)]
    )
    assert (np.diff(bounds, axis=0) > -1e-9).all()


def test_pruning_drops_most_pairs_of_clustered_vectors_without_false_negatives():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(40, 64)), 5, axis=0) + rng.normal(
        0, 0.1, (200, 64)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    levels = [(level, level) for level in segment_statistics(vectors)]
    candidates = set(
        zip(
            *prune_candidates(
                levels, np.full((200, 200), 0.98), np.ones((200, 200), bool)
            )
        )
    )
    assert (
        candidates >= set(zip(*np.nonzero(vectors @ vectors.T >= 0.98)))
        and len(candidates) < 0.03 * 200**2
    )


@pytest.mark.parametrize("metric", ["inner_product", "squared_distance"])
@pytest.mark.parametrize("kind", ["BIGINT", "DOUBLE"])
def test_multi_block_search_matches_brute_force(spark, metric, kind):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (600, 19)) * (1 if kind == "BIGINT" else 0.25)
    vectors[::3], vectors[1] = vectors[0], 0
    ids = rng.permutation(600).tolist()
    scores = (
        vectors @ vectors.T if metric == "inner_product" else squared_distances(vectors)
    ).tolist()
    sign = -1 if metric == "inner_product" else 1
    expected = []
    for query in range(50):
        ranked = sorted(
            (sign * score, candidate)
            for score, candidate in zip(scores[query], ids)
            if candidate != ids[query]
        )
        expected += [
            (ids[query], rank, candidate, sign * cost)
            for rank, (cost, candidate) in enumerate(ranked[:7], 1)
        ]

    rows = list(zip(ids, vectors.tolist()))
    schema = f"id BIGINT, vector ARRAY<{kind}>"
    actual = top_k(
        create_local_dataframe(spark, rows[:50], schema),
        create_local_dataframe(spark, rows, schema),
        7,
        metric,
        20,
        250,
    )
    assert_same_rows(collect_rows(actual), expected)


def test_search_block_with_many_queries_matches_brute_force():
    vectors = np.random.default_rng(3).integers(-9, 10, (700, 16))
    table = pa.table({"id": range(700), "vector": vectors.tolist()})
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -(10**6))
    top_ids = np.argsort(-scores, axis=1, kind="stable")[:, :3].tolist()
    expected = [
        (query, candidate, int(scores[query, candidate]))
        for query in range(700)
        for candidate in top_ids[query]
    ]
    assert_same_rows(
        collect_rows(search_block(table, table, 3, "inner_product")), expected
    )


def test_block_size_scales_with_input_up_to_memory_limit():
    initial_block_sizes = (1_000, 10_000)
    assert count_blocks((0, 0), initial_block_sizes, 64, cores=4) == [1, 1]
    assert count_blocks((2_000, 40_000), initial_block_sizes, 64, cores=4) == [2, 4]
    assert count_blocks((16_000, 160_000), initial_block_sizes, 64, cores=4) == [4, 4]
    assert count_blocks((1 << 20, 1 << 24), initial_block_sizes, 64, cores=4) == [
        16,
        256,
    ]
    assert count_blocks((500, 8_192), initial_block_sizes, 4_096, cores=4) == [1, 8]


def test_top_k_handles_duplicate_ragged_and_invalid_rows(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, []),
        (4, [0.0, 1.0, 9.0]),
    ]
    invalid_rows = [
        (None, [9.0]),
        (5, None),
        (6, [9.0, None]),
        (7, [9.0, math.nan]),
        (8, [math.inf]),
    ]
    df = with_conflicting_columns(
        create_local_dataframe(
            spark, valid_rows + invalid_rows, "id BIGINT, vector ARRAY<DOUBLE>"
        )
    )
    actual = top_k(
        df.where("id = 1 OR id > 4"), df, 20, query_block=1, candidate_block=1
    )
    assert_same_rows(
        collect_rows(actual), [(1, 1, 2, 3.0), (1, 2, 4, 2.0), (1, 3, 3, 0.0)]
    )


def test_large_integer_scores_are_exact_or_saturate_on_overflow(spark):
    rows = [
        (0, [2**30, 1]),
        (1, [2**30, 1]),
        (2, [2**30, 2]),
        (3, [2**62, 0]),
        (4, [-(2**63), 0]),
    ]
    df = create_local_dataframe(spark, rows, "id BIGINT, vector ARRAY<BIGINT>")
    expected = [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, 2**60 + 2),
        (0, 3, 1, 2**60 + 1),
        (0, 4, 4, 1 - 2**63),
    ]
    assert_same_rows(collect_rows(top_k(df.where("id = 0"), df, 5)), expected)
