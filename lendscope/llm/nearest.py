"""Exact top-k nearest-neighbour search, pruned with segment statistics (Hwang, Han and Ahn, 2012).

Over a segment of w components, the squared distance between two vectors is at least
w * ((mean - mean')^2 + (std - std')^2). Summing over segments gives a lower bound on their distance, and hence
an upper bound on their inner product, which tightens as segments get shorter. Each candidate's bounds are checked
against the query's current k-th best, coarse to fine, and only unpruned candidates are scored exactly.

Queries and candidates are both partitioned into blocks, and each pair of blocks (a tile) is processed by one
task, so neither side is broadcast and frequently repeated vectors do not cause skew.
"""

import math
from collections.abc import Iterator, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lendscope.functions.numeric import is_finite
from lendscope.llm.arrays import segment_ids, concat_ranges, run_lengths
from lendscope.sources.scratch import checkpoint_to_parquet

Metric = Literal["inner_product", "squared_distance"]

# Approximate initial rows per block. Blocks grow with the input size, up to _BLOCK_VALUES components.
QUERY_BLOCK, CANDIDATE_BLOCK = 1_024, 16_384
_BLOCK_VALUES = 4 << 20
_TILES_PER_CORE = 4
_MAX_TASKS = 100_000
_QUERIES_AT_ONCE = 256
_PAIRS_AT_ONCE = 250_000
_VALUES_AT_ONCE = 100_000
# Above this fraction of unpruned pairs, a dense matrix product is cheaper than gathering individual pairs.
_DENSITY_THRESHOLD = 0.05
_MAX_SCORE = np.iinfo(np.int64).max


def segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Return scaled segment means and standard deviations, from coarse to fine.

    Distances between these statistics are lower bounds on the distances between the vectors.
    """
    levels, width = [], 2
    while width <= max(vectors.shape[1] // 2, 2):
        padded = np.pad(
            vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % width))
        )
        segments = padded.reshape(len(vectors), -1, width)
        levels.insert(
            0,
            math.sqrt(width) * np.hstack([segments.mean(axis=2), segments.std(axis=2)]),
        )
        width *= 4
    return levels


def _inner_products(
    left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    products = np.zeros(len(i), left.dtype)
    step = max(_VALUES_AT_ONCE // left.shape[1], 1)
    for chunk in (slice(start, start + step) for start in range(0, len(i), step)):
        products[chunk] = np.einsum(
            "ij,ij->i", left.take(i[chunk], axis=0), right.take(j[chunk], axis=0)
        )
    return products


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix, zero-padded to a common width, with a dtype that avoids overflow."""
    lengths = [pc.list_value_length(table["vector"]).to_numpy() for table in tables]
    width = max(1, *(int(length.max()) for length in lengths))
    matrices = []
    for table, length in zip(tables, lengths):
        values = pc.list_flatten(table["vector"]).to_numpy()
        matrices.append(np.zeros((len(table), width), values.dtype))
        matrices[-1][segment_ids(length), concat_ranges(0, length)] = values
    max_abs = max(max(float(matrix.max()), -float(matrix.min())) for matrix in matrices)
    if matrices[0].dtype.kind == "i" and 4 * width * max_abs**2 > _MAX_SCORE:
        return [matrix.astype(object) for matrix in matrices]
    return matrices


def _growing_slices(total: int, initial_size: int, max_size: int) -> Iterator[slice]:
    start = 0
    while start < total:
        stop = start + min(max(start, initial_size), max_size)
        yield slice(start, stop)
        start = stop


def prune_candidates(
    levels: list[tuple[np.ndarray, np.ndarray]],
    thresholds: np.ndarray,
    mask: np.ndarray,
) -> tuple:
    """Return row and column indices of pairs in ``mask`` whose inner-product bound meets ``thresholds`` at all levels."""
    for query_stats, candidate_stats in levels:
        if np.count_nonzero(mask) > _DENSITY_THRESHOLD * mask.size:
            mask &= query_stats @ candidate_stats.T >= thresholds
        else:
            pairs = np.nonzero(mask)
            mask[pairs] = (
                _inner_products(query_stats, candidate_stats, *pairs)
                >= thresholds[pairs]
            )
    return np.nonzero(mask)


class _TopKAccumulator:
    """Tracks the ``k`` lowest-cost candidates for each query. Ties are broken by insertion order."""

    def __init__(self, n_queries: int, k: int, cost_type: np.dtype) -> None:
        self._k = k
        self._kth_cost = np.zeros(n_queries, cost_type)
        self._full = np.zeros(n_queries, bool)
        self.entries = (
            np.zeros(0, np.intp),
            np.zeros(0, np.intp),
            np.zeros(0, cost_type),
        )

    def cost_to_beat(self) -> np.ndarray:
        return np.where(self._full, self._kth_cost.astype(np.float64), np.inf)

    def offer(self, query: np.ndarray, candidate: np.ndarray, cost: np.ndarray) -> None:
        is_better = ~self._full[query] | (cost < self._kth_cost[query])
        new_entries = query[is_better], candidate[is_better], cost[is_better]
        query, candidate, cost = map(np.concatenate, zip(self.entries, new_entries))
        order = np.argsort(cost, kind="stable")
        order = order[np.argsort(query[order], kind="stable")]
        rank = concat_ranges(1, run_lengths(query[order]))
        top_indices = order[rank <= self._k]
        kth_indices = order[rank == self._k]
        self.entries = query[top_indices], candidate[top_indices], cost[top_indices]
        self._kth_cost[query[kth_indices]], self._full[query[kth_indices]] = (
            cost[kth_indices],
            True,
        )


def search_block(
    queries: pa.Table, candidates: pa.Table, k: int, metric: Metric
) -> pa.Table:
    """Return the top ``k`` candidates for each query. Both tables must have ``id`` and ``vector`` columns."""
    score_type = queries.schema.field("vector").type.value_type
    schema = pa.schema(
        [("query_id", pa.int64()), ("id", pa.int64()), ("score", score_type)]
    )
    if not len(queries) or not len(candidates):
        return schema.empty_table()
    candidates = candidates.sort_by("id")
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    query_matrix, candidate_matrix = _to_padded_matrices(queries, candidates)
    levels = list(
        zip(segment_statistics(query_matrix), segment_statistics(candidate_matrix))
    )
    sq_norms = [
        np.einsum("ij,ij->i", matrix, matrix)
        for matrix in (query_matrix, candidate_matrix)
    ]
    # Both metrics rank by cost = offsets - 2 * product. The margins stop rounding errors from pruning a true neighbour.
    offsets = [sq_norm * (metric == "squared_distance") for sq_norm in sq_norms]
    margins = [
        (offset - 1e-9 * sq_norm).astype(np.float64)
        for offset, sq_norm in zip(offsets, sq_norms)
    ]

    def search_batch(batch: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        accumulator = _TopKAccumulator(len(batch), k, query_matrix.dtype)
        for chunk in _growing_slices(
            len(candidate_matrix), k + 1, _PAIRS_AT_ONCE // len(batch)
        ):
            thresholds = np.add.outer(
                (margins[0][batch] - accumulator.cost_to_beat()) / 2,
                margins[1][chunk] / 2,
            )
            stats = [
                (query_stats[batch], candidate_stats[chunk])
                for query_stats, candidate_stats in levels
            ]
            row, col = prune_candidates(
                stats,
                thresholds,
                np.not_equal.outer(query_ids[batch], candidate_ids[chunk]),
            )
            query, candidate = batch[row], col + chunk.start
            products = _inner_products(query_matrix, candidate_matrix, query, candidate)
            accumulator.offer(
                row, candidate, offsets[0][query] + offsets[1][candidate] - 2 * products
            )
        row, candidate, cost = accumulator.entries
        return batch[row], candidate, cost

    batches = np.array_split(
        np.arange(len(query_matrix)), math.ceil(len(query_matrix) / _QUERIES_AT_ONCE)
    )
    query, candidate, cost = map(np.concatenate, zip(*map(search_batch, batches)))
    score = (
        cost
        if metric == "squared_distance"
        else _inner_products(query_matrix, candidate_matrix, query, candidate)
    )
    if score.dtype == object:
        score = score.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
    return pa.table([query_ids[query], candidate_ids[candidate], score], schema=schema)


def _filter_valid_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    typed = vectors.select(
        F.col("id").cast("long"), F.col("vector").cast(f"array<{element_type}>")
    )
    return checkpoint_to_parquet(
        typed.where(
            F.isnotnull("id") & F.forall("vector", lambda x: is_finite(x * 1.0))
        ).distinct()
    )


def count_blocks(
    sizes: Sequence[int], initial_block_sizes: Sequence[int], width: int, cores: int
) -> list[int]:
    """Return the block counts for two tables with row counts ``sizes`` and ``width`` values per row.

    Each side is shuffled once per block of the other, so blocks grow as long as every core still gets
    several block pairs and each block fits in a task's memory.
    """
    growth = max(
        math.sqrt(
            math.prod(sizes)
            / math.prod(initial_block_sizes)
            / (_TILES_PER_CORE * cores)
        ),
        1,
    )
    max_rows = max(_BLOCK_VALUES // max(width, 1), 1)
    return [
        max(math.ceil(size / min(block * growth, max_rows)), 1)
        for size, block in zip(sizes, initial_block_sizes)
    ]


def _replicate_to_tiles(
    vectors: DataFrame, tiles: Column, n_partitions: int
) -> DataFrame:
    """Replicate each row to its tiles. Tiles are small but compute-heavy, so partition round-robin, not by hash."""
    return vectors.withColumn(
        "tile", F.explode(tiles.cast("array<int>"))
    ).repartitionById(n_partitions, "tile")


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    query_block: int = QUERY_BLOCK,
    candidate_block: int = CANDIDATE_BLOCK,
) -> DataFrame:
    """Return up to ``k`` best candidates per query as ``query_id``, ``rank`` (1-based), ``id`` and ``score``.

    Only the ``id`` and ``vector`` columns of each input are read. Candidates with the query's own ID are
    excluded, and ties go to the smaller ID. Integer vectors get exact integer scores, clamped to the BIGINT
    range; others get doubles. Shorter vectors are zero-padded. Rows with a null ID, a null vector, or a
    null or non-finite component are dropped, and identical rows are deduplicated.
    """
    input_types = [
        df.schema["vector"].dataType.elementType for df in (queries, candidates)
    ]
    element_type = (
        "bigint"
        if all(isinstance(input_type, IntegralType) for input_type in input_types)
        else "double"
    )
    query_df = _filter_valid_vectors(queries, element_type)
    candidate_df = _filter_valid_vectors(candidates, element_type)
    width = query_df.union(candidate_df).agg(F.max(F.size("vector"))).first()[0] or 0
    sizes = (query_df.count(), candidate_df.count())
    cores = queries.sparkSession.sparkContext.defaultParallelism
    grid_rows, grid_cols = count_blocks(
        sizes, (query_block, candidate_block), max(width, 3 * k), cores
    )
    row, col = (
        F.pmod(F.xxhash64("id", "vector"), n_blocks)
        for n_blocks in (grid_rows, grid_cols)
    )
    row_tiles = F.sequence(row * grid_cols, row * grid_cols + grid_cols - 1)
    col_tiles = F.sequence(col, F.lit(grid_rows * grid_cols - 1), F.lit(grid_cols))
    n_tasks = min(grid_rows * grid_cols, _MAX_TASKS)
    query_df = _replicate_to_tiles(query_df, row_tiles, n_tasks)
    candidate_df = _replicate_to_tiles(candidate_df, col_tiles, n_tasks)

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return search_block(tile_queries, tile_candidates, k, metric)

    tiles = query_df.groupBy("tile").cogroup(candidate_df.groupBy("tile"))
    tile_results = tiles.applyInArrow(
        search_tile, f"query_id BIGINT, id BIGINT, score {element_type}"
    )
    score_order = F.desc("score") if metric == "inner_product" else F.asc("score")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(score_order, "id")
    )
    return tile_results.select("query_id", rank.alias("rank"), "id", "score").where(
        F.col("rank") <= k
    )
