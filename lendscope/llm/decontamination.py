"""Detect benchmark contamination in documents using SimHash over item-sized sliding windows.

A window with as many shingles as an item is a candidate if their fingerprints are within a Hamming radius.
Fingerprints are split into radius // 2 + 1 blocks, one of which must then differ by at most one bit, so an
index of the items' blocks and their one-bit neighbours finds every candidate. A candidate is a leak if the
weighted Jaccard similarity of the two shingle multisets meets the threshold.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lendscope.llm.arrays import (
    extend_hash,
    segment_ids,
    concat_ranges,
    slices_by_size,
    start_offsets,
)
from lendscope.llm.rows import document_key, look_up, alias_columns
from lendscope.llm.words import (
    chunk_slices,
    clean_text,
    hash_forms,
    split_words,
    use_small_batches,
)
from lendscope.sources.scratch import checkpoint_to_parquet

# The benchmark is sent to the executors in slices of about this size, each with its own pass over the corpus.
SLICE_BYTES = 8 << 20
_INDEX_BYTES_PER_ITEM = 200
_CHUNK_BYTES = 2 << 20
_SHINGLES_AT_ONCE = 30_000
_WINDOWS_AT_ONCE = 200_000
_CANDIDATES_AT_ONCE = 1_000_000
_ROUNDING_TOLERANCE = 0.1
_MAX_WORD_WEIGHT = 8

_LEAK_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "text_hash", "item_id", "first_word")]
    + [("similarity", pa.float64())]
)


@dataclass(frozen=True)
class MatchSettings:
    """Leak detection settings. At similarity 0.8, fingerprints differ by about 10 +/- 3 bits."""

    shingle_words: int = 5
    radius: int = 17
    min_similarity: float = 0.8


def _incremental_coverage(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the running maximum of ``stops`` and the number of shingles newly covered by each window."""
    max_stops = np.maximum.accumulate(stops)
    return max_stops, max_stops - np.maximum(starts, np.pad(max_stops, (1, 0))[:-1])


class Shingles(NamedTuple):
    """The concatenated shingles of a batch of texts, with the shingle count per text."""

    hashes: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    def fingerprints(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Compute each window's weighted SimHash from prefix sums over the covered shingles. ``starts`` must be sorted."""
        simhashes = np.zeros(len(starts), np.uint64)
        for chunk in slices_by_size(
            _incremental_coverage(starts, stops)[1] + 1, _SHINGLES_AT_ONCE
        ):
            max_stops, n_new = _incremental_coverage(starts[chunk], stops[chunk])
            covered = concat_ranges(max_stops - n_new, n_new)
            skipped = max_stops - np.cumsum(n_new)
            signs = (
                np.unpackbits(self.hashes[covered].view(np.uint8))
                .view(np.int8)
                .reshape(-1, 64)
                * 2
                - 1
            )
            prefix_sums = np.zeros((len(covered) + 1, 64), np.int32)
            np.cumsum(
                signs * self.weights[covered, None],
                axis=0,
                dtype=np.int32,
                out=prefix_sums[1:],
            )
            simhashes[chunk] = np.packbits(
                prefix_sums[stops[chunk] - skipped]
                > prefix_sums[starts[chunk] - skipped]
            ).view(np.uint64)
        return simhashes

    def bag(self, start: int, stop: int) -> Counter:
        """Return the total weight of each distinct shingle in a window."""
        bag = Counter()
        for shingle, weight in zip(
            self.hashes[start:stop].tolist(), self.weights[start:stop].tolist()
        ):
            bag[shingle] += weight
        return bag


def build_shingles(texts: pa.Array, shingle_words: int) -> Shingles:
    """Build word shingles, ignoring case and punctuation. A text shorter than ``shingle_words`` is a single shingle.

    Shingles are weighted by word length, so runs of short, common words contribute little to similarity.
    """
    words = split_words(texts).folded(r"[\pL\pN]")
    padded_lengths = np.where(
        words.lengths > 0, np.maximum(words.lengths, shingle_words), 0
    )
    starts = start_offsets(padded_lengths)
    counts = np.maximum(padded_lengths - shingle_words + 1, 0)
    word_ids = np.full(padded_lengths.sum() + shingle_words, len(words.forms))
    word_ids[concat_ranges(starts, words.lengths)] = words.index
    hashes = np.pad(hash_forms(words.forms), (0, 1))[word_ids]
    weights = np.pad(
        np.minimum(pc.utf8_length(words.forms).to_numpy(), _MAX_WORD_WEIGHT), (0, 1)
    )[word_ids]
    shifts = [slice(offset, offset - shingle_words) for offset in range(shingle_words)]
    combined = sum(
        hashes[shift] * multiplier
        for shift, multiplier in zip(
            shifts, extend_hash(0, np.arange(shingle_words)) | 1
        )
    )
    shingle_starts = concat_ranges(starts, counts)
    return Shingles(
        extend_hash(0, combined[shingle_starts]),
        sum(weights[shift] for shift in shifts)[shingle_starts],
        counts,
    )


def _weighted_jaccard(left: Counter, right: Counter) -> float:
    intersection = (left & right).total()
    return intersection / (left.total() + right.total() - intersection)


class HammingIndex:
    """An index of window fingerprints for Hamming radius search among windows of the same size."""

    def __init__(
        self, fingerprints: np.ndarray, sizes: np.ndarray, radius: int
    ) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        n_blocks = radius // 2 + 1
        self._blocks = [
            range(*bounds)
            for bounds in pairwise(64 * i // n_blocks for i in range(n_blocks + 1))
        ]
        neighbours = [
            self._keys(fingerprints ^ flip_mask, sizes, block)
            for block in self._blocks
            for flip_mask in (0, *(1 << bit for bit in block))
        ]
        keys = np.concatenate(neighbours)
        order = np.argsort(keys)
        self._sorted_keys = keys[order]
        self._entries = (order % max(len(sizes), 1)).astype(np.int32)

    @staticmethod
    def _keys(fingerprints: np.ndarray, sizes: np.ndarray, block: range) -> np.ndarray:
        return extend_hash(
            extend_hash(block.start, sizes),
            (fingerprints >> block.start) & ((1 << len(block)) - 1),
        )

    def search(
        self, fingerprints: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield distinct (query position, index position) pairs within the radius, nearest first within each chunk."""
        keys = np.column_stack(
            [self._keys(fingerprints, sizes, block) for block in self._blocks]
        )
        hit_starts = np.searchsorted(self._sorted_keys, keys)
        hit_counts = np.searchsorted(self._sorted_keys, keys, "right") - hit_starts
        for chunk in slices_by_size(hit_counts.sum(axis=1), _CANDIDATES_AT_ONCE):
            query_idx = chunk.start + segment_ids(hit_counts[chunk].sum(axis=1))
            entry_idx = self._entries[
                concat_ranges(hit_starts[chunk].ravel(), hit_counts[chunk].ravel())
            ]
            distances = np.bitwise_count(
                fingerprints[query_idx] ^ self._fingerprints[entry_idx]
            )
            matches = np.argsort(distances, kind="stable")[
                : np.count_nonzero(distances <= self._radius)
            ]
            yield from dict.fromkeys(
                zip(query_idx[matches].tolist(), entry_idx[matches].tolist())
            )


class _BenchmarkIndex:
    """A search index over one slice of the benchmark."""

    def __init__(self, items: pa.Table, settings: MatchSettings) -> None:
        self._matching = settings
        self._items = build_shingles(
            items["text"].combine_chunks(), settings.shingle_words
        )
        has_words = self._items.counts > 0
        self._ids, self._sizes = (
            items["item_id"].filter(has_words).to_pylist(),
            self._items.counts[has_words],
        )
        self._starts, self._stops = start_offsets(self._sizes), np.cumsum(self._sizes)
        self._index = HammingIndex(
            self._items.fingerprints(self._starts, self._stops),
            self._sizes,
            settings.radius,
        )
        self._known = np.unique(self._items.hashes)
        self._shift = 64 - (32 * len(self._known) + 1).bit_length()
        self._known_prefixes = np.zeros(1 << (64 - self._shift), bool)
        self._known_prefixes[self._known >> self._shift] = True

    def _is_known(self, hashes: np.ndarray) -> np.ndarray:
        known = self._known_prefixes[(hashes >> self._shift).view(np.int64)]
        known[known] = (
            self._known.take(np.searchsorted(self._known, hashes[known]), mode="clip")
            == hashes[known]
        )
        return known

    def _windows(self, shingles: Shingles) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of windows for each item size, as (text indices, starts, stops, sizes).

        A text shorter than the item is a single window. Windows with too much weight in shingles absent
        from the benchmark are pruned, as they would fail verification against every item. Pruning does
        not change the results and avoids fingerprinting clean text.
        """
        known = self._is_known(shingles.hashes)
        cum_margin = np.cumsum(
            np.pad(shingles.weights * (known - self._matching.min_similarity), (1, 0))
        )
        suffix_max = np.maximum.accumulate(cum_margin[:0:-1])[::-1]
        text_starts = start_offsets(shingles.counts)
        text_stops = np.cumsum(shingles.counts)
        candidate_starts = np.flatnonzero(
            suffix_max - cum_margin[:-1] > -_ROUNDING_TOLERANCE
        )
        candidate_text_indices = np.searchsorted(text_stops, candidate_starts, "right")
        sizes = np.unique(self._sizes)
        for chunk in slices_by_size(
            np.full(len(candidate_starts), len(sizes)), _WINDOWS_AT_ONCE
        ):
            text_indices = candidate_text_indices[chunk, None]
            starts = candidate_starts[chunk, None]
            stops = np.minimum(starts + sizes, text_stops[text_indices])
            is_valid = (stops - starts == sizes) | (starts == text_starts[text_indices])
            start_idx, size_idx = np.nonzero(
                is_valid
                & (cum_margin[stops] - cum_margin[starts] > -_ROUNDING_TOLERANCE)
            )
            yield text_indices[start_idx, 0], starts[start_idx, 0], stops[
                start_idx, size_idx
            ], sizes[size_idx]

    def _best_windows(
        self, texts: pa.Array
    ) -> dict[tuple[int, int], tuple[int, float]]:
        shingles = build_shingles(texts, self._matching.shingle_words)
        best_matches = {}
        text_starts = start_offsets(shingles.counts)
        for text_indices, starts, stops, sizes in self._windows(shingles):
            for window_idx, item_idx in self._index.search(
                shingles.fingerprints(starts, stops), sizes
            ):
                text_idx = int(text_indices[window_idx])
                first_word = int(starts[window_idx] - text_starts[text_idx])
                best_start, best_similarity = best_matches.get(
                    (text_idx, self._ids[item_idx]),
                    (math.inf, self._matching.min_similarity),
                )
                if best_similarity < 1 or first_word < best_start:
                    window_bag = shingles.bag(starts[window_idx], stops[window_idx])
                    similarity = _weighted_jaccard(
                        window_bag,
                        self._items.bag(self._starts[item_idx], self._stops[item_idx]),
                    )
                    if (similarity, -first_word) > (best_similarity, -best_start):
                        best_matches[text_idx, self._ids[item_idx]] = (
                            first_word,
                            similarity,
                        )
        return best_matches

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scan batches of documents and yield the leaks found."""
        for documents in (
            batch[chunk]
            for batch in batches
            for chunk in chunk_slices(batch["text"], _CHUNK_BYTES)
        ):
            if best_matches := self._best_windows(documents["text"]):
                text_indices, *match_columns = zip(
                    *(key + window for key, window in best_matches.items())
                )
                contaminated = documents.select(["doc_id", "text_hash"]).take(
                    list(text_indices)
                )
                yield pa.record_batch(
                    [*contaminated.columns, *map(list, match_columns)],
                    schema=_LEAK_SCHEMA,
                )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return one row per document and ``benchmark`` ``item_id`` found anywhere in the document's text.

    Each row has ``doc_id`` and ``text_hash``, plus the zero-based ``first_word`` and the ``similarity`` of the
    most similar window (the earliest on ties). Texts and items that are null, empty or have no words never match.
    An item shorter than a shingle matches only documents consisting of exactly its words, so a one-word
    answer cannot flag an entire corpus. Items with the same id count as one. Either input may be empty.
    """
    use_small_batches(documents.sparkSession)
    texts = documents.select(
        *alias_columns(document_key()), clean_text("text").alias("text")
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), clean_text("text").alias("text")
    )
    total_bytes = (
        items.agg(F.sum(F.octet_length("text") + _INDEX_BYTES_PER_ITEM)).first()[0] or 1
    )
    n_slices = math.ceil(total_bytes / slice_bytes)

    def scan_slice(slice_id: int) -> DataFrame:
        slice_items = (
            items.where(F.pmod(F.xxhash64("item_id", "text"), n_slices) == slice_id)
            .distinct()
            .toArrow()
        )
        return checkpoint_to_parquet(
            texts.mapInArrow(
                _BenchmarkIndex(slice_items, settings).scan,
                from_arrow_schema(_LEAK_SCHEMA),
            )
        )

    best_match = F.min(
        F.struct((-F.col("similarity")).alias("rank"), "first_word", "similarity")
    ).alias("best")
    leaks = (
        reduce(DataFrame.union, map(scan_slice, range(n_slices)))
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(best_match)
    )
    return leaks.select(
        "doc_id", "text_hash", "item_id", "best.first_word", "best.similarity"
    )


def flag_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, ``n_items`` matched and maximum ``similarity`` (null if clean)."""
    join_key = document_key()
    leak_stats = leaks.groupBy(*join_key).agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    joined = look_up(documents.select("doc_id", "text"), leak_stats, join_key).fillna(
        0, "n_items"
    )
    return joined.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "similarity"
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows matched by ``find_leaks``, leaving the rest unchanged. Duplicates are kept or dropped together."""
    join_key = document_key()
    return look_up(documents, leaks.select(*join_key), join_key, "anti").select("row.*")
