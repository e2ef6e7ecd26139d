"""A ``groupBy(key).sum()`` over billions of small rows, shuffled as compressed blocks.

A corpus has almost as many distinct n-grams as words, and as Spark rows they would be several times the
size of the corpus. Tasks therefore pre-aggregate map-side and send each reducer one block with a few bytes
per key. Rows are hash-partitioned on the full key, so frequent words or contexts don't cause skew.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from lendscope.llm.arrays import approximate_argsort, run_lengths, start_offsets
from lendscope.llm.hash_arrays import Columns, hash_rows, narrow, assign_shards

# Maximum reducers per task, so that blocks don't shrink to single rows. More shards need more shuffle stages.
FAN_OUT = 256

_BLOCK_SCHEMA = pa.schema(
    [("slot", pa.int32()), ("entries", pa.int32()), ("key_columns", pa.int32())]
    + [("planes", pa.list_(pa.list_(pa.binary())))]
)


class KeyCounts(NamedTuple):
    """A columnar table of unsigned integer ``keys`` and their ``counts``."""

    keys: Columns
    counts: Columns

    @classmethod
    def joined(cls, partials: Iterable[Self]) -> Self:
        """Concatenate one or more ``KeyCounts`` without aggregating."""
        return cls(
            *(
                [np.concatenate(chunks) for chunks in zip(*columns)]
                for columns in zip(*partials)
            )
        )

    def summed(
        self, order: np.ndarray, ordered_hashes: np.ndarray
    ) -> tuple[np.ndarray, Self]:
        """Reorder rows by ``order`` and sum adjacent rows with equal hashes. Return the hashes and aggregated rows."""
        is_run_end = np.ones(len(order), bool)
        is_run_end[:-1] = ordered_hashes[1:] != ordered_hashes[:-1]
        run_ends = np.flatnonzero(is_run_end)

        def sum_runs(column: np.ndarray) -> np.ndarray:
            if not column.any():
                return column[: len(run_ends)]
            return narrow(
                np.diff(
                    np.cumsum(column.take(order), dtype=np.int64).take(run_ends),
                    prepend=0,
                )
            )

        key_indices = order.take(run_ends)
        aggregated = type(self)(
            [column.take(key_indices) for column in self.keys],
            list(map(sum_runs, self.counts)),
        )
        return ordered_hashes.take(run_ends), aggregated


def _byte_planes(column: np.ndarray) -> list[np.ndarray]:
    """Split a column into byte planes, least significant first, omitting unused high bytes."""
    return [
        (column >> shift).astype(np.uint8)
        for shift in range(0, int(column.max()).bit_length(), 8)
    ]


def _decode_byte_planes(
    planes: list[bytes], n_entries: int, codec: pa.Codec
) -> np.ndarray:
    column = np.zeros(n_entries, f"<u{1 << max(len(planes) - 1, 0).bit_length()}")
    for offset, plane in enumerate(planes):
        column.view(np.uint8)[offset :: column.itemsize] = np.frombuffer(
            codec.decompress(plane, n_entries), np.uint8
        )
    return column


def _encode_shuffle_blocks(
    key_counts: KeyCounts, n_shards: int, span: int
) -> pa.RecordBatch:
    """Encode compressed blocks that route each key to one of the ``span`` partitions in its shard's range."""
    hashes = hash_rows(key_counts.keys)
    # Sort by reducer, then by the first key column for better compression, then by hash to group equal keys.
    sort_prefix = (assign_shards(hashes, n_shards) // span) << 24 | (
        key_counts.keys[0].astype(np.uint32) & 0xFFFFFF
    )
    order = approximate_argsort(sort_prefix << 32 | hashes.astype(np.uint32))
    hashes, key_counts = key_counts.summed(order, hashes.take(order))

    shard_groups = assign_shards(hashes, n_shards) // span
    codec = pa.Codec("zstd", 1)
    blocks = []
    sizes = run_lengths(shard_groups)
    columns = list(map(_byte_planes, (*key_counts.keys, *key_counts.counts)))
    for start, size in zip(start_offsets(sizes).tolist(), sizes.tolist()):
        first_shard = int(shard_groups[start]) * span
        target_partition = first_shard + TaskContext.get().partitionId() % min(
            span, n_shards - first_shard
        )
        planes = [
            [
                codec.compress(plane[start : start + size], asbytes=True)
                for plane in column
            ]
            for column in columns
        ]
        blocks.append(
            {
                "slot": target_partition,
                "entries": size,
                "key_columns": len(key_counts.keys),
                "planes": planes,
            }
        )
    return pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)


def _decode_shuffle_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyCounts]:
    codec = pa.Codec("zstd")
    for block in (block for batch in batches for block in batch.to_pylist()):
        columns = [
            _decode_byte_planes(planes, block["entries"], codec)
            for planes in block["planes"]
        ]
        yield KeyCounts(
            columns[: block["key_columns"]], columns[block["key_columns"] :]
        )


class Exchange(NamedTuple):
    """Shuffles partial counts from any number of tasks into one partition per shard."""

    shards: int
    fan_out: int = FAN_OUT

    def gather(
        self,
        df: DataFrame,
        count_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[KeyCounts]],
    ) -> DataFrame:
        """Run ``count_fn`` on each partition and shuffle its output as blocks. Result partition i holds shard i."""
        spans = [1]
        while spans[0] * self.fan_out < self.shards:
            spans.insert(0, spans[0] * self.fan_out)
        for span in spans:
            df = self._hop(df, count_fn, span)
            count_fn = _merge_shuffle_blocks
        return df

    def _hop(self, df: DataFrame, count_fn: Callable, span: int) -> DataFrame:
        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _encode_shuffle_blocks(counts, self.shards, span)
                for counts in count_fn(batches)
                if len(counts.keys[0])
            )

        return df.mapInArrow(
            encode_partition, from_arrow_schema(_BLOCK_SCHEMA)
        ).repartitionById(self.shards, "slot")


def _merge_shuffle_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyCounts]:
    if partials := list(_decode_shuffle_blocks(batches)):
        yield KeyCounts.joined(partials)


def shard_totals(
    batches: Iterator[pa.RecordBatch], n_key_cols: int, n_count_cols: int
) -> tuple[np.ndarray, KeyCounts]:
    """Aggregate one partition from ``Exchange.gather``, returning the distinct hashes (ascending) and a row for each."""
    empty = KeyCounts(
        np.zeros((n_key_cols, 0), np.uint8), np.zeros((n_count_cols, 0), np.uint8)
    )
    key_counts = KeyCounts.joined([empty, *_decode_shuffle_blocks(batches)])
    hashes = hash_rows(key_counts.keys)
    approx_order = approximate_argsort(hashes)
    nearly_sorted = hashes.take(approx_order)
    refined_order = np.argsort(nearly_sorted, kind="stable")
    return key_counts.summed(
        approx_order.take(refined_order), nearly_sorted.take(refined_order)
    )
