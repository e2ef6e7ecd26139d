"""Count tables stored as sorted hash arrays, in files that workers memory-map.

A table is sharded by hash range, with one Arrow file per shard. Each file stores the sorted hashes without
their high bits, which are implied by a bucket directory, and a dictionary-encoded row of counts for each hash.
This takes about 6 bytes per entry. With 4 bytes stored per hash, the false positive rate is about 1 in
200 million lookups, regardless of table size; with 8 bytes there are no false positives.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles

from lendscope.llm.arrays import (
    extend_hash,
    approximate_argsort,
    run_lengths,
    start_offsets,
)
from lendscope.llm.files import resolve_uri, writing

_ENTRIES_PER_BUCKET = 16
_MAX_TRACKED_COUNT = 5

Columns = Sequence[np.ndarray]


def hash_rows(columns: Columns) -> np.ndarray:
    """Hash each row of unsigned columns as a dot product with random odd multipliers. The high bits are best mixed."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column, multiplier in zip(columns, extend_hash(0, np.arange(len(columns))) | 1):
        hashes += column * multiplier
    return hashes


def _shard_width(n_shards: int) -> int:
    return -(-(1 << 63) // n_shards)


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard index of each hash."""
    return (hashes >> 1) // _shard_width(n_shards)


def narrow(values: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest unsigned dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def _split_hashes(
    hashes: np.ndarray, shard: int, n_shards: int, bucket_bits: int, dtype: np.dtype
) -> tuple[np.ndarray, ...]:
    width = _shard_width(n_shards)
    rescaled = ((hashes >> 1) - shard * width) * ((1 << 64) // width)
    remainders = (rescaled << bucket_bits) >> (64 - 8 * dtype.itemsize)
    return (rescaled >> (64 - bucket_bits)).view(np.int64), remainders.astype(dtype)


class HashTable:
    """A task-side view of a count table. All workers on a machine share it through the OS page cache.

    A ``table_dir`` on a mounted file system is memory-mapped in place; any other must first be distributed with ``addFile``.
    """

    def __init__(
        self, table_dir: str, name: str, n_shards: int, n_columns: int, kept_bytes: int
    ) -> None:
        self._folder = table_dir
        self._name = name
        self._shards = n_shards
        self.columns = n_columns
        self._kept = np.dtype(f"u{kept_bytes}")
        self._mapped = {}

    def _file(self, table_dir: str, shard: int) -> str:
        return f"{table_dir}/{self._name}-{shard:06d}.arrow"

    def write(self, shard: int, hashes: np.ndarray, counts: Columns) -> None:
        """Write a shard's ``hashes``, which must be in ascending order, and their ``counts``."""
        bucket_bits = max(len(hashes) // _ENTRIES_PER_BUCKET, 1).bit_length()
        buckets, remainders = _split_hashes(
            hashes, shard, self._shards, bucket_bits, self._kept
        )
        encoded = pa.array(hash_rows(counts)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        row_by_code = np.zeros(len(encoded.dictionary), np.intp)
        row_by_code[codes] = np.arange(len(codes))
        histogram = np.bincount(
            np.minimum(counts[0], _MAX_TRACKED_COUNT).astype(np.intp),
            minlength=_MAX_TRACKED_COUNT + 1,
        )
        arrays = {
            "directory": narrow(
                np.cumsum(np.bincount(buckets + 1, minlength=(1 << bucket_bits) + 1))
            ),
            "remainders": remainders,
            "codes": narrow(codes),
            "rows": narrow(
                np.column_stack([column[row_by_code] for column in counts]).ravel()
            ),
            "summary": np.array([counts[0].sum(), *histogram[1:]], np.int64),
        }
        list_arrays = {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
        batch = pa.record_batch(list_arrays)
        with writing(self._file(self._folder, shard)) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write_batch(batch)

    def _arrays(self, shard: int) -> dict[str, np.ndarray]:
        if shard not in self._mapped:
            is_mounted = self._folder.startswith("file:")
            local_dir = (
                resolve_uri(self._folder)[1]
                if is_mounted
                else SparkFiles.get(self._folder.rpartition("/")[2])
            )
            with pa.memory_map(self._file(local_dir, shard)) as file:
                batch = pa.ipc.open_file(file).get_batch(0)
            self._mapped[shard] = {
                name: batch[name].values.to_numpy() for name in batch.schema.names
            }
        return self._mapped[shard]

    def summary(self, shard: int) -> np.ndarray:
        """Return the sum of the shard's first column, then the number of its entries equal to 1, 2, 3, 4 and 5 or more."""
        return self._arrays(shard)["summary"]

    def _search(self, shard: int, hashes: np.ndarray) -> np.ndarray:
        arrays = self._arrays(shard)
        bucket_offsets = arrays["directory"]
        remainders = arrays["remainders"]
        if not len(remainders):
            return np.zeros((len(hashes), self.columns), np.uint8)
        buckets, targets = _split_hashes(
            hashes,
            shard,
            self._shards,
            len(bucket_offsets).bit_length() - 1,
            self._kept,
        )
        low = bucket_offsets.take(buckets).astype(np.intp)
        high = bucket_offsets[1:].take(buckets).astype(np.intp) - 1
        positions = np.minimum(low, high)
        for power in reversed(range(int((high - positions).max()).bit_length())):
            step = np.minimum(high - positions, 1 << power)
            step *= remainders.take(positions + step) <= targets
            positions += step
        rows = (
            arrays["rows"]
            .reshape(-1, self.columns)
            .take(arrays["codes"].take(positions), axis=0)
        )
        rows[np.flatnonzero((high < low) | (remainders.take(positions) != targets))] = 0
        return rows

    def look_up(self, keys: Columns) -> np.ndarray:
        """Return the counts for each row of ``keys``, or zeros for a missing key. Each file is read sequentially."""
        hashes = hash_rows(keys)
        order = approximate_argsort(hashes)
        hashes = hashes.take(order)
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        shards = assign_shards(hashes, self._shards)
        starts = start_offsets(run_lengths(shards))
        shard_results = map(
            self._search, shards[starts].tolist(), np.split(hashes, starts[1:])
        )
        return np.concatenate(
            [np.zeros((0, self.columns), np.uint8), *shard_results]
        ).take(inverse_order, axis=0)
