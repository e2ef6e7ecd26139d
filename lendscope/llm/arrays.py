"""NumPy helpers for ragged Arrow data: variable-length segments concatenated into a flat array."""

from collections.abc import Iterator

import numpy as np


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment."""
    return np.cumsum(lengths) - lengths


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all segments."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def segment_sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    totals = np.zeros((len(lengths), *values.shape[1:]), dtype)
    non_empty = lengths > 0
    totals[non_empty] = np.add.reduceat(
        values, start_offsets(lengths)[non_empty], axis=0, dtype=dtype
    )
    return totals


def run_lengths(*keys: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive rows that match on all ``keys``."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))


def approximate_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort 64-bit keys by their high bits only, which is several times faster than a full ``argsort``.

    Each key's low bits are replaced with its index, so a plain sort yields the permutation.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    return packed.view(np.int64)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``limit``. An oversized element gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def extend_hash(hashes: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    """Combine each 64-bit sequence hash with one more value, using the SplitMix64 finaliser."""
    mixed = (values.astype(np.uint64) + 1) * 0x9E3779B97F4A7C15 + hashes
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)
