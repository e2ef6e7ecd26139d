"""Exactly-once upserts into plain Parquet from ``foreachBatch``.

Each micro-batch commits only its changed rows, plus a manifest of the table's current segments.
Segments are merged by key on read. A replayed batch supersedes its earlier attempt. Small segments are
compacted periodically and large ones are bucketed by loan, so the cost of a batch is roughly
proportional to its own size and independent of the table's size or age.
"""

import json
import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lendscope.operators.joins import LookupTable
from lendscope.operators.selection import get_latest_records
from lendscope.session import adjusted
from lendscope.sources.filesystem import Location
from lendscope.sources.outputs import OutputFolder
from lendscope.sources.scratch import cached
from lendscope.sources.tables import create_local_dataframe

# Batch ID for the initial rows loaded before the stream's first batch.
SEED = -1
# Approximate upper bound on the rows read per segment when looking up one loan.
ROWS_PER_BUCKET = 250_000

# Reduces rows to one per key. Must be associative: merging in stages must equal merging all at once.
MergeFunction = Callable[[DataFrame], DataFrame]


def keep_latest(keys: Sequence[str], order: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps the row with the highest ``order`` values for each key."""
    return lambda rows: get_latest_records(rows, keys, order)


def add_counts(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that sums all non-key columns for each key."""
    return lambda rows: rows.groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in rows.columns if c not in keys)
    )


def append(rows: DataFrame) -> DataFrame:
    """Return all rows unchanged. This is the merge function for append-only tables."""
    return rows


class _Segment(NamedTuple):
    """A segment of ``size`` rows at ``path``, relative to the table folder. ``buckets`` is a power of two."""

    path: str
    size: int
    buckets: int


def _hash_bucket(key: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets))


class StreamTable:
    """A merge-on-read table with the given ``schema`` that merges micro-batches using ``combine``.

    Setting ``key`` buckets the table by that column to allow pruned reads. Each bucket is then sorted by
    ``sort_first`` and the key, which enables Parquet data skipping for filters on either.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        combine: MergeFunction,
        key: str | None = None,
        merge_at: int = 8,
        sort_first: Sequence[Column] = (),
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._key = key
        self._merge_at = merge_at
        self._sort_first = sort_first
        self.combine = combine

    def _attempts(self, batch_id: int) -> OutputFolder:
        return OutputFolder(self._spark, f"{self._folder}/batch={batch_id}")

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return bool(self._attempts(batch_id).versions())

    def _pieces(self, before: int) -> list[_Segment]:
        """Return the segments that cover each batch ID below ``before`` exactly once, newest first."""
        for batch_id in reversed(range(SEED, before)):
            if attempts := self._attempts(batch_id).versions():
                manifest = Location(
                    self._spark, f"{attempts[-1].path}/pieces.json"
                ).read_text()
                return [_Segment(*entry) for entry in json.loads(manifest)]
        return []

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_local_dataframe(self._spark, [], self._schema)
        full_paths = (f"{self._folder}/{path}" for path in paths)
        return self._spark.read.schema(self._schema).parquet(
            *full_paths, recursiveFileLookup=True
        )

    def _scan_near(self, segments: Sequence[_Segment], rows: DataFrame) -> DataFrame:
        """Scan only the buckets for the keys in ``rows``, filtered to the min/max range of those keys."""
        if not segments:
            return self._scan([])
        bucket_expr = _hash_bucket(
            self._key, max(segment.buckets for segment in segments)
        )
        bucket_ids, min_key, max_key = rows.agg(
            F.collect_set(bucket_expr), F.min(self._key), F.max(self._key)
        ).first()
        paths = {
            f"{segment.path}/bucket={bucket % segment.buckets}"
            for segment in segments
            for bucket in bucket_ids
        }
        existing_paths = [
            path
            for path in sorted(paths)
            if Location(self._spark, f"{self._folder}/{path}").exists()
        ]
        return self._scan(existing_paths).where(
            F.col(self._key).between(min_key, max_key)
        )

    def _combined(
        self, segments: Sequence[_Segment], near: DataFrame | None = None
    ) -> DataFrame:
        rows = (
            self._scan([segment.path for segment in segments])
            if near is None
            else self._scan_near(segments, near)
        )
        return self.combine(rows) if len(segments) > 1 else rows

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding batch ID ``before``.

        If ``near`` is given, prune the scan to a subset that includes every row matching its keys.
        """
        if before is None:
            batch_ids = (
                int(name.removeprefix("batch="))
                for name in Location(self._spark, self._folder).names()
            )
            before = max(batch_ids, default=SEED) + 1
        return self._combined(self._pieces(before), near)

    def _write_buckets(self, rows: DataFrame, path: str, at_most: int) -> int:
        n_buckets = 1 << math.ceil(math.log2(max(at_most / ROWS_PER_BUCKET, 1)))
        # Spark disables adaptive query execution (AQE) for stateful streaming batches. Without AQE the
        # rebalance hint is ignored, and every task writes a separate file to every bucket.
        with adjusted(rows.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            bucketed_df = rows.withColumn(
                "bucket", _hash_bucket(self._key, n_buckets)
            ).hint("rebalance", "bucket")
            bucketed_df.sortWithinPartitions(
                "bucket", *self._sort_first, self._key
            ).write.partitionBy("bucket").parquet(path)
        return n_buckets

    def _write(
        self, rows: DataFrame, path: str, at_most: int | None = None
    ) -> _Segment:
        relative_path = path.removeprefix(f"{self._folder}/")
        if not self._key:
            observation = Observation()
            rows.observe(observation, F.count("*").alias("size")).write.parquet(path)
            return _Segment(relative_path, observation.get["size"], 1)
        if at_most is None:
            # The cached rows are reread only once, so compression isn't worth the cost.
            with adjusted(
                rows.sparkSession,
                {"spark.sql.inMemoryColumnarStorage.compressed": "false"},
            ), cached(rows):
                n_rows = rows.count()
                return _Segment(
                    relative_path, n_rows, self._write_buckets(rows, path, n_rows)
                )
        n_buckets = self._write_buckets(rows, path, at_most)
        return _Segment(relative_path, self._scan([relative_path]).count(), n_buckets)

    def _merge_small_pieces(
        self, segments: Sequence[_Segment], path: str
    ) -> Sequence[_Segment]:
        # Compact back to the oldest segment that is no larger than all newer ones combined,
        # so that each rewrite doubles the size of a row's segment.
        sizes = [segment.size for segment in segments]
        n_to_compact = max(
            (i + 1 for i, size in enumerate(sizes) if size <= sum(sizes[:i])), default=0
        )
        if n_to_compact < self._merge_at:
            return segments
        return [
            self._write(self._combined(segments[:n_to_compact]), path),
            *segments[n_to_compact:],
        ]

    def upsert(
        self, rows: DataFrame, batch_id: int, at_most: int | None = None
    ) -> DataFrame:
        """Commit a batch, which must have at most one row per key, and return the written rows.

        Passing ``at_most``, an upper bound on the row count, avoids caching the rows to count them.
        It only determines the number of buckets.
        """
        with self._attempts(batch_id).publishing() as path:
            segment = self._write(rows, f"{path}/rows", at_most)
            segments = self._merge_small_pieces(
                [segment, *self._pieces(batch_id)], f"{path}/merged"
            )
            Location(self._spark, f"{path}/pieces.json").create_text(
                json.dumps(segments)
            )
        return self._scan([segment.path])

    def upsert_with_changes(
        self, rows: DataFrame, batch_id: int, at_most: int | None = None
    ) -> DataFrame:
        """Upsert a batch and return the pre-image (``sign`` -1) and post-image (``sign`` 1) rows for its keys."""
        written_df = self.upsert(rows, batch_id, at_most)
        prior_segments = self._pieces(batch_id)
        if not prior_segments:
            return written_df.withColumn("sign", F.lit(1))
        stored_df = self._scan_near(prior_segments, written_df)
        # Semi-join on the key alone first, so that full rows are shuffled only for keys being updated.
        matched_keys = LookupTable(
            written_df.select(self._key).join(stored_df, self._key, "left_semi"),
            [self._key],
        )
        preimage_df = self.combine(matched_keys.attach(stored_df, "left_semi"))
        updated_df = self.combine(
            preimage_df.unionByName(matched_keys.attach(written_df, "left_semi"))
        )
        postimage_df = updated_df.unionByName(
            matched_keys.attach(written_df, "left_anti")
        )
        return postimage_df.withColumn("sign", F.lit(1)).unionByName(
            preimage_df.withColumn("sign", F.lit(-1))
        )
