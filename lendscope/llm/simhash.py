"""SimHash near-duplicate detection with an exact Hamming distance search over deletion-variant signatures.

If two fingerprints differ in at most k bits, one of their k // 2 + 1 segments differs in at most one bit.
Each segment is therefore indexed once per bit, with that bit as a wildcard. Fingerprints are joined on
these variants and each candidate pair is verified. The join runs within tasks, on rows that Spark has
shuffled and sorted by variant, so each task emits only a spanning forest of the matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lendscope.functions.numeric import ColumnOrName
from lendscope.llm.arrays import concat_ranges, run_lengths, slices_by_size
from lendscope.llm.components import connected_components, union_components
from lendscope.llm.rows import document_key, look_up, alias_columns
from lendscope.llm.words import as_bytes, map_texts, use_small_batches
from lendscope.operators.joins import LookupTable
from lendscope.sources.scratch import checkpoint_to_parquet

_HASH_SEED = 42
_SHINGLES_AT_ONCE = 60_000
_PAIRS_AT_ONCE = 1_000_000
_VARIANTS_PER_TASK = 1_000_000
# Sorting a row costs about as much as comparing this many pairs.
_PAIRS_PER_SORTED_ROW = 16
# Segments shared by more distinct fingerprints than this are salted into parts of roughly this size.
PART_SIZE = 1_000


def _fingerprint(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_size, len(words)))
        )
    )
    hash_iter = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(hashes := np.fromiter(islice(hash_iter, _SHINGLES_AT_ONCE), np.uint64)):
        bit_counts += (
            np.unpackbits(hashes.astype(">u8").view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def fingerprint(text: ColumnOrName = "text", shingle_size: int = 4) -> Column:
    """Compute a BIGINT SimHash: each bit is set if it is set in the XXH64 of over half of the word shingles.

    ASCII letters are lowercased and shingles are weighted by frequency. Text shorter than ``shingle_size``
    words forms a single shingle. Null text, or text with no words, has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_size) for text in as_bytes(texts)], pa.int64()
        )

    return map_texts(fingerprint_batch, pa.int64(), text)


def _segments(max_distance: int) -> list[range]:
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63.")
    n_segments = max_distance // 2 + 1
    return [
        range(start, stop)
        for start, stop in pairwise(64 * i // n_segments for i in range(n_segments + 1))
    ]


def _bit_mask(positions: range) -> Column:
    mask = sum(1 << position for position in positions)
    return F.lit(int.from_bytes(mask.to_bytes(8), signed=True)).cast("long")


def _with_segments(fingerprints: DataFrame, segments: list[range]) -> DataFrame:
    segment_structs = (
        F.struct(
            F.lit(bit_range[0]).alias("first_bit"),
            F.lit(bit_range[-1]).alias("last_bit"),
            F.col("fingerprint").bitwiseAND(_bit_mask(bit_range)).alias("segment"),
        )
        for bit_range in segments
    )
    return fingerprints.select("fingerprint", F.inline(F.array(*segment_structs)))


def _with_variants(segmented: DataFrame) -> DataFrame:
    """Explode segments by ``wildcard`` position, adding the ``bit`` there and the ``variant`` with that bit cleared."""
    exploded = segmented.withColumn(
        "wildcard", F.explode(F.sequence("first_bit", "last_bit"))
    )
    variant = F.expr("segment & ~shiftleft(1L, wildcard)")
    return exploded.withColumns(
        {"bit": F.getbit("segment", "wildcard"), "variant": variant}
    )


def _find_skewed_variants(segmented: DataFrame, part_size: int) -> LookupTable:
    """Return the number of salted parts for each variant of a skewed segment, by wildcard bit value (0 or 1)."""
    skewed = (
        segmented.groupBy("first_bit", "last_bit", "segment")
        .count()
        .where(F.col("count") > part_size)
    )
    n_parts = F.ceil(F.col("count") / part_size)
    parts_by_bit = (
        F.max(F.when(F.col("bit") == bit, n_parts)).alias(f"parts_{bit}")
        for bit in (0, 1)
    )
    return LookupTable(
        _with_variants(skewed).groupBy("wildcard", "variant").agg(*parts_by_bit),
        ["wildcard", "variant"],
    )


def _tiled_variants(
    fingerprints: DataFrame, segments: list[range], part_size: int
) -> DataFrame:
    """Assign fingerprints to tiles. A ``tile`` is a whole variant, or a pair of salted parts of a skewed variant.

    Identical segments match on every variant, so they are compared only in the first, where ``side`` is -1.
    In the other variants, ``side`` is the wildcard bit and only fingerprints on opposite sides are compared.
    """
    segmented = _with_segments(fingerprints, segments)
    variants = _find_skewed_variants(segmented, part_size).attach(
        _with_variants(segmented), "left"
    )
    side = F.when(F.col("wildcard") > F.col("first_bit"), F.col("bit")).otherwise(-1)
    parts_0, parts_1 = (F.coalesce(f"parts_{bit}", F.lit(1)) for bit in (0, 1))
    max_parts = F.greatest(parts_0, parts_1)

    def choose_by_side(
        if_first_variant: Column, if_zero: Column, if_one: Column
    ) -> Column:
        return (
            F.when(side == 0, if_zero)
            .when(side == 1, if_one)
            .otherwise(if_first_variant)
        )

    salt = F.pmod(
        F.xxhash64("fingerprint"), choose_by_side(max_parts, parts_0, parts_1)
    )
    other_salt = F.col("other")
    replicated = variants.withColumn(
        "other",
        F.explode(
            F.sequence(F.lit(0), choose_by_side(max_parts, parts_1, parts_0) - 1)
        ),
    )
    salts = choose_by_side(F.least(salt, other_salt), salt, other_salt), choose_by_side(
        F.greatest(salt, other_salt), other_salt, salt
    )
    return replicated.select(
        F.xxhash64("wildcard", "variant", *salts).alias("tile"),
        side.alias("side"),
        "fingerprint",
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile spans a batch boundary."""
    carryover = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*carryover, batch])
        tiles = combined["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        carryover = [combined[last_tile_start:]]
        yield combined[:last_tile_start]
    yield from carryover


def _comparison_ranges(
    side: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and count of later rows to compare with each row. Input must be sorted by ``keys``, ``side``."""
    key_end, side_end = (
        np.repeat(np.cumsum(n), n)
        for n in (run_lengths(*keys), run_lengths(*keys, side))
    )
    starts = np.where(side < 0, np.arange(len(side)) + 1, side_end)
    return starts, key_end - starts


def candidate_pairs(
    tile: np.ndarray, side: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs into the sorted rows, covering all comparable pairs within ``max_distance``.

    With billions of fingerprints, thousands collide on each variant by chance. Near duplicates also match on at least
    one of ``max_distance + 1`` interleaved bit bands, so bands are used as an extra join key when that is cheaper.
    """
    join_passes = [(np.arange(len(fingerprints)), *_comparison_ranges(side, tile))]
    n_bands = max_distance + 1
    n_pairs = join_passes[0][2].sum()
    if n_pairs > _PAIRS_PER_SORTED_ROW * n_bands * len(fingerprints):
        band_passes = []
        for first_bit in range(n_bands):
            band = fingerprints & sum(1 << bit for bit in range(first_bit, 64, n_bands))
            order = np.lexsort((band, tile))
            band_passes.append(
                (order, *_comparison_ranges(side[order], tile, band[order]))
            )
        if sum(n_candidates.sum() for *_, n_candidates in band_passes) < n_pairs:
            join_passes = band_passes
    for order, starts, n_candidates in join_passes:
        for chunk in slices_by_size(n_candidates, _PAIRS_AT_ONCE):
            yield np.repeat(order[chunk], n_candidates[chunk]), order[
                concat_ranges(starts[chunk], n_candidates[chunk])
            ]


def _join_and_verify(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        tile, side, fingerprints = (column.to_numpy() for column in batch.columns)
        nodes, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        bits = fingerprints.view(np.uint64)
        for left, right in candidate_pairs(tile, side, bits, max_distance):
            is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
            roots = union_components(
                roots, node_ids[left[is_match]], node_ids[right[is_match]]
            )
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})


def near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 4, part_size: int = PART_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) over distinct fingerprints with the same components as all pairs within ``max_distance``."""
    n_rows = fingerprints.count()
    segments = _segments(max_distance)
    n_partitions = max(
        fingerprints.sparkSession.sparkContext.defaultParallelism,
        64 * n_rows // _VARIANTS_PER_TASK,
    )
    # Salting replicates rows, so reserve it for segments that are more frequent than expected by chance.
    expected_per_segment = n_rows >> min(map(len, segments))
    part_size = max(part_size, min(2 * expected_per_segment, _VARIANTS_PER_TASK // 10))
    repartitioned = fingerprints.select("fingerprint").repartition(
        n_partitions, "fingerprint"
    )
    variants = _tiled_variants(repartitioned, segments, part_size)
    sorted_variants = variants.repartition(n_partitions, "tile").sortWithinPartitions(
        "tile", "side"
    )
    return sorted_variants.mapInArrow(
        partial(_join_and_verify, max_distance=max_distance), "a BIGINT, b BIGINT"
    )


def _with_canonical_keys(
    documents: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, plus its group's canonical document key (null if it has no duplicates)."""
    use_small_batches(documents.sparkSession)
    key = document_key()
    fingerprints = checkpoint_to_parquet(
        documents.select(
            *alias_columns(key), fingerprint("text", shingle_size).alias("fingerprint")
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), *key)
    distinct = checkpoint_to_parquet(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        )
    )
    components = connected_components(
        near_duplicate_edges(distinct, max_distance)
    ).toDF("fingerprint", "leader")
    members = distinct.join(components, "fingerprint", "left").where(
        F.isnotnull("leader") | (F.col("n") > 1)
    )
    members = members.withColumn("leader", F.coalesce("leader", "fingerprint"))
    min_key = F.min("first")
    canonical_keys = members.groupBy("leader").agg(
        min_key["doc_id"].alias("kept_id"), min_key["text_hash"].alias("kept_hash")
    )
    by_fingerprint = (
        LookupTable(canonical_keys, ["leader"])
        .attach(members)
        .select("fingerprint", "kept_id", "kept_hash")
    )
    return LookupTable(by_fingerprint, ["fingerprint"]).attach(fingerprints, "left")


def duplicate_groups(
    documents: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Null and empty
    texts have fingerprint 0 and are matched like any other. Duplicate input rows are preserved.
    ``component_id`` is null only if all ids in the group are null. Only ``doc_id`` and ``text`` are read.
    """
    grouped = _with_canonical_keys(documents, shingle_size, max_distance)
    return grouped.select(
        "doc_id", "fingerprint", F.coalesce("kept_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate each group from ``duplicate_groups`` to the single row with the smallest id, unchanged.

    Null ids sort last and ties are broken by text hash. If both are equal, an arbitrary row is kept.
    """
    key = document_key()
    is_canonical = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (
        F.col("text_hash") == F.col("kept_hash")
    )
    grouped = _with_canonical_keys(documents, shingle_size, max_distance).where(
        F.isnotnull("kept_hash")
    )
    duplicate_keys = checkpoint_to_parquet(
        grouped.groupBy(*key, is_canonical.alias("kept"))
        .count()
        .where("NOT kept OR count > 1")
    )
    unique_rows = look_up(documents, duplicate_keys.select(*key), key, "anti").select(
        "row.*"
    )
    repeated_canonical_keys = duplicate_keys.where("kept").select(*key)
    if repeated_canonical_keys.isEmpty():
        return unique_rows
    return unique_rows.union(
        look_up(documents, repeated_canonical_keys, key, "semi")
        .dropDuplicates(list(key))
        .select("row.*")
    )
