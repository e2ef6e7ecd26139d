"""Test SimHash fingerprints, near-duplicate edges and duplicate groups against brute force."""

import random
import re
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lendscope.llm.components import connected_components
from lendscope.llm.reports import near_duplicate_groups
from lendscope.llm.simhash import (
    candidate_pairs,
    drop_near_duplicates,
    duplicate_groups,
    near_duplicate_edges,
)
from lendscope.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    write_tables,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        if b not in component_by_node.get(a, ()):
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_report_matches_brute_force(spark, tmp_path):
    rng = random.Random(1)
    words = generate_text(rng, 900).split()
    texts = [*EDGE_CASE_TEXTS, "a b c d", "A b\tc  D", "x y " * 60_000]
    for _ in range(40):
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    rows = list(zip(rng.sample(range(-50, 50), len(texts)), texts))
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    groups = reference_connected_components(
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for group in groups
        for doc_id in group
    ]

    assert any(
        hamming_distance(fingerprints[a], fingerprints[b]) > 4
        for group in groups
        for a, b in combinations(group, 2)
    )
    assert_same_rows(
        collect_rows(
            near_duplicate_groups(spark, write_tables(tmp_path, {"documents": rows}))
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("max_distance", "part_size"), [(0, 100), (1, 100), (4, 2000), (4, 8), (7, 8)]
)
def test_edges_form_same_components_as_brute_force(spark, max_distance, part_size):
    rng, unsigned = random.Random(max_distance), set()
    for i in range(400):
        # Half of the fingerprints share their first segments, which skews the buckets for those variants.
        centre = rng.getrandbits(64) if i % 2 else rng.getrandbits(40) << 24
        flipped_bits = rng.sample(range(64), max_distance + rng.randint(0, 1))
        unsigned |= {centre, centre ^ sum(1 << bit for bit in flipped_bits)}
    fingerprints = [
        int.from_bytes(value.to_bytes(8), signed=True) for value in unsigned
    ]
    edges = near_duplicate_edges(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint BIGINT"),
        max_distance,
        part_size,
    )
    expected = reference_connected_components(
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    )
    assert reference_connected_components(collect_rows(edges)) == expected


def test_skewed_segments_one_bit_apart_are_compared_across_all_sub_buckets(spark):
    rng = random.Random(3)
    # Each pair differs by one bit in the first segment and two bits in each of the others, so only one variant matches.
    pairs = [
        (a, a ^ (1 << 5 | 3 << 30 | 3 << 50))
        for a in (rng.getrandbits(42) << 21 for _ in range(60))
    ]
    fingerprints = [
        *(value for pair in pairs for value in pair),
        *(rng.getrandbits(42) << 21 for _ in range(100)),
    ]
    edges = near_duplicate_edges(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint BIGINT"),
        max_distance=5,
        part_size=10,
    )
    assert reference_connected_components(
        collect_rows(edges)
    ) == reference_connected_components(pairs)


@pytest.mark.parametrize("two_sided", [False, True])
def test_candidate_pairs_prunes_random_collisions_without_false_negatives(two_sided):
    rng = random.Random(4)
    centres = [rng.getrandbits(43) << 21 for _ in range(1500)]
    neighbours = [
        centre ^ sum(1 << bit for bit in rng.sample(range(21, 64), 4))
        for centre in centres
    ]
    fingerprints = np.array(
        centres[:750] + neighbours[:750] + centres[750:] + neighbours[750:], np.uint64
    )
    tile = np.repeat([-3, 8], 1500)
    side = np.repeat([0, 1, 0, 1] if two_sided else [-1] * 4, 750)
    is_eligible = np.triu(
        np.equal.outer(tile, tile) & (np.less.outer(side, side) | (side < 0)), 1
    )
    is_match = is_eligible & (
        np.bitwise_count(np.bitwise_xor.outer(fingerprints, fingerprints)) <= 4
    )

    left, right = map(
        np.concatenate, zip(*candidate_pairs(tile, side, fingerprints, 4))
    )
    assert is_match.sum() >= 1500 and set(zip(*np.nonzero(is_match))) <= set(
        zip(left, right)
    )
    assert is_eligible[left, right].all() and len(left) < is_eligible.sum() / 30


def test_dense_group_avoids_quadratic_edge_count(spark):
    fingerprints = [(1 << a | 1 << b,) for a, b in combinations(range(60), 2)]
    edges = collect_rows(
        near_duplicate_edges(
            create_local_dataframe(spark, fingerprints, "fingerprint BIGINT")
        )
    )
    assert [len(group) for group in reference_connected_components(edges)] == [
        len(fingerprints)
    ]
    assert len(edges) < 64 * len(fingerprints) < len(fingerprints) ** 2 / 20


def test_connected_components_handles_long_paths_stars_and_loops(spark):
    edges = [
        *pairwise(range(200)),
        *((1000, leaf) for leaf in range(500, 800)),
        (7, 6),
        (-1, -2),
        (-3, -3),
    ]
    nodes_by_root = defaultdict(set)
    for node, root in collect_rows(
        connected_components(create_local_dataframe(spark, edges, "a BIGINT, b BIGINT"))
    ):
        nodes_by_root[root].add(node)
    assert set(
        map(frozenset, nodes_by_root.values())
    ) == reference_connected_components(edges[:-1])
    assert all(root in group for root, group in nodes_by_root.items())


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rng = random.Random(2)
    a, b, c, d = (generate_text(rng, 50) for _ in range(4))
    canonical_rows = [(1, a), (2, b), (None, c), (3, None), (4, d)]
    duplicate_rows = [(1, a), (None, a), (4, a.upper()), (None, c), (5, "")]
    documents = with_conflicting_columns(
        create_local_dataframe(spark, canonical_rows + duplicate_rows, DOCUMENT_SCHEMA)
    )
    assert_same_rows(
        collect_rows(drop_near_duplicates(documents)),
        collect_rows(documents)[: len(canonical_rows)],
    )

    expected = [
        *((doc_id, doc_id) for doc_id, _ in canonical_rows),
        (1, 1),
        (None, 1),
        (4, 1),
        (None, None),
        (5, 3),
    ]
    assert_same_rows(
        collect_rows(duplicate_groups(documents).drop("fingerprint")), expected
    )
