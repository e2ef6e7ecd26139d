"""Test benchmark leak detection and the Hamming index against brute-force search."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lendscope.llm.decontamination import (
    HammingIndex,
    MatchSettings,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    build_shingles,
)
from lendscope.llm.reports import benchmark_leaks
from lendscope.sources.tables import create_local_dataframe
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    run_sql,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def reference_feature_counts(words: list[str]) -> Counter:
    features = Counter()
    for start in range(max(len(words) - 4, 1)):
        features[tuple(words[start : start + 5])] += sum(
            min(len(word), 8) for word in words[start : start + 5]
        )
    return features


def reference_fingerprint(words: list[str]) -> int:
    hashes, weights, _ = build_shingles(pa.array([" ".join(words)]), 5)
    weighted_hashes = list(zip(hashes.tolist(), weights.tolist()))
    return sum(
        1 << bit
        for bit in range(64)
        if sum(w if h >> bit & 1 else -w for h, w in weighted_hashes) > 0
    )


def reference_best_window(
    text: str, item: str, settings: MatchSettings
) -> tuple[int, float] | None:
    words, item_words = (passage.replace(".", "").split() for passage in (text, item))
    leaks = []
    item_features = reference_feature_counts(item_words)
    for start in range(max(len(words) - len(item_words), 0) + 1):
        window = words[start : start + len(item_words)]
        window_features = reference_feature_counts(window)
        similarity = (window_features & item_features).total() / (
            window_features | item_features
        ).total()
        if similarity >= settings.min_similarity:
            if (
                reference_fingerprint(window) ^ reference_fingerprint(item_words)
            ).bit_count() <= settings.radius:
                leaks.append((start, similarity))
    return max(leaks, key=lambda leak: leak[1], default=None)


@pytest.mark.parametrize("radius", [0, 3, 10, 17])
def test_index_finds_all_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    stored = [rng.getrandbits(64) for _ in range(300)]
    queries = [
        value
        ^ sum(1 << bit for bit in rng.sample(range(64), radius + rng.randint(0, 1)))
        for value in stored
    ]
    index = HammingIndex(np.array(stored, np.uint64), np.arange(300) % 2, radius)
    expected = [
        (i, j)
        for i in range(300)
        for j in range(1, 300, 2)
        if (queries[i] ^ stored[j]).bit_count() <= radius
    ]
    assert (
        expected
        and sorted(index.search(np.array(queries, np.uint64), np.ones(300, int)))
        == expected
    )


@pytest.mark.parametrize(
    ("matching", "slice_bytes"),
    [(MatchSettings(), 10**6), (MatchSettings(5, 12, 0.5), 1000)],
)
def test_leaks_match_brute_force_window_search(spark, matching, slice_bytes):
    rng = random.Random(1)
    items = [generate_text(rng, size) for size in (5, 9, 30, 30, 61, 120)]
    texts = []
    for words in (item.split() for item in items * 8):
        for _ in range(rng.randint(0, 2)):
            position = rng.choice([0, rng.randrange(len(words)), len(words) - 1])
            words[position : position + rng.randint(0, 1)] = ["edit"] * rng.randint(
                0, 1
            )
        prefix, suffix = (
            generate_text(rng, 25).split()[: rng.choice([0, 1, 25])] for _ in range(2)
        )
        texts.append(" ".join(prefix + words + suffix))
    expected = [
        (doc_id, item_id, *window)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (window := reference_best_window(text, item, matching))
    ]
    tables = create_local_dataframe(
        spark, enumerate(texts), DOCUMENT_SCHEMA
    ), create_local_dataframe(spark, enumerate(items), ITEM_SCHEMA)
    assert (
        5
        < sum(similarity < 1 for *_, similarity in expected)
        < len(expected)
        < len(texts)
    )
    assert_same_rows(
        collect_rows(find_leaks(*tables, matching, slice_bytes).drop("text_hash")),
        expected,
    )


def test_rows_with_null_or_duplicate_ids_are_matched_by_text(spark):
    rng = random.Random(2)
    item = generate_text(rng, 20)
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "yes or no"),
        (9, generate_text(rng, 99)),
        (10, "twice"),
        (10, "twice"),
    ]
    contaminated = [
        (None, item),
        (9, item.upper().replace(" ", ", \n")),
        (11, "Yes!"),
        (11, "Yes!"),
    ]
    contaminated.append((12, f"{generate_text(rng, 200_000)} {item}"))
    documents = with_conflicting_columns(
        create_local_dataframe(spark, clean + contaminated, DOCUMENT_SCHEMA)
    )
    benchmark = create_local_dataframe(
        spark,
        [(None, item), (None, item), (1, None), (2, "?"), (3, "yes")],
        ITEM_SCHEMA,
    )
    leaks = find_leaks(documents, with_conflicting_columns(benchmark))

    assert_same_rows(
        collect_rows(drop_contaminated(documents, leaks)),
        collect_rows(documents)[: len(clean)],
    )
    flags = [(doc_id, False, 0, None) for doc_id, _ in clean] + [
        (doc_id, True, 1, 1.0) for doc_id, _ in contaminated
    ]
    assert_same_rows(collect_rows(flag_contaminated(documents, leaks)), flags)
    assert find_leaks(documents, benchmark.limit(0)).collect() == []


def test_report_flags_only_documents_containing_benchmark_items(spark, small):
    sql = "SELECT doc_id, bool_or(contains(documents.text, benchmark.text)) FROM documents, benchmark GROUP BY ALL"
    flags = benchmark_leaks(spark, small).select("doc_id", "contaminated")
    assert_same_rows(collect_rows(flags), collect_rows(run_sql(small, sql)))
