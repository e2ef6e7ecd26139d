"""Test the distributed Kneser-Ney model against an in-memory reference, and test model storage."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendscope.llm import kneser_ney
from lendscope.llm.files import new_folder
from lendscope.llm.hash_arrays import HashTable, hash_rows, assign_shards
from lendscope.llm.kneser_ney import fit_language_model, load_model
from lendscope.llm.reports import language_model_scores
from lendscope.sources.tables import create_local_dataframe
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)


class ReferenceKneserNeyModel:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order, self.levels = order, []
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for _ in range(order):
            counts_by_context = defaultdict(dict)
            for ngram, count in counts.items():
                counts_by_context[ngram[:-1]][ngram[-1]] = count
            self.levels.insert(
                0, (counts_by_context, self.discounts(Counter(counts.values())))
            )
            self.n_words, counts = len(counts), Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def discounts(n: Counter) -> list[float]:
        if n[1] and n[2] and n[3]:
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, 0.5, 1, 1.5]

    def grams(self, text: str | None) -> list[tuple]:
        tokens = (
            ["start"] * (self.order - 1)
            + (text or "").encode().lower().split()
            + ["end"]
        )
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        probability = 1 / (self.n_words + 1)
        for length, (counts_by_context, discounts) in enumerate(self.levels, 1):
            if counts := counts_by_context.get(ngram[-length:-1]):
                count = counts.get(ngram[-1], 0)
                backoff_mass = sum(discounts[min(c, 3)] for c in counts.values())
                probability = (
                    count - discounts[min(count, 3)] + backoff_mass * probability
                ) / sum(counts.values())
        return probability

    def log10(self, text: str | None) -> float:
        return sum(
            n * math.log10(self.probability(ngram))
            for ngram, n in Counter(self.grams(text)).items()
        )


def scores(spark, model, texts):
    return [
        row[0]
        for row in create_local_dataframe(spark, enumerate(texts), DOCUMENT_SCHEMA)
        .select(model.score())
        .collect()
    ]


@pytest.mark.parametrize(
    ("order", "shard_bytes", "fan_out"),
    [(1, 10**6, 256), (3, 9_000, 2), (4, 20_000, 256)],
)
def test_scores_match_reference_model(spark, tmp_path, order, shard_bytes, fan_out):
    rng = random.Random(order)
    training = (
        [generate_text(rng, rng.randint(1, 200)) for _ in range(50)]
        + EDGE_CASE_TEXTS * 2
        + ["ka " * 700]
    )
    eval_texts = [
        *training[:3],
        *EDGE_CASE_TEXTS,
        generate_text(rng, 99),
        f"UNSEEN {training[4].upper()}",
        "ka ri " * 100_000,
    ]
    documents = with_conflicting_columns(
        create_local_dataframe(
            spark, [(None, text) for text in training], DOCUMENT_SCHEMA
        )
    )
    fit_language_model(documents, str(tmp_path), order, shard_bytes, fan_out)
    actual = scores(spark, load_model(spark, str(tmp_path)), eval_texts)
    reference = ReferenceKneserNeyModel(training, order)

    assert [row.log10 for row in actual] == pytest.approx(
        [reference.log10(text) for text in eval_texts], rel=1e-9
    )
    assert actual[0].perplexity == pytest.approx(
        10 ** (-actual[0].log10 / actual[0].n_tokens)
    )
    context = reference.grams(training[0])[2][:-1]
    tokens = [*reference.levels[0][0][()], "unknown"]
    assert sum(
        reference.probability((*context, token)) for token in tokens
    ) == pytest.approx(1)


@pytest.mark.parametrize("training", [[], [None], ["a a a a"]])
def test_handles_small_corpora_with_empty_shards(spark, tmp_path, training):
    model = fit_language_model(
        create_local_dataframe(spark, enumerate(training), DOCUMENT_SCHEMA),
        str(tmp_path),
        text_bytes_per_shard=1,
    )
    expected = [
        ReferenceKneserNeyModel(training, 3).log10(text) for text in ("", "a b a")
    ]
    assert [row.log10 for row in scores(spark, model, ["", "a b a"])] == pytest.approx(
        expected
    )


def test_model_outside_mounted_storage_is_distributed_to_executors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        kneser_ney, "new_folder", lambda *args: new_folder(*args).removeprefix("file:")
    )
    model = fit_language_model(
        create_local_dataframe(spark, [(1, "a b a")], DOCUMENT_SCHEMA),
        str(tmp_path),
        order=2,
    )
    assert scores(spark, model, ["b a"])[0].log10 == pytest.approx(
        ReferenceKneserNeyModel(["a b a"], 2).log10("b a")
    )


def test_model_outperforms_unigram_baseline_on_held_out_text(spark, small):
    held_out = language_model_scores(spark, small).where("held_out")
    assert held_out.agg(F.sum("score") > F.sum("base_score")).first()[0]


def test_fit_does_not_overwrite_existing_model(spark, tmp_path):
    (tmp_path / "model.json").touch()
    with pytest.raises(FileExistsError):
        fit_language_model(
            create_local_dataframe(spark, [], DOCUMENT_SCHEMA), str(tmp_path)
        )


def test_hash_table_is_compact_and_round_trips_values(tmp_path):
    rng = np.random.default_rng(0)
    table = HashTable(tmp_path.as_uri(), "table", 3, 2, kept_bytes=4)
    keys = np.array(np.divmod(rng.permutation(400_000), 700), np.uint32)
    counts = np.array(
        [rng.zipf(2, 400_000), rng.integers(2, size=400_000) << 40], np.uint64
    )
    counts[:, 200_000:] = 0
    hashes = hash_rows(keys[:, :200_000])
    order = np.argsort(hashes)
    for shard in range(3):
        shard_indices = order[assign_shards(hashes[order], 3) == shard]
        table.write(shard, hashes[shard_indices], counts[:, shard_indices])

    assert np.array_equal(table.look_up(keys), counts.T)
    assert sum(file.stat().st_size for file in tmp_path.iterdir()) < 7 * len(hashes)
