"""Test CRF forward-backward against brute force, and the language tagger on held-out and code-switched text."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendscope.llm import crf
from lendscope.llm.language_id import fit_tagger, filter_identified_language
from lendscope.llm.reports import document_languages, read_corpus_table
from lendscope.sources.tables import create_local_dataframe
from tests.llm.made_up import DOCUMENT_SCHEMA, generate_text, with_conflicting_columns


@pytest.fixture(scope="module")
def training(spark, odd_corpus):
    return with_conflicting_columns(read_corpus_table(spark, odd_corpus, "documents"))


@pytest.fixture(scope="module")
def tagger(training):
    return fit_tagger(training)


def apply(spark, column, texts):
    return [
        row[0]
        for row in create_local_dataframe(spark, enumerate(texts), DOCUMENT_SCHEMA)
        .select(column)
        .collect()
    ]


def test_marginals_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 3, 0])
    scores = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3)).astype(np.float32)
    labels = rng.integers(3, size=12)
    marginals = np.zeros((12, 3))
    transition_gradients = np.zeros((3, 3))
    for rows in filter(len, np.split(np.arange(12), np.cumsum(lengths))):
        paths = list(product(range(3), repeat=len(rows)))
        weights = np.exp(
            [
                scores[rows, path].sum() + sum(transitions[s] for s in pairwise(path))
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[rows, path] += probability
            for transition in pairwise(path):
                transition_gradients[transition] += probability
        for transition in pairwise(labels[rows]):
            transition_gradients[transition] -= 1

    potentials = crf.compute_potentials(scores)
    actual_gradients = crf.gradients(potentials, lengths, transitions, labels)
    assert crf.marginals(potentials, lengths, transitions) == pytest.approx(
        marginals, abs=1e-5
    )
    assert actual_gradients[0] == pytest.approx(marginals - np.eye(3)[labels], abs=1e-5)
    assert actual_gradients[1] == pytest.approx(transition_gradients, abs=1e-5)


def test_predicts_language_of_held_out_documents(spark, small):
    predictions = document_languages(spark, small).join(
        read_corpus_table(spark, small, "documents"), "doc_id"
    )
    assert (
        predictions.where("held_out")
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
        .first()[0]
        > 0.98
    )


def test_code_switched_text_is_split_at_language_boundaries(spark, tagger):
    rng = random.Random(2)
    mixed_text = f"{generate_text(rng, 20)} 1984 {generate_text(rng, 7, 'south')}\n{generate_text(rng, 13)}"
    spans, null_text_spans = apply(spark, tagger.spans(), [mixed_text, None])
    assert (spans, null_text_spans) == (
        [(0, 20, "north"), (20, 7, "south"), (27, 13, "north")],
        [],
    )
    assert apply(spark, tagger.identify(), [mixed_text]) == [
        ("north", pytest.approx(33 / 40, abs=0.01), 40)
    ]


def test_unknown_word_is_tagged_from_context(spark, tagger):
    rng = random.Random(3)
    texts = [
        f"{generate_text(rng, 5, lang)} 字 {generate_text(rng, 5, lang)}"
        for lang in ("north", "south")
    ]
    assert apply(spark, tagger.spans(), texts) == [
        [(0, 11, "north")],
        [(0, 11, "south")],
    ]


def test_long_text_is_not_truncated(spark, tagger):
    rng = random.Random(4)
    text = f"{generate_text(rng, 15_000)} {generate_text(rng, 25_000, 'south')}"
    assert apply(spark, tagger.identify(), [text]) == [
        ("south", pytest.approx(0.625, abs=0.001), 40_000)
    ]


def test_texts_without_letters_are_undetermined_and_dropped(spark, tagger):
    non_alpha_texts = [None, "", " \n", "12 ?! \U0001f600 ́"]
    valid_rows = [(None, "kari ung"), (None, "kari ung")]
    assert apply(spark, tagger.identify(), non_alpha_texts) == [("und", 0, 0)] * 4
    documents = with_conflicting_columns(
        create_local_dataframe(
            spark, [*enumerate(non_alpha_texts), *valid_rows], DOCUMENT_SCHEMA
        )
    )
    assert (
        filter_identified_language(documents, tagger).collect()
        == documents.collect()[4:]
    )


def test_model_is_independent_of_partitioning(training, tagger):
    assert np.array_equal(fit_tagger(training.repartition(3)).weights, tagger.weights)


def test_filter_keeps_all_texts_with_letters_when_trained_without_labels(spark):
    documents = create_local_dataframe(
        spark, [(1, "kari", None), (2, "42", None)], f"{DOCUMENT_SCHEMA}, lang STRING"
    )
    assert [
        row.doc_id
        for row in filter_identified_language(
            documents, fit_tagger(documents)
        ).collect()
    ] == [1]
