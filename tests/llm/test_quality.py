"""Test the factorisation machine against explicit pairwise sums, and the classifier on held-out and edge-case rows."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendscope.llm.quality import (
    FactorisationMachine,
    fit_classifier,
    filter_by_quality,
)
from lendscope.llm.reports import quality_scores, read_corpus_table
from lendscope.llm.sparse import SparseRows
from lendscope.sources.tables import create_local_dataframe
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    junk,
    generate_text,
    with_conflicting_columns,
)


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    return SparseRows(len(dense), *np.nonzero(dense), dense[dense != 0])


@pytest.fixture(scope="module")
def training(spark, odd_corpus):
    labels = read_corpus_table(spark, odd_corpus, "labels").withColumnRenamed(
        "quality", "label"
    )
    return (
        with_conflicting_columns(read_corpus_table(spark, odd_corpus, "documents")),
        labels,
    )


@pytest.fixture(scope="module")
def classifier(training):
    return fit_classifier(*training)


def test_linear_time_logits_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(6, 9)) * (rng.random((6, 9)) < 0.5)
    linear = rng.normal(size=(1, 9))
    factors = rng.normal(size=(3, 9))
    interactions = sum(
        factors[:, a] @ factors[:, b] * rows[:, a] * rows[:, b]
        for a, b in combinations(range(9), 2)
    )
    model = FactorisationMachine(np.array([[0.5]]), linear, factors)
    assert model.logits(to_sparse_rows(rows)) == pytest.approx(
        0.5 + rows @ linear[0] + interactions
    )


def test_classifier_learns_word_source_interactions(spark):
    word = F.when(F.col("id") % 2 == 0, "alpha").otherwise("omega")
    source = F.when(F.col("id") % 4 < 2, "news")
    label = F.col("id").bitwiseAND(3).isin(0, 3).cast("int")
    documents = (
        spark.range(400)
        .select("id", word, source, label)
        .toDF("doc_id", "text", "source", "label")
    )
    score = fit_classifier(documents, documents, {"source": "source"}).score()
    assert (
        documents.select(F.abs(score - F.col("label")).alias("error"))
        .agg(F.max("error"))
        .first()[0]
        < 0.2
    )


def test_predicts_quality_of_held_out_documents(spark, small):
    scored = (
        quality_scores(spark, small)
        .join(read_corpus_table(spark, small, "labels"), "doc_id")
        .where("held_out")
    )
    recall_by_class = scored.groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    )
    assert min(recall for _, recall in recall_by_class.collect()) > 0.85


def test_scores_edge_case_texts_and_treats_null_as_empty(spark, classifier):
    scores = [
        row[0]
        for row in create_local_dataframe(
            spark, enumerate(EDGE_CASE_TEXTS), DOCUMENT_SCHEMA
        )
        .select(classifier.score())
        .collect()
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]


def test_filter_scores_full_text_and_keeps_rows_unchanged(spark, classifier):
    rng = random.Random(2)
    clean_row = (None, generate_text(rng, 100))
    rows = [
        clean_row,
        clean_row,
        (1, generate_text(rng, 50_000)),
        (1, junk(rng, 50)),
        (2, f"{generate_text(rng, 2000)} {junk(rng, 50_000)}"),
    ]
    documents = with_conflicting_columns(
        create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)
    )
    assert (
        filter_by_quality(documents, classifier, 0.7).collect()
        == documents.collect()[:3]
    )


def test_model_is_independent_of_duplicates_and_partitioning(training, classifier):
    refitted = fit_classifier(*(df.union(df).repartition(3) for df in training))
    assert np.array_equal(refitted.machine.factors, classifier.machine.factors)


def test_scores_fall_back_to_prior_when_no_example_fits_training_limit(training):
    scores = (
        training[0]
        .select(fit_classifier(*training, max_training_values=1).score())
        .distinct()
    )
    assert scores.collect() == [(pytest.approx(0.9),)]
