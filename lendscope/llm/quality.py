"""Document quality scoring with a factorisation machine over hashed words, text statistics and metadata.

Each feature has a linear weight and a latent factor vector, and pairwise interactions are dot products
of those vectors. The sum over all pairs equals (square of the sum - sum of the squares) / 2, so
scoring a text is linear in its number of features.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.numeric import ColumnOrName, as_column
from lendscope.llm.arrays import segment_ids, segment_sums
from lendscope.llm.rows import deterministic_uniform
from lendscope.llm.sparse import Adagrad, SparseRows
from lendscope.llm.words import (
    as_bytes,
    hash_forms,
    map_texts,
    split_words,
    use_small_batches,
)
from lendscope.sources.scratch import checkpoint_to_parquet

# Byte classes whose ratios are used as features: uppercase, digits, punctuation, symbols, newlines.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')
_N_STATISTICS = len(_BYTE_CLASSES) + 8
# Feature indices are laid out in this order: statistics, metadata, words.
_METADATA_BUCKETS, _WORD_BITS = 1 << 12, 17
_WORD_FEATURE_OFFSET = _N_STATISTICS + _METADATA_BUCKETS
N_FEATURES = _WORD_FEATURE_OFFSET + (1 << _WORD_BITS)
_ROWS_PER_BATCH, _MIN_STEPS = 32, 300
_CHUNK_BYTES = 1 << 20

_SPARSE_FEATURES_TYPE = pa.struct(
    [("feature", pa.list_(pa.int32())), ("value", pa.list_(pa.float32()))]
)

Metadata = Mapping[str, ColumnOrName]


def _layout_ratios(texts: pa.Array) -> np.ndarray:
    """Return per-text ratios of each byte class, duplicate lines and lines without terminal punctuation."""
    class_matrix = np.array(
        [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)],
        np.float64,
    )
    ratios = np.zeros((len(texts), len(_BYTE_CLASSES) + 2))
    for row, text in zip(ratios, as_bytes(texts)):
        if lines := [line for line in map(bytes.strip, text.splitlines()) if line]:
            row[:-2] = (
                np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                @ class_matrix
                / len(text)
            )
            row[-2] = 1 - len(set(lines)) / len(lines)
            row[-1] = sum(not line.endswith(_SENTENCE_ENDS) for line in lines) / len(
                lines
            )
    return ratios


def features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Extract sparse features from full texts. Word features are L2-normalised per text."""
    words, n_texts = split_words(texts), len(texts)
    text_ids = segment_ids(words.lengths)
    n_words = np.maximum(words.lengths, 1)
    vocab_buckets = (
        hash_forms(pc.utf8_lower(words.forms)) >> (64 - _WORD_BITS)
    ).astype(np.int64)
    token_keys = text_ids << _WORD_BITS | vocab_buckets[words.index]
    unique_keys, counts = np.unique(token_keys, return_counts=True)
    row_ids, buckets = np.divmod(unique_keys, 1 << _WORD_BITS)
    term_freq = counts / n_words[row_ids]

    unique_ratio = np.bincount(row_ids, minlength=n_texts) / n_words
    concentration = np.bincount(row_ids, term_freq**2, n_texts)
    repeat_ratio = (
        np.bincount(text_ids[1:][token_keys[1:] == token_keys[:-1]], minlength=n_texts)
        / n_words
    )
    mean_word_length = (
        segment_sums(pc.utf8_length(words.forms).to_numpy()[words.index], words.lengths)
        / n_words
    )
    ratios = np.column_stack(
        [_layout_ratios(texts), unique_ratio, concentration, repeat_ratio, 1 / n_words]
    )
    statistics = np.column_stack(
        [np.sqrt(ratios), np.log1p(mean_word_length) / 2, np.log1p(words.lengths) / 8]
    )
    return SparseRows.of(
        n_texts,
        [
            (*np.divmod(np.arange(statistics.size), _N_STATISTICS), statistics.ravel()),
            (
                segment_ids(pc.list_value_length(metadata).to_numpy()),
                _N_STATISTICS + metadata.flatten().to_numpy(),
                1.0,
            ),
            (row_ids, _WORD_FEATURE_OFFSET + buckets, np.sqrt(term_freq)),
        ],
    )


def _metadata_buckets(metadata: Metadata) -> Column:
    hashes = (
        F.xxhash64(F.lit(name), as_column(value).cast("string"))
        for name, value in metadata.items()
    )
    return F.array_distinct(
        F.array(*(F.pmod(hash_col, _METADATA_BUCKETS) for hash_col in hashes)).cast(
            "array<int>"
        )
    )


@dataclass(frozen=True)
class FactorisationMachine:
    """Second-order model with parameter shapes ``bias`` (1, 1), ``linear`` (1, features), ``factors`` (rank, features)."""

    bias: np.ndarray
    linear: np.ndarray
    factors: np.ndarray

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Return the log-odds of label 1 for each row."""
        logits = self.bias[0] + rows.times(self.linear)[:, 0]
        for factor in self.factors:
            terms = factor[rows.feature] * rows.value
            logits += (rows.row_sums(terms) ** 2 - rows.row_sums(terms**2)) / 2
        return logits

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return (1 + np.tanh(self.logits(rows) / 2)) / 2

    def fit(
        self,
        batches: Sequence[tuple[SparseRows, np.ndarray]],
        epochs: int,
        rng: np.random.Generator,
    ) -> None:
        """Train in place with Adagrad, minimising log-loss over ``(rows, labels)`` mini-batches."""
        bias_optimiser = Adagrad(self.bias, 0.3)
        linear_optimiser = Adagrad(self.linear, 0.3, 0.01)
        factor_optimiser = Adagrad(self.factors, 0.1, 0.05)
        for batch_index in (
            i for _ in range(epochs) for i in rng.permutation(len(batches))
        ):
            rows, labels = batches[batch_index]
            errors = self.probabilities(rows) - labels
            linear_gradients = errors[rows.row] * rows.value
            other_factor_sums = (
                rows.times(self.factors).T[:, rows.row]
                - self.factors[:, rows.feature] * rows.value
            )
            bias_optimiser.step(np.zeros(rows.n, int), errors[None])
            linear_optimiser.step(rows.feature, linear_gradients[None])
            factor_optimiser.step(rows.feature, linear_gradients * other_factor_sums)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted factorisation machine and the metadata columns it uses as categorical features."""

    machine: FactorisationMachine
    metadata: Metadata

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return each full text's probability of label 1. Null text counts as empty; null metadata is its own category."""
        model = self.machine

        def predict_batch(texts: pa.Array, metadata: pa.ListArray) -> pa.Array:
            return pa.array(model.probabilities(features(texts, metadata)))

        return map_texts(
            predict_batch,
            pa.float64(),
            text,
            _metadata_buckets(self.metadata),
            chunk_bytes=_CHUNK_BYTES,
        )


def _features_to_arrow(texts: pa.Array, metadata: pa.ListArray) -> pa.Array:
    rows = features(texts, metadata)
    order = np.argsort(rows.row, kind="stable")
    offsets = np.searchsorted(rows.row[order], np.arange(rows.n + 1))
    list_arrays = [
        pa.ListArray.from_arrays(offsets, entries[order])
        for entries in (rows.feature, rows.value)
    ]
    return pa.StructArray.from_arrays(list_arrays, _SPARSE_FEATURES_TYPE.names)


def _sample_training_data(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Metadata,
    max_rows: int,
    max_values: int,
    seed: int,
) -> pa.Table:
    """Collect features and labels for a hash-based sample, capped by ``max_rows`` and ``max_values``."""
    valid_labels = labels.select("doc_id", F.col("label").cast("double")).where(
        F.col("label").isin(0, 1)
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    matched_labels = mean_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled = (
        matched_labels.withColumn("lot", deterministic_uniform("doc_id", seed=seed))
        .orderBy("lot")
        .limit(max_rows)
    )
    inputs = documents.select(
        "doc_id", "text", _metadata_buckets(metadata).alias("metadata")
    )
    features_col = map_texts(
        _features_to_arrow,
        _SPARSE_FEATURES_TYPE,
        "text",
        F.col("metadata"),
        chunk_bytes=_CHUNK_BYTES,
    )
    with_features = inputs.join(F.broadcast(sampled), "doc_id").select(
        "lot", "label", features_col.alias("stored")
    )
    deduplicated = with_features.groupBy("lot", "label").agg(
        F.min("stored").alias("stored")
    )
    examples = checkpoint_to_parquet(deduplicated.select("lot", "label", "stored.*"))

    feature_counts = (
        examples.select("lot", F.size("feature").alias("n")).toArrow().sort_by("lot")
    )
    keys_within_limit = feature_counts["lot"].to_numpy()[
        np.cumsum(feature_counts["n"].to_numpy()) <= max_values
    ]
    return (
        examples.where(F.col("lot") <= float(keys_within_limit.max(initial=-1)))
        .toArrow()
        .sort_by("lot")
    )


def _to_training_batch(examples: pa.Table) -> tuple[SparseRows, np.ndarray]:
    row_ids = segment_ids(pc.list_value_length(examples["feature"]).to_numpy()).astype(
        np.int32
    )
    entries = (
        pc.list_flatten(examples[name]).to_numpy()
        for name in _SPARSE_FEATURES_TYPE.names
    )
    return SparseRows(len(examples), row_ids, *entries), examples["label"].to_numpy()


def _fit_factorisation_machine(
    sample: pa.Table, rank: int, epochs: int, seed: int
) -> FactorisationMachine:
    batches = [
        _to_training_batch(sample.slice(start, _ROWS_PER_BATCH))
        for start in range(0, len(sample), _ROWS_PER_BATCH)
    ]
    rng = np.random.default_rng(seed)
    factors = np.zeros((rank, N_FEATURES), np.float32)
    seen_features = np.unique(pc.list_flatten(sample["feature"]).to_numpy())
    factors[:, seen_features] = rng.normal(0, 0.01, (rank, len(seen_features)))
    model = FactorisationMachine(
        np.full((1, 1), np.log(9)), np.zeros((1, N_FEATURES), np.float32), factors
    )
    model.fit(batches, max(epochs, _MIN_STEPS // max(len(batches), 1)), rng)
    return model


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Metadata | None = None,
    rank: int = 8,
    max_training_rows: int = 10_000,
    max_training_values: int = 5_000_000,
    epochs: int = 3,
    seed: int = 0,
) -> QualityClassifier:
    """Train a classifier to predict ``label`` (0 or 1, joined on ``doc_id``) from ``text`` and ``metadata`` expressions.

    Training uses a sample of at most ``max_training_rows`` labelled documents and ``max_training_values``
    feature values in total. Sampling is hash-based, so the model is independent of partitioning.
    Other label values and null ids are ignored. Duplicate ids count once, with their labels averaged.
    Without training data, every text gets the prior of 0.9 and therefore passes typical thresholds.
    """
    use_small_batches(documents.sparkSession)
    metadata = dict(metadata or {})
    limits = max_training_rows, max_training_values
    model = _fit_factorisation_machine(
        _sample_training_data(documents, labels, metadata, *limits, seed),
        rank,
        epochs,
        seed,
    )
    # Arrow's memory pool would otherwise retain the sample's memory for the lifetime of the application.
    pa.default_memory_pool().release_unused()
    return QualityClassifier(model, metadata)


def filter_by_quality(
    documents: DataFrame, classifier: QualityClassifier, min_score: float
) -> DataFrame:
    """Return rows scoring at least ``min_score``, unchanged. Identical rows are all kept or all dropped."""
    return documents.where(classifier.score() >= min_score)
