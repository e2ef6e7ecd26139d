"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its affixes, its character n-grams and its frequency in each language's lexicon.
Learned transition weights link adjacent words, and the forward-backward algorithm computes each word's
marginal probabilities. A text is assigned the language with the highest expected word count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.numeric import ColumnOrName
from lendscope.functions.sql_text import constant
from lendscope.llm import crf
from lendscope.llm.arrays import (
    segment_ids,
    concat_ranges,
    run_lengths,
    start_offsets,
    segment_sums,
)
from lendscope.llm.rows import deterministic_uniform
from lendscope.llm.sparse import Adagrad, SparseRows
from lendscope.llm.words import (
    CHUNK_BYTES,
    Words,
    as_bytes,
    chunk_slices,
    clean_text,
    hash_forms,
    map_texts,
    split_words,
    use_small_batches,
)
from lendscope.sources.scratch import checkpoint_to_parquet

UNDETERMINED = "und"
# Features use Fibonacci hashing: multiply by 2**32 divided by the golden ratio and keep the high bits.
_MULTIPLIER, _FEATURE_BITS = 0x9E3779B1, 18
_LONGEST_NGRAM, _LONGEST_AFFIX = 3, 4
_FORMS_PER_BATCH = 4_000
_PASSAGE_CHARS = 400
_LONGEST_RUN = 32
_RUNS_PER_SEQUENCE = 4
_RUNS_PER_BATCH = 128

_PREDICTION_TYPE = pa.struct(
    [("lang", pa.string()), ("score", pa.float64()), ("n_words", pa.int64())]
)
_SPANS_TYPE = pa.list_(
    pa.struct(
        [("first_word", pa.int64()), ("n_words", pa.int64()), ("lang", pa.string())]
    )
)


class Lexicon(NamedTuple):
    """Sorted hashes of frequent words, each paired with a feature encoding a language and frequency bucket."""

    words: np.ndarray
    features: np.ndarray


def _extract_alphabetic_words(texts: pa.Array) -> Words:
    return split_words(texts).folded(r"\pL")


def _extract_features(forms: pa.Array, lexicon: Lexicon) -> SparseRows:
    lengths = pc.utf8_length(forms).to_numpy()
    chars = np.frombuffer(b"".join(as_bytes(forms)).decode().encode("utf-32-le"), "<u4")
    starts = start_offsets(lengths)
    groups, ngram_hashes = [], 1
    for n in range(1, _LONGEST_AFFIX + 1):
        ngram_hashes = (
            ngram_hashes * _MULTIPLIER ^ np.roll(chars, 1 - n)
        ) * _MULTIPLIER
        counts = np.maximum(lengths - n + 1, 0)
        if n <= _LONGEST_NGRAM:
            groups.append(
                (segment_ids(counts), ngram_hashes[concat_ranges(starts, counts)])
            )
        long_enough = np.flatnonzero(counts)
        for affix_type, offsets in enumerate((starts, starts + counts - 1), 1):
            groups.append(
                (
                    long_enough,
                    (ngram_hashes[offsets[long_enough]] + affix_type) * _MULTIPLIER,
                )
            )

    hashes = hash_forms(forms)
    first_match = np.searchsorted(lexicon.words, hashes)
    n_matches = np.searchsorted(lexicon.words, hashes, "right") - first_match
    groups.append(
        (
            segment_ids(n_matches),
            lexicon.features[concat_ranges(first_match, n_matches)].astype(np.uint32),
        )
    )
    return SparseRows.of(
        len(forms),
        ((rows, hashed >> (32 - _FEATURE_BITS), 1.0) for rows, hashed in groups),
    )


@dataclass(frozen=True)
class LanguageTagger:
    """A fitted CRF language tagger. Words without letters, such as numbers, are excluded from the sequences."""

    languages: list[str]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def _marginals(self, words: Words) -> np.ndarray:
        potentials = np.empty((len(words.forms), len(self.languages)), np.float32)
        for start in range(0, len(potentials), _FORMS_PER_BATCH):
            chunk = slice(start, start + _FORMS_PER_BATCH)
            potentials[chunk] = crf.compute_potentials(
                _extract_features(words.forms[chunk], self.lexicon).times(self.weights)
            )
        return crf.marginals(
            potentials.take(words.index, axis=0), words.lengths, self.transitions
        )

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        words = _extract_alphabetic_words(texts)
        scores = (
            segment_sums(self._marginals(words), words.lengths)
            / np.maximum(words.lengths, 1)[:, None]
        )
        labels = np.where(words.lengths > 0, scores.argmax(axis=1), len(self.languages))
        names = pa.array([*self.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays(
            [names, scores.max(axis=1).clip(0, 1), words.lengths], type=_PREDICTION_TYPE
        )

    def _spans(self, texts: pa.Array) -> pa.Array:
        words = _extract_alphabetic_words(texts)
        labels = self._marginals(words).argmax(axis=1)
        text_ids = segment_ids(words.lengths)
        span_lengths = run_lengths(text_ids, labels)
        starts = start_offsets(span_lengths)
        fields = [
            concat_ranges(0, words.lengths)[starts],
            span_lengths,
            pa.array(self.languages).take(labels[starts]),
        ]
        offsets = np.searchsorted(text_ids[starts], np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, type=_SPANS_TYPE.value_type)
        )

    def _chunk_bytes(self) -> int:
        return 4 * CHUNK_BYTES // max(len(self.languages), 4)

    def identify(self, text: ColumnOrName = "text") -> Column:
        """Predict the dominant language of each full text, as a struct of ``lang``, ``score`` and ``n_words``.

        ``score`` is the expected fraction of words in that language. Null texts and texts without letters
        return ``und`` with score 0. Ties are broken by language name, in ascending order.
        """
        return map_texts(
            self._verdicts, _PREDICTION_TYPE, text, chunk_bytes=self._chunk_bytes()
        )

    def spans(self, text: ColumnOrName = "text") -> Column:
        """Return each text's single-language spans as ``first_word`` (0-based), ``n_words`` and ``lang``."""
        return map_texts(
            self._spans, _SPANS_TYPE, text, chunk_bytes=self._chunk_bytes()
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            words = _extract_alphabetic_words(batch["text"][chunk])
            labels = np.repeat(batch["label"][chunk].to_numpy(), words.lengths)
            pairs, counts = np.unique(labels << 32 | words.index, return_counts=True)
            hashes = hash_forms(words.forms).view(np.int64)[pairs & 0xFFFFFFFF]
            yield pa.record_batch({"label": pairs >> 32, "word": hashes, "n": counts})


def _build_lexicon(
    labelled: DataFrame, n_languages: int, min_frequency: float
) -> Lexicon:
    """Build the lexicon from all texts. At most 1 / ``min_frequency`` entries per language reach the driver."""
    partial_counts = labelled.mapInArrow(
        _count_words, "label BIGINT, word BIGINT, n BIGINT"
    )
    counts = checkpoint_to_parquet(
        partial_counts.groupBy("label", "word").agg(F.sum("n").alias("n"))
    )
    totals = dict(counts.groupBy("label").sum("n").collect())
    frequency = (
        F.col("n")
        / constant(totals.get(label, 1) for label in range(n_languages))[F.col("label")]
    )
    # Exclude singletons, or the lexicon would cover every training word and character features would get no weight.
    frequent_words = counts.where((frequency >= min_frequency) & (F.col("n") > 1))
    entries = frequent_words.select(
        "word", F.xxhash64("label", F.floor(F.log10(frequency)))
    ).toArrow()
    words, features = (column.to_numpy().view(np.uint64) for column in entries.columns)
    order = np.lexsort((features, words))
    return Lexicon(words[order], features[order])


def _sample_passages(
    labelled: DataFrame, texts_per_label: list[int], limit: int, seed: int
) -> pa.RecordBatch:
    """Sample up to ``limit`` passages at random offsets, at most one per text, with equal quotas per language."""
    fraction = constant(limit / len(texts_per_label) / n for n in texts_per_label)[
        F.col("label")
    ]
    start = (
        F.floor(
            deterministic_uniform("text", seed=seed + 1)
            * F.greatest(F.length("text") - _PASSAGE_CHARS, F.lit(0))
        )
        + 1
    )
    passages = labelled.withColumn(
        "lot", deterministic_uniform("text", seed=seed) / fraction
    ).where(F.col("lot") < 1)
    passages = passages.select(
        "lot",
        "label",
        F.substring("text", start.cast("int"), _PASSAGE_CHARS).alias("text"),
    )
    sample = passages.distinct().orderBy("lot", "label").limit(limit).toArrow()
    return pa.record_batch(
        {name: sample[name].combine_chunks() for name in ("label", "text")}
    )


def _fit_weights(
    tagger: LanguageTagger, passages: pa.RecordBatch, steps: int, seed: int
) -> None:
    """Fit the weights in place by maximum likelihood on code-switched sequences spliced from the passages."""
    words = _extract_alphabetic_words(passages["text"])
    labels = passages["label"].to_numpy()
    non_empty = np.flatnonzero(words.lengths)
    starts = start_offsets(words.lengths)
    rng = np.random.default_rng(seed)
    emission_optimiser = Adagrad(tagger.weights, 0.3, 0.01)
    transition_optimiser = Adagrad(tagger.transitions, 0.5)
    for _ in range(steps if len(non_empty) else 0):
        batch = rng.choice(non_empty, _RUNS_PER_BATCH)
        lengths = np.minimum(
            rng.integers(1, _LONGEST_RUN + 1, len(batch)), words.lengths[batch]
        )
        spliced = words.index[
            concat_ranges(
                starts[batch] + rng.integers(words.lengths[batch] - lengths + 1),
                lengths,
            )
        ]
        features = _extract_features(words.forms.take(spliced), tagger.lexicon)
        emission_grad, transition_grad = crf.gradients(
            crf.compute_potentials(features.times(tagger.weights)),
            lengths.reshape(-1, _RUNS_PER_SEQUENCE).sum(axis=1),
            tagger.transitions,
            np.repeat(labels[batch], lengths),
        )
        emission_optimiser.step(features.feature, emission_grad.T[:, features.row])
        transition_optimiser.step(np.arange(len(tagger.languages)), transition_grad)


def fit_tagger(
    documents: DataFrame,
    max_training_texts: int = 10_000,
    min_lexicon_frequency: float = 1e-5,
    steps: int = 150,
    seed: int = 0,
) -> LanguageTagger:
    """Fit a tagger using only the ``text`` and ``lang`` columns, skipping rows with a null ``lang``.

    The lexicons are built from all texts. The weights are fitted on a hash-based sample of at most
    ``max_training_texts`` distinct texts, so the model does not depend on how the input is
    partitioned. If there are no labelled rows, the only language is ``und``.
    """
    use_small_batches(documents.sparkSession)
    valid_rows = documents.select(
        F.col("lang").cast("string"), clean_text("text").alias("text")
    ).dropna()
    lang_counts = dict(sorted(valid_rows.groupBy("lang").count().collect())) or {
        UNDETERMINED: 1
    }
    labelled = valid_rows.select(
        (F.array_position(constant(lang_counts), F.col("lang")) - 1).alias("label"),
        "text",
    )
    tagger = LanguageTagger(
        list(lang_counts),
        _build_lexicon(labelled, len(lang_counts), min_lexicon_frequency),
        np.zeros((len(lang_counts), 1 << _FEATURE_BITS), np.float32),
        np.zeros((len(lang_counts), len(lang_counts)), np.float32),
    )
    _fit_weights(
        tagger,
        _sample_passages(
            labelled, list(lang_counts.values()), max_training_texts, seed
        ),
        steps,
        seed,
    )
    return tagger


def filter_identified_language(
    documents: DataFrame, tagger: LanguageTagger, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose text contains letters and whose dominant language scores at least ``min_score``.

    Rows are returned unchanged. Each is scored on its own text, so duplicates are all kept or all dropped.
    """
    return documents.where(tagger.identify()["score"] >= min_score)
