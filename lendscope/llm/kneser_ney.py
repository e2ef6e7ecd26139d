"""An n-gram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Spark counts every n-gram in the corpus, without pruning. Each order is derived from the next higher one and
stored as sorted hash arrays, which workers memory-map, so scoring needs no shuffle. Each text is one
sequence: its ASCII-lowercased words followed by an end token. Words are identified by a 64-bit hash.
"""

import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lendscope.functions.numeric import ColumnOrName
from lendscope.llm.arrays import concat_ranges, start_offsets, segment_sums
from lendscope.llm.files import new_folder
from lendscope.llm.hash_arrays import HashTable, narrow
from lendscope.llm.tallies import FAN_OUT, Exchange, KeyCounts, shard_totals
from lendscope.llm.words import chunk_slices, clean_text, hash_forms, split_words
from lendscope.sources.filesystem import Location

TEXT_BYTES_PER_SHARD = 6 << 20
# ID 0 is reserved for out-of-vocabulary words.
_START, _FIRST_WORD_ID = 1, 2
# Words never contain whitespace, so they cannot collide with the end token.
_END = "\n"
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_SCORES = pa.struct(
    [("n_tokens", pa.int64()), ("n_known", pa.int64())]
    + [(name, pa.float64()) for name in ("unigram_log10", "log10", "perplexity")]
)


@dataclass(frozen=True)
class ModelTables:
    """Storage locations of a model's hash tables.

    ``words`` stores each token's count and ID. The highest-order table stores raw counts. Lower-order
    tables store each n-gram's continuation count and four context statistics: the total count of its
    extensions, and the number of extensions with a count of 1, 2 and 3+.
    """

    words_folder: str
    grams_folder: str
    order: int
    shards: int

    def words(self) -> HashTable:
        """Return the vocabulary table."""
        return HashTable(self.words_folder, "words", self.shards, 2, kept_bytes=8)

    def grams(self, n: int) -> HashTable:
        """Return the n-gram table for order ``n``."""
        return HashTable(
            self.grams_folder,
            f"order{n}",
            self.shards,
            1 if n == self.order else 5,
            kept_bytes=4,
        )


def _tokenise(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, the texts as indices into them (left-padded with -1), and tokens per text."""
    words = split_words(pc.ascii_lower(texts))
    hashes = np.append(hash_forms(words.forms), hash_forms(pa.array([_END])))
    padded_lengths = words.lengths + order
    sequence = np.full(padded_lengths.sum(), -1, np.int32)
    sequence[
        concat_ranges(start_offsets(padded_lengths) + order - 1, words.lengths)
    ] = words.index
    sequence[np.cumsum(padded_lengths) - 1] = len(words.forms)
    return hashes, sequence, words.lengths + 1


def _to_token_ids(sequence: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return narrow(np.append(ids, np.uint8(_START))).take(sequence)


def _text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        batch["text"][chunk]
        for batch in batches
        for chunk in chunk_slices(batch["text"])
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyCounts]:
    for texts in _text_chunks(batches):
        hashes, sequence, _ = _tokenise(texts, 1)
        counts = np.bincount(sequence).astype(np.uint32)
        yield KeyCounts([hashes[counts > 0]], [counts[counts > 0]])


def _store_words(
    tables: ModelTables, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    hashes, words = shard_totals(batches, 1, 1)
    counts = words.counts[0].astype(np.int64)
    # Assign small IDs to frequent words to reduce the size of the n-gram shuffle.
    ids = (
        _FIRST_WORD_ID
        + np.argsort(np.argsort(-counts, kind="stable")) * tables.shards
        + shard
    )
    tables.words().write(shard, hashes, [narrow(counts), narrow(ids)])
    yield pa.record_batch({"entries": [len(hashes)]})


def _count_ngrams(
    tables: ModelTables, batches: Iterator[pa.RecordBatch]
) -> Iterator[KeyCounts]:
    vocabulary = tables.words()
    for texts in _text_chunks(batches):
        hashes, sequence, _ = _tokenise(texts, tables.order)
        ids = _to_token_ids(sequence, vocabulary.look_up([hashes])[:, 1])
        is_token = sequence[tables.order - 1 :] >= 0
        ngrams = [
            ids[offset : offset + len(is_token)][is_token]
            for offset in range(tables.order)
        ]
        yield KeyCounts(ngrams, [np.ones(len(ngrams[0]), np.uint8)])


def _store_ngrams(
    tables: ModelTables, n: int, batches: Iterator[pa.RecordBatch]
) -> KeyCounts:
    table = tables.grams(n)
    hashes, ngrams = shard_totals(batches, n, table.columns)
    table.write(TaskContext.get().partitionId(), hashes, ngrams.counts)
    return ngrams


def _store_and_count_lower_order(
    tables: ModelTables, n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[KeyCounts]:
    """Store each distinct n-gram, then emit a continuation count for its suffix and statistics for its context."""
    words, (count, *_) = _store_ngrams(tables, n, batches)
    seen, *count_buckets = (
        mask.view(np.uint8) for mask in (count > 0, count == 1, count == 2, count > 2)
    )
    zeros = np.zeros_like(seen)
    yield KeyCounts(words[1:], [seen, *[zeros] * 4])
    yield KeyCounts(words[:-1], [zeros, count, *count_buckets])


def _store_unigrams(
    tables: ModelTables, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch({"entries": [len(_store_ngrams(tables, 1, batches).keys[0])]})


def _summarise_shards(
    tables: ModelTables, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        hash_tables = [tables.words(), *map(tables.grams, range(1, tables.order + 1))]
        stats = np.concatenate([table.summary(shard) for table in hash_tables])
        yield pa.record_batch({"place": np.arange(len(stats)), "figure": stats})


def _estimate_discounts(counts_of_counts: np.ndarray) -> list[float]:
    """Estimate the discounts from the number of n-grams with each count from 1 to 4."""
    n = counts_of_counts.tolist()
    if all(n[:3]):
        scale = n[0] / (n[0] + 2 * n[1])
        estimates = [
            count - (count + 1) * scale * n[count] / n[count - 1] for count in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return estimates
    return list(_FALLBACK_DISCOUNTS)


def _interpolate(
    counts: np.ndarray,
    contexts: np.ndarray,
    discounts: list[float],
    p_lower: np.ndarray,
) -> np.ndarray:
    """Return the discounted probability plus the lower-order probability ``p_lower`` times the backoff weight."""
    total, *count_buckets = contexts.T
    backoff_mass = sum(
        size * discount for size, discount in zip(count_buckets, discounts)
    )
    return (
        counts
        - np.array([0, *discounts])[np.minimum(counts, 3)]
        + backoff_mass * p_lower
    ) / total


@dataclass(frozen=True)
class LanguageModel:
    """A fitted n-gram model. ``empty_context`` holds the four context statistics used for unigrams."""

    tables: ModelTables
    n_tokens: int
    n_words: int
    discounts: list[list[float]]
    empty_context: list[int]

    def _probabilities(
        self, ngrams: list[HashTable], ids: np.ndarray, sequence: np.ndarray
    ) -> np.ndarray:
        """Return each token's probability, interpolated from the uniform distribution up to the highest order."""
        unigrams = ngrams[0].look_up([np.append(ids, np.uint8(_START))])
        uniform = 1 / (self.n_words + 1)
        probs = _interpolate(
            unigrams[:, 0], np.array([self.empty_context]), self.discounts[0], uniform
        )[sequence]
        positions, rows, tokens = (
            np.arange(len(sequence)),
            unigrams.take(sequence, axis=0),
            _to_token_ids(sequence, ids),
        )
        for n in range(2, self.tables.order + 1):
            # Only look up a longer n-gram if its context has a continuation in the corpus.
            extendable = np.flatnonzero(
                (rows[:, 1] > 0) & (positions < len(sequence) - 1)
            )
            positions, contexts = (
                positions.take(extendable) + 1,
                rows.take(extendable, axis=0)[:, 1:],
            )
            rows = ngrams[n - 1].look_up(
                [tokens.take(positions - lag) for lag in reversed(range(n))]
            )
            probs[positions] = _interpolate(
                rows[:, 0], contexts, self.discounts[n - 1], probs.take(positions)
            )
        return probs

    def _score_chunk(
        self, vocabulary: HashTable, ngrams: list[HashTable], texts: pa.Array
    ) -> pa.Array:
        hashes, sequence, n_tokens = _tokenise(texts, self.tables.order)
        is_token = sequence >= 0
        counts = np.zeros(len(hashes))
        log10 = np.zeros(len(texts))
        if self.n_tokens:
            counts, ids = vocabulary.look_up([hashes]).T
            log10 = segment_sums(
                np.log10(self._probabilities(ngrams, ids, sequence)[is_token]), n_tokens
            )
        unigram = np.log10((counts + 0.5) / (self.n_tokens + 0.5 * (self.n_words + 1)))
        tokens = sequence[is_token]
        n_known = segment_sums((counts > 0)[tokens], n_tokens, np.int64)
        unigram_log10 = segment_sums(unigram[tokens], n_tokens)
        fields = [n_tokens, n_known, unigram_log10, log10, 10 ** (-log10 / n_tokens)]
        return pa.StructArray.from_arrays(fields, type=_SCORES)

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return a struct of scores for each full text. Null is treated as empty text, which has only the end token.

        The fields are ``n_tokens``, ``n_known`` (in-vocabulary tokens), the model's ``log10`` probability and
        ``perplexity``, and ``unigram_log10``, a baseline with add-0.5 smoothing. All out-of-vocabulary words map
        to one extra vocabulary entry, so a model fitted on an empty corpus always returns a ``log10`` of 0.
        """

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = self.tables.words()
            ngrams = [self.tables.grams(n + 1) for n in range(self.tables.order)]
            for texts in batches:
                scores = (
                    self._score_chunk(vocabulary, ngrams, texts[chunk])
                    for chunk in chunk_slices(texts)
                )
                yield pa.concat_arrays([pa.array([], _SCORES), *scores])

        return F.arrow_udf(score_batches, from_arrow_type(_SCORES))(clean_text(text))


def _distribute_to_executors(spark: SparkSession, folder: str) -> None:
    """Copy a remote folder to each executor, since only local files can be memory-mapped."""
    if not folder.startswith("file:"):
        spark.sparkContext.addFile(folder, recursive=True)


def fit_language_model(
    documents: DataFrame,
    folder: str,
    order: int = 3,
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
    fan_out: int = FAN_OUT,
) -> LanguageModel:
    """Count the ``text`` of all rows into a new ``folder`` that every executor can reach.

    Null is the empty text, and a repeated text counts each time. The table may be empty.
    """
    spark = documents.sparkSession
    texts = documents.select(clean_text("text").alias("text"))
    total_bytes = (
        documents.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[
            0
        ]
        or 0
    )
    folder, model_id = new_folder(spark, folder), uuid.uuid4().hex
    words_folder, grams_folder = (
        new_folder(spark, f"{folder}/{prefix}-{model_id}")
        for prefix in ("words", "grams")
    )
    tables = ModelTables(
        words_folder, grams_folder, order, math.ceil(total_bytes / text_bytes_per_shard)
    )

    summaries = np.zeros((order + 1, 6), np.int64)
    if tables.shards:
        exchange = Exchange(tables.shards, fan_out)
        exchange.gather(texts, _count_words).mapInArrow(
            partial(_store_words, tables), "entries BIGINT"
        ).count()
        _distribute_to_executors(spark, words_folder)
        blocks = exchange.gather(texts, partial(_count_ngrams, tables))
        for n in range(order, 1, -1):
            blocks = exchange.gather(
                blocks, partial(_store_and_count_lower_order, tables, n)
            )
        blocks.mapInArrow(partial(_store_unigrams, tables), "entries BIGINT").count()
        _distribute_to_executors(spark, grams_folder)
        stats = spark.range(tables.shards).mapInArrow(
            partial(_summarise_shards, tables), "place BIGINT, figure BIGINT"
        )
        for index, total in stats.groupBy("place").sum("figure").collect():
            summaries.flat[index] = total

    word_stats, (total, n1, n2, *n3_plus) = summaries[:2].tolist()
    discounts = [_estimate_discounts(summary[1:]) for summary in summaries[1:]]
    model = LanguageModel(
        tables,
        word_stats[0],
        sum(word_stats[1:]),
        discounts,
        [total, n1, n2, sum(n3_plus)],
    )
    Location(spark, f"{folder}/model.json").create_text(json.dumps(asdict(model)))
    return model


def load_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model that ``fit_language_model`` saved to ``folder``."""
    metadata = json.loads(Location(spark, f"{folder}/model.json").read_text())
    tables = ModelTables(**metadata.pop("tables"))
    for table_folder in (tables.words_folder, tables.grams_folder):
        _distribute_to_executors(spark, table_folder)
    return LanguageModel(tables, **metadata)
