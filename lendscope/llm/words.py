"""Tokenise text in Spark tasks. Words are dictionary-encoded so expensive operations run once per distinct word."""

from collections.abc import Callable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh64_intdigest

from lendscope.functions.numeric import ColumnOrName, as_column
from lendscope.llm.arrays import slices_by_size, segment_sums

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Tasks process text in chunks of this size to bound memory use. A longer text is processed whole.
CHUNK_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark ends a batch only after the row that reaches the limit, so leave headroom for that row in the same chunk.
_BATCH_BYTES = CHUNK_BYTES * 7 // 8


class Words(NamedTuple):
    """Flattened, dictionary-encoded words: ``index`` points into ``forms``, and ``lengths`` counts words per text."""

    forms: pa.Array
    index: np.ndarray
    lengths: np.ndarray

    def where(self, form_mask: pa.BooleanArray) -> Self:
        """Keep only the words whose entry in ``forms`` is selected by ``form_mask``."""
        word_mask = form_mask.to_numpy(zero_copy_only=False)[self.index]
        return self._replace(
            index=self.index[word_mask],
            lengths=segment_sums(word_mask, self.lengths, np.int64),
        )

    def folded(self, pattern: str) -> Self:
        """Lowercase words and strip punctuation. Non-alphabetic words are kept only if they then match ``pattern``."""
        forms = pc.utf8_lower(self.forms)
        non_alpha = pc.invert(pc.utf8_is_alpha(forms))
        stripped = pc.replace_substring_regex(
            forms.filter(non_alpha), r"[^\pL\pM\pN]+", ""
        )
        form_mask = pc.replace_with_mask(
            pc.invert(non_alpha), non_alpha, pc.match_substring_regex(stripped, pattern)
        )
        return self._replace(
            forms=pc.replace_with_mask(forms, non_alpha, stripped)
        ).where(form_mask)


def split_words(texts: pa.Array) -> Words:
    """Split texts into words matching ``WORD_PATTERN``. The input must not contain nulls."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    words = Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pc.list_value_length(tokens).to_numpy(),
    )
    return words.where(pc.not_equal(words.forms, ""))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def hash_forms(forms: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each word."""
    return np.fromiter(map(xxh64_intdigest, as_bytes(forms)), np.uint64, len(forms))


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that group whole texts into chunks of roughly ``chunk_bytes``."""
    return slices_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes)


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to roughly one chunk, unless a size is already configured.

    By default a batch holds up to 64 MB. For every core, it is copied twice off-heap and once into the
    Python worker, which can exceed a small executor's memory overhead.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)


def clean_text(text: ColumnOrName) -> Column:
    """Cast to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def map_texts(
    func: Callable[..., pa.Array],
    return_type: pa.DataType,
    text: ColumnOrName,
    *extra_columns: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of whole, cleaned texts and the matching rows of ``extra_columns``."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in columns))
            for chunk in chunk_slices(columns[0], chunk_bytes)
        )
        return pa.concat_arrays(
            [
                pa.array([], return_type),
                *(result.cast(return_type) for result in results),
            ]
        )

    return F.arrow_udf(apply_in_chunks, from_arrow_type(return_type))(
        clean_text(text), *extra_columns
    )
