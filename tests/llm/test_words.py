"""Test the size limit on the Arrow batches that Spark passes to Python workers."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendscope.llm.words import BATCH_BYTES_SETTING, CHUNK_BYTES, use_small_batches


@pytest.fixture
def unset_batch_size(spark):
    spark.conf.unset(BATCH_BYTES_SETTING)
    yield
    spark.conf.unset(BATCH_BYTES_SETTING)


def test_batches_cover_all_rows_and_do_not_exceed_chunk_size(spark, unset_batch_size):
    def measure_batches(batches):
        return (
            pa.record_batch({"n": [len(batch)], "size": [batch.nbytes]})
            for batch in batches
        )

    use_small_batches(spark)
    texts = spark.range(4_000, numPartitions=1).select(F.repeat(F.lit("word "), 1_000))
    counts, sizes = zip(
        *texts.mapInArrow(measure_batches, "n BIGINT, size BIGINT").collect()
    )
    assert sum(counts) == 4_000 and CHUNK_BYTES / 2 < max(sizes) <= CHUNK_BYTES


def test_session_batch_size_is_not_overridden(spark, unset_batch_size):
    spark.conf.set(BATCH_BYTES_SETTING, "16m")
    use_small_batches(spark)
    assert spark.conf.get(BATCH_BYTES_SETTING) == "16m"
