"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes the previous stage's output and the directory of the ``labels`` and ``benchmark`` tables.
The first four only filter rows and preserve the input schema. Nulls in any column, duplicate rows and
empty inputs are supported; see the operators in ``lendscope.llm`` for how each case is handled.
"""

from pyspark.sql import DataFrame, SparkSession

from lendscope.llm import decontamination, language_id, mixing, quality, simhash
from lendscope.llm.reports import (
    MIN_QUALITY,
    SOURCE_WEIGHTS,
    read_corpus_table,
    train_classifier,
    train_tagger,
)
from lendscope.sources.scratch import checkpoint_to_parquet


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop low-scoring documents."""
    return quality.filter_by_quality(
        docs,
        train_classifier(docs, read_corpus_table(spark, sf_dir, "labels")),
        MIN_QUALITY,
    )


def drop_unidentified_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language tagger on the corpus and drop documents with no letters or no majority language."""
    return language_id.filter_identified_language(docs, train_tagger(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the document with the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = decontamination.find_leaks(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, leaks)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Returns one row per ``copy``, numbered from 1."""
    targets = mixing.source_targets(docs, mixing.round_robin_weights(SOURCE_WEIGHTS))
    return mixing.mix(docs, targets).drop("source_size", "target", "copies")


STAGES = [
    ("quality_classifier", drop_poor_quality),
    ("language_id", drop_unidentified_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to Parquet in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
