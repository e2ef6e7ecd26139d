"""Test corpus pipeline stages on typical, edge-case and empty input."""

from pyspark.sql import functions as F

import corpus_pipeline
from lendscope.llm.reports import read_corpus_table
from lendscope.sources.scratch import checkpoint_to_parquet
from tests.llm.made_up import with_conflicting_columns

COPIES = {115, 116}
LEAKING = {117}
JUNK = set(range(119, 149))
CLEAN_DOC_IDS = {*range(-5, 115), 118}


def test_stages_drop_expected_rows_and_keep_clean_documents(spark, odd_corpus):
    documents = read_corpus_table(spark, odd_corpus, "documents")
    duplicates = documents.where("doc_id < 0")
    stage_df = with_conflicting_columns(
        documents.union(duplicates).union(duplicates.withColumn("doc_id", F.lit(None)))
    )
    expected_dtypes = stage_df.dtypes
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_df = checkpoint_to_parquet(stage(spark, stage_df, odd_corpus))
        assert stage_df.dtypes == expected_dtypes
        ids_by_stage.append([row.doc_id for row in stage_df.select("doc_id").collect()])

    quality_ids, identified_ids, deduplicated_ids, decontaminated_ids = map(
        set, ids_by_stage
    )
    assert not quality_ids & JUNK and not identified_ids & {149, 150, 151, 155}
    assert identified_ids - deduplicated_ids == COPIES | {None} and len(
        ids_by_stage[2]
    ) == len(deduplicated_ids)
    assert (
        deduplicated_ids - decontaminated_ids == LEAKING
        and decontaminated_ids >= CLEAN_DOC_IDS
    )

    mixed = corpus_pipeline.mix_sources(spark, stage_df, odd_corpus).collect()
    assert {row.doc_id for row in mixed} < decontaminated_ids
    assert [row.copy for row in mixed if row.source == "rare"] == [1, 2, 3]


def test_pipeline_handles_empty_corpus(spark, no_corpus):
    mixed = corpus_pipeline.run(spark, no_corpus)
    assert (
        mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
        and mixed.isEmpty()
    )
