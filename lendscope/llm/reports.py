"""Reports that run each corpus operator with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.numeric import finite_or_null
from lendscope.llm import (
    decontamination,
    kneser_ney,
    language_id,
    link_graph,
    mixing,
    nearest,
    quality,
    simhash,
    warc,
)
from lendscope.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls, seed_hosts
from lendscope.sources.scratch import create_scratch_folder
from lendscope.sources.tables import repartition_for_parallelism

SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY = 0.7
URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read ``<tables>/<name>.parquet`` (file or directory), repartitioning the documents table for parallelism."""
    path = f"{tables.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    return repartition_for_parallelism(df, path) if name == "documents" else df


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in the given holdout fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def train_tagger(documents: DataFrame) -> language_id.LanguageTagger:
    """Train the language tagger on an 80% split of the documents."""
    return language_id.fit_tagger(documents.where(~_in_fold(0, 5)))


def train_classifier(
    documents: DataFrame, labels: DataFrame
) -> quality.QualityClassifier:
    """Train the quality classifier on a 75% split of the labels.

    The only metadata feature is the document's size class. Source and language are excluded so that
    the model can't learn to penalise an entire source or language.
    """
    train_labels = labels.where(~_in_fold(2, 4)).select(
        "doc_id", F.col("quality").alias("label")
    )
    size_class = F.floor(F.log2(F.coalesce(F.octet_length("text"), F.lit(0)) + 1))
    return quality.fit_classifier(documents, train_labels, {"size_class": size_class})


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Report the number of words sampled from each document, with its source's size and target."""
    documents = read_corpus_table(spark, tables, "documents").select(
        "doc_id", "text", "source"
    )
    targets = mixing.source_targets(
        documents, mixing.round_robin_weights(SOURCE_WEIGHTS)
    )
    mixed = mixing.mix(
        documents.withColumn("size", mixing.word_count()), targets, keep_untaken=True
    )
    last_copies = mixed.where(F.isnull("copy") | (F.col("copy") == F.col("copies")))
    sampled_words = (F.col("size") * F.coalesce("copy", F.lit(0))).alias("taken")
    return last_copies.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's predicted primary language and whether it was held out from training."""
    documents = read_corpus_table(spark, tables, "documents")
    predictions = documents.select(
        "doc_id", train_tagger(documents).identify().alias("found")
    )
    held_out = _in_fold(0, 5).alias("held_out")
    return predictions.select(
        "doc_id", held_out, F.col("found.lang").alias("lang_pred"), "found.score"
    )


def warc_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read back and report each record."""
    warc_dir = create_scratch_folder(spark, "warc")
    warc.write_warc(read_corpus_table(spark, tables, "pages"), warc_dir)
    headers = F.col("headers")
    is_response = F.col("record_type") == "response"
    content_length = F.col("http_headers")["content-length"].cast("long")
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return warc.read_warc(spark, warc_dir).select(
        headers["page-id"].cast("long").alias("page_id"),
        F.when(is_response, F.length("payload"))
        .otherwise(content_length)
        .alias("payload_bytes"),
        F.when(is_response, warc.sha1_base32("payload"))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        "record_type",
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document with a trigram model trained on an 80% split, alongside a unigram baseline."""
    documents = read_corpus_table(spark, tables, "documents")
    held_out = _in_fold(1, 5)
    model = kneser_ney.fit_language_model(
        documents.where(~held_out), create_scratch_folder(spark, "ngrams")
    )
    return documents.select("doc_id", model.score().alias("scores")).select(
        "doc_id",
        held_out.alias("held_out"),
        "scores.n_tokens",
        "scores.n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("scores.unigram_log10").alias("base_score"),
        F.col("scores.log10").alias("score"),
        "scores.perplexity",
    )


def top_inner_products(spark: SparkSession, tables: str) -> DataFrame:
    """Report the top 20 neighbours by inner product for every 20th embedding, quantised to steps of 1/64."""
    quantised = F.transform(
        "embedding", lambda component: F.floor(64 * finite_or_null(component))
    )
    vectors = read_corpus_table(spark, tables, "embeddings").select(
        F.col("vec_id").alias("id"), quantised.alias("vector")
    )
    return nearest.top_k(
        vectors.where(F.col("id") % 20 == 0), vectors, 20
    ).withColumnRenamed("id", "vec_id")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's quality score, predicted label and whether it was held out from training."""
    documents = read_corpus_table(spark, tables, "documents")
    classifier = train_classifier(documents, read_corpus_table(spark, tables, "labels"))
    scored = documents.select(
        "doc_id", _in_fold(2, 4).alias("held_out"), classifier.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = simhash.duplicate_groups(read_corpus_table(spark, tables, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether each document is contaminated with a benchmark item."""
    documents = read_corpus_table(spark, tables, "documents")
    leaks = decontamination.find_leaks(
        documents, read_corpus_table(spark, tables, "benchmark")
    )
    return decontamination.flag_contaminated(documents, leaks)


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether each page's URL is allowed or blocked, with any matching rule and the host's trust scores."""
    pages = read_corpus_table(spark, tables, "pages")
    trust_scores = link_graph.propagate_trust(
        link_graph.host_links(pages), seed_hosts(pages, URL_RULES)
    )
    return classify_urls(pages.select("page_id", "url"), URL_RULES, trust_scores).drop(
        "url"
    )
