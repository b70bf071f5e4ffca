"""Queries that run each corpus operator over a source's full tables with production settings.

A source provides `documents`, `labels` for a subset of them, `embeddings` and crawled `pages`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    avg,
    broadcast,
    col,
    crc32,
    sha2,
    size,
    xxhash64,
)

from tillhouse.llm import (
    bpe,
    exact_dedup,
    near_dedup,
    packing,
    quality,
    search,
    toxicity,
)
from tillhouse.llm.frames import bottom_k_sample
from tillhouse.llm.language import TextModel, identify_languages
from tillhouse.llm.ngram_model import NgramModel
from tillhouse.llm.unigram_model import unigram_scores
from tillhouse.llm.url_filter import Rule, classify_urls, looks_like_spam
from tillhouse.sources.tables import Source, Tables, open_tables
from tillhouse.storage import Location

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def nearest_embeddings(
    spark: SparkSession, source: Source, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top `k` neighbours by inner product for each id divisible by `query_every`."""
    embeddings = open_tables(spark, source).table("embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize(col("embedding")).alias("vector")
    )
    queries = vectors.where(col("vec_id") % query_every == 0)
    return search.MTreeIndex.build(vectors).search(queries, k)


def toxicity_scores(
    spark: SparkSession, source: Source, num_folds: int = 3
) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out fold's labels."""
    tables = open_tables(spark, source)
    documents = tables.table("documents")
    model = toxicity.fit_toxicity(
        documents, tables.table("labels").where(~held_out(num_folds))
    )
    scores = toxicity.score_toxicity(documents, model)
    return scores.select(
        "doc_id", held_out(num_folds).alias("held_out"), "score", "predicted"
    )


def token_digests(
    spark: SparkSession, source: Source, tokenizer: Location | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    documents = open_tables(spark, source).table("documents")
    return bpe.encode_documents(documents, tokenizer, round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copies(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's near-duplicate cluster."""
    return near_dedup.find_near_duplicates(
        open_tables(spark, source).table("documents")
    )


def page_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Identify each page's language using a text model fitted on the documents."""
    tables = open_tables(spark, source)
    return identify_languages(
        tables.table("pages"), TextModel.fit(tables.table("documents"))
    )


def packed_documents(
    spark: SparkSession, source: Source, tokenizer: Location | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_manifest(
        open_tables(spark, source).table("documents"), tokenizer
    )


def language_model_scores(
    spark: SparkSession, source: Source, num_folds: int = 5
) -> DataFrame:
    """Score documents with trigram and baseline unigram models trained without the held-out fold.

    Each input row yields one output row scored on its own text, even with duplicate or null ids.
    """
    table = open_tables(spark, source).table("documents")
    documents = table.selectExpr(
        "doc_id", "text", "array(doc_id, xxhash64(text)) AS key"
    )
    train_docs = documents.where(~held_out(num_folds))
    held_out_docs = documents.where(held_out(num_folds))
    baseline = unigram_scores(train_docs, held_out_docs, "key")
    model = NgramModel.fit(train_docs, held_out=held_out_docs)
    scores = model.score(documents, "key").drop("n_tokens").distinct()
    return (
        baseline.withColumnRenamed("score", "base_score")
        .join(scores, "doc_id")
        .withColumn("doc_id", col("doc_id")[0])
        .withColumn("held_out", held_out(num_folds))
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "perplexity",
        )
    )


def quality_sample(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's importance weight and selection flag for the high-quality target."""
    tables = open_tables(spark, source)
    return select_by_quality(tables.table("documents"), tables)


def exact_copies(spark: SparkSession, source: Source) -> DataFrame:
    """Map each document to the canonical document with identical text."""
    return exact_dedup.find_exact_duplicates(
        open_tables(spark, source).table("documents")
    )


def url_filter_results(spark: SparkSession, source: Source) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to its path template."""
    pages = open_tables(spark, source).table("pages")
    return classify_urls(pages, looks_like_spam(col("html")), URL_RULES)


def held_out(num_folds: int) -> Column:
    """Return a predicate that is true for documents in the held-out fold and false for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def select_by_quality(
    docs: DataFrame, tables: Tables, target_size: int = 50_000
) -> DataFrame:
    """Resample `docs` towards a target of up to `target_size` documents labelled high quality.

    The fraction selected is at least the fraction of positive quality labels.
    """
    labels = (
        tables.table("labels").select("doc_id", "quality").where("quality IN (0, 1)")
    )
    positives = labels.where("quality = 1").withColumn("draw", xxhash64("doc_id"))
    sampled = broadcast(bottom_k_sample(positives, target_size))
    target = tables.table("documents").join(sampled, "doc_id", "left_semi")
    weights = quality.importance_weights(docs, quality.fit_log_ratios(target, docs))
    return quality.resample(
        weights, min_share=labels.agg(avg("quality")).first()[0] or 0.0
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer: Location | None = None
) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a CRC32 checksum."""
    pieces = packing.tokenize_into_pieces(docs, tokenizer)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
