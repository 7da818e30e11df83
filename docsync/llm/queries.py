"""Queries that apply the operators, with production settings, to the tables in a corpus directory.

The directory holds `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding) as `<table>.parquet`.
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.llm.batches import sizes_to_offsets
from docsync.llm.corpus import read_table
from docsync.llm.html_extraction import extract_main_text
from docsync.llm.jaccard_join import compute_similarity_classes
from docsync.llm.knn_join import top_inner_products
from docsync.llm.mixing import DomainClassifier, plan_mixture
from docsync.llm.packing import pack_documents
from docsync.llm.quality import evaluate_quality, train_line_model
from docsync.llm.substring_dedup import remove_repeats
from docsync.llm.token_store import TokenStore
from docsync.llm.tokenization import tokenizer_path
from docsync.llm.toxicity import ToxicityModel
from docsync.llm.url_filter import UrlClassifier, UrlRule, classify_urls
from docsync.workspace import make_scratch_path

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
LANGUAGE_WEIGHTS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}
TOXICITY_THRESHOLD = 0.3

# Brute-force DuckDB reference query for `nearest_embeddings`.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.steps, v.steps)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 20 = 0 AND q.vec_id <> v.vec_id
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 20
"""


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, corpus_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's class and links, at Jaccard similarity 0.8 on five-word shingles."""
    return compute_similarity_classes(read_table(spark, corpus_dir, "documents"))


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return quality metrics and filter results, using a line classifier trained on `labels`."""
    docs = read_table(spark, corpus_dir, "documents")
    model = train_line_model(docs, read_table(spark, corpus_dir, "labels"))
    return evaluate_quality(docs, model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "content_share",
        F.size("boilerplate_lines").alias("n_boilerplate_lines"),
    )


def page_verdicts(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Allow or block each page using `URL_RULES` and a classifier trained on (`url`, `blocked`)."""
    classified_pages = classify_urls(
        pages, UrlClassifier.train(labelled_urls), URL_RULES
    )
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 20 inner-product matches of every 20th embedding, quantized in steps of 1/64."""
    quantize_expr = (
        "x -> if(abs(double(x)) < double('inf'), floor(64 * double(x)), NULL)"
    )
    vectors = read_table(spark, corpus_dir, "embeddings").selectExpr(
        "vec_id", f"transform(embedding, {quantize_expr}) AS embedding"
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a quarter of the labels for evaluation."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = ToxicityModel.train(
        docs, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _ids_crc32(token_ids: pa.Array) -> pa.Array:
    ids = token_ids.flatten().to_numpy().astype("<i4", copy=False)
    bounds = pairwise(sizes_to_offsets(token_ids.value_lengths().to_numpy()))
    return pa.array([zlib.crc32(ids[start:end]) for start, end in bounds], pa.int64())


def stored_tokens(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's position and checksum."""
    store = TokenStore.write(
        read_table(spark, corpus_dir, "documents"),
        output_dir or make_scratch_path(spark, "tokens"),
        tokenizer_path("byte_bpe_50k.json"),
        end_id=2,
    )
    checksum = F.arrow_udf(_ids_crc32, "long")("token_ids")
    return store.documents().select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return pack_documents(
        docs, tokenizer_path("word_bpe_49k.json"), end_id=0, capacity=2048
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return training_pieces(read_table(spark, corpus_dir, "documents")).drop("tokens")


def language_mixture(
    docs: DataFrame, budget_share: float, max_rate: float
) -> DataFrame:
    """Plan a mixture targeting `LANGUAGE_WEIGHTS`, using a classifier trained on `lang` labels."""
    labels = docs.select("doc_id", F.col("lang").cast("string"))
    classifier = DomainClassifier.train(docs, labels, "lang", LANGUAGE_WEIGHTS)
    return plan_mixture(docs, classifier, LANGUAGE_WEIGHTS, budget_share, max_rate)


def mixing_rates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's posteriors, sampling rate and copies for a corpus-sized mixture."""
    docs = read_table(spark, corpus_dir, "documents")
    posteriors = (
        F.coalesce(F.try_element_at("posteriors", F.lit(lang)), F.lit(0.0)).alias(
            f"p_{lang}"
        )
        for lang in LANGUAGE_WEIGHTS
    )
    return language_mixture(docs, budget_share=1.0, max_rate=4.0).select(
        "doc_id", "source", "lang", "n_tokens", *posteriors, "rate", "copies"
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return per-document statistics from removing duplicate substrings of at least 100 bytes."""
    return remove_repeats(
        read_table(spark, corpus_dir, "documents"), min_bytes=100
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, s) -> total + s.end - s.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
