"""Batch BM25 and phrase search over a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsync.operators.analysis import Analyzer
from docsync.workspace import stage, stage_with_metrics

# Standard BM25 parameters: term frequency saturation (k1) and length normalisation (b).
BM25_K1 = 1.2
BM25_B = 0.75


def search_bm25(
    analyzer: Analyzer, corpus: DataFrame, queries: DataFrame, top_k: int
) -> DataFrame:
    """Return the `top_k` documents per query by BM25 score, as (query_id, rank, id, score).

    `corpus` is (id, text) and `queries` is (query_id, text). Scores are compared to six decimal
    places, with ties broken by ascending id.

    Tables joined to the corpus by term are staged first. Spark splits a skewed join only if both
    sides come directly from a shuffle, with no aggregation or other join in between.
    """
    query_terms = stage(analyzer.analyze(queries).select("query_id", "term").distinct())
    # Terms that appear in no query only affect document length, so they are grouped under null.
    query_vocabulary = stage(query_terms.select("term").distinct()).selectExpr(
        "term", "term AS searched"
    )
    doc_window = Window.partitionBy("id")
    term_frequencies, corpus_metrics = stage_with_metrics(
        analyzer.analyze_grouped(corpus)
        .join(query_vocabulary, "term", "left")
        .groupBy("id", F.col("searched").alias("term"))
        .agg(F.count("*").alias("tf"))
        .withColumn("length", F.sum("tf").over(doc_window))
        .withColumn("is_first", F.row_number().over(doc_window.orderBy("term")) == 1),
        texts=F.count_if("is_first"),
        terms=F.sum("tf"),
    )
    doc_count = corpus_metrics["texts"]
    avg_doc_length = corpus_metrics["terms"] / doc_count if doc_count else 1.0

    postings = term_frequencies.filter("term IS NOT NULL")
    doc_freq, term_freq = F.count("*"), F.col("tf")
    idf = postings.groupBy("term").agg(
        F.log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    )
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * F.col("length") / avg_doc_length)
    # Spark applies the rank filter within each task before the shuffle, so no single task
    # receives all the matches for a query.
    rank_window = Window.partitionBy("query_id").orderBy(
        F.round("score", 6).desc(), "id"
    )
    return (
        postings.join(stage(query_terms.join(idf, "term")), "term")
        .groupBy("query_id", "id")
        .agg(
            F.sum(
                F.col("idf") * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)
            ).alias("score")
        )
        .select(
            "query_id", F.row_number().over(rank_window).alias("rank"), "id", "score"
        )
        .filter(F.col("rank") <= top_k)
    )


def search_phrases(
    analyzer: Analyzer, corpus: DataFrame, phrases: DataFrame
) -> DataFrame:
    """Return (phrase_id, id, n_matches, first_pos) for each phrase and document containing it.

    `corpus` is (id, text) and `phrases` is (phrase_id, text). A phrase needs at least two terms,
    and a stop word inside it matches any token.

    A phrase's `shape` lists the offsets of its terms from the first term. Wherever a phrase's first
    term occurs in a document, the terms at the offsets of each distinct shape are extracted and
    equi-joined to the phrases. This avoids joining a token to every phrase that starts with it.
    """
    patterns = stage(
        analyzer.analyze_grouped(phrases)
        .groupBy("phrase_id")
        .agg(F.expr("sort_array(collect_list(struct(pos, term))) AS words"))
        .filter("array_size(words) > 1")
        .selectExpr(
            "phrase_id",
            "words.term AS terms",
            "transform(words, word -> word.pos - words[0].pos) AS shape",
        )
    )
    shapes_by_first_term = stage(
        patterns.groupBy(F.expr("terms[0] AS term")).agg(
            F.collect_set("shape").alias("shapes")
        )
    )

    def extract_candidates(word: Column, index: Column) -> Column:
        def get_term_at(offset: Column) -> Column:
            # Stop words have been removed, so the target is at most `offset` entries ahead.
            lookahead = F.slice("words", index + 1, offset + 1)
            return F.get(
                F.filter(lookahead, lambda w: w["pos"] == word["pos"] + offset), 0
            )["term"]

        def build_candidate(shape: Column) -> Column:
            terms = F.transform(shape, get_term_at).alias("terms")
            return F.struct(word["pos"].alias("pos"), shape.alias("shape"), terms)

        return F.transform(F.coalesce(word["shapes"], F.array()), build_candidate)

    return (
        analyzer.analyze_grouped(corpus)
        .join(shapes_by_first_term, "term", "left")
        .groupBy("id")
        .agg(F.expr("sort_array(collect_list(struct(pos, term, shapes))) AS words"))
        .select("id", F.inline(F.flatten(F.transform("words", extract_candidates))))
        .groupBy("id", "shape", "terms")
        .agg(F.count("*").alias("n_matches"), F.min("pos").alias("first_pos"))
        .join(patterns, ["shape", "terms"])
        .select("phrase_id", "id", "n_matches", "first_pos")
    )
