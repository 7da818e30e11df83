"""Text analysis over all catalog text: tokens, stop words, stems and the term dictionary."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docsync.functions import stemming
from docsync.functions.text import lowercase_tokens, without_possessive
from docsync.operators.analysis import (
    Analyzer,
    tokenize_lowercase,
    melt_texts,
    tokenize_with_positions,
    tokenize_unicode_words,
)
from docsync.operators.sizing import repartition_if_small
from docsync.operators.versions import union_all
from docsync.sources.catalog import Catalog, ParquetCatalog

TEXT_COLUMNS = {
    "filmwork": ("title", "description"),
    "genre": ("name",),
    "person": ("full_name",),
}


def get_catalog_texts(catalog: Catalog) -> DataFrame:
    """Unpivot root table text columns to (field, id, text), with fields like `filmwork.title`."""
    return union_all(
        melt_texts(
            catalog[table], {f"{table}.{column}": column for column in columns}, "id"
        )
        for table, columns in TEXT_COLUMNS.items()
    )


def build_catalog_analyzer(catalog: Catalog) -> Analyzer:
    """Build an analyzer from the catalog's stop words and prime it on the catalog's text."""
    return Analyzer.from_table(catalog["stop_words"]).primed(get_catalog_texts(catalog))


def repartition_catalog_texts(catalog: Catalog) -> DataFrame:
    """Return `get_catalog_texts`, repartitioned across all cores if the input is small."""
    return repartition_if_small(get_catalog_texts(catalog))


def tokenize_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokenize all text, returning each token's position, original form and lowercase form."""
    texts = repartition_catalog_texts(ParquetCatalog(spark, source_dir))
    return tokenize_with_positions(texts).withColumn("term", F.lower("token"))


def unicode_word_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split all text at Unicode word boundaries, with each token's type and offsets.

    Unlike the simple tokenizer, this keeps `snake_case` and `1,200` intact, attaches combining
    marks to their base letter, and emits each ideograph and emoji as a token.
    """
    return tokenize_unicode_words(get_catalog_texts(ParquetCatalog(spark, source_dir)))


def remove_stop_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop English and Russian stop words; `gap` counts those dropped just before each token."""
    analyzer = Analyzer.from_table(ParquetCatalog(spark, source_dir)["stop_words"])
    tokens = F.transform(
        lowercase_tokens("text"),
        lambda term, pos: F.struct(pos.alias("pos"), term.alias("term")),
    )
    filtered_tokens = F.filter(
        tokens,
        lambda t: ~t["term"].isin(*analyzer.english_stop, *analyzer.russian_stop),
    )
    gap = "t.pos - coalesce(get(kept, n - 1).pos, -1) - 1"
    return (
        repartition_catalog_texts(ParquetCatalog(spark, source_dir))
        .withColumn("kept", filtered_tokens)
        .selectExpr(
            "field",
            "id",
            f"inline(transform(kept, (t, n) -> struct(t.pos, t.term, {gap} AS gap)))",
        )
    )


def _build_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    forms = tokenize_lowercase(
        repartition_catalog_texts(ParquetCatalog(spark, source_dir))
    )
    return forms.groupBy(F.col("form").alias("term")).agg(
        F.count("*").alias("occurrences")
    )


def _build_stem_table(
    vocabulary: DataFrame, stemmer: Callable[[Column], Column]
) -> DataFrame:
    return vocabulary.select(
        "term", stemmer(F.col("term")).alias("stem"), "occurrences"
    )


def english_stem(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the Porter stem and frequency of each distinct lowercase token."""
    return _build_stem_table(
        _build_vocabulary(spark, source_dir), stemming.english_stem
    )


def russian_stem(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the Snowball Russian stem and frequency of each distinct lowercase token."""
    return _build_stem_table(
        _build_vocabulary(spark, source_dir), stemming.russian_stem
    )


def strip_possessive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strip possessive suffixes and count total and possessive occurrences per base word."""
    return (
        _build_vocabulary(spark, source_dir)
        .withColumn("base", without_possessive(F.col("term")))
        .groupBy("base")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.expr("sum(IF(base = term, 0, occurrences)) AS possessives"),
        )
    )


def analyze_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the full analyzer over all text and return each output token's position and term."""
    catalog = ParquetCatalog(spark, source_dir)
    return (
        build_catalog_analyzer(catalog)
        .analyze(repartition_catalog_texts(catalog))
        .drop("form")
    )


def term_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each field's terms with their frequencies and surface form statistics."""
    catalog = ParquetCatalog(spark, source_dir)
    # The leading hash avoids most string comparisons in the window sort without changing groups.
    posting_window = Window.partitionBy(F.xxhash64("id", "term"), "id", "field", "term")
    return (
        build_catalog_analyzer(catalog)
        .analyze_grouped(get_catalog_texts(catalog))
        .withColumn("is_first", F.row_number().over(posting_window.orderBy("pos")) == 1)
        .groupBy("field", "term", "form")
        .agg(F.count("*").alias("occurrences"), F.count_if("is_first").alias("texts"))
        .groupBy("field", "term")
        .agg(
            F.sum("texts").alias("doc_freq"),
            F.sum("occurrences").alias("total_freq"),
            F.count("*").alias("n_forms"),
            F.expr("min(struct(-occurrences, form)).form AS top_form"),
        )
    )
