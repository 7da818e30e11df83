"""English and Russian text analysis on DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsync.functions.binding import let
from docsync.functions.stemming import english_stem, russian_stem
from docsync.functions.text import tokens, without_possessive
from docsync.functions.word_breaks import token_type, segment_text
from docsync.operators.sizing import (
    MEGABYTE,
    repartition_by_keys,
    estimated_bytes,
    repartition_if_small,
    estimate_task_count,
)
from docsync.workspace import stage

MAX_STOP_WORDS = 100_000

# Stem dictionary settings for `Analyzer.primed`: the minimum input size that justifies building
# it, the target sample size, and the hard limits that make it safe to broadcast.
DICTIONARY_MIN_BYTES = 16 * MEGABYTE
DICTIONARY_TEXT_BYTES = 8 * MEGABYTE
DICTIONARY_MAX_FORMS = 200_000
DICTIONARY_MAX_FORM_LENGTH = 32

# Input bytes per task. Token rows are dozens of times larger than the stored text and must fit
# in the task's sort memory.
SORTED_TEXT_BYTES = MEGABYTE


class Analyzer:
    """Converts text into index terms.

    These filters are applied in order to every token, regardless of language: lowercasing, English
    stop words, English stemmer, possessive removal, Russian stop words, Russian stemmer.

    Input DataFrames have a `text` column; the remaining columns form the key of each text.
    """

    def __init__(self, english_stop: Sequence[str], russian_stop: Sequence[str]):
        self.english_stop = tuple(english_stop)
        self.russian_stop = tuple(russian_stop)
        self._dictionary: DataFrame | None = None

    @classmethod
    def from_table(cls, stop_words: DataFrame) -> Analyzer:
        """Create an analyzer from a (lang, word) table. The stop words become plan literals."""
        languages = ("english", "russian")
        rows = stop_words.filter(f"lang IN {languages}").take(MAX_STOP_WORDS + 1)
        if len(rows) > MAX_STOP_WORDS:
            raise ValueError(f"Stop lists may hold at most {MAX_STOP_WORDS} words")
        return cls(
            *(
                [row["word"] for row in rows if row["lang"] == lang]
                for lang in languages
            )
        )

    @cached_property
    def _terms(self) -> Column:
        """The term for the `form` column as a single-element array, or empty for a stop word."""

        def apply_russian_filters(word: Column) -> Column:
            return F.when(~word.isin(*self.russian_stop), russian_stem(word))

        form = F.col("form")
        stem = let(let(english_stem(form), without_possessive), apply_russian_filters)
        return F.array_compact(F.array(F.when(~form.isin(*self.english_stop), stem)))

    def primed(
        self, texts: DataFrame, min_bytes: int = DICTIONARY_MIN_BYTES
    ) -> Analyzer:
        """Return an equivalent analyzer with stems precomputed from a sample of `texts`.

        Stemming costs far more than a lookup, and a few words account for most tokens. Their terms
        are computed once and broadcast as a bounded dictionary. This is only a cache: misses are
        stemmed inline, so tokens are never shuffled for a vocabulary join.
        """
        size_bytes = estimated_bytes(texts)
        if size_bytes <= min_bytes:
            return self
        sampled_texts = texts.select("text").sample(
            min(1.0, DICTIONARY_TEXT_BYTES / size_bytes), seed=0
        )
        forms = (
            tokenize_lowercase(repartition_if_small(sampled_texts))
            .select("form")
            .distinct()
            .filter(f"length(form) <= {DICTIONARY_MAX_FORM_LENGTH}")
            .limit(DICTIONARY_MAX_FORMS)
        )
        dictionary = stage(
            repartition_by_keys(forms, ["form"]).withColumn("_known", self._terms)
        )
        analyzer = copy(self)
        analyzer._dictionary = dictionary
        return analyzer

    def analyze(self, texts: DataFrame) -> DataFrame:
        """Return one row per retained token, with `pos`, `form` and `term`.

        Positions are assigned before stop words are removed.
        """
        forms = tokenize_lowercase(texts)
        if self._dictionary is None:
            return forms.withColumn("term", F.explode(self._terms))
        return forms.join(F.broadcast(self._dictionary), "form", "left").select(
            *forms.columns, F.explode(F.coalesce("_known", self._terms)).alias("term")
        )

    def analyze_grouped(self, texts: DataFrame, min_tasks: int = 1) -> DataFrame:
        """Like `analyze`, but partitioned so that grouping tokens by text needs no shuffle.

        Texts are shuffled before tokenization, as they are much smaller and have no hot keys.
        """
        return self.analyze(
            repartition_by_keys(texts, get_text_key_columns(texts), min_tasks)
        )

    def postings(self, texts: DataFrame) -> DataFrame:
        """Return one row per text and `term`, with its `positions` in ascending order."""
        key_cols = get_text_key_columns(texts)
        # collect_list triggers a sort, which is fast only with a high-cardinality leading key.
        # The postings of each text stay contiguous, so the key columns compress well.
        return (
            self.analyze_grouped(texts, estimate_task_count(texts, SORTED_TEXT_BYTES))
            .groupBy(
                F.xxhash64(F.struct(*key_cols)).alias("_sort_key"), *key_cols, "term"
            )
            .agg(F.sort_array(F.collect_list("pos")).alias("positions"))
            .drop("_sort_key")
        )

    def shared_postings(self, texts: DataFrame) -> DataFrame:
        """Like `postings`, but deduplicate the texts so that each is analyzed only once.

        `texts` is read twice. The postings are staged so that Spark can split skewed join
        partitions caused by a very frequent text.
        """
        # Texts shorter than a digest (most names and titles) are used directly as the join key.
        digest = F.expr(
            "IF(octet_length(text) < 32, binary(text), unhex(sha2(text, 256))) AS _digest"
        )
        postings_by_digest = stage(
            self.postings(texts.select("text").distinct().select(digest, "text"))
            .groupBy("_digest")
            .agg(F.collect_list(F.struct("term", "positions")).alias("_postings"))
        )
        key_cols = get_text_key_columns(texts)
        return (
            texts.select(*key_cols, digest)
            .join(postings_by_digest, "_digest")
            .select(*key_cols, F.inline("_postings"))
        )


def get_text_key_columns(texts: DataFrame) -> list[str]:
    return [name for name in texts.columns if name != "text"]


def melt_texts(rows: DataFrame, fields: dict[str, str], *id_cols: str) -> DataFrame:
    """Unpivot non-null values into (field, text) rows. `fields` maps field names to columns."""
    stack_args = ", ".join(f"'{field}', `{column}`" for field, column in fields.items())
    melted = rows.selectExpr(
        *id_cols, f"stack({len(fields)}, {stack_args}) AS (field, text)"
    )
    return melted.filter("text IS NOT NULL").select("field", *id_cols, "text")


def tokenize_with_positions(texts: DataFrame) -> DataFrame:
    """Return one row per raw `token`, with its position `pos` in the text."""
    return texts.select(
        *get_text_key_columns(texts), F.posexplode(tokens("text")).alias("pos", "token")
    )


def tokenize_unicode_words(texts: DataFrame) -> DataFrame:
    """Tokenize on Unicode word boundaries, returning each token's `pos`, type and offsets.

    Offsets are in UTF-16 code units. Texts are repartitioned first to avoid shuffling the tokens.
    """
    key_cols = get_text_key_columns(texts)
    cumulative_window = (
        Window.partitionBy(*key_cols)
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    utf16_length = F.length(F.regexp_replace("token", r"[^\x00-\uFFFF]", ".."))
    return (
        repartition_by_keys(texts, key_cols)
        .select(
            *key_cols, F.posexplode_outer(segment_text("text")).alias("piece", "token")
        )
        .withColumns({"token_type": token_type(F.col("token")), "units": utf16_length})
        .select(
            "*",
            (F.count("token_type").over(cumulative_window) - 1)
            .cast("int")
            .alias("pos"),
            F.sum("units").over(cumulative_window).cast("int").alias("end_offset"),
        )
        .filter("token_type IS NOT NULL")
        .withColumn("start_offset", F.col("end_offset") - F.col("units"))
        .select(*key_cols, "pos", "token", "token_type", "start_offset", "end_offset")
    )


def tokenize_lowercase(texts: DataFrame) -> DataFrame:
    """Return one row per token, with its `pos` and lowercase `form`."""
    return tokenize_with_positions(texts).selectExpr(
        "* EXCEPT (token)", "lower(token) AS form"
    )
