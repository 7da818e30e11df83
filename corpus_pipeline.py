"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.llm.corpus import deduplicate_by_id, read_table
from docsync.llm.jaccard_join import keep_representatives, compute_similarity_classes
from docsync.llm.mixing import sample_mixture
from docsync.llm.quality import evaluate_quality, train_line_model
from docsync.llm.queries import language_mixture, training_pieces
from docsync.llm.substring_dedup import remove_repeats
from docsync.workspace import stage_outcome

# Fraction of the input tokens to sample into the mixture.
MIXTURE_SHARE = 0.6


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full record in `row` to avoid column collisions."""
    return docs.select("doc_id", "text", "lang", F.struct("*").alias("row"))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    model = train_line_model(docs, read_table(spark, sf_dir, "labels"))
    return evaluate_quality(_wrap_rows(docs), model).filter("kept").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Rows are deduplicated by id first. Rows with a null id or no words in their text are retained.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    return keep_representatives(docs, compute_similarity_classes(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages of 100 bytes or more, and recompute `n_chars`.

    Documents whose entire text is removed are dropped. Documents with no removals are unchanged,
    even if their text is null or empty. Rows are deduplicated by id.
    """
    has_removals = F.size("removed_spans") > 0
    remaining_text = F.col("kept_text")
    trimmed_row = (
        F.col("row")
        .withField("text", remaining_text)
        .withField(
            "n_chars", F.length(remaining_text).cast(docs.schema["n_chars"].dataType)
        )
    )
    original_row = F.col("row").withField("text", F.col("text"))
    is_fully_removed = F.expr(
        "exists(removed_spans, s -> s.end - s.start = octet_length(text))"
    )
    # Null out the nested text so it is not carried twice through the shuffle and sort.
    row_without_text = F.col("row").withField("text", F.lit(None).cast("string"))
    return (
        remove_repeats(_wrap_rows(docs).withColumn("row", row_without_text))
        .filter(~is_fully_removed)
        .select(F.when(has_removals, trimmed_row).otherwise(original_row).alias("row"))
        .select("row.*")
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that each language's token share follows its target weight.

    Documents are never oversampled, as that would undo the deduplication stages. Language is
    predicted from the text, so `lang` may be null. Rows with the same id are sampled together.
    """
    mixture_plan = language_mixture(_wrap_rows(docs), MIXTURE_SHARE, max_rate=1.0)
    return sample_mixture(mixture_plan).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences; see `pack_documents`."""
    return training_pieces(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory.

    An empty table passes through every stage and produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage_outcome(spark, partial(apply_stage, spark, docs, sf_dir))
    return docs
