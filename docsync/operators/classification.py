"""Text classification with a sparse naive Bayes model.

A word contributes to a label only if it occurs with that label significantly more often than
expected by chance, which prunes the long tail of rare words. The model is a table and prediction
is a join, so neither the vocabulary nor the label set has to fit in memory.

Each input row has an `id` and `words`, an array of the text's distinct words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsync.workspace import stage, stage_with_metrics

# Feature selection: a word's count must exceed its expected count by this many standard
# deviations and by this factor. The lift threshold excludes common, weakly associated words.
MIN_DEVIATIONS = 2.0
MIN_LIFT = 1.25


@dataclass(frozen=True)
class WordModel:
    """Naive Bayes model with `priors` (label, prior) and `evidence` (word, label, weight)."""

    priors: DataFrame
    evidence: DataFrame
    commonest_label: str | None

    @classmethod
    def train(cls, texts: DataFrame) -> WordModel:
        """Train on texts that also have a `labels` column, an array of distinct labels."""
        examples = texts.selectExpr("explode(labels) AS label", "words")
        label_counts, metrics = stage_with_metrics(
            examples.groupBy("label").agg(
                F.expr("count(*) AS texts"), F.expr("sum(array_size(words)) AS words")
            ),
            texts=F.expr("greatest(sum(texts), 1)"),
            words=F.expr("greatest(sum(words), 1)"),
            commonest=F.expr("min(struct(-texts, label)).label"),
        )
        word_count = F.sum("count").over(Window.partitionBy("word"))
        # Decimal sums are order-independent, which keeps scores deterministic across runs.
        weight = F.expr("ln((count + 1) / (expected + 1))").cast("decimal(8,5)")
        evidence = stage(
            examples.selectExpr("label", "explode(words) AS word")
            .groupBy("word", "label")
            .count()
            .join(label_counts, "label")
            .withColumn("expected", word_count / metrics["words"] * F.col("words"))
            .filter(f"count - expected > {MIN_DEVIATIONS} * sqrt(expected + 0.5)")
            .filter(f"count > {MIN_LIFT} * expected")
            .select("word", "label", weight.alias("weight"))
        )
        priors = label_counts.select(
            "label", (F.col("texts") / metrics["texts"]).alias("prior")
        )
        return cls(priors, evidence, metrics["commonest"])

    def predict(self, texts: DataFrame) -> DataFrame:
        """Return (id, label, confidence) per text, or no rows if the training set was empty."""
        # Only the most frequent label can win without evidence, so always add it as a candidate.
        fallback = texts.select(
            "id", F.lit(self.commonest_label).cast("string").alias("label")
        )
        scores = (
            texts.selectExpr("id", "explode(words) AS word")
            .join(self.evidence, "word")
            .unionByName(fallback, allowMissingColumns=True)
            .groupBy("id", "label")
            .agg(F.expr("coalesce(double(sum(weight)), 0) AS weight"))
            .join(self.priors, "label")
            .withColumn("score", F.expr("ln(prior) + weight"))
            .withColumn("best", F.max("score").over(Window.partitionBy("id")))
        )
        unscored_mass_sql = "greatest(0, 1 - sum(prior)) * exp(-max(best))"
        return scores.groupBy("id").agg(
            F.expr("min(IF(score = best, label, NULL)) AS label"),
            F.expr(
                f"round(1 / (sum(exp(score - best)) + {unscored_mass_sql}), 6) AS confidence"
            ),
        )
