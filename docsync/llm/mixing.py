"""Resample a corpus to target domain weights using soft domain assignments.

A naive Bayes classifier, trained from a table of labelled documents, gives each document a
posterior over the domains. Projected gradient descent then fits a nonnegative sampling rate per
document so that each domain's expected token count, sum(rate * tokens * posterior), matches its
target in the least-squares sense. Only DataFrame operations are used; no Python runs on executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.llm.corpus import sample_labelled_examples
from docsync.workspace import stage, stage_with_metrics, stage_outcome

WORD_BUCKETS = 1 << 16
SMOOTHING = 0.1

_STEPS_PER_TABLE = 10


def _hash_words_to_buckets(texts: DataFrame, key_col: str) -> DataFrame:
    """Return `key_col` and the hash `bucket` of each word. Texts with no words get null buckets."""
    words = texts.select(key_col, F.explode_outer(F.split("text", r"\s")).alias("word"))
    bucket = F.when(
        F.col("word") != "", F.pmod(F.xxhash64("word"), F.lit(WORD_BUCKETS))
    )
    return words.select(key_col, bucket.alias("bucket"))


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes on hashed words. `weights` has at most `WORD_BUCKETS` rows."""

    domains: tuple[str, ...]
    weights: DataFrame

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str,
        domains: Iterable[str],
        examples_per_domain: int = 1000,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DomainClassifier:
        """Train on at most `examples_per_domain` labelled documents for each of the `domains`.

        Null labels and labels outside `domains` are ignored. Domains whose examples contain no
        words are dropped.
        """
        domains = list(domains)
        examples = sample_labelled_examples(
            docs, labels, label_col, domains, examples_per_domain, id_col, text_col
        )
        count_cols = {domain: f"n{i}" for i, domain in enumerate(domains)}
        counts, totals = stage_with_metrics(
            _hash_words_to_buckets(examples, "label")
            .dropna()
            .groupBy("bucket")
            .agg(
                *(
                    F.count_if(F.col("label") == d).alias(name)
                    for d, name in count_cols.items()
                )
            ),
            **{name: F.sum(name) for name in count_cols.values()},
        )
        freqs = {
            d: F.col(name) / totals[name]
            for d, name in count_cols.items()
            if totals[name]
        }
        # Smooth towards the cross-domain mean so smoothing is independent of a domain's size.
        mean_freq = sum(freqs.values()) / max(len(freqs), 1)
        weights = [F.log(freq + SMOOTHING * mean_freq) for freq in freqs.values()]
        weight_cols = (weight.alias(f"w{i}") for i, weight in enumerate(weights))
        return cls(tuple(freqs), counts.select("bucket", *weight_cols))

    def posteriors(self, texts: DataFrame) -> DataFrame:
        """Compute `n_tokens` (word count) and a `posteriors` array from the `text` of each `id`.

        Log-likelihoods are divided by the square root of the word count, because words are far
        from independent.
        """
        indices = range(len(self.domains))
        doc_totals = (
            _hash_words_to_buckets(texts, "id")
            .join(F.broadcast(self.weights), "bucket", "left")
            .groupBy("id")
            .agg(
                F.count("bucket").alias("n_tokens"),
                *(F.expr(f"coalesce(sum(w{i}), 0D) AS w{i}") for i in indices),
            )
        )
        logits = [F.expr(f"w{i} / sqrt(greatest(n_tokens, 1))") for i in indices]
        odds = [F.exp(logit - F.array_max(F.array(*logits))) for logit in logits]
        return (
            doc_totals.select(
                "id", "n_tokens", F.array(*odds).cast("array<double>").alias("odds")
            )
            .withColumn("total", F.expr("aggregate(odds, 0D, (total, x) -> total + x)"))
            .selectExpr(
                "id", "n_tokens", "transform(odds, x -> x / total) AS posteriors"
            )
        )


def _fit_rates(
    docs: DataFrame,
    shares: list[float],
    budget_share: float,
    max_rate: float,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Add the `rate` that brings each domain's expected tokens closest to its share of the budget.

    The loss is the sum over domains of (expected - target)^2 / available. Measured per token, its
    gradient for a document is the posterior-weighted mean of the relative errors, and its
    curvature is at most one, so a unit step size is always safe. Each step runs one aggregation
    and collects only the domain totals. Rates are staged every few steps to truncate the lineage.
    """
    posteriors = [F.col("posteriors")[i] for i in range(len(shares))]
    docs, metrics = stage_with_metrics(
        docs.withColumn("rate", F.lit(float(min(budget_share, max_rate)))),
        **{f"d{i}": F.sum(F.col("n_tokens") * p) for i, p in enumerate(posteriors)},
    )
    available = [metrics[f"d{i}"] or 0.0 for i in range(len(shares))]
    budget = budget_share * sum(available)
    if not budget:
        return docs
    expected = [min(budget_share, max_rate) * tokens for tokens in available]
    for step in range(1, max_steps + 1):
        gradient = sum(
            posterior * ((current - share * budget) / max(tokens, 1.0))
            for posterior, current, share, tokens in zip(
                posteriors, expected, shares, available
            )
        )
        clipped_rate = F.least(
            F.greatest(F.col("rate") - gradient, F.lit(0.0)), F.lit(max_rate)
        )
        docs = docs.withColumn("rate", clipped_rate)
        if step % _STEPS_PER_TABLE == 0:
            docs = stage(docs)
        totals = docs.agg(
            *(F.sum(F.col("rate") * F.col("n_tokens") * p) for p in posteriors)
        )
        previous, expected = expected, list(totals.first())
        if math.dist(previous, expected) <= tolerance * budget:
            break
    return docs


def plan_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    budget_share: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
    tolerance: float = 1e-5,
    max_steps: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Compute per-document sampling rates so that domain token shares match `targets`.

    Tokens are words. The token budget is `budget_share` of the corpus, and each rate is capped at
    `max_rate`. Targets that are infeasible under these limits are approximated as closely as
    possible. Weights are normalized over the classifier's domains; if none of those has a positive
    weight, all documents get the same rate. Adds or replaces the columns:

    - `n_tokens`, and `posteriors`, a map from domain to probability;
    - `rate`: the expected number of copies;
    - `copies`: the rate after stochastic rounding, using a hash of `seed` and the id.

    A null or empty text has no tokens and uniform posteriors. Texts are never truncated.
    Rows with the same id, including null, are scored as one text and get the same result.
    Empty input returns an empty DataFrame.
    """
    if min(targets.values(), default=0) < 0 or budget_share < 0 or max_rate < 0:
        raise ValueError("Weights, budget_share and max_rate must not be negative")
    weights = [targets.get(domain, 0.0) for domain in classifier.domains]
    shares = [weight / sum(weights) for weight in weights] if any(weights) else []
    scored_docs = classifier.posteriors(
        docs.select(
            F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")
        )
    )
    rates = stage_outcome(
        docs.sparkSession,
        lambda: _fit_rates(
            scored_docs, shares, budget_share, max_rate, tolerance, max_steps
        ),
    )
    uniform_draw = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), rates["id"]), 11
    ) / float(1 << 53)
    domains = F.lit(list(classifier.domains)).cast("array<string>")
    output_cols: dict[str, Column] = {
        "n_tokens": rates["n_tokens"],
        "posteriors": F.map_from_arrays(domains, rates["posteriors"]),
        "rate": rates["rate"],
        "copies": F.floor(rates["rate"] + uniform_draw),
    }
    docs = docs.drop(*output_cols)
    return docs.join(rates, docs[id_col].eqNullSafe(rates["id"])).select(
        docs["*"], *(column.alias(name) for name, column in output_cols.items())
    )


def sample_mixture(mixture_plan: DataFrame) -> DataFrame:
    """Repeat each `plan_mixture` row `copies` times, with a zero-based `copy` index."""
    sampled_docs = mixture_plan.filter("copies > 0").drop("copy")
    return sampled_docs.select(
        "*", F.explode(F.expr("sequence(0, copies - 1)")).alias("copy")
    )
