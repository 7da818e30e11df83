"""URL filtering with explicit rules, falling back to logistic regression when no rule matches.

The model uses hashed character n-grams of the host and path. Training and scoring are DataFrame
operations, so no Python runs on executors. Scoring needs no shuffle and is unaffected by host skew.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsync.workspace import scratch_scope, stage, stage_with_metrics

NGRAM_SIZES = (3, 4, 5)
NUM_BUCKETS = 1 << 15

# The host is a stronger signal than the path.
PART_SCALES = {"host": 1.0, "path": 0.5}

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LEARNING_RATE = 0.5
_DAMPING = 1e-3
_WEIGHT_WIDTH = 7


class UrlRule(NamedTuple):
    """A rule that matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def parse_url_parts(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased `host` after the first `://`, and the `path` that follows it.

    Neither includes the query or fragment. Both are empty if the URL is null or has no `://`.
    """
    text = F.coalesce(url.cast("string"), F.lit(""))
    host = F.regexp_extract(text, _HOST_PATH_PATTERN, 1)
    return {
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": F.regexp_extract(text, _HOST_PATH_PATTERN, 2),
    }


def _hash_ngrams(part: str) -> Column:
    """Return the hash bucket of each n-gram in a URL part, salted with the part name."""
    padded = F.concat(F.lit("^"), F.col(part), F.lit("$"))
    ngrams = (
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))")) for n in NGRAM_SIZES
    )
    return F.transform(
        F.concat(*ngrams),
        lambda ngram: F.pmod(F.hash(F.lit(part), ngram), F.lit(NUM_BUCKETS)),
    )


def _ngram_feature_value(part: str) -> Column:
    """Return the per-n-gram feature value, normalized by the length of the URL part."""
    return PART_SCALES[part] / F.sqrt(len(NGRAM_SIZES) * (F.length(part) + 1.0))


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def _adagrad_step(
    features: DataFrame, model: DataFrame, num_examples: int
) -> DataFrame:
    """Return the updated `weight` and `energy` (sum of squared gradients) for each `bucket`."""
    logit = F.expr("sum(weight * value)").over(Window.partitionBy("example"))
    step = _LEARNING_RATE * F.col("slope") / (F.sqrt("energy") + _DAMPING)
    return (
        features.join(F.broadcast(model), "bucket")
        .withColumn("error", (_sigmoid(logit) - F.col("label")) / num_examples)
        .groupBy("bucket", "weight", "energy")
        .agg(F.expr("sum(error * value) AS slope"))
        .withColumn("energy", F.expr("energy + slope * slope"))
        .select("bucket", (F.col("weight") - step).alias("weight"), "energy")
    )


@dataclass(frozen=True)
class UrlClassifier:
    """Logistic regression model with `NUM_BUCKETS` feature weights followed by the bias."""

    weights: tuple[float, ...]

    @classmethod
    def train(
        cls,
        labelled_urls: DataFrame,
        url_col: str = "url",
        label_col: str = "blocked",
        max_examples: int = 10_000,
        steps: int = 20,
    ) -> UrlClassifier:
        """Fit with full-batch AdaGrad on at most `max_examples` distinct (host, path, label) rows.

        A label of true or 1 means block; unlabelled rows are ignored. With no examples, every URL
        scores 0.5. The training set is small, so each step runs in a single task. Weights are
        only collected to the driver after the final step.
        """
        parts = (
            value.alias(name) for name, value in parse_url_parts(F.col(url_col)).items()
        )
        sampled = (
            labelled_urls.select(*parts, F.col(label_col).cast("double").alias("label"))
            .dropna()
            .distinct()
            .orderBy(F.xxhash64("host", "path", "label"))
            .limit(max_examples)
        )
        feature_groups = [
            (_hash_ngrams(part), _ngram_feature_value(part)) for part in PART_SCALES
        ]
        feature_groups.append((F.lit([NUM_BUCKETS]), F.lit(1.0)))
        encoded = F.array(
            *(F.struct(b.alias("buckets"), v.alias("value")) for b, v in feature_groups)
        )
        weights = [0.0] * (NUM_BUCKETS + 1)
        with scratch_scope(labelled_urls.sparkSession):
            features, metrics = stage_with_metrics(
                sampled.withColumn("example", F.xxhash64(*sampled.columns))
                .select("example", "label", F.inline(encoded))
                .select(
                    "example", "label", "value", F.explode("buckets").alias("bucket")
                ),
                examples=F.count_if(F.col("bucket") == NUM_BUCKETS),
            )
            features = features.coalesce(1)
            model = features.selectExpr(
                "bucket", "0D AS weight", "0D AS energy"
            ).distinct()
            for _ in range(steps if metrics["examples"] else 0):
                model = stage(_adagrad_step(features, model, metrics["examples"]))
            for bucket, weight, _ in model.collect():
                weights[bucket] = weight
        return cls(tuple(weights))

    def score(self) -> Column:
        """Return the probability that a URL should be blocked, from its `host` and `path` columns."""
        # Pack the weights into one fixed-width literal; separate literals would overload the planner.
        packed_weights = F.lit(
            "".join(f"{w:+.6f}"[:_WEIGHT_WIDTH] for w in self.weights).encode()
        )

        def add_weight(acc: Column, bucket: Column) -> Column:
            digits = F.substring(
                packed_weights, bucket * _WEIGHT_WIDTH + 1, _WEIGHT_WIDTH
            )
            return acc + digits.cast("string").cast("double")

        logit = F.lit(self.weights[NUM_BUCKETS])
        for part in PART_SCALES:
            logit += _ngram_feature_value(part) * F.aggregate(
                _hash_ngrams(part), F.lit(0.0), add_weight
            )
        return _sigmoid(logit)


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Iterable[UrlRule] = (),
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Classify each URL as allowed or blocked, adding or replacing these columns:

    - `host` and `path`: as returned by `parse_url_parts`;
    - `rule`: host and path of the longest matching rule (ties broken by input order), or null;
    - `block_score`: the classifier's probability, computed from the full host and path;
    - `verdict`: the matching rule's verdict if there is one, otherwise `block` if the score
      exceeds `threshold` and `allow` if not.

    Null or malformed URLs have an empty host and path and match no rule. Rows are classified
    independently, so duplicates get the same verdict. Empty input returns an empty DataFrame.
    """
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))

    def get_matching_rule_attr(attribute: str, default: Column) -> Column:
        host, path = F.col("host"), F.col("path")
        cases = (
            F.when(rule.fits(host, path), getattr(rule, attribute))
            for rule in sorted_rules
        )
        return F.coalesce(*cases, default)

    model_verdict = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    return (
        pages.withColumns(parse_url_parts(F.col(url_col)))
        .withColumn("rule", get_matching_rule_attr("name", F.lit(None).cast("string")))
        .withColumn("block_score", classifier.score())
        .withColumn("verdict", get_matching_rule_attr("verdict", model_verdict))
    )
