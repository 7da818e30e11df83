"""Toxicity scoring for deobfuscated text.

Each text is first normalized by `deobfuscation`. Its terms (`cues` in the model) are its words and
their byte prefixes, so unseen variants of a known insult still match. Training selects terms that
are strongly associated with toxic texts and fits a logistic regression with nonnegative weights,
so padding an insult with benign words cannot lower the score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.llm.batches import Columns, add_columns, iter_chunks, map_batches
from docsync.llm.corpus import sample_labelled_examples
from docsync.llm.deobfuscation import CharacterModel, is_letter, deobfuscate_texts
from docsync.llm.words import TokenizedTexts
from docsync.workspace import scratch_scope, stage_with_metrics

STEM_BYTE_LENGTHS = range(3, 9)
MIN_G_STATISTIC = 14.0
MIN_LIFT = 8.0

_REGULARIZATION_STRENGTH = 1.0
_FIT_ITERATIONS = 30
_DEFAULT_TOXIC_RATE = 0.05

# Augment each example by dropping every other word, so the model learns to flag a single insult.
_ALL_WORDS = slice(0, None, 1)
_WORD_SLICES = (_ALL_WORDS, slice(0, None, 2), slice(1, None, 2))

CooMatrix = tuple[np.ndarray, np.ndarray, np.ndarray]


def _words(texts: pa.Array) -> TokenizedTexts:
    non_ascii_separators = r"[^\x00-\x7f\pL\pM]"
    return TokenizedTexts(
        pc.replace_substring_regex(texts, non_ascii_separators, " "), is_letter
    )


def _iter_term_forms(words: TokenizedTexts) -> Iterator[pa.Array]:
    """Yield the vocabulary's stems of each length (null for shorter words), then the full words."""
    vocabulary = words.vocabulary.cast(pa.binary())
    lengths = pc.binary_length(vocabulary)
    for size in STEM_BYTE_LENGTHS:
        yield pc.if_else(
            pc.greater_equal(lengths, size), pc.binary_slice(vocabulary, 0, size), None
        )
    yield pc.binary_join_element_wise(vocabulary, b"", b" ")


def _count_occurrences(
    words: TokenizedTexts, vocab_term_ids: pa.Array, word_slice: slice = _ALL_WORDS
) -> CooMatrix:
    """Return text indices, term ids and counts, given each vocabulary entry's term id or null."""
    term_ids = words.each(vocab_term_ids.fill_null(-1))
    matches = np.flatnonzero(term_ids >= 0)
    rows = np.searchsorted(words.offsets, matches, "right") - 1
    in_slice = (matches - words.offsets[rows]) % word_slice.step == word_slice.start
    pairs, counts = np.unique(
        (rows << 32 | term_ids[matches])[in_slice], return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _build_feature_matrix(
    words: TokenizedTexts, cues: pa.Array, word_slice: slice = _ALL_WORDS
) -> CooMatrix:
    """Build a sparse document-term matrix of log-scaled counts in COO format."""
    matrices = [
        _count_occurrences(words, pc.index_in(forms, cues), word_slice)
        for forms in _iter_term_forms(words)
    ]
    rows, term_ids, counts = map(np.concatenate, zip(*matrices, strict=True))
    return rows, term_ids, np.log2(1 + counts)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for examples in iter_chunks(batches, "text"):
        words = _words(examples["text"])
        labels = examples["label"].to_numpy()
        for forms in _iter_term_forms(words):
            encoded = forms.dictionary_encode()
            rows, term_ids, _ = _count_occurrences(words, encoded.indices)
            count = partial(np.bincount, minlength=len(encoded.dictionary))
            toxic_counts = count(term_ids[labels[rows] == 1])
            yield {
                "cue": encoded.dictionary,
                "toxic": toxic_counts,
                "clean": count(term_ids) - toxic_counts,
            }


def _extract_features(
    cues: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for examples in iter_chunks(batches, "text"):
        words = _words(examples["text"])
        ids, labels = (examples[name].to_numpy() for name in ("example", "label"))
        for i, word_slice in enumerate(_WORD_SLICES):
            rows, term_ids, values = _build_feature_matrix(words, cues, word_slice)
            yield {
                "example": ids[rows] ^ i,
                "label": labels[rows],
                "cue": term_ids,
                "value": values,
            }


def _select_toxic_terms(
    examples: DataFrame, num_toxic: int, num_clean: int, max_terms: int
) -> pa.Array:
    """Select terms that are much more frequent in toxic examples and significant under a G-test."""

    def g_test_component(column: str, class_rate: float) -> Column:
        expected = (F.col("toxic") + F.col("clean")) * class_rate
        return F.coalesce(
            2 * F.col(column) * F.log(F.col(column) / expected), F.lit(0.0)
        )

    toxic_rate = num_toxic / (num_toxic + num_clean)
    top_terms = (
        map_batches(examples, _count_terms, "cue binary, toxic long, clean long")
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(F.col("toxic") / num_toxic >= MIN_LIFT * F.col("clean") / num_clean)
        .withColumn(
            "evidence",
            g_test_component("toxic", toxic_rate)
            + g_test_component("clean", 1 - toxic_rate),
        )
        .filter(F.col("evidence") >= MIN_G_STATISTIC)
        .orderBy(F.desc("evidence"), "cue")
        .limit(max_terms)
    )
    return pa.array([bytes(row.cue) for row in top_terms.collect()], pa.binary())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    features: pa.Table, num_terms: int, num_toxic: int, num_clean: int
) -> tuple[np.ndarray, float]:
    """Fit nonnegative term weights and a bias using cyclic coordinate descent.

    Examples with no terms have identical features, so they collapse to one weighted row per class.
    """
    example_ids, entry_labels, term_ids, entry_values = (
        features[name].to_numpy() for name in ("example", "label", "cue", "value")
    )
    _, first_indices, entry_rows = np.unique(
        example_ids, return_index=True, return_inverse=True
    )
    matched_labels = entry_labels[first_indices]
    labels = np.append(matched_labels, [1, 0])
    unmatched_counts = len(_WORD_SLICES) * np.array([num_toxic, num_clean]) - [
        matched_labels.sum(),
        (1 - matched_labels).sum(),
    ]
    sample_weights = np.append(np.ones(len(matched_labels)), unmatched_counts)
    indices_by_term = np.split(
        np.argsort(term_ids, kind="stable"),
        np.cumsum(np.bincount(term_ids, minlength=num_terms)),
    )
    columns = [
        (entry_rows[indices], entry_values[indices], 0.0)
        for indices in indices_by_term[:num_terms]
    ]
    columns.append((np.arange(len(labels)), np.ones(len(labels)), -np.inf))

    weights = np.zeros(num_terms + 1)
    logits = np.full(len(labels), math.log(num_toxic / num_clean))
    weights[-1] = logits[0]
    for _ in range(_FIT_ITERATIONS):
        for i, (rows, values, lower_bound) in enumerate(columns):
            probs = _sigmoid(logits[rows])
            weighted_values = sample_weights[rows] * values
            gradient = (
                weighted_values @ (labels[rows] - probs)
                - _REGULARIZATION_STRENGTH * weights[i]
            )
            curvature = (
                weighted_values @ (values * probs * (1 - probs))
                + _REGULARIZATION_STRENGTH
            )
            step = max(min(gradient / curvature, 1.0), -1.0, lower_bound - weights[i])
            weights[i] += step
            logits[rows] += step * values
    return weights[:-1], float(weights[-1])


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier with a character model for deobfuscation and term weights for scoring."""

    characters: CharacterModel
    cues: pa.Array
    weights: np.ndarray
    bias: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        examples_per_label: int = 5000,
        max_terms: int = 2000,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> ToxicityModel:
        """Train the character model on all documents and the classifier on the labelled ones.

        `labels` marks documents as toxic (1) or clean (0); other rows are ignored. The classifier
        is fitted on a deduplicated sample of at most `examples_per_label` texts per class and uses
        at most `max_terms` terms. If either class has no examples, every text gets a low score.
        """
        char_model = CharacterModel.train(docs, text_col)
        sampled = sample_labelled_examples(
            docs, labels, label_col, (0, 1), examples_per_label, id_col, text_col
        )
        deobfuscated = deobfuscate_texts(
            sampled.select("text", "label").distinct(), char_model
        ).selectExpr(
            "xxhash64(text, label) AS example",
            "int(label) AS label",
            "restored_text AS text",
        )
        with scratch_scope(docs.sparkSession):
            examples, metrics = stage_with_metrics(
                deobfuscated, toxic=F.count_if(F.col("label") == 1)
            )
            num_toxic = metrics["toxic"]
            num_clean = metrics["rows"] - metrics["toxic"]
            if not num_toxic or not num_clean:
                bias = math.log(_DEFAULT_TOXIC_RATE / (1 - _DEFAULT_TOXIC_RATE))
                return cls(char_model, pa.array([], pa.binary()), np.zeros(0), bias)
            terms = _select_toxic_terms(examples, num_toxic, num_clean, max_terms)
            schema = "example long, label int, cue int, value double"
            features = map_batches(
                examples, partial(_extract_features, terms), schema
            ).toArrow()
        sorted_features = features.sort_by(
            [("example", "ascending"), ("cue", "ascending")]
        )
        weights, bias = _fit_logistic_regression(
            sorted_features, len(terms), num_toxic, num_clean
        )

        # The classes may be downsampled at different rates, so correct the bias to the true prior.
        class_counts = labels.select(
            *(F.count_if(F.col(label_col) == label) for label in (1, 0))
        ).first()
        toxic_factor, clean_factor = (
            max(count / examples_per_label, 1) for count in class_counts
        )
        return cls(
            char_model, terms, weights, bias + math.log(toxic_factor / clean_factor)
        )

    def _score(self, texts: pa.Array) -> Columns:
        rows, term_ids, values = _build_feature_matrix(
            _words(self.characters.restore(texts)), self.cues
        )
        logits = (
            np.bincount(rows, self.weights[term_ids] * values, len(texts)) + self.bias
        )
        return {"score": _sigmoid(logits)}

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace `score`, the probability that the full text is toxic, without a shuffle.

        The score depends only on the text, so duplicate texts score the same and nulls in other
        columns have no effect. Null or empty texts get the minimum score, the same as a text with
        no matching terms. Empty input returns an empty DataFrame.
        """
        return add_columns(docs, text_col, self._score, "score double")
