"""Check quality metrics and the CRF against brute-force references, and predictions against labels."""

import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from docsync.llm import queries
from docsync.llm.corpus import read_table
from docsync.llm.crf import ChainCrf
from docsync.llm.quality import UNTRAINED_MODEL, evaluate_quality, train_line_model
from docsync.session import create_small_df
from tests.llm.support import documents, make_text, words
from tests.support import assert_same_rows, physical_plan, collect_rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text: str | None) -> tuple:
    text = text or ""
    tokens = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(tokens[n : n + 5]) for n in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens),
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    five_gram = "a b c d e"
    texts = [
        None,
        "",
        " \n\n\t",
        "a\u00a0b\x0bc\x1cd\u2028e 🎬\0",
        "x\nx\nx \n\n\nx\r\nx",
        "#<a>|",
    ]
    texts += [
        "go " * 6,
        "go " * 5,
        five_gram,
        five_gram,
        f"{five_gram}\n{five_gram}",
        make_text("long", 200_000),
    ]
    texts += [f"{five_gram} {make_text(1, size)} {five_gram}" for size in (39, 40)]
    docs = documents(
        spark, [(None, text) for text in texts], "kept", "N_WORDS", "features"
    )
    quality_df = evaluate_quality(docs, UNTRAINED_MODEL)
    assert_same_rows(
        quality_df.select("text", *METRIC_COLUMNS),
        [(t, *brute_force(t)) for t in texts],
    )
    assert quality_df.filter("kept AND base_failed").isEmpty()


def test_filters_documents_by_content_line_ratio(spark):
    menu = "Home | News | Shop | Contact"
    notice = "Copyright 2020. All rights reserved."
    texts = [
        f"{menu}\n\n{make_text(1, 60)}\nYes.\n{make_text(2, 40)}\n{notice}",
        "\n".join(
            [" | ".join(words(3, 40)), make_text(4, 8), " | ".join(words(5, 30))]
        ),
        " ".join(word for word in words(6, 30) for _ in range(2)),
        " ".join(words(7, 80)),
    ]
    quality_df = evaluate_quality(documents(spark, enumerate(texts)), UNTRAINED_MODEL)
    assert sorted(
        collect_rows(quality_df, "doc_id", "boilerplate_lines", "base_failed", "kept")
    ) == [
        (0, [0, 5], False, True),
        (1, [0, 2], False, False),
        (2, [0], False, False),
        (3, [], False, True),
    ]


def test_empty_training_data_returns_untrained_model(spark):
    docs = documents(spark, [])
    model = train_line_model(
        docs, create_small_df(spark, [(1, None)], "doc_id long, quality int")
    )
    assert model is UNTRAINED_MODEL and evaluate_quality(docs, model).isEmpty()


def test_predictions_match_held_out_labels(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = train_line_model(docs, labels.filter("doc_id % 2 = 0"))
    assert not np.allclose(model.weights, UNTRAINED_MODEL.weights)
    held_out_df = evaluate_quality(docs, model).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion = Counter(
        collect_rows(held_out_df.filter("NOT base_failed"), "quality", "kept")
    )
    assert confusion[1, True] >= 50 * confusion[1, False]
    assert confusion[0, False] > 10 * confusion[0, True]


def test_quality_report_matches_brute_force_without_shuffle(spark, small_dir):
    texts = collect_rows(read_table(spark, small_dir, "documents"), "doc_id", "text")
    report = queries.quality_verdicts(spark, small_dir)
    assert_same_rows(
        report.select("doc_id", *METRIC_COLUMNS),
        [(n, *brute_force(t)) for n, t in texts],
    )
    assert "Exchange" not in physical_plan(report)


@pytest.mark.parametrize("seed", range(10))
def test_crf_decoding_and_marginals_match_brute_force(seed):
    normal = np.random.default_rng(seed).normal
    model = ChainCrf(normal(size=3), 2 * normal(size=(2, 2)))
    features = normal(size=(7, 3))
    labellings = np.array(list(product((0, 1), repeat=7)))
    scores = labellings @ features @ model.weights
    scores += [
        sum(model.transitions[pair] for pair in pairwise(labels))
        for labels in labellings
    ]
    assert (
        model.decode(features, np.array([0, 0, 7])) == labellings[scores.argmax()]
    ).all()
    marginals, transition_counts = model.expectations(features, np.arange(7))
    assert marginals == pytest.approx(
        np.exp(scores) @ labellings / np.exp(scores).sum()
    )
    assert transition_counts.sum() == pytest.approx(6)


def test_crf_training_learns_label_transitions():
    labels = np.arange(4000) // 20 % 2 == 1
    features = (2.0 * labels - 1 + np.random.default_rng(0).normal(0, 1.5, 4000))[
        :, None
    ]
    offsets = np.array([0, 4000])
    initial_model = ChainCrf(np.zeros(1), np.zeros((2, 2)))
    decoded = initial_model.fit(features, offsets, labels, stiffness=1).decode(
        features, offsets
    )
    assert (
        (decoded == labels).mean()
        > 0.88
        > 0.78
        > ((features[:, 0] > 0) == labels).mean()
    )
