"""Tests for the Jaccard join and its similarity classes against a brute-force reference."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest

from docsync.llm import jaccard_join, queries
from docsync.llm.components import find_component_roots
from docsync.llm.corpus import read_table
from docsync.llm.jaccard_join import keep_representatives, compute_similarity_classes
from docsync.llm.minhash import Banding
from docsync.session import create_small_df
from tests.llm.support import documents, make_text, words
from tests.support import assert_same_rows, collect_rows


def brute_force(texts: dict[int, str | None]) -> list[tuple[int, int, int]]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingles[doc_id] = {
            tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))
        }
    link_counts, classes = dict.fromkeys(texts, 0), {
        doc_id: {doc_id} for doc_id in texts
    }
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 5 * overlap >= 4 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            if classes[a] is not classes[b]:
                classes |= dict.fromkeys(merged := classes[a] | classes[b], merged)
    return [(doc_id, min(classes[doc_id]), link_counts[doc_id]) for doc_id in texts]


def apply_random_edits(tokens: list[str], seed: int, num_edits: int) -> str:
    edited, rng = list(tokens), random.Random(seed)
    for pos in rng.sample(range(len(tokens)), num_edits):
        edited[pos] = f"edit{seed}"
    return " ".join(edited)


@pytest.mark.parametrize("block_weight", [500_000, 20_000, 5_000])
def test_links_and_classes_match_brute_force_across_block_weights(spark, block_weight):
    base_words = words("base", 200)
    chain_words = words("chain", 400)
    long_doc_words = words("long", 60_000)
    texts = [apply_random_edits(base_words, n, n % 5) for n in range(240)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [f"{make_text('common', 60)} {make_text(n, 5 + n)}" for n in range(40)]
    texts += [" ".join(words("exactly four fifths", size)) for size in (104, 84, 83)]
    texts += [
        " ".join(long_doc_words),
        apply_random_edits(long_doc_words, 1, 50),
        " ".join(long_doc_words[:30_000] + words(2, 30_000)),
    ]
    texts += [
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS",
        "words two",
        make_text("alone", 50),
    ]
    ids = random.Random(1).sample(range(-1000, 1000), len(texts))
    corpus = dict(zip(ids, texts, strict=True))
    actual = compute_similarity_classes(
        documents(spark, corpus.items()), block_weight=block_weight
    )
    assert_same_rows(actual, brute_force(corpus))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    text = make_text("copy", 30)
    rows = [(1, text), (1, text), (2, text), (2, None), (None, text), (3, None)]
    docs = documents(spark, rows, "id", "class_id", "digest", "block", "n_links")
    classes = compute_similarity_classes(docs)
    assert_same_rows(classes, [(1, 1, 1), (2, 1, 1), (3, 3, 0)])
    assert_same_rows(
        keep_representatives(docs, classes).select("doc_id"),
        [(1,), (1,), (None,), (3,)],
    )
    assert compute_similarity_classes(documents(spark, [])).isEmpty()


def test_classes_match_brute_force_on_generated_corpus(spark, small_dir):
    texts = dict(
        collect_rows(read_table(spark, small_dir, "documents"), "doc_id", "text")
    )
    assert_same_rows(
        queries.near_duplicate_classes(spark, small_dir), brute_force(texts)
    )


def test_banding_meets_theoretical_and_empirical_recall():
    assert Banding.for_recall(0.8, 0.99999, 512) == Banding(bands=63, rows=8)
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.99999, 8)

    banding = Banding.for_recall(0.8, 0.9, 64)
    unions = np.random.default_rng(0).integers(2**64, size=(3000, 100), dtype=np.uint64)
    left, right = (
        banding.band_hashes(list(sets)) for sets in (unions[:, :90], unions[:, 10:])
    )
    assert (left == right).any(axis=1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.02
    )


def test_finds_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(2).sample(range(60), 60)
    edges = [*pairwise(chain), *((5000, n) for n in range(1000, 1300)), (7000, 7000)]
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 1000) for n in (*range(1001, 1300), 5000)
    ]
    assert_same_rows(
        find_component_roots(create_small_df(spark, edges, "a long, b long")), expected
    )


def test_counts_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    base_words = words("base", 200)
    visit_counts = []
    original_visits = jaccard_join._visits

    def spy_visits(*args):
        visits = original_visits(*args)
        visit_counts.append(visits.count())
        return visits

    monkeypatch.setattr(jaccard_join, "_visits", spy_visits)
    rows = [
        (n, apply_random_edits(base_words, n, 1) if n % 3 == 0 else make_text(n, 30))
        for n in range(9000)
    ]
    actual = compute_similarity_classes(documents(spark, rows), block_weight=50_000)
    assert_same_rows(
        actual, [(n, 0, 2999) if n % 3 == 0 else (n, n, 0) for n in range(9000)]
    )
    assert visit_counts == [0]
