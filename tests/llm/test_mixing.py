"""Tests that mixtures of synthetic domains match their target proportions."""

import random

import numpy as np
import pytest

from docsync.llm import queries
from docsync.llm.mixing import DomainClassifier, sample_mixture, plan_mixture
from docsync.session import create_small_df
from tests.llm.support import documents, words
from tests.support import physical_plan, collect_rows

VOCABULARIES = {domain: words(domain, 40) for domain in ("web", "code", "law")}
TARGETS = {"web": 4, "code": 3, "law": 3, "absent": 5}
LABELS_SCHEMA = "doc_id long, domain string"


def make_domain_text(seed: int, *domains: str) -> str:
    choices = random.Random(seed).choices
    return " ".join(
        w for domain in domains for w in choices(VOCABULARIES[domain], k=1 + seed % 30)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents (70% web, 10% half code, half law) and a classifier trained on a subset."""
    doc_domains = [("web",)] * 7 + [("code",), ("law",), ("code", "law")]
    docs = documents(
        spark,
        [(n, make_domain_text(n // 10, *doc_domains[n % 10])) for n in range(4000)],
    )
    labels = [(n, doc_domains[n % 10][0]) for n in range(300) if n % 10 < 9] + [
        (9, None),
        (19, "other"),
    ]
    return docs, DomainClassifier.train(
        docs, create_small_df(spark, labels, LABELS_SCHEMA), "domain", TARGETS
    )


def extract_plan_arrays(plan_df):
    rows = collect_rows(plan_df, "n_tokens", "map_values(posteriors)", "rate", "copies")
    token_counts, posteriors, rates, copies = map(np.array, zip(*rows))
    return token_counts[:, None] * posteriors / token_counts.sum(), rates, copies


def test_expected_and_sampled_token_shares_match_targets(corpus):
    plan_df = plan_mixture(*corpus, TARGETS)
    token_shares, rates, copies = extract_plan_arrays(plan_df)
    assert corpus[1].domains == ("web", "code", "law")
    assert rates @ token_shares == pytest.approx([0.4, 0.3, 0.3], abs=1e-4)
    assert copies @ token_shares == pytest.approx([0.4, 0.3, 0.3], abs=0.02)
    assert 0 <= rates.min() < 1 < rates.max() <= 4 and (abs(copies - rates) < 1).all()
    assert (token_shares.max(axis=1) < 0.8 * token_shares.sum(axis=1)).sum() > 100
    assert (
        sample_mixture(plan_df).select("doc_id", "copy").distinct().count()
        == copies.sum()
    )
    assert not any(
        node in physical_plan(plan_df) for node in ("Python", "Arrow", "Pandas")
    )


def test_samples_at_max_rate_when_target_is_infeasible(corpus):
    plan_df = plan_mixture(
        *corpus, {"web": 1, "law": 1}, 0.8, max_rate=1, tolerance=1e-3
    )
    token_shares, rates, _ = extract_plan_arrays(plan_df)
    posteriors = token_shares / token_shares.sum(axis=1, keepdims=True)
    assert (rates @ token_shares)[0] == pytest.approx(0.4, abs=0.01)
    assert (rates[posteriors[:, 2] > 0.99] == 1).all() and (
        rates[posteriors[:, 1] > 0.99] == 0
    ).all()


def test_handles_edge_case_rows_and_conflicting_columns(spark, corpus):
    law_text = make_domain_text(9, "law")
    rows = [
        (1, None),
        (2, " \n"),
        (3, law_text),
        (3, law_text),
        (None, " ".join(words("web", 40) * 5000)),
    ]
    docs = documents(spark, rows, "id", "rate", "Copies", "bucket", "word")
    plan_df = plan_mixture(docs, corpus[1], {"web": 1, "law": 1}, tolerance=1e-2)
    actual = collect_rows(
        plan_df, "doc_id", "n_tokens", "round(posteriors.law, 1)", "id"
    )
    assert sorted(actual, key=str) == [
        (*row, "clash")
        for row in [(1, 0, 0.3), (2, 0, 0.3), *[(3, 20, 1)] * 2, (None, 200_000, 0)]
    ]
    assert plan_mixture(docs.limit(0), corpus[1], TARGETS).isEmpty()


def test_uses_uniform_sampling_rate_without_labels(spark):
    docs = documents(spark, [(1, "a b"), (2, None)])
    classifier = DomainClassifier.train(
        docs, create_small_df(spark, [], LABELS_SCHEMA), "domain", TARGETS
    )
    assert collect_rows(plan_mixture(docs, classifier, TARGETS, 0.5), "rate") == [
        (0.5,),
        (0.5,),
    ]


def test_classifies_and_mixes_languages_in_generated_corpus(spark, large_dir):
    rates = queries.mixing_rates(spark, large_dir)
    weights = queries.LANGUAGE_WEIGHTS
    (shares,) = collect_rows(
        rates, *(f"sum(rate * n_tokens * p_{lang}) / sum(n_tokens)" for lang in weights)
    )
    assert shares == pytest.approx(tuple(weights.values()), abs=1e-4)
    assert collect_rows(rates, "avg(int((p_en > 0.5) = (lang = 'en'))) > 0.97") == [
        (True,)
    ]
