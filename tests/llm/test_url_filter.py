"""Check URL rules against expected verdicts, and the classifier on held-out synthetic URLs."""

import random

import pytest

from docsync.llm.queries import URL_RULES
from docsync.llm.url_filter import UrlClassifier, classify_urls
from docsync.session import create_small_df
from tests.llm.support import add_conflicting_columns, words
from tests.support import assert_same_rows, physical_plan, collect_rows

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed: int) -> list[tuple[str, bool]]:
    choice, urls = random.Random(seed).choice, []
    for n, (site, page) in enumerate(
        zip(words(seed, 300), words(-seed, 300), strict=True)
    ):
        if n % 4 == 1:
            site += choice(["casino", "-poker", "pills"])
        if n % 4 == 2:
            page = f"free-jackpot/{page}"
        urls.append((f"https://{site}.example/{page}?{n}", n % 4 in (1, 2)))
    return urls


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [*generate_labelled_urls(1), (None, False), ("https://a.example/", None)]
    return UrlClassifier.train(
        add_conflicting_columns(
            create_small_df(spark, rows, LABELLED_URLS_SCHEMA), "host", "label"
        )
    )


def test_classifies_held_out_urls_by_host_and_path(spark, classifier):
    classified_df = classify_urls(
        create_small_df(spark, generate_labelled_urls(2), LABELLED_URLS_SCHEMA),
        classifier,
    )
    outcomes = collect_rows(classified_df, "blocked = (verdict = 'block')")
    assert outcomes.count((True,)) >= 0.97 * len(outcomes)


def test_longest_matching_rule_applies_and_edge_case_urls_match_none(spark):
    long_path = "/" + "é" * 300_000
    expected = {
        "http://A.Example.COM/en/X?q#f": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://net/fr/a://b/\nc": ("net", "/fr/a://b/\nc", "net/fr/", "block"),
        "http://a.net/es": ("a.net", "/es", None, "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "://Éa.net:80/es/": ("Éa.net:80", "/es/", None, "allow"),
        f"http://a.org{long_path}": ("a.org", long_path, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    untrained = UrlClassifier.train(create_small_df(spark, [], LABELLED_URLS_SCHEMA))
    pages = create_small_df(spark, [(url,) for url in expected] * 2, "url string")
    classified_df = classify_urls(
        add_conflicting_columns(pages, "host", "rule", "verdict"), untrained, URL_RULES
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict", "block_score"),
        [(url, *verdict, 0.5) for url, verdict in expected.items()] * 2,
    )
    assert classify_urls(pages.limit(0), untrained, URL_RULES).isEmpty()


def test_rule_overrides_classifier_without_udf_or_shuffle(spark, classifier):
    pages = spark.range(2).selectExpr(
        "'http://pokercasino.' || if(id = 0, 'com/', 'org/') AS url"
    )
    classified_df = classify_urls(pages, classifier, URL_RULES)
    assert collect_rows(classified_df, "verdict") == [("allow",), ("block",)]
    assert not any(
        node in physical_plan(classified_df) for node in ("Python", "Arrow", "Exchange")
    )
