"""Tests that compare stemming jobs with a brute-force reference, as they have no SQL equivalent."""

from collections import Counter, defaultdict
from math import log

import pytest

from docsync.jobs import analysis, search, streams
from tests.brute_force import ReferenceAnalyzer, porter, snowball, tokenize
from tests.support import assert_same_rows, query, collect_rows

ALL_TEXTS_SQL = """
    SELECT 'filmwork.title', id, title FROM filmwork
    UNION ALL SELECT 'filmwork.description', id, description FROM filmwork
    UNION ALL SELECT 'genre.name', id, name FROM genre
    UNION ALL SELECT 'person.full_name', id, full_name FROM person"""

LATEST_VERSIONS_SQL = """
    SELECT id, title, description FROM ({}) QUALIFY 1 = row_number() OVER (
        PARTITION BY id ORDER BY updated_at DESC NULLS LAST, change_id DESC NULLS LAST)"""


@pytest.fixture(scope="module")
def plain(source_dir):
    return ReferenceAnalyzer(source_dir)


def format_positions(positions):
    return ",".join(map(str, positions))


def build_film_postings(analyzer, films):
    return {
        (field, term, film_id): positions
        for film_id, *texts in films
        for field, text in zip(("title", "description"), texts)
        for term, positions in analyzer.postings(text).items()
    }


@pytest.mark.parametrize(
    ("job", "stem"),
    [(analysis.english_stem, porter), (analysis.russian_stem, snowball)],
)
def test_stem_tables(spark, source_dir, job, stem):
    counts = Counter(
        t.lower()
        for *_, text in query(source_dir, ALL_TEXTS_SQL)
        for t in tokenize(text)
    )
    assert_same_rows(
        job(spark, source_dir), [(term, stem(term), n) for term, n in counts.items()]
    )


def test_word_token_offsets_match_source_text(spark, source_dir):
    spans = defaultdict(list)
    for field, key, *token in sorted(
        collect_rows(analysis.unicode_word_tokens(spark, source_dir))
    ):
        spans[field, key].append(token)
    for field, key, text in query(source_dir, ALL_TEXTS_SQL):
        utf16_bytes = (text or "").encode("utf-16-le")
        prev_end = 0
        gap_bytes = b""
        for expected_pos, (pos, token, _, start, end) in enumerate(spans[field, key]):
            assert pos == expected_pos and prev_end <= start
            assert utf16_bytes[2 * start : 2 * end].decode("utf-16-le") == token
            gap_bytes = gap_bytes + utf16_bytes[2 * prev_end : 2 * start]
            prev_end = end
        skipped_text = (gap_bytes + utf16_bytes[2 * prev_end :]).decode("utf-16-le")
        assert not any(char.isalpha() or char.isdecimal() for char in skipped_text)


def test_analyze_fields(spark, source_dir, plain):
    expected = [
        (field, key, pos, term)
        for field, key, text in query(source_dir, ALL_TEXTS_SQL)
        for pos, term in plain.terms(text).items()
    ]
    assert_same_rows(analysis.analyze_fields(spark, source_dir), expected)


def test_term_dictionary(spark, source_dir, plain):
    doc_ids = defaultdict(set)
    form_counts = defaultdict(Counter)
    for field, key, text in query(source_dir, ALL_TEXTS_SQL):
        for form in map(str.lower, tokenize(text)):
            if (term := plain.term(form)) is not None:
                doc_ids[field, term].add(key)
                form_counts[field, term][form] += 1
    expected = [
        (
            *entry,
            len(doc_ids[entry]),
            counts.total(),
            len(counts),
            max(sorted(counts), key=counts.get),
        )
        for entry, counts in form_counts.items()
    ]
    assert_same_rows(analysis.term_dictionary(spark, source_dir), expected)


def test_stream_term_counts(spark, source_dir, plain):
    frequencies = defaultdict(list)
    latest_films = query(
        source_dir, LATEST_VERSIONS_SQL.format("FROM filmwork_changes")
    )
    for (field, term, _), positions in build_film_postings(plain, latest_films).items():
        frequencies[field, term].append(len(positions))
    expected = [(*key, len(counts), sum(counts)) for key, counts in frequencies.items()]
    assert_same_rows(streams.stream_term_counts(spark, source_dir), expected)


def test_ranked_search(spark, source_dir, plain):
    descriptions = query(source_dir, "SELECT id, description FROM filmwork")
    term_freqs = {
        film_id: tf
        for film_id, text in descriptions
        if (tf := Counter(plain.terms(text).values()))
    }
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
    avg_doc_length = sum(tf.total() for tf in term_freqs.values()) / len(term_freqs)

    def compute_bm25(tf, query_terms):
        return sum(
            log(1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            * (
                2.2
                * tf[term]
                / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length))
            )
            for term in query_terms
        )

    expected = []
    for genre_id, text in query(source_dir, "SELECT id, description FROM genre"):
        terms = set(plain.terms(text).values())
        matches = [
            (film_id, compute_bm25(tf, terms))
            for film_id, tf in term_freqs.items()
            if terms & set(tf)
        ]
        matches.sort(key=lambda match: (-round(match[1], 6), match[0]))
        expected += [
            (genre_id, rank, *match) for rank, match in enumerate(matches[:10], start=1)
        ]
    assert expected
    assert_same_rows(search.ranked_search(spark, source_dir), expected)


def test_phrase_search(spark, source_dir, plain):
    postings = defaultdict(set)
    for film_id, text in query(source_dir, "SELECT id, description FROM filmwork"):
        for pos, term in plain.terms(text).items():
            postings[term].add((film_id, pos))
    mentions = defaultdict(list)
    for person_id, name in query(source_dir, "SELECT id, full_name FROM person"):
        if len(name_terms := plain.terms(name)) > 1:
            first_pos = min(name_terms)
            for film_id, pos in postings[name_terms[first_pos]]:
                if all(
                    (film_id, pos + n - first_pos) in postings[term]
                    for n, term in name_terms.items()
                ):
                    mentions[person_id, film_id].append(pos)
    credits = set(
        query(source_dir, "SELECT person_id, filmwork_id FROM person_filmwork")
    )
    expected = [
        (*pair, len(positions), min(positions), pair in credits)
        for pair, positions in mentions.items()
    ]
    assert expected
    assert_same_rows(search.phrase_search(spark, source_dir), expected)
