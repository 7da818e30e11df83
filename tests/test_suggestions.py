"""Tests that genre suggestions are complete, deterministic and beat a majority-class baseline."""

from collections import Counter

from docsync.jobs.suggestions import suggest_missing_genres
from tests import odd_catalog
from tests.support import assert_same_rows, query, collect_rows


def read_film_labels(source_dir):
    labels_sql = """
        SELECT filmwork.id, coalesce(list(genre.id) FILTER (name IS NOT NULL), [])
        FROM filmwork LEFT JOIN genre_filmwork ON filmwork.id = filmwork_id
        LEFT JOIN genre ON genre.id = genre_id GROUP BY 1"""
    return dict(query(source_dir, labels_sql))


def is_held_out(film_id):
    return film_id.endswith(("0", "1", "2"))


def test_unlabelled_and_held_out_films_get_deterministic_suggestions(spark, source_dir):
    labels = read_film_labels(source_dir)
    train_labels = {
        label
        for film_id, genres in labels.items()
        if not is_held_out(film_id)
        for label in genres
    }
    suggestions = collect_rows(suggest_missing_genres(spark, source_dir))

    expected = [
        (film_id, bool(genres))
        for film_id, genres in labels.items()
        if not genres or is_held_out(film_id)
    ]
    assert_same_rows([row[:2] for row in suggestions], expected)
    assert all(
        genre in train_labels and 0 <= confidence <= 1
        for *_, genre, confidence in suggestions
    )
    assert_same_rows(suggest_missing_genres(spark, source_dir), suggestions)


def test_suggestions_beat_majority_class_baseline(spark, medium_dir):
    labels = read_film_labels(medium_dir)
    train_counts = Counter(
        g
        for film_id, genres in labels.items()
        if not is_held_out(film_id)
        for g in genres
    )
    most_common_genre = train_counts.most_common(1)[0][0]
    held_out = collect_rows(
        suggest_missing_genres(spark, medium_dir).filter("held_out")
    )
    hits = sum(genre in labels[film_id] for film_id, _, genre, _ in held_out)
    baseline_hits = sum(
        most_common_genre in labels[film_id] for film_id, *_ in held_out
    )
    assert (hits - baseline_hits) / len(held_out) >= 0.1


def test_suggestion_is_null_without_training_data(spark, tmp_path):
    source_dir = odd_catalog.write(
        tmp_path, {"filmwork": [("f", "T", None, None, None)]}
    )
    suggestions = suggest_missing_genres(spark, source_dir)
    assert collect_rows(suggestions) == [("f", False, None, None)]
