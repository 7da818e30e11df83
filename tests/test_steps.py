"""Tests for individual load steps against hand-computed expected rows."""

from docsync.jobs import steps
from tests.support import assert_same_rows


def test_pivot_roles_returns_null_for_role_without_people(spark, odd_dir):
    assert_same_rows(
        steps.pivot_roles(spark, odd_dir).filter("id IN ('f2', 'f3', 'f4', 'n1')"),
        [
            ("f2", None, None, "p6:"),
            ("f3", None, None, "p2:Bob Ray, Jr."),
            ("f4", "p5:E|F", "p7:", "p7:"),
            ("n1", "p1:Ann Lee", None, None),
        ],
    )


def test_unpack_pairs_returns_no_rows_for_empty_list(spark, odd_dir):
    assert_same_rows(
        steps.unpack_pairs(spark, odd_dir).filter("row_id IN (1, 3, 7)"),
        [
            (1, "actors", 0, "1", "A, Jr."),
            (1, "actors", 1, "2", "B"),
            (3, "actors", 0, "5", "E"),
            (3, "actors", 1, "F", None),
        ],
    )


def test_project_rename_maps_columns_to_document_fields(spark, odd_dir):
    renamed_df = steps.project_rename(spark, odd_dir).filter("id IN ('f9', 'g4', 'p1')")
    assert_same_rows(
        renamed_df.select("index_name", "title", "name", "fullname", "imdb_rating"),
        [
            ("movies", "Nameless | cast", None, None, 0.0),
            ("genre", None, "Noir", None, None),
            ("person", None, None, "Ann Lee", None),
        ],
    )
