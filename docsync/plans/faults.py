"""Predict which documents the film catalogue's indexes will reject, without building them.

The loaders find the same errors through validation. This module joins and counts only the few
invalid links, which is far cheaper than nesting everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.operators.versions import union_all
from docsync.plans.films import FILM_CREDITS, FILM_GENRES, GENRE_FILMS, PERSON_FILMS
from docsync.plans.spec import IndexSpec, Link
from docsync.sources.catalog import Catalog


def _find_untitled_films(link: Link, catalog: Catalog) -> DataFrame:
    untitled_films = link.children(catalog).filter("title IS NULL")
    invalid_links = (
        link.rows(catalog).join(untitled_films, "child_id", "left_semi").distinct()
    )
    return invalid_links.selectExpr("id", "'film_ids.title' AS path")


def _find_movie_errors(catalog: Catalog, ids: DataFrame) -> list[DataFrame]:
    ids_with_genre = (
        FILM_GENRES.resolve(catalog).filter("name IS NOT NULL").select("id").distinct()
    )
    is_name_missing = "full_name IS NULL AND role IN ('actor', 'writer')"
    return [
        ids.join(ids_with_genre, "id", "left_anti").selectExpr("id", "'genre' AS path"),
        FILM_CREDITS.resolve(catalog)
        .filter(is_name_missing)
        .selectExpr("id", "role || 's.name' AS path"),
    ]


def _find_genre_errors(catalog: Catalog, ids: DataFrame) -> list[DataFrame]:
    return [_find_untitled_films(GENRE_FILMS, catalog)]


def _find_person_errors(catalog: Catalog, ids: DataFrame) -> list[DataFrame]:
    links_without_role = (
        PERSON_FILMS.resolve(catalog).filter("role IS NULL").select("id", "child_id")
    )
    return [
        _find_untitled_films(PERSON_FILMS, catalog),
        links_without_role.distinct().selectExpr("id", "'film_ids.role' AS path"),
    ]


_ERROR_FINDERS = {
    "movies": _find_movie_errors,
    "genre": _find_genre_errors,
    "person": _find_person_errors,
}


def find_link_errors(spec: IndexSpec, catalog: Catalog, roots: DataFrame) -> DataFrame:
    """Return (id, path, n_faults) for errors that linked rows cause in any version of `roots`."""
    ids = roots.select("id").distinct()
    errors = union_all(_ERROR_FINDERS[spec.name](catalog, ids))
    error_counts = errors.groupBy("id", "path").agg(F.expr("count(*) AS n_faults"))
    return error_counts.join(ids, "id", "left_semi")


def find_all_errors(spec: IndexSpec, catalog: Catalog) -> DataFrame:
    """Return (id, path, n_faults) for all validation errors across the root table."""
    roots = catalog[spec.root]
    roots_without_label = roots.filter(F.col(spec.root_label).isNull())
    root_errors = roots_without_label.selectExpr(
        "id", f"'{spec.model.label}' AS path", "1L AS n_faults"
    )
    return root_errors.unionByName(find_link_errors(spec, catalog, roots))
