"""The film catalogue's three indexes: movies, genre and person."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.functions.ids import unpack_id
from docsync.functions.lists import join_items, null_if_empty
from docsync.model import Field, Kind, Model, records
from docsync.operators.nesting import (
    MAX_RECORDS_PER_PART,
    attach_lists,
    nest_in_parts,
    pivot_lists,
    record,
    join_children_by_parent,
    collect_sorted_list,
)
from docsync.plans.spec import IndexSpec, Link
from docsync.sources.catalog import Catalog

ID_FIELD = Field("id", Kind.KEYWORD, required=True)
NAME_FIELD = Field("name", Kind.TEXT, required=True)
TITLE_FIELD = Field("title", Kind.TEXT, required=True)
RATING_FIELD = Field("imdb_rating", Kind.FLOAT)

MOVIE_MODEL = Model(
    index="movies",
    label="title",
    fields=(
        ID_FIELD,
        Field("imdb_rating", Kind.FLOAT, required=True),
        Field("genre", Kind.KEYWORD, required=True, repeated=True),
        Field("title", Kind.TEXT, required=True, raw=True),
        Field("description", Kind.TEXT),
        Field("director", Kind.TEXT),
        Field("actors_names", Kind.TEXT, repeated=True),
        Field("writers_names", Kind.TEXT, repeated=True),
        records("actors", ID_FIELD, NAME_FIELD),
        records("writers", ID_FIELD, NAME_FIELD),
    ),
)
WIDE_MOVIE_MODEL = MOVIE_MODEL.widened(
    "movies_v2",
    records("directors", ID_FIELD, NAME_FIELD),
    records("genres", ID_FIELD, NAME_FIELD),
)
GENRE_MODEL = Model(
    index="genre",
    label="name",
    fields=(
        ID_FIELD,
        NAME_FIELD,
        Field("description", Kind.KEYWORD),
        records("film_ids", ID_FIELD, TITLE_FIELD, RATING_FIELD),
    ),
)
PERSON_MODEL = Model(
    index="person",
    label="fullname",
    fields=(
        ID_FIELD,
        Field("fullname", Kind.TEXT, required=True),
        records(
            "film_ids",
            ID_FIELD,
            TITLE_FIELD,
            RATING_FIELD,
            Field("role", Kind.KEYWORD, required=True),
        ),
    ),
)

# Roles included in movie documents. Person documents include every role.
MOVIE_ROLES = ("actor", "writer", "director")

FILM_GENRES = Link("genre_filmwork", "filmwork_id", "genre", "genre_id")
FILM_CREDITS = Link("person_filmwork", "filmwork_id", "person", "person_id")
FILM_PEOPLE = replace(FILM_CREDITS, where=f"role IN {MOVIE_ROLES}")
GENRE_FILMS = Link("genre_filmwork", "genre_id", "filmwork", "filmwork_id")
PERSON_FILMS = Link("person_filmwork", "person_id", "filmwork", "filmwork_id")

# Source column -> document field, where the names differ.
FIELD_NAMES = {"rating": "imdb_rating", "full_name": "fullname"}

# Nested record field -> source column in the resolved link.
PERSON_RECORD = {"id": "child_id", "name": "full_name"}
FILM_RECORD = {"id": "child_id", "title": "title", "imdb_rating": "rating"}
CREDIT_RECORD = {**FILM_RECORD, "role": "role"}

# A null rating defaults to 0 in movie documents but stays null in genre and person documents.
MOVIE_RATING_SQL = "coalesce(rating, 0D) AS imdb_rating"


def _genres_by_packed_id(catalog: Catalog) -> DataFrame:
    genres = join_children_by_parent(
        FILM_GENRES.rows(catalog), FILM_GENRES.children(catalog)
    )
    return genres.groupBy("id").agg(collect_sorted_list("name").alias("genre"))


def _roles_by_packed_id(catalog: Catalog) -> DataFrame:
    credits = join_children_by_parent(
        FILM_PEOPLE.rows(catalog), FILM_PEOPLE.children(catalog)
    )
    return pivot_lists(credits, "id", "role", MOVIE_ROLES, record(PERSON_RECORD))


def _select_people_fields(roles: DataFrame) -> DataFrame:
    return roles.select(
        "id",
        join_items("director.name").alias("director"),
        F.expr(
            "IF(array_size(actor) > 0, array_compact(actor.name), NULL) AS actors_names"
        ),
        F.expr(
            "IF(array_size(writer) > 0, array_compact(writer.name), NULL) AS writers_names"
        ),
        null_if_empty("actor").alias("actors"),
        null_if_empty("writer").alias("writers"),
    )


def build_genre_lists(catalog: Catalog) -> DataFrame:
    """Return each film's genre names, sorted by code point."""
    return _genres_by_packed_id(catalog).withColumn("id", unpack_id("id"))


def build_role_lists(catalog: Catalog) -> DataFrame:
    """Return each film's people sorted by id, with one column per role."""
    return _roles_by_packed_id(catalog).withColumn("id", unpack_id("id"))


def build_credit_fields(catalog: Catalog) -> DataFrame:
    """Return the five people fields for each film with credits. Empty roles are null."""
    return _select_people_fields(build_role_lists(catalog))


def movie_query(films: DataFrame, catalog: Catalog) -> DataFrame:
    """Join genres and people to films, aggregating each first to avoid join fan-out."""
    genres = _genres_by_packed_id(catalog).filter("array_size(genre) > 0")
    people = _select_people_fields(_roles_by_packed_id(catalog))
    return attach_lists(films, genres, people).selectExpr("*", MOVIE_RATING_SQL)


def widen_movies(movies: DataFrame, catalog: Catalog) -> DataFrame:
    """Add the wide model's `directors` and `genres` arrays, dropping duplicates and null names."""

    def collect_named_records(
        links: DataFrame, name_col: str, output_col: str
    ) -> DataFrame:
        distinct_records = F.sort_array(
            F.collect_set(record({"id": "child_id", "name": name_col}))
        )
        return (
            links.filter(F.col(name_col).isNotNull())
            .groupBy("id")
            .agg(distinct_records.alias(output_col))
        )

    director_credits = FILM_CREDITS.resolve(catalog).filter("role = 'director'")
    directors = collect_named_records(director_credits, "full_name", "directors")
    genres = collect_named_records(FILM_GENRES.resolve(catalog), "name", "genres")
    return movies.join(directors, "id", "left").join(genres, "id", "left")


def wide_movie_query(films: DataFrame, catalog: Catalog) -> DataFrame:
    return widen_movies(movie_query(films, catalog), catalog)


def genre_query(
    genres: DataFrame, catalog: Catalog, part_records: int = MAX_RECORDS_PER_PART
) -> DataFrame:
    links = GENRE_FILMS.rows(catalog)
    films = GENRE_FILMS.children(catalog)
    return nest_in_parts(genres, links, films, "film_ids", FILM_RECORD, part_records)


def person_query(
    people: DataFrame, catalog: Catalog, part_records: int = MAX_RECORDS_PER_PART
) -> DataFrame:
    links = PERSON_FILMS.rows(catalog)
    films = PERSON_FILMS.children(catalog)
    people = people.withColumnsRenamed(FIELD_NAMES)
    return nest_in_parts(people, links, films, "film_ids", CREDIT_RECORD, part_records)


WIDE_MOVIES = IndexSpec(
    root="filmwork",
    query=wide_movie_query,
    model=WIDE_MOVIE_MODEL,
    cursor_key="film_work_updated_at",
    links=(FILM_GENRES, FILM_PEOPLE),
    root_label="title",
    page_size=500,
)
MOVIES = replace(
    WIDE_MOVIES, query=movie_query, model=MOVIE_MODEL, successors=(WIDE_MOVIES,)
)
GENRES = IndexSpec(
    root="genre",
    query=genre_query,
    model=GENRE_MODEL,
    cursor_key="genre_updated_at",
    links=(GENRE_FILMS,),
    root_label="name",
    page_size=500,
)
PEOPLE = IndexSpec(
    root="person",
    query=person_query,
    model=PERSON_MODEL,
    cursor_key="person_updated_at",
    links=(PERSON_FILMS,),
    root_label="full_name",
    page_size=2000,
)

# Listed in load order.
SPECS = (MOVIES, GENRES, PEOPLE)
MODELS = tuple(spec.model for spec in SPECS)
