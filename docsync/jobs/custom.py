"""Examples of extending the library: a custom index, and a transform on an existing index."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.functions.lists import join_items
from docsync.functions.text import tidy_whitespace
from docsync.model import Field, Kind, Model
from docsync.plans.films import FILM_GENRES, ID_FIELD, MOVIES, PERSON_FILMS
from docsync.plans.spec import IndexSpec
from docsync.plans.sync import IndexSync
from docsync.sinks.targets import Warehouse
from docsync.sources.catalog import Catalog, ParquetCatalog

DIRECTED_FILMS = replace(PERSON_FILMS, where="role = 'director'")


def director_query(people: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the directors of existing films, with their film count, mean rating and genres."""
    films = DIRECTED_FILMS.children(catalog).select("child_id", "rating")
    directed_films = DIRECTED_FILMS.rows(catalog).distinct().join(films, "child_id")
    director_stats = directed_films.groupBy("id").agg(
        F.count("*").alias("n_films"), F.avg("rating").alias("mean_rating")
    )
    film_genres = FILM_GENRES.resolve(catalog).selectExpr("id AS child_id", "name")
    genres = (
        directed_films.join(film_genres.dropna().distinct(), "child_id")
        .groupBy("id")
        .agg(F.sort_array(F.collect_set("name")).alias("genres"))
    )
    people = people.withColumnRenamed("full_name", "fullname")
    return people.join(director_stats, "id").join(genres, "id", "left")


DIRECTORS = IndexSpec(
    root="person",
    query=director_query,
    model=Model(
        index="directors",
        label="fullname",
        fields=(
            ID_FIELD,
            Field("fullname", Kind.TEXT, required=True),
            Field("n_films", Kind.LONG),
            Field("mean_rating", Kind.FLOAT),
            Field("genres", Kind.KEYWORD, repeated=True),
        ),
    ),
    cursor_key="director_updated_at",
    links=(DIRECTED_FILMS,),
)


def custom_index_spec(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync a custom `directors` index with the standard runner and return its documents."""
    sync = IndexSync(DIRECTORS, Warehouse(spark, output_dir))
    sync.run(ParquetCatalog(spark, source_dir))
    return sync.target.documents().select(
        "id", "fullname", "n_films", "mean_rating", join_items("genres").alias("genres")
    )


def tidy_texts(movies: DataFrame) -> DataFrame:
    """Normalize whitespace in titles and descriptions."""
    return movies.withColumns(
        {name: tidy_whitespace(name) for name in ("title", "description")}
    )


def custom_transform(
    spark: SparkSession,
    source_dir: str,
    mapping: Callable[[DataFrame], DataFrame] = tidy_texts,
) -> DataFrame:
    """Preview `mapping` on the movies, returning the texts with `changed` and `valid` flags."""

    def snapshot_and_transform(movies: DataFrame) -> DataFrame:
        return mapping(movies.selectExpr("*", "struct(title, description) AS _before"))

    spec = replace(MOVIES, mapping=snapshot_and_transform)
    return spec.build(ParquetCatalog(spark, source_dir)).selectExpr(
        "id",
        "title",
        "description",
        "NOT struct(title, description) <=> _before AS changed",
        "NOT _rejected AS valid",
    )
