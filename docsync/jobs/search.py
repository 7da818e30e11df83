"""Offline search jobs that preview query results from the indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.jobs.analysis import build_catalog_analyzer
from docsync.operators.analysis import Analyzer
from docsync.operators.search import search_bm25, search_phrases
from docsync.operators.sizing import repartition_if_small
from docsync.operators.validation import filter_valid
from docsync.plans.faults import find_all_errors
from docsync.plans.films import MOVIES, PEOPLE, PERSON_FILMS
from docsync.session import create_small_df
from docsync.sources.catalog import Catalog, ParquetCatalog
from docsync.workspace import stage


def _get_film_descriptions(catalog: Catalog) -> DataFrame:
    return (
        catalog["filmwork"]
        .selectExpr("id", "description AS text")
        .filter("text IS NOT NULL")
    )


def ranked_search(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """Query film descriptions with each genre's description and return the top films by BM25."""
    catalog = ParquetCatalog(spark, source_dir)
    queries = catalog["genre"].selectExpr("id AS query_id", "description AS text")
    ranked = search_bm25(
        build_catalog_analyzer(catalog), _get_film_descriptions(catalog), queries, top
    )
    return ranked.withColumnRenamed("id", "film_id")


def phrase_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find person names in film descriptions and flag whether the film credits that person."""
    catalog = ParquetCatalog(spark, source_dir)
    join_keys = ["person_id", "film_id"]
    names = catalog["person"].selectExpr("id AS phrase_id", "full_name AS text")
    matches = search_phrases(
        build_catalog_analyzer(catalog), _get_film_descriptions(catalog), names
    )
    mentions = stage(
        matches.withColumnsRenamed({"phrase_id": "person_id", "id": "film_id"})
    )
    credited_mentions = (
        catalog["person_filmwork"]
        .selectExpr("person_id", "filmwork_id AS film_id", "true AS credited")
        .join(mentions, join_keys, "left_semi")
        .distinct()
    )
    return mentions.join(credited_mentions, join_keys, "left").fillna(
        {"credited": False}
    )


def nested_match(
    spark: SparkSession,
    source_dir: str,
    role: str = "actor",
    ratings: tuple[float, float] = (6.0, 10.0),
    title: str = "Wars and войны",
) -> DataFrame:
    """Return people with a credit that matches `role`, the rating range and any term in `title`.

    All three conditions must hold for the same nested record. The best match has the highest
    rating. Films are filtered before the join to credits, so each title is analyzed once and no
    documents are built.
    """
    catalog = ParquetCatalog(spark, source_dir)
    titles = (
        PERSON_FILMS.children(catalog)
        .filter(F.col("rating").between(*ratings))
        .selectExpr("child_id", "rating", "title AS text")
    )
    analyzer = Analyzer.from_table(catalog["stop_words"])
    query_terms = analyzer.analyze(create_small_df(spark, [(title,)], "text string"))
    matching_films = stage(
        analyzer.primed(titles)
        .analyze(repartition_if_small(titles))
        .join(query_terms, "term", "left_semi")
        .select("child_id", "rating")
        .distinct()
    )
    matches = (
        PERSON_FILMS.rows(catalog)
        .filter(F.col("role") == role)
        .join(matching_films, "child_id")
        .distinct()
        .groupBy("id")
        .agg(
            F.count("*").alias("n_matches"),
            F.expr("min(struct(-rating, child_id)).child_id AS best_film_id"),
            F.max("rating").alias("best_rating"),
        )
    )
    people = catalog["person"].selectExpr("id", "full_name AS fullname")
    return people.join(matches, "id").join(
        find_all_errors(PEOPLE, catalog), "id", "left_anti"
    )


def genre_facets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precompute movie facets by genre name and integer rating band (-1 if out of range)."""
    band = (
        "int(IF(imdb_rating BETWEEN 0 AND 10, floor(imdb_rating), -1)) AS rating_band"
    )
    # Append a null sentinel to the actor ids to represent the movie itself, so that a single pass
    # computes both the movie-level aggregates and the distinct actor count.
    actor_ids_sql = "array_append(array_distinct(coalesce(actors.id, array())), NULL)"
    return (
        filter_valid(MOVIES.build(ParquetCatalog(spark, source_dir)))
        .selectExpr(
            "id",
            "imdb_rating",
            band,
            "actors",
            "explode(array_distinct(genre)) AS genre",
        )
        .selectExpr("* EXCEPT (actors)", f"explode({actor_ids_sql}) AS actor_id")
        .groupBy("genre", "rating_band")
        .agg(
            F.expr("count_if(actor_id IS NULL) AS n_documents"),
            F.expr("avg(imdb_rating) FILTER (WHERE actor_id IS NULL) AS mean_rating"),
            F.expr("count(DISTINCT actor_id) AS n_actors"),
            F.expr(
                "min(IF(actor_id IS NULL, struct(-imdb_rating, id), NULL)).id AS top_id"
            ),
        )
    )
