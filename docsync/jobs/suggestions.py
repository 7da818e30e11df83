"""Genre prediction for films that fail validation because they have no genre."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.functions.text import lowercase_tokens
from docsync.operators.classification import WordModel
from docsync.operators.sizing import repartition_by_keys
from docsync.plans.films import FILM_GENRES
from docsync.sinks.targets import Warehouse
from docsync.sources.catalog import Catalog, ParquetCatalog
from docsync.workspace import stage

log = logging.getLogger(__name__)

HOLDOUT_ID_SUFFIXES = ("0", "1", "2")


def build_labelled_words(catalog: Catalog) -> DataFrame:
    """Return each film's distinct `words` and its `labels` (ids of its named genres, or null)."""
    named_genres = FILM_GENRES.resolve(catalog).filter("name IS NOT NULL")
    labels = named_genres.groupBy("id").agg(F.collect_set("child_id").alias("labels"))
    words = F.array_distinct(lowercase_tokens(F.concat_ws(" ", "title", "description")))
    films = repartition_by_keys(catalog["filmwork"], ["id"]).join(labels, "id", "left")
    return films.select("id", words.alias("words"), "labels")


def suggest_missing_genres(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on titles and descriptions and predict a genre for each unlabelled film.

    A holdout set of labelled films is also scored. Its hit rate and the majority-class baseline
    are logged and stored as `genre_suggestion_quality`.
    """
    warehouse = Warehouse(spark, output_dir)
    films = stage(build_labelled_words(ParquetCatalog(spark, source_dir)))
    is_train = F.col("labels").isNotNull() & ~F.substring("id", -1, 1).isin(
        *HOLDOUT_ID_SUFFIXES
    )
    model = WordModel.train(films.filter(is_train))
    films_to_score = films.filter(~is_train)
    suggestions = warehouse.publish(
        "genre_suggestions",
        films_to_score.join(model.predict(films_to_score), "id", "left").selectExpr(
            "id",
            "labels IS NOT NULL AS held_out",
            "label AS genre_id",
            "confidence",
            "labels",
        ),
    )

    majority_label = F.lit(model.commonest_label).cast("string")
    metrics = warehouse.publish(
        "genre_suggestion_quality",
        suggestions.filter("held_out").agg(
            F.count("*").alias("held_out_films"),
            F.avg(F.array_contains("labels", F.col("genre_id")).cast("int")).alias(
                "hit_rate"
            ),
            F.avg(F.array_contains("labels", majority_label).cast("int")).alias(
                "baseline"
            ),
        ),
    )
    log.info("Genre suggestions: %s", metrics.first().asDict())
    return suggestions.drop("labels")
