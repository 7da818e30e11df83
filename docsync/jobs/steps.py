"""Jobs that expose each intermediate step of a load as a DataFrame.

Use them to trace an incorrect document to the step that introduced the error. They call the same
operators as the loaders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.functions import lists
from docsync.functions.timestamps import format_cursor_time, parse_cursor_time
from docsync.jobs.analysis import repartition_catalog_texts
from docsync.jobs.documents import rebuild
from docsync.jobs.packed import PEOPLE_LISTS, group_credits_by_role, get_role_credits
from docsync.jobs.sync import read_source_cursors
from docsync.jobs.views import (
    flatten_genres,
    id_name_text,
    union_per_index,
    flatten_persons,
)
from docsync.operators import cursor
from docsync.operators.analysis import Analyzer, tokenize_lowercase, melt_texts
from docsync.operators.nesting import record
from docsync.operators.ranking import add_row_numbers
from docsync.operators.validation import validate
from docsync.plans import films
from docsync.plans.spec import IndexSpec, Link
from docsync.plans.sync import IndexSync
from docsync.session import run_in_parallel
from docsync.sinks.targets import Warehouse
from docsync.sources.catalog import Catalog, ParquetCatalog

# Extraction


def changed_since(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the root rows that changed after the saved cursors."""
    catalog = ParquetCatalog(spark, source_dir)
    cursors = read_source_cursors(catalog)
    return union_per_index(
        lambda spec: catalog[spec.root]
        .filter(cursors[spec.cursor_key].is_pending())
        .select("id", "updated_at")
    )


def high_water_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the position each cursor will advance to once its pending rows are loaded."""
    pending = changed_since(spark, source_dir).groupBy("index_name")
    return pending.agg(cursor.high_water_mark().alias("last")).select(
        "index_name", "last.*"
    )


def cursor_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serialize each root row's timestamp in the cursor format and parse it back."""
    catalog = ParquetCatalog(spark, source_dir)
    cursor_text = format_cursor_time(F.col("updated_at")).alias("cursor_text")
    serialized = union_per_index(
        lambda spec: catalog[spec.root].select("id", cursor_text)
    )
    return serialized.withColumn("cursor_time", parse_cursor_time(F.col("cursor_text")))


def resume_from_cursor(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the films, restore the cursor from saved state and return the changes after it."""
    catalog = ParquetCatalog(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    IndexSync(films.MOVIES, warehouse).run(catalog)
    saved_cursor = IndexSync(films.MOVIES, warehouse).cursor()
    pending = catalog[films.MOVIES.changes].filter(saved_cursor.is_pending())
    return pending.select("change_id", "id", "updated_at").distinct()


# Root fields


def default_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each film's rating as it appears in the movie document, defaulting null to 0."""
    return ParquetCatalog(spark, source_dir)["filmwork"].selectExpr(
        "id", films.MOVIE_RATING_SQL
    )


def project_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select root columns under their document field names, filling missing columns with null.

    `rating` becomes `imdb_rating`, and `full_name` becomes `fullname`.
    """
    catalog = ParquetCatalog(spark, source_dir)

    def select_root_fields(spec: IndexSpec) -> DataFrame:
        df = catalog[spec.root].withColumnsRenamed(films.FIELD_NAMES)
        columns = ("id", "title", "name", "fullname", "description", "imdb_rating")
        return df.select(
            *(c if c in df.columns else F.lit(None).alias(c) for c in columns)
        )

    return union_per_index(select_root_fields)


def build_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serialize each film's id and title as a JSON record, preserving null fields."""
    film_json = F.to_json(
        record({"id": "id", "title": "title"}), {"ignoreNullFields": "false"}
    )
    return ParquetCatalog(spark, source_dir)["filmwork"].select(
        "id", film_json.alias("record")
    )


def assign_document_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the document key (`_id`) for each root row."""
    catalog = ParquetCatalog(spark, source_dir)
    return union_per_index(
        lambda spec: validate(catalog[spec.root], spec.model).select("_id", "id")
    )


# Links


def join_genre_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inner-join film-genre links to genres to add the genre name."""
    links = films.FILM_GENRES.resolve(ParquetCatalog(spark, source_dir))
    return links.selectExpr("id AS filmwork_id", "child_id AS genre_id", "name")


def join_person_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inner-join credits to people to add the person's name."""
    links = films.FILM_CREDITS.resolve(ParquetCatalog(spark, source_dir))
    return links.selectExpr(
        "id AS filmwork_id", "child_id AS person_id", "role", "full_name"
    )


def _join_linked_films(
    catalog: Catalog, root_table: str, link: Link, *extra_cols: str
) -> DataFrame:
    """Join root rows to their existing linked films, keeping unmatched rows once with nulls.

    Uses an inner join plus an anti join instead of a left join, whose right side cannot be split
    when the links are skewed toward one root.
    """
    root_ids = catalog[root_table].select("id")
    columns = ["id", "child_id AS film_id", "title", "rating", *extra_cols]
    linked_films = link.resolve(catalog).selectExpr(*columns)
    unmatched_ids = root_ids.join(
        linked_films.select("id").distinct(), "id", "left_anti"
    )
    return linked_films.join(root_ids, "id").unionByName(
        unmatched_ids, allowMissingColumns=True
    )


def expand_genre_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per genre link to an existing film, keeping genres with no films."""
    return _join_linked_films(
        ParquetCatalog(spark, source_dir), "genre", films.GENRE_FILMS
    )


def expand_person_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per person's credit in an existing film, keeping people with no credits."""
    return _join_linked_films(
        ParquetCatalog(spark, source_dir), "person", films.PERSON_FILMS, "role"
    )


# Lists


def collect_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collect the genre names for each linked film id."""
    genres = films.build_genre_lists(ParquetCatalog(spark, source_dir)).filter(
        "id IS NOT NULL"
    )
    return genres.select("id", lists.join_items("genre").alias("genre"))


def attach_children(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every film with its genre names, or null if it has none."""
    titles = ParquetCatalog(spark, source_dir)["filmwork"].select("id", "title")
    return titles.join(collect_genres(spark, source_dir), "id", "left")


def names_by_role(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the credited names per film and role, ordered by person id."""
    credits = group_credits_by_role(ParquetCatalog(spark, source_dir))
    names = lists.join_items("people.name")
    return credits.select("filmwork_id", "role", names.alias("names"))


def people_by_role(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the credited people per film and role, with their list positions."""
    credits = get_role_credits(ParquetCatalog(spark, source_dir))
    return add_row_numbers(credits, ["filmwork_id", "role"], ["child_id"]).selectExpr(
        "filmwork_id",
        "role",
        "int(position) AS item",
        "child_id AS person_id",
        "full_name AS name",
    )


def pivot_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pivot credits into actors, writers and directors per film id, with null for missing roles."""
    roles = films.build_role_lists(ParquetCatalog(spark, source_dir)).filter(
        "id IS NOT NULL"
    )
    normalized = roles.withColumns(
        {role: lists.null_if_empty(role) for role in films.MOVIE_ROLES}
    )
    return normalized.select("id", *map(id_name_text, films.MOVIE_ROLES))


def optional_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sizes of each credited film's people lists, which are null rather than empty."""
    fields = films.build_credit_fields(ParquetCatalog(spark, source_dir)).filter(
        "id IS NOT NULL"
    )
    return fields.select(
        "id", *(F.array_size(name).alias(f"n_{name}") for name in PEOPLE_LISTS)
    )


def distinct_genre_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each genre's distinct films, before validation."""
    catalog = ParquetCatalog(spark, source_dir)
    return flatten_genres(films.genre_query(catalog["genre"], catalog)).drop(
        "name", "description"
    )


def distinct_person_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each person's distinct credits, before validation."""
    catalog = ParquetCatalog(spark, source_dir)
    return flatten_persons(films.person_query(catalog["person"], catalog)).drop(
        "fullname"
    )


# Delimited strings


def pack_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serialize each person as an `id,name` item for a packed list."""
    pair = lists.pack_pair(F.col("id"), F.col("full_name"))
    return ParquetCatalog(spark, source_dir)["person"].select("id", pair.alias("pair"))


def _read_packed_texts(
    spark: SparkSession, source_dir: str, *columns: str
) -> DataFrame:
    df = (
        ParquetCatalog(spark, source_dir)["packed_films"]
        .select("row_id", *columns)
        .distinct()
    )
    return melt_texts(df, {column: column for column in columns}, "row_id")


def split_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explode the packed name lists into one row per item."""
    texts = _read_packed_texts(
        spark, source_dir, "genre", "actors_names", "writers_names"
    )
    items = F.posexplode(lists.split_items("text")).alias("item", "value")
    return texts.select("row_id", "field", items)


def unpack_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the packed people lists into one row per `id,name` pair.

    An empty string produces no rows, and an item without a comma has a null name.
    """
    return (
        _read_packed_texts(spark, source_dir, *PEOPLE_LISTS)
        .filter("text <> ''")
        .select(
            "row_id",
            "field",
            F.posexplode(lists.unpack_pairs("text")).alias("item", "person"),
        )
        .selectExpr("row_id", "field", "item", "person.id AS person_id", "person.name")
    )


# Targets


def create_target(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create and load the targets, then repeat the creation and count the data they retain."""
    catalog = ParquetCatalog(spark, source_dir)
    warehouse = Warehouse(spark, output_dir)
    run_in_parallel(spark, lambda spec: rebuild(spec, catalog, warehouse), films.SPECS)
    return union_per_index(
        lambda spec: warehouse.target(spec.model)
        .heads()
        .selectExpr(
            "count(*) AS n_documents", "coalesce(sum(_records), 0) AS n_records"
        )
    )


# Analyzer filters


def lowercase_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all tokens after the lowercase filter."""
    texts = repartition_catalog_texts(ParquetCatalog(spark, source_dir))
    return tokenize_lowercase(texts).withColumnRenamed("form", "term")


def english_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the lowercased tokens with English stop words removed."""
    stop_words = Analyzer.from_table(
        ParquetCatalog(spark, source_dir)["stop_words"]
    ).english_stop
    return lowercase_terms(spark, source_dir).filter(~F.col("term").isin(*stop_words))


def russian_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the lowercased tokens with Russian stop words removed."""
    stop_words = Analyzer.from_table(
        ParquetCatalog(spark, source_dir)["stop_words"]
    ).russian_stop
    return lowercase_terms(spark, source_dir).filter(~F.col("term").isin(*stop_words))
