"""Jobs that import and export flat rows with lists packed into delimited strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.functions.lists import (
    item_count,
    join_items,
    pack_pairs,
    split_items,
    unpack_pairs,
)
from docsync.operators.nesting import record, collect_sorted_list
from docsync.operators.validation import Check, validate
from docsync.operators.versions import get_latest_records
from docsync.plans.films import FILM_CREDITS, MOVIE_MODEL, PERSON_RECORD
from docsync.sinks.targets import Warehouse
from docsync.sources.catalog import Catalog, ParquetCatalog

PEOPLE_LISTS = ("actors", "writers")


def get_role_credits(catalog: Catalog) -> DataFrame:
    """Return credits with a non-null film id and role, inner-joined to the person table."""
    credits = FILM_CREDITS.resolve(catalog).filter(
        "id IS NOT NULL AND role IS NOT NULL"
    )
    return credits.withColumnRenamed("id", "filmwork_id")


def group_credits_by_role(catalog: Catalog) -> DataFrame:
    """Collect existing people into a `people` array per (filmwork_id, role), sorted by id."""
    return (
        get_role_credits(catalog)
        .groupBy("filmwork_id", "role")
        .agg(collect_sorted_list(record(PERSON_RECORD)).alias("people"))
    )


def pack_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serialize credits per film and role as delimited strings of names and of `id,name` pairs."""
    return group_credits_by_role(ParquetCatalog(spark, source_dir)).select(
        "filmwork_id",
        "role",
        item_count("people").alias("n_credits"),
        join_items("people.name").alias("names"),
        pack_pairs(F.col("people")).alias("id_names"),
    )


def unpack_films(packed_films: DataFrame) -> DataFrame:
    """Parse packed film rows into validated movie documents.

    If a role's pairs are null or empty, both its lists are null. Otherwise its names are required.
    """
    array_columns = {"genre": split_items("genre")}
    checks = []
    for people_col in PEOPLE_LISTS:
        names_col = f"{people_col}_names"
        has_pairs = F.col(people_col) != ""
        array_columns[people_col] = F.when(has_pairs, unpack_pairs(people_col))
        array_columns[names_col] = F.when(has_pairs, split_items(names_col))
        checks.append(
            Check(
                names_col,
                "missing",
                f"{people_col} IS NOT NULL AND {names_col} IS NULL",
            )
        )
    documents = packed_films.withColumns(array_columns).withColumnRenamed(
        "row_id", "_version"
    )
    return validate(documents, MOVIE_MODEL, checks)


def load_packed_films(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each film's latest valid packed row as a movie and return the stored values."""
    validated = unpack_films(ParquetCatalog(spark, source_dir)["packed_films"])
    # Deduplicate valid rows by id, and rejected rows by id and version to keep every rejection.
    dedup_keys = ["_id", F.expr("IF(_rejected, _version, NULL)")]
    target = Warehouse(spark, output_dir).target(MOVIE_MODEL)
    target.upsert(get_latest_records(validated, dedup_keys, ["_version"]))

    def build_entries_sql(
        field: str, items: str, value: str = "x", person_id: str = "string(NULL)"
    ) -> str:
        entry = f"struct('{field}' AS field, n AS item, {value} AS value, {person_id} AS person_id)"
        return f"coalesce(transform({items}, (x, n) -> {entry}), array())"

    array_exprs = [
        build_entries_sql(name, f"array_compact(array({name}))")
        for name in ("title", "director")
    ]
    array_exprs += [
        build_entries_sql(name, name)
        for name in ("genre", "actors_names", "writers_names")
    ]
    array_exprs += [
        build_entries_sql(name, name, "x.name", "x.id") for name in PEOPLE_LISTS
    ]
    return target.documents().selectExpr(
        "id",
        f"inline(concat({', '.join(array_exprs)}))",
        "_version AS row_id",
        "imdb_rating",
    )
