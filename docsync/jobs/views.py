"""Flattened views of nested documents, for reports and consumers without array support."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.functions.lists import item_count, join_items, pack_pairs
from docsync.model import Model
from docsync.operators.nesting import explode_records
from docsync.operators.versions import union_all
from docsync.plans.films import SPECS
from docsync.plans.spec import IndexSpec
from docsync.sinks.targets import Warehouse

_RECORD_COLUMN_TYPES = {
    "label": "string",
    "record_no": "bigint",
    **dict.fromkeys(
        ("film_id", "role", "genre", "director", "actors", "writers"), "string"
    ),
    "description": "string",
    "film_title": "string",
    "imdb_rating": "double",
}


def union_per_index(
    build_df: Callable[[IndexSpec], DataFrame], specs: Iterable[IndexSpec] = SPECS
) -> DataFrame:
    """Union `build_df(spec)` across the indexes, with `index_name` as the first column."""
    return union_all(
        build_df(s).selectExpr(f"'{s.name}' AS index_name", "*") for s in specs
    )


def summarize_documents(
    documents: DataFrame, model: Model, *extra_exprs: str
) -> DataFrame:
    """Select `id`, `label`, `n_records` and `extra_exprs` for each document."""
    return documents.selectExpr(
        "_id AS id", f"{model.label} AS label", "_records AS n_records", *extra_exprs
    )


def summarize_stored_documents(warehouse: Warehouse, *extra_exprs: str) -> DataFrame:
    """Union the `summarize_documents` output of all three targets, tagged with `index_name`."""
    return union_per_index(
        lambda s: summarize_documents(
            warehouse.target(s.model).heads(), s.model, *extra_exprs
        )
    )


def id_name_text(column: str) -> Column:
    """Format an array of (id, name) structs as pipe-delimited `id:name` pairs."""
    return pack_pairs(F.col(column), ":").alias(column)


def flatten_movies(documents: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return one row per movie with its arrays concatenated and counted, plus `extra_exprs`."""
    return documents.select(
        "id",
        "imdb_rating",
        join_items("genre").alias("genre"),
        "title",
        "description",
        "director",
        join_items("actors_names").alias("actors_names"),
        join_items("writers_names").alias("writers_names"),
        id_name_text("actors"),
        id_name_text("writers"),
        item_count("genre").alias("n_genres"),
        item_count("actors").alias("n_actors"),
        item_count("writers").alias("n_writers"),
        *map(F.expr, extra_exprs),
    )


def flatten_genres(documents: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return one row per genre and film, or one with `film_no` 0 if a genre has no films."""
    return _explode_films(documents).selectExpr(
        "id",
        "name",
        "description",
        "_records AS n_films",
        "coalesce(item + 1, 0) AS film_no",
        "record.id AS film_id",
        "record.title",
        "record.imdb_rating",
        *extra_exprs,
    )


def flatten_persons(documents: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return one row per person and credit, or one with `record_no` 0 if a person has none."""
    return _explode_films(documents).selectExpr(
        "id",
        "fullname",
        "_records AS n_records",
        "coalesce(item + 1, 0) AS record_no",
        "record.id AS film_id",
        "record.title",
        "record.imdb_rating",
        "record.role",
        *extra_exprs,
    )


def flatten_documents(
    documents: DataFrame, model: Model, *extra_cols: str
) -> DataFrame:
    """Flatten documents from any index to a common schema, with nulls for inapplicable columns.

    Returns one row per film record, or one with `record_no` 0 for a document that has none.
    """
    exprs = {"label": F.col(model.label), "record_no": F.lit(0)}
    if "description" in model.names:
        exprs["description"] = F.col("description")
    if "film_ids" in model.names:
        documents = _explode_films(documents)
        aliases = {"id": "film_id", "title": "film_title"}
        field_names = (field.name for field in model["film_ids"].members)
        exprs |= {
            aliases.get(name, name): F.col("record")[name] for name in field_names
        }
        exprs["record_no"] = F.expr("coalesce(item + 1, 0)")
    else:
        exprs |= {name: F.col(name) for name in ("director", "imdb_rating")}
        exprs |= {name: id_name_text(name) for name in ("actors", "writers")}
        exprs["genre"] = join_items("genre")
    columns = (
        exprs.get(c, F.lit(None)).cast(dtype).alias(c)
        for c, dtype in _RECORD_COLUMN_TYPES.items()
    )
    return documents.select("id", *columns, *extra_cols)


def _explode_films(documents: DataFrame) -> DataFrame:
    parent_cols = [
        name for name in documents.columns if name not in ("film_ids", "_offset")
    ]
    return explode_records(documents, "film_ids", *parent_cols, outer=True)
