"""Declarative index specifications: a root table, a query, a model and a cursor key."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from docsync.model import Model
from docsync.operators.nesting import merge_parts
from docsync.operators.selection import prefilter_for_join, is_small
from docsync.operators.validation import validate
from docsync.operators.versions import union_all
from docsync.sources.catalog import Catalog
from docsync.workspace import stage

# Root columns that are stored with a document if the query preserves them.
_LINEAGE_COLUMN_MAP = {
    "updated_at": "_updated_at",
    "batch_no": "_batch_no",
    "change_id": "_version",
}


@dataclass(frozen=True)
class Link:
    """A many-to-many table through which a document embeds rows of a child table."""

    table: str
    parent_key: str
    child_table: str
    child_key: str
    where: str | None = None

    def rows(self, catalog: Catalog) -> DataFrame:
        """Return the link rows with the parent and child keys renamed to `id` and `child_id`."""
        links = (
            catalog[self.table].filter(self.where)
            if self.where
            else catalog[self.table]
        )
        return links.withColumnsRenamed(
            {self.parent_key: "id", self.child_key: "child_id"}
        )

    def children(self, catalog: Catalog) -> DataFrame:
        return catalog[self.child_table].withColumnRenamed("id", "child_id")

    def resolve(self, catalog: Catalog) -> DataFrame:
        """Inner join the links to their child rows. Duplicate links are preserved."""
        return self.rows(catalog).join(self.children(catalog), "child_id")


def lineage_columns_sql(df: DataFrame) -> list[str]:
    """Return SQL that aliases the lineage columns present in `df` to their stored names."""
    return [
        f"{column} AS {alias}"
        for column, alias in _LINEAGE_COLUMN_MAP.items()
        if column in df.columns
    ]


def identity(documents: DataFrame) -> DataFrame:
    return documents


@dataclass(frozen=True)
class IndexSpec:
    """Defines how the documents of one index are built.

    root:        table with a unique `id` and an `updated_at`; each row yields at most one document.
    query:       adds the model's fields to the given root rows and may read any other table.
                 It may drop rows and should keep the root's columns.
    model:       validates the documents and names the target.
    cursor_key:  the key under which the sync cursor is saved.
    links:       the link tables that `query` reads by root id. In a partial build, these and their
                 child tables may be filtered to the selected roots, so `query` must not rely on
                 their other rows.
    mapping:     a one-to-one transformation between the query and validation. It receives each
                 document as one row, so with a mapping the longest list must fit into a row.
    root_label:  the root column holding a row's display name. Set it only if a null in this column
                 is the only way a root's own values can fail validation.
    page_size:   rows per page for consumers that paginate.
    successors:  the specifications of the models that this index may be migrated to.
    """

    root: str
    query: Callable[[DataFrame, Catalog], DataFrame]
    model: Model
    cursor_key: str
    links: tuple[Link, ...] = ()
    mapping: Callable[[DataFrame], DataFrame] = identity
    root_label: str | None = None
    page_size: int = 250
    successors: tuple[IndexSpec, ...] = ()

    @property
    def name(self) -> str:
        return self.model.index

    @property
    def changes(self) -> str:
        return f"{self.root}_changes"

    def for_model(self, model: Model) -> IndexSpec:
        """Return this specification, or its successor if the index was migrated to `model`."""
        for spec in (self, *self.successors):
            if spec.model == model:
                return replace(spec, mapping=self.mapping)
        raise ValueError(
            f"{self.name} has moved to {model.index}, which is none of its successors"
        )

    def build(self, catalog: Catalog, roots: DataFrame | None = None) -> DataFrame:
        """Nest, map and validate the documents for `roots` (default: the whole root table)."""
        roots = catalog[self.root] if roots is None else roots
        nested = self.query(roots, catalog)
        documents = nested.selectExpr("*", *lineage_columns_sql(nested))
        if self.mapping is not identity:
            documents = self.mapping(merge_parts(documents, self.model))
        return validate(documents, self.model)

    def build_some(self, catalog: Catalog, roots: DataFrame) -> DataFrame:
        """Like `build`, for a small subset of roots: only their links are joined and grouped."""
        return self.build(self.narrow(catalog, roots), roots)

    def narrow_links(
        self, catalog: Catalog, roots: DataFrame, covers_most_roots: bool = False
    ) -> Catalog:
        """Return the catalog with the declared link tables filtered to the links of `roots`.

        `roots` must not contain heavily duplicated ids, which would skew the semi join.
        A large table may retain a few unrelated links, which the query drops as in a full build.
        Set `covers_most_roots` when `roots` is most of the root table, so its links are not worth
        staging.
        """
        ids, filtered_tables = roots.select("id"), {}
        for link in self.links:
            filtered_tables[link.table] = catalog.covering_keys(
                link.table, link.parent_key, ids, covers_most_roots
            )
        return catalog.with_tables(**filtered_tables)

    def narrow(
        self, catalog: Catalog, roots: DataFrame, covers_most_roots: bool = False
    ) -> Catalog:
        """Like `narrow_links`, but also filter the child tables to the linked children.

        A live source is queried for only those rows; a file-based table is filtered on read.
        """
        link_catalog = self.narrow_links(catalog, roots, covers_most_roots)
        filtered_tables = {}
        child_ids = defaultdict(list)
        for link in self.links:
            is_lazy = catalog.is_cheap_to_rescan(link.table)
            if (
                is_lazy
                and not covers_most_roots
                and not is_small(catalog[link.child_table])
            ):
                # Stage the links so they are not recomputed on every read of the filtered children.
                link_catalog = link_catalog.with_tables(
                    **{link.table: stage(link_catalog[link.table])}
                )
            keys = link_catalog[link.table].selectExpr(f"{link.child_key} AS id")
            child_ids[link.child_table].append(keys)
        for table, keys in child_ids.items():
            if not catalog.repeatable:
                filtered_tables[table] = catalog.covering_keys(
                    table, "id", union_all(keys)
                )
            elif not covers_most_roots:
                filtered_tables[table] = prefilter_for_join(
                    catalog[table], union_all(keys)
                )
        return link_catalog.with_tables(**filtered_tables)
