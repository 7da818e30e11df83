"""Aggregation of linked child rows into nested lists.

A list that grows with the catalogue, such as the films of a genre, cannot fit in one row. Its
document is split into *parts*: rows that repeat the scalar fields and hold consecutive slices
of the list. Parts have three extra columns:

    _offset   position of the part's first record in the full list; 0 marks the first part
    _records  length of the full list
    _split    whether the document may have further parts

Parts are internal to building and storage, and are never exposed to mappings or search servers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.functions.ids import pack_id, unpack_id
from docsync.model import Model
from docsync.operators.ranking import Ranking
from docsync.operators.selection import prefilter_for_join
from docsync.workspace import stage, stage_with_metrics

# At about 100 bytes per record, a full part is a 3 MB row.
MAX_RECORDS_PER_PART = 30_000

# Up to this many oversized parents are broadcast regardless of the session's threshold and
# selected with an IN filter, which Spark pushes down below joins.
LISTED_PARENTS = 1000

# Number of parent id hash buckets for the initial link count. Bounds each task's shuffle output.
COUNT_BUCKETS = 1 << 15


def record(members: Mapping[str, str]) -> Column:
    """Build a struct from a mapping of field names to source columns. Nulls are kept."""
    struct_args = ", ".join(f"'{name}', `{column}`" for name, column in members.items())
    return F.expr(f"named_struct({struct_args})")


def collect_sorted_list(column: Column | str) -> Column:
    """Aggregate non-null values into an ascending list, keeping duplicates."""
    return F.sort_array(F.collect_list(column))


def pivot_lists(
    rows: DataFrame, key: str, pivot_col: str, values: Sequence[str], item: Column
) -> DataFrame:
    """Collect one sorted list per key and `pivot_col` value in a single aggregation."""
    list_aggs = [
        collect_sorted_list(F.when(F.expr(f"{pivot_col} = '{v}'"), item)).alias(v)
        for v in values
    ]
    return rows.groupBy(key).agg(*list_aggs)


def _pack_ids(
    links: DataFrame, children: DataFrame
) -> tuple[DataFrame, DataFrame, dict[str, Column]]:
    """Return both tables with string ids packed, plus expressions to unpack `id` and `child_id`.

    Rows with a null id cannot match in a join and are dropped.
    """
    links = links.filter("id IS NOT NULL AND child_id IS NOT NULL")
    children = children.filter("child_id IS NOT NULL")
    unpack_exprs = {name: F.col(name) for name in ("id", "child_id")}
    if ("id", "string") in links.dtypes:
        links, unpack_exprs["id"] = links.withColumn("id", pack_id("id")), unpack_id(
            "id"
        )
    if ("child_id", "string") in set(links.dtypes) & set(children.dtypes):
        links, children = (
            df.withColumn("child_id", pack_id("child_id")) for df in (links, children)
        )
        unpack_exprs["child_id"] = unpack_id("child_id")
    return links, children, unpack_exprs


def join_children_by_parent(links: DataFrame, children: DataFrame) -> DataFrame:
    """Join links with a non-null `id` to children on `child_id`, and repartition by `id`.

    Grouping the result by `id` needs no further shuffle. Pre-aggregating short lists would only
    increase the shuffle size, so rows are shuffled individually. Their ids make up most of their
    size and are packed first. A string `id` stays packed, for `attach_lists` or `unpack_id`.
    """
    links, children, unpack_exprs = _pack_ids(links, children)
    partitioned = links.join(children, "child_id").repartition("id")
    return partitioned.withColumn("child_id", unpack_exprs["child_id"])


def attach_lists(parents: DataFrame, *list_dfs: DataFrame) -> DataFrame:
    """Left-join DataFrames with a packed `id` to parents with a string `id`.

    The result includes `_packed_id`, which can be used as a join key without another shuffle.
    """
    joined = parents.withColumn("id", F.when(F.col("id").isNotNull(), pack_id("id")))
    for list_df in list_dfs:
        joined = joined.join(list_df, "id", "left")
    return joined.withColumns({"_packed_id": F.col("id"), "id": unpack_id("id")})


def _join_distinct_children(links: DataFrame, children: DataFrame) -> DataFrame:
    """Deduplicate links, attach their children and range-partition by `child_id` in one shuffle.

    A regular join would hash-partition the rows, so the tables are unioned and grouped instead.
    """
    links, children, unpack_exprs = _pack_ids(links, children)
    is_link = F.col("id").isNotNull()
    return (
        links.unionByName(children, allowMissingColumns=True)
        .repartitionByRange(unpack_exprs["child_id"])
        .withColumns(unpack_exprs)
        .groupBy("child_id")
        .agg(
            F.collect_set(
                F.when(is_link, F.struct(links.drop("child_id").columns))
            ).alias("links"),
            F.collect_list(F.when(~is_link, F.struct(children.columns))).alias(
                "children"
            ),
        )
        .selectExpr("links", "inline(children)")
        .selectExpr("* EXCEPT (links)", "inline(links)")
    )


def _find_oversized_bucket_links(
    links: DataFrame, limit: int
) -> tuple[DataFrame, int, int]:
    """Return the links in hash buckets larger than `limit`, their count and the total link count.

    These candidates include every link of any parent with more than `limit` links.
    """
    links = links.withColumn("_bucket", F.pmod(F.hash("id"), COUNT_BUCKETS))
    is_oversized = F.col("count") > limit
    bucket_counts, metrics = stage_with_metrics(
        links.groupBy("_bucket").count(),
        links=F.sum("count"),
        suspects=F.sum(F.when(is_oversized, F.col("count"))),
    )
    candidate_links = links.join(
        F.broadcast(bucket_counts.filter(is_oversized)), "_bucket", "left_semi"
    )
    return (
        candidate_links.drop("_bucket"),
        metrics["suspects"] or 0,
        metrics["links"] or 0,
    )


def _aggregate_parts(
    records: DataFrame, name: str, members: Mapping[str, str]
) -> DataFrame:
    """Collect sorted `_item`s per `id` and `_offset`, packing string child ids for the shuffle."""
    packed_item = unpacked_item = F.col("_item")
    for member, sql_type in records.select("_item.*").dtypes:
        if (members[member], sql_type) == ("child_id", "string"):
            packed_item = packed_item.withField(member, pack_id(f"_item.{member}"))
            unpacked_item = unpacked_item.withField(
                member, unpack_id(f"_item.{member}")
            )
    return (
        records.withColumn("_item", packed_item)
        .repartition("id", "_offset")
        .withColumn("_item", unpacked_item)
        .groupBy("id", "_offset")
        .agg(collect_sorted_list("_item").alias(name))
    )


def nest_in_parts(
    parents: DataFrame,
    links: DataFrame,
    children: DataFrame,
    name: str,
    members: Mapping[str, str],
    part_records: int = MAX_RECORDS_PER_PART,
) -> DataFrame:
    """Add column `name` with each parent's sorted, distinct linked records, or null if it has none.

    `links` has the parent's `id`, a `child_id` and any additional columns; `children` has one row
    per `child_id`. No task collects more than `part_records` records for one parent. Oversized
    parents are detected by counting links first, and their records are numbered with a distributed
    sort and split into parts.
    """
    _, _, unpack_exprs = _pack_ids(links, children)

    def select_items(joined_links: DataFrame) -> DataFrame:
        return joined_links.select("id", record(members).alias("_item"))

    def nest_unsplit(
        parents: DataFrame, links: DataFrame, children: DataFrame
    ) -> DataFrame:
        list_agg = F.sort_array(F.collect_set("_item")).alias(name)
        lists = (
            select_items(join_children_by_parent(links, children))
            .groupBy("id")
            .agg(list_agg)
        )
        record_count_sql = f"bigint(coalesce(array_size(`{name}`), 0)) AS _records"
        if ("id", "string") in set(links.dtypes) & set(parents.dtypes):
            nested = attach_lists(parents, lists).drop("_packed_id")
        else:
            nested = parents.join(
                lists.withColumn("id", unpack_exprs["id"]), "id", "left"
            )
        return nested.selectExpr("*", "0L AS _offset", record_count_sql)

    candidate_links, candidate_count, total_link_count = _find_oversized_bucket_links(
        links, part_records
    )
    if not candidate_count:
        return nest_unsplit(parents, links, children)

    # Links of oversized parents are read several times. Stage the candidates if they make up
    # less than half of all links.
    source_links = links
    if 2 * candidate_count < total_link_count:
        source_links = candidate_links = stage(candidate_links)
    packed_links, _, _ = _pack_ids(candidate_links, children)
    link_counts = packed_links.groupBy("id").count().filter(f"count > {part_records}")
    link_counts = link_counts.withColumn("id", unpack_exprs["id"])
    oversized_ids, oversized_metrics = stage_with_metrics(
        link_counts, links=F.sum("count")
    )
    if not oversized_metrics["rows"]:
        return nest_unsplit(parents, links, children)

    if oversized_metrics["rows"] <= LISTED_PARENTS:
        is_oversized = F.col("id").isin([row.id for row in oversized_ids.collect()])
        candidate_parents = parents.filter(is_oversized)
        oversized_links = source_links.filter(is_oversized)
        regular_links = links.filter(~is_oversized)
    else:
        candidate_parents = parents
        oversized_links = source_links.join(oversized_ids, "id", "semi")
        regular_links = links.join(oversized_ids, "id", "anti")

    unused_cols = {*links.columns, *children.columns} - {
        "id",
        "child_id",
        *members.values(),
    }
    # Both branches shuffle the children, so prefilter them for the branch with fewer links.
    oversized_children = regular_children = children
    if 2 * oversized_metrics["links"] < total_link_count:
        oversized_children = prefilter_for_join(
            children, oversized_links.select("child_id")
        )
    else:
        regular_children = prefilter_for_join(
            children, regular_links.select("child_id")
        )
    joined_links = _join_distinct_children(
        oversized_links.drop(*unused_cols), oversized_children.drop(*unused_cols)
    )
    sorts_by_child_id = next(iter(members.values())) == "child_id"
    order_cols = [f"_item.{member}" for member in members]
    ranking = Ranking(
        select_items(joined_links), ["id"], order_cols, in_ranges=sorts_by_child_id
    )
    # Stage the few split parents for a broadcast join, so that a parent's parts are not all
    # shuffled to one task.
    record_counts = ranking.groups().withColumnRenamed("group_size", "_records")
    split_parents, split_metrics = stage_with_metrics(
        candidate_parents.join(record_counts, "id")
    )
    if split_metrics["rows"] <= LISTED_PARENTS:
        split_parents = F.broadcast(split_parents)
    offset_sql = f"position - position % {part_records} AS _offset"
    records = ranking.rows().selectExpr("id", offset_sql, "_item")
    parts = _aggregate_parts(records, name, members).join(split_parents, "id")
    # An oversized parent with no matching children has no parts, so it gets its null list here.
    unsplit_documents = nest_unsplit(
        parents.join(split_parents, "id", "left_anti"), regular_links, regular_children
    )
    return unsplit_documents.withColumn("_split", F.lit(False)).unionByName(
        parts.withColumn("_split", F.lit(True))
    )


def merge_parts(documents: DataFrame, model: Model) -> DataFrame:
    """Merge each document's parts into one row. Only split documents are shuffled."""
    list_cols = [
        field.name for field in model.record_lists if field.name in documents.columns
    ]
    if "_split" not in documents.columns or not list_cols:
        return documents.drop("_offset", "_records", "_split")
    documents = documents.drop("_records")

    def concat_parts(name: str) -> Column:
        parts = F.collect_list(F.struct("_offset", name))
        return F.flatten(F.sort_array(parts)[name]).alias(name)

    group_cols = documents.drop("_offset", *list_cols).columns
    merged = (
        documents.filter("_split")
        .groupBy(*group_cols)
        .agg(*map(concat_parts, list_cols))
    )
    return (
        documents.filter("NOT _split")
        .drop("_offset")
        .unionByName(merged)
        .drop("_split")
    )


def explode_records(
    documents: DataFrame, name: str, *columns: str, outer: bool = False
) -> DataFrame:
    """Explode list `name` into rows of `columns`, `record` and `item` (index in the full list)."""
    generator = "posexplode_outer" if outer else "posexplode"
    exploded = documents.selectExpr(
        *columns, "_offset", f"{generator}(`{name}`) AS (item, record)"
    )
    return exploded.withColumn("item", F.expr("_offset + item")).drop("_offset")
