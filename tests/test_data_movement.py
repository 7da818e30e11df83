"""Check that large-table code paths match small-table results with low shuffle and write volume."""

from collections import Counter
from uuid import UUID

import pytest
from docsync.operators import analysis, selection
from docsync.operators.nesting import nest_in_parts
from docsync.operators.sizing import estimated_bytes
from docsync.operators.validation import validate
from docsync.plans.films import MOVIES, PEOPLE, build_role_lists
from docsync.session import create_small_df
from docsync.sinks.targets import build_tombstones
from docsync.sources import catalog
from docsync.streaming import aggregates
from docsync.workspace import stage
from tests import odd_catalog
from tests.support import assert_same_rows, collect_rows, setting, measure_shuffle_bytes

NUM_ROWS = 600
ROW_WIDTH = 4000
CURRENT_ROWS = [(str(n), "ba"[n % 2] * ROW_WIDTH) for n in range(5, NUM_ROWS)]


@pytest.fixture(autouse=True)
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(selection, "SMALL_BYTES", 0)
    monkeypatch.setattr(catalog, "RESCAN_BYTES", 0)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield


def people(spark, letter, step=1):
    df = spark.range(0, NUM_ROWS, step, 2)
    return df.selectExpr(
        "string(id) AS id", f"repeat('{letter}', {ROW_WIDTH}) AS fullname"
    )


def make_updated_people_target(warehouse):
    """Build a target with every other person renamed and the first five deleted."""
    spark = warehouse.spark
    target = warehouse.target(PEOPLE.model)
    target.upsert(validate(people(spark, "a"), PEOPLE.model))
    target.upsert(validate(people(spark, "b", step=2), PEOPLE.model))
    target.upsert(build_tombstones(spark.range(5)))
    return target


def test_lookup_by_id_does_not_shuffle_documents(spark, warehouse):
    ids = people(spark, "a", step=3).select("id")
    matched_df = (
        make_updated_people_target(warehouse).documents(ids).select("id", "fullname")
    )
    assert 0 < measure_shuffle_bytes(matched_df) < NUM_ROWS * ROW_WIDTH / 10
    assert_same_rows(matched_df, [row for row in CURRENT_ROWS if int(row[0]) % 3 == 0])


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_semi_and_anti_joins_are_exact_despite_hash_collisions(
    spark, monkeypatch, key_type
):
    monkeypatch.setattr(selection, "KEY_WORDS", 1)
    df = stage(spark.range(NUM_ROWS).selectExpr("nullif(id % 200, 0) AS key", "id"))
    keys = spark.range(80).selectExpr(f"{key_type}(nullif(id % 40, 0)) AS key")
    assert_same_rows(
        selection.semi_join(df, keys), collect_rows(df.join(keys, "key", "left_semi"))
    )
    assert_same_rows(
        selection.anti_join(df, keys), collect_rows(df.join(keys, "key", "left_anti"))
    )


def test_dropping_superseded_versions_does_not_shuffle_documents(warehouse):
    current_df = (
        make_updated_people_target(warehouse).documents().select("id", "fullname")
    )
    assert 0 < measure_shuffle_bytes(current_df) < NUM_ROWS * ROW_WIDTH / 10
    assert_same_rows(current_df, CURRENT_ROWS)


def test_target_above_broadcast_limit_is_fully_compacted(warehouse, monkeypatch):
    monkeypatch.setattr(selection, "BROADCAST_PLACES", 0)
    target = make_updated_people_target(warehouse)
    assert target.compact(max_commits=1)
    assert_same_rows(target.documents().select("id", "fullname"), CURRENT_ROWS)


def test_random_string_ids_are_compressed_on_write(spark, warehouse):
    ids = spark.range(0, 10_000, 1, 1).selectExpr("md5(string(id)) AS id")
    assert estimated_bytes(stage(ids)) < 10_000 * 20
    assert estimated_bytes(warehouse.publish("ids", ids)) < 10_000 * 20


def test_postings_partition_count_scales_with_text_size(spark, monkeypatch):
    texts = stage(
        spark.range(NUM_ROWS).selectExpr("string(id) AS id", "'war peace war' AS text")
    )
    num_partitions = 4 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        analysis, "SORTED_TEXT_BYTES", estimated_bytes(texts) // num_partitions
    )
    postings = analysis.Analyzer(["the"], ["и"]).postings(texts)
    rows = collect_rows(postings, "spark_partition_id()", "term", "string(positions)")
    assert len({row[0] for row in rows}) > num_partitions / 2
    assert Counter(row[1:] for row in rows) == {
        ("war", "[0, 2]"): NUM_ROWS,
        ("peac", "[1]"): NUM_ROWS,
    }


def spy_on_staging_shuffles(monkeypatch, module):
    """Patch `module.stage` and return a list that records the shuffle bytes of each call."""
    shuffle_sizes = []

    def stage_spy(df):
        shuffle_sizes.append(measure_shuffle_bytes(df))
        return stage(df)

    monkeypatch.setattr(module, "stage", stage_spy)
    return shuffle_sizes


@pytest.fixture
def long_credits(spark, tmp_path):
    """Return a catalog with one actor per film, padding actor IDs to make the credits table large."""
    ids = [str(n).ljust(ROW_WIDTH) for n in range(NUM_ROWS)]
    tables = {
        "filmwork": [(str(n), "T", None, None, None) for n in range(NUM_ROWS)],
        "person": [(ids[7], "Old", None)],
        "person_filmwork": [(str(n), ids[n], "actor") for n in range(NUM_ROWS)],
        "person_changes": [(1, 1, odd_catalog.at(0), ids[7], "New", odd_catalog.at(0))],
    }
    return catalog.ParquetCatalog(spark, odd_catalog.write(tmp_path / "source", tables))


def test_page_build_does_not_shuffle_unrelated_links(long_credits, monkeypatch):
    shuffle_sizes = spy_on_staging_shuffles(monkeypatch, catalog)
    movies = MOVIES.build_some(long_credits, long_credits["filmwork"].limit(10))
    assert 0 < sum(shuffle_sizes) < NUM_ROWS * ROW_WIDTH / 10
    assert collect_rows(movies.filter("actors IS NOT NULL"), "id", "actors_names") == [
        ("7", ["Old"])
    ]


def test_short_texts_join_to_postings_without_hashing(spark):
    rows = [(n, "war") for n in range(NUM_ROWS)] + [(-n, "x" * n) for n in (31, 32, 33)]
    texts = create_small_df(spark, [*rows, (-1, None), (-2, "")], "id int, text string")
    postings = (
        analysis.Analyzer(["the"], ["и"]).shared_postings(texts).select("id", "term")
    )
    assert 0 < measure_shuffle_bytes(postings) < NUM_ROWS * 40
    assert_same_rows(postings, rows)


def test_credits_are_shuffled_with_compact_ids(spark, tmp_path):
    ids = [str(UUID(int=n)) for n in range(NUM_ROWS)]
    tables = {
        "person": [(key, "N", None) for key in ids],
        "person_filmwork": [(key, key, "actor") for key in ids],
    }
    role_lists = build_role_lists(
        catalog.ParquetCatalog(spark, odd_catalog.write(tmp_path / "in", tables))
    )
    assert 0 < measure_shuffle_bytes(role_lists) < NUM_ROWS * 220
    assert_same_rows(
        role_lists.selectExpr("id", "actor[0].id"), zip(ids, ids, strict=True)
    )


@pytest.mark.parametrize("part_records", [4, 100])
def test_nesting_keeps_mixed_format_ids_distinct_and_sorted(spark, part_records):
    uuid = str(UUID(bytes=b"j" * 16))
    ids = [uuid, uuid.upper(), uuid + "\n", uuid.replace("-", ""), "", " ", "я" * 8]
    ids += ["j" * 15, "j" * 16, " " + "j" * 15, " " + "j" * 16]
    pairs = [(parent, child) for parent in [*ids, None] for child in [*ids, None]]
    ids_df = create_small_df(spark, zip([*ids, None]), "id string")
    links = create_small_df(spark, pairs * 2, "id string, child_id string")
    nested_df = nest_in_parts(
        ids_df,
        links,
        ids_df.toDF("child_id"),
        "items",
        {"key": "child_id"},
        part_records,
    )
    records = nested_df.selectExpr("id", "_offset", "posexplode(items.key)")
    assert_same_rows(
        records.selectExpr("id", "_offset + pos", "col"),
        [(parent, *record) for parent in ids for record in enumerate(sorted(ids))],
    )


def test_person_rename_does_not_shuffle_unrelated_credits(
    long_credits, warehouse, monkeypatch
):
    shuffle_sizes = spy_on_staging_shuffles(monkeypatch, aggregates)
    name_lists = aggregates.NameLists(long_credits, warehouse)
    name_lists.apply(long_credits["person_changes"], {})
    assert 0 < sum(shuffle_sizes) < NUM_ROWS * ROW_WIDTH / 10
    assert collect_rows(name_lists.as_text()) == [("7", "actor", 1, "New")]
