"""Tests that builds and refreshes minimize table scans and preserve edge-case rows."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from docsync.operators import nesting, selection
from docsync.operators.validation import validate
from docsync.plans.films import GENRES, PEOPLE
from docsync.session import create_small_df
from docsync.streaming.documents import merge_changes
from docsync.workspace import stage
from tests.support import assert_same_rows, physical_plan, setting


@pytest.fixture(autouse=True)
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(selection, "SMALL_BYTES", 0)
    with setting(spark, "spark.sql.maxMetadataStringLength", 10_000):
        yield


def count_scans(plans, path):
    """Count the scans in `plans` whose location contains `path`."""
    return sum(
        path in location
        for location in re.findall(r"Location: [^\]]*", "\n".join(plans))
    )


@contextmanager
def plans_run(spark):
    """Capture the physical plan of every Parquet write and count action in the block."""
    df_class = type(spark.range(0))
    plans = []
    original_write = DataFrameWriter.parquet
    original_count = df_class.count

    def write_spy(writer, *args, **options):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **options)

    def count_spy(df):
        plans.append(physical_plan(df))
        return original_count(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_spy)
        patch.setattr(df_class, "count", count_spy)
        yield plans


UNSKEWED_LINKS = [(str(n), n % 30) for n in range(200)] + [
    ("0", 0),
    (None, 1),
    ("1", None),
]
HOT_KEY_LINKS = [("hot", n % 15) for n in range(20)] + [("hot", None), ("hot", 99)]
NULL_KEY_LINKS = [(None, 1), ("childless", None)] * 11


@pytest.mark.parametrize(
    ("pairs", "passes"),
    [
        (UNSKEWED_LINKS, 2),
        (UNSKEWED_LINKS + NULL_KEY_LINKS, 3),
        (UNSKEWED_LINKS + NULL_KEY_LINKS + HOT_KEY_LINKS, 3),
        ([], 0),
    ],
)
@pytest.mark.parametrize("listed", [0, nesting.LISTED_PARENTS])
def test_nesting_minimizes_link_table_scans(
    spark, warehouse, monkeypatch, pairs, passes, listed
):
    monkeypatch.setattr(nesting, "LISTED_PARENTS", listed)
    ids = ["0", "1", "hot", "childless", None]
    parents = create_small_df(spark, zip(ids), "id string")
    children = spark.range(30).toDF("child_id")
    links = warehouse.publish(
        "links", create_small_df(spark, pairs, "id string, child_id bigint")
    )
    with plans_run(spark) as plans:
        nested_df = nesting.nest_in_parts(
            parents, links, children, "items", {"n": "child_id"}, 10
        )
        nested_df = stage(nested_df)
    assert count_scans(plans, "/tables/links/") == passes

    expected = []
    for key in ids:
        child_ids = [n for n in range(30) if key is not None and (key, n) in pairs]
        parts = [
            (key, n, str(child_ids[n : n + 10])) for n in range(0, len(child_ids), 10)
        ]
        expected += parts or [(key, 0, None)]
    assert_same_rows(nested_df.selectExpr("id", "_offset", "string(items.n)"), expected)


def test_merge_changes_scans_link_table_once(spark, odd, warehouse):
    target = warehouse.target(GENRES.model)
    with plans_run(spark) as plans:
        merge_changes(GENRES, odd, target, odd["genre_changes"], {})
    assert count_scans(plans, "/genre_filmwork.parquet") == 1
    assert_same_rows(
        target.heads().select("id", "_records"), [("g1", 8), ("g2", 1), ("g7", 1)]
    )
    assert_same_rows(target.rejects().select("id", "_version"), [("g1", 4)])


def test_reading_updated_target_triggers_no_count_or_write(spark, warehouse):
    target = warehouse.target(PEOPLE.model)
    for rows in (
        [("1", "Old"), ("2", "Kept")],
        [("1", "New"), ("2", None), (None, "No id")],
    ):
        people = create_small_df(spark, rows, "id string, fullname string")
        target.upsert(validate(people, PEOPLE.model))
    with plans_run(spark) as plans:
        current_df = target.documents().select("id", "fullname")
    assert not plans
    assert_same_rows(current_df, [("1", "New"), ("2", "Kept")])


def test_anti_join_scans_input_once(spark, warehouse, monkeypatch):
    monkeypatch.setattr(selection, "KEY_WORDS", 1)
    ids = [*map(str, range(100)), "", None] * 2
    excluded_ids = [*map(str, range(40)), "0", "x", None]
    df = warehouse.publish("rows", create_small_df(spark, zip(ids), "id string"))
    remaining_df = selection.anti_join(
        df, create_small_df(spark, zip(excluded_ids), "id string")
    )
    assert count_scans([physical_plan(remaining_df)], "/tables/rows/") == 1
    assert_same_rows(
        remaining_df, [(key,) for key in ids if key is None or key not in excluded_ids]
    )


def compute_diff_rows(old, new):
    rows = [(*key, "delete", None, 0, *[None] * 6) for key in old.keys() - new.keys()]
    for key, records in new.items():
        if records != old.get(key):
            rows += [
                (*key, "update" if key in old else "insert", *row[:8])
                for row in records
            ]
    return rows
