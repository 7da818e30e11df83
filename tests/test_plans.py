"""Tests for physical plan properties that determine how jobs scale to large tables."""

import re

import pytest

from docsync.jobs.registry import discover_jobs
from docsync.plans.films import MOVIES
from tests.support import physical_plan

JOBS = discover_jobs()


def get_shuffle_keys(plan):
    """Return the partitioning column names of each hash shuffle in the plan."""
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    return [re.findall(r"(\w+)#\d+", columns) for columns in keys]


@pytest.fixture
def nothing_is_small(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("job", ["ranked_search"])
def test_plans_avoid_python_udfs_and_forced_broadcasts(
    spark, odd_dir, nothing_is_small, job
):
    plan = physical_plan(JOBS[job](spark, odd_dir))
    assert not re.search("Python|Arrow|Cartesian|Broadcast|SinglePartition", plan)


def test_movies_plan_shuffles_inputs_once_by_join_key_and_once_by_film(
    odd, nothing_is_small
):
    plan = physical_plan(MOVIES.build(odd))
    assert plan.count("FileScan") == 5
    assert sorted(get_shuffle_keys(plan)) == [["child_id"]] * 4 + [["id"]] * 3


def test_tokens_are_aggregated_before_shuffle(spark, odd_dir):
    assert get_shuffle_keys(physical_plan(JOBS["analyze_fields"](spark, odd_dir))) == []
    assert get_shuffle_keys(physical_plan(JOBS["term_dictionary"](spark, odd_dir))) == [
        ["field", "term"],
        ["field", "term", "form"],
        ["field", "id"],
    ]


def test_backlog_count_prunes_unused_columns(spark, odd_dir):
    plan = physical_plan(JOBS["backlog_count"](spark, odd_dir))
    scanned_columns = re.findall(
        r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    )
    assert set(scanned_columns) == {"id", "updated_at"}
