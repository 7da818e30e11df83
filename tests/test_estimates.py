"""Tests that approximate jobs stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from docsync.jobs import estimates
from docsync.plans.films import SPECS
from tests import odd_catalog
from tests.support import run_reference_query, query, collect_rows


def assert_even_splits(spark, source_dir):
    splits = sorted(collect_rows(estimates.approx_extract_splits(spark, source_dir)))
    for index, table in (("movies", "filmwork"), ("person", "person")):
        eligible_sql = f"SELECT updated_at, id FROM {table} WHERE epoch(updated_at) > 0 ORDER BY ALL"
        ranks = {
            row: rank
            for rank, row in enumerate(query(source_dir, eligible_sql), start=1)
        }
        index_splits = [split[1:] for split in splits if split[0] == index]
        assert [split[0] for split in index_splits] == list(range(1, 16)) * bool(ranks)
        for split_no, updated_at, key, total in index_splits:
            assert total == len(ranks)
            assert abs(ranks[updated_at, key] - split_no * total / 16) <= 1


def test_splits_are_even(spark, source_dir):
    assert_even_splits(spark, source_dir)


def test_splits_are_even_for_large_table_with_tied_timestamps(spark, tmp_path):
    num_rows = 600_000
    people = [
        (f"person-{n}", None, odd_catalog.at(max(n, num_rows // 2)))
        for n in range(num_rows)
    ]
    assert_even_splits(spark, odd_catalog.write(tmp_path, {"person": people}))


def assert_hot_keys(spark, source_dir):
    reported = collect_rows(estimates.approx_hot_keys(spark, source_dir))
    for table, column in estimates.HOT_KEY_COLUMNS:
        values = query(
            source_dir, f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL"
        )
        counts, total = Counter(value for (value,) in values), len(values)
        hot_keys = {
            row[1]: row[2:] for row in reported if row[0] == f"{table}.{column}"
        }
        assert {key for key, count in counts.items() if count >= 0.01 * total} <= set(
            hot_keys
        )
        for key, (estimate, total_rows) in hot_keys.items():
            assert total_rows == total and counts[key] >= 0.005 * total
            assert abs(estimate - counts[key]) <= 0.005 * total


def test_hot_keys(spark, source_dir):
    assert_hot_keys(spark, source_dir)


def test_hot_keys_with_more_distinct_keys_than_counters(spark, tmp_path):
    credits = [
        (f"f{n}", "star" if n % 100 == 0 else f"p{n}", None) for n in range(100_000)
    ]
    assert_hot_keys(spark, odd_catalog.write(tmp_path, {"person_filmwork": credits}))


def test_index_size(spark, source_dir):
    tokens = [
        (*row[:2], row[-1])
        for row in run_reference_query(source_dir, "tokenize_fields")
    ]
    sizes = collect_rows(estimates.approx_index_size(spark, source_dir))
    assert {size[0] for size in sizes} == {token[0] for token in tokens} | {"all"}
    for field, num_tokens, num_terms, num_postings in sizes:
        field_tokens = [token for token in tokens if field in (token[0], "all")]
        assert (num_tokens, num_postings) == (len(field_tokens), len(set(field_tokens)))
        assert num_terms == pytest.approx(
            len({term for *_, term in field_tokens}), rel=0.05, abs=2
        )


def test_commit_lag(spark, source_dir):
    reported = sorted(collect_rows(estimates.approx_commit_lag(spark, source_dir)))
    for spec in SPECS:
        lag_expr = "epoch_us(committed_at) - epoch_us(updated_at)"
        lags_sql = f"SELECT DISTINCT change_id, {lag_expr} FROM {spec.changes}"
        lags = sorted(lag for _, lag in query(source_dir, lags_sql) if lag is not None)
        percentile_rows = [row[1:] for row in reported if row[0] == spec.name]
        assert [row[0] for row in percentile_rows] == [50, 90, 95, 99]
        for percentile, lag, count in percentile_rows:
            expected_rank = percentile * count / 100
            tolerance = 0.002 * count + 1
            assert count == len(lags) and lag in lags
            assert (
                bisect_left(lags, lag) + 1 - tolerance
                <= expected_rank
                <= bisect_right(lags, lag) + tolerance
            )
