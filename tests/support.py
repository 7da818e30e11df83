"""Test helpers for collecting and comparing query results."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import duckdb
from pyspark.sql import DataFrame, SparkSession

from docsync.jobs import sql
from docsync.sources.catalog import SCHEMAS


def database(source_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'")
    return connection


def query(source_dir: str, statement: str) -> list[tuple]:
    return database(source_dir).sql(statement).fetchall()


def run_reference_query(source_dir: str, job: str) -> list[tuple]:
    """Run the job's reference SQL in DuckDB and return the expected rows."""
    return query(source_dir, sql.build_job_sql(job))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.selectExpr(*columns or "*").collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, comparing floats to nine significant digits."""

    def to_multiset(rows: Iterable[tuple]) -> Counter:
        return Counter(
            tuple(
                f"{value:.9g}" if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    actual_counts = to_multiset(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_counts = to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(df: DataFrame) -> float:
    """Execute the query and return its total uncompressed shuffle size in bytes."""
    df.collect()
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    sizes = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w)", plan
    )
    return sum(float(size) * 1024 ** "BKMG".index(unit) for size, unit in sizes)


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)
