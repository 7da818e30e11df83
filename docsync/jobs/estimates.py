"""Low-cost estimates for planning a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.functions.text import lowercase_tokens
from docsync.functions.timestamps import has_valid_timestamp, micros_between
from docsync.jobs.analysis import repartition_catalog_texts
from docsync.jobs.views import union_per_index
from docsync.operators.cursor import CURSOR_ORDER
from docsync.operators.ranking import add_row_numbers
from docsync.operators.versions import union_all
from docsync.plans.films import MOVIES, PEOPLE
from docsync.plans.spec import IndexSpec
from docsync.sources.catalog import ParquetCatalog

HOT_KEY_COLUMNS = (
    ("genre_filmwork", "genre_id"),
    ("person_filmwork", "person_id"),
    ("person_filmwork", "filmwork_id"),
    ("filmwork_changes", "id"),
    ("person_changes", "id"),
)
# This many counters keep the count error below 0.1% of the rows. A 0.75% threshold therefore
# reports every key with at least 1% of the rows, and none with less than 0.5%.
HOT_KEY_COUNTERS = 10_000
HOT_KEY_SHARE = 0.0075

# 2^16 registers give a standard error of 0.4%.
HLL_LOG_REGISTERS = 16

LAG_PERCENTILES = (50, 90, 95, 99)
# A KLL sketch of this size has a rank error of about 0.02%.
LAG_SKETCH_SIZE = 16_384


def approx_extract_splits(
    spark: SparkSession, source_dir: str, ranges: int = 16
) -> DataFrame:
    """Compute split points that divide a backfill of films or people into nearly equal ranges.

    Split points are (updated_at, id) cursor positions, so they can fall between rows with the same
    timestamp. One distributed sort ranks all rows, so range sizes differ by at most one row.
    """
    catalog = ParquetCatalog(spark, source_dir)

    def get_cursor_positions(spec: IndexSpec) -> DataFrame:
        return catalog[spec.root].filter(has_valid_timestamp()).select(*CURSOR_ORDER)

    # Split point k is the row with rank ceil(k * total_rows / ranges).
    first_split = f"position * {ranges} DIV group_size + 1"
    last_split = f"least((position + 1) * {ranges} DIV group_size, {ranges - 1})"
    return (
        add_row_numbers(
            union_per_index(get_cursor_positions, (MOVIES, PEOPLE)),
            ["index_name"],
            CURSOR_ORDER,
        )
        .filter(f"{first_split} <= {last_split}")
        .selectExpr(
            "index_name",
            f"explode(sequence(int({first_split}), int({last_split}))) AS split_no",
            *CURSOR_ORDER,
            "group_size AS total_rows",
        )
    )


def approx_hot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find skewed keys, which account for about 1% or more of a link or change table.

    Only one frequent-items sketch per task is shuffled, regardless of key cardinality.
    """
    catalog = ParquetCatalog(spark, source_dir)
    top_k = int(2 / HOT_KEY_SHARE)
    sketches = union_all(
        catalog[table]
        .filter(F.col(column).isNotNull())
        .selectExpr(
            f"'{table}.{column}' AS key_column",
            f"approx_top_k({column}, {top_k}, {HOT_KEY_COUNTERS}) AS frequent",
            "count(*) AS total_rows",
        )
        for table, column in HOT_KEY_COLUMNS
    )
    candidates = sketches.selectExpr(
        "key_column", "inline(frequent) AS (key_value, est_rows)", "total_rows"
    )
    return candidates.filter(f"est_rows >= total_rows * {HOT_KEY_SHARE}")


def approx_index_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate vocabulary size and count postings, per text field and overall.

    Postings are counted within each text and terms with HyperLogLog, so no tokens are shuffled.
    """
    field_stats = (
        repartition_catalog_texts(ParquetCatalog(spark, source_dir))
        .select("field", lowercase_tokens("text").alias("terms"))
        .selectExpr(
            "field", "array_size(terms) AS tokens", "array_distinct(terms) AS terms"
        )
        .selectExpr("field", "tokens", "posexplode_outer(terms) AS (n, term)")
        .groupBy("field")
        .agg(
            F.expr("sum(IF(n = 0, tokens, 0)) AS tokens"),
            F.hll_sketch_agg("term", HLL_LOG_REGISTERS).alias("terms"),
            F.count("term").alias("postings"),
        )
        .filter("tokens > 0")
    )
    return (
        field_stats.withColumn("field", F.expr("explode(array(field, 'all'))"))
        .groupBy("field")
        .agg(
            F.sum("tokens").alias("n_tokens"),
            F.hll_sketch_estimate(F.hll_union_agg("terms")).alias("est_terms"),
            F.sum("postings").alias("est_postings"),
        )
    )


def approx_commit_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate percentiles of the lag from update to commit, for sizing a lookback window."""
    catalog = ParquetCatalog(spark, source_dir)
    lag = micros_between(F.col("updated_at"), F.col("committed_at")).alias("lag")
    changes = union_per_index(
        lambda spec: catalog[spec.changes].select("change_id", lag)
    )
    lags = changes.dropna().distinct()
    probabilities = F.lit([percentile / 100 for percentile in LAG_PERCENTILES])
    quantiles = F.kll_sketch_get_quantile_bigint(
        F.kll_sketch_agg_bigint("lag", LAG_SKETCH_SIZE), probabilities
    )
    lag_by_percentile = F.map_from_arrays(F.lit(list(LAG_PERCENTILES)), "quantiles")
    return (
        lags.groupBy("index_name")
        .agg(quantiles.alias("quantiles"), F.count("*").alias("n_changes"))
        .select(
            "index_name",
            F.explode(lag_by_percentile).alias("percentile", "lag_micros"),
            "n_changes",
        )
    )
