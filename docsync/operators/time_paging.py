"""Detection of rows skipped by a loader that paginates by timestamp only.

When a page ends inside a run of equal timestamps, such a loader skips the rest of the run, which
shifts all later pages. This looks sequential, but the number of rows skipped in a block depends
only on the earlier skip count modulo the page size. Each block therefore gets a small lookup table
of skip counts by remainder. The tables are combined up a tree, and the cumulative count before each
block is propagated back down. This is a parallel prefix scan: no task processes more than `FAN_OUT`
runs or blocks at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.operators.cursor import CURSOR_ORDER
from docsync.operators.nesting import collect_sorted_list
from docsync.operators.ranking import add_row_numbers
from docsync.operators.sizing import repartition_if_small
from docsync.workspace import stage_with_metrics

FAN_OUT = 1024

# Maps (cumulative skip count, step) to the cumulative skip count after that step.
TransitionFn = Callable[[Column, Column], Column]


def find_skipped_rows(
    df: DataFrame, group_col: str, page_size: int, fan_out: int = FAN_OUT
) -> DataFrame:
    """Return each group's skipped rows, with the `page_no` after which they were skipped."""

    def get_remaining_capacity(skip_count: Column, run: Column) -> Column:
        return page_size - (run["place"] - skip_count) % page_size

    def apply_run(skip_count: Column, run: Column) -> Column:
        return skip_count + F.greatest(
            run["size"] - get_remaining_capacity(skip_count, run), F.lit(0)
        )

    numbered = add_row_numbers(df, [group_col], CURSOR_ORDER)
    tied_runs = (
        numbered.groupBy(group_col, "updated_at")
        .agg(F.min("position").alias("place"), F.count("*").alias("size"))
        .filter("size > 1")
        .select(group_col, F.struct("place", "size", "updated_at").alias("step"))
    )
    skip_count, run = F.col("lost"), F.col("step")
    truncated_runs = (
        _add_cumulative_skip_counts(tied_runs, group_col, apply_run, page_size, fan_out)
        .filter(run["size"] > get_remaining_capacity(skip_count, run))
        .select(
            group_col,
            "step.updated_at",
            (run["place"] + get_remaining_capacity(skip_count, run)).alias(
                "first_lost"
            ),
            F.expr(f"(step.place - lost) DIV {page_size} + 1 AS page_no"),
        )
    )
    skipped = numbered.join(truncated_runs, [group_col, "updated_at"]).filter(
        "position >= first_lost"
    )
    return skipped.select(*df.columns, "page_no")


def _add_cumulative_skip_counts(
    steps: DataFrame,
    group_col: str,
    transition_fn: TransitionFn,
    page_size: int,
    fan_out: int,
) -> DataFrame:
    """Add `lost`, the number of rows skipped before each `step`.

    `step` is a struct whose first field, `place`, is its position.
    """

    def apply_block(skip_count: Column, block: Column) -> Column:
        return skip_count + F.get(block["losses"], (skip_count % page_size).cast("int"))

    blocks, metrics = stage_with_metrics(
        steps.groupBy(group_col, F.expr(f"step.place DIV {fan_out} AS place")).agg(
            collect_sorted_list("step").alias("steps")
        ),
        last=F.max("place"),
    )
    if metrics["last"]:
        remainders = F.expr(f"sequence(0L, {page_size - 1}L)")
        skips_by_remainder = F.transform(
            remainders,
            lambda remainder: F.aggregate("steps", remainder, transition_fn)
            - remainder,
        )
        block_step = F.struct("place", skips_by_remainder.alias("losses")).alias("step")
        parent_steps = repartition_if_small(blocks).select(group_col, block_step)
        prefix_counts = _add_cumulative_skip_counts(
            parent_steps, group_col, apply_block, page_size, fan_out
        )
        blocks = blocks.join(
            prefix_counts.select(group_col, "step.place", "lost"), [group_col, "place"]
        )
    else:
        blocks = blocks.selectExpr("*", "0L AS lost")

    running_counts = F.aggregate(
        "steps",
        F.array("lost"),
        lambda acc, step: F.array_append(
            acc, transition_fn(F.element_at(acc, -1), step)
        ),
    )
    steps_with_counts = F.inline(F.arrays_zip("steps", running_counts)).alias(
        "step", "lost"
    )
    return blocks.select(group_col, steps_with_counts).filter("step IS NOT NULL")
