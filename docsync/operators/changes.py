"""Change detection between builds and between successive versions of a row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from docsync.operators.ranking import add_row_numbers


def changed_fields_sql(old_col: str, new_col: str, fields: Sequence[str]) -> str:
    """Build SQL that lists the fields differing between two structs, sorted and comma-separated.

    The expression is null if either struct is null.
    """
    field_exprs = (
        f"IF({old_col}.`{name}` <=> {new_col}.`{name}`, NULL, '{name}')"
        for name in sorted(fields)
    )
    return f"IF({old_col} IS NULL OR {new_col} IS NULL, NULL, concat_ws(',', {', '.join(field_exprs)}))"


def diff(
    old_df: DataFrame, new_df: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Return `action`, `changed_fields` and the `old` and `new` structs for each changed key."""
    fields_sql = ", ".join(f"`{name}`" for name in fields)
    return (
        old_df.selectExpr(key, f"struct({fields_sql}) AS old")
        .join(new_df.selectExpr(key, f"struct({fields_sql}) AS new"), key, "full")
        .filter("NOT old <=> new")
        .selectExpr(
            key,
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete'"
            " ELSE 'update' END AS action",
            f"{changed_fields_sql('old', 'new', fields)} AS changed_fields",
            "old",
            "new",
        )
    )


def build_validity_periods(
    versions: DataFrame, key: str, time_col: str, fields: Sequence[str]
) -> DataFrame:
    """Merge consecutive versions with equal `fields` into numbered validity periods (SCD Type 2).

    `time_col` must be unique within a key. Adjacent versions are compared with a self-join on
    position instead of a window, so a hot key is spread across all tasks.
    """
    fields_sql = ", ".join(f"`{name}`" for name in fields)
    numbered_versions = add_row_numbers(
        versions.selectExpr(
            key, f"{time_col} AS valid_from", f"struct({fields_sql}) AS value"
        ),
        [key],
        ["valid_from"],
    )
    previous_versions = numbered_versions.selectExpr(
        key, "position + 1 AS position", "value AS previous"
    )
    period_starts = (
        numbered_versions.join(previous_versions, [key, "position"], "left")
        .filter("NOT value <=> previous")
        .selectExpr(
            key,
            "valid_from",
            "value",
            f"{changed_fields_sql('previous', 'value', fields)} AS changed_fields",
            "position AS first_write",
            "group_size AS all_writes",
        )
    )
    periods = add_row_numbers(period_starts, [key], ["first_write"])
    next_periods = periods.filter("position > 0").selectExpr(
        key,
        "position - 1 AS position",
        "valid_from AS valid_to",
        "first_write AS next_write",
    )
    return periods.join(next_periods, [key, "position"], "left").selectExpr(
        key,
        "position + 1 AS version_no",
        "valid_from",
        "valid_to",
        "value.*",
        "coalesce(next_write, all_writes) - first_write AS n_writes",
        "changed_fields",
    )
