"""Conform documents to their model and collect validation errors.

`validate` returns the model's fields, every input column whose name starts with an underscore, and

    _id        the document's key
    _errors    (path, problem, count) for each error, ordered by path; empty if the document is valid
    _rejected  whether the document has any errors
    _offset, _records, _split   as described in `docsync.operators.nesting`

A problem is `missing` (a required value or a list item is null) or `type` (a value cannot be
coerced). Paths use dot notation without array indexes, like `actors.name`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from docsync.functions import variants
from docsync.model import Field, Model
from docsync.workspace import stage, stage_with_metrics

ERRORS_TYPE = "array<struct<path:string,problem:string,count:bigint>>"


class Check(NamedTuple):
    """A validation error and the SQL expression that counts it per document; true counts as one."""

    path: str
    problem: str
    count: str


def errors_sql(checks: Iterable[Check]) -> str:
    """Return SQL for an array with one error struct per failed check."""
    error_structs = (
        f"named_struct('path', '{path}', 'problem', '{problem}', 'count', bigint({count}))"
        for path, problem, count in sorted(checks)
    )
    return f"filter(array({', '.join(error_structs)}), _error -> _error.count > 0)"


def _count_items(items: str, condition: str) -> str:
    return f"array_size(filter({items}, _item -> {condition}))"


def build_null_checks(
    field: Field, value: str, input_type: DataType | None
) -> Iterator[Check]:
    """Yield null checks for a value that already has the field's type.

    Array items and their members are only checked where `input_type` is nullable.
    """
    if field.required:
        yield Check(field.name, "missing", f"{value} IS NULL")
    if not isinstance(input_type, ArrayType):
        return
    if input_type.containsNull:
        yield Check(field.name, "missing", _count_items(value, "_item IS NULL"))
    for member in field.members:
        if member.required and input_type.elementType[member.name].nullable:
            is_missing = f"_item IS NOT NULL AND _item.`{member.name}` IS NULL"
            yield Check(
                f"{field.name}.{member.name}",
                "missing",
                _count_items(value, is_missing),
            )


def build_coercion_checks(field: Field, raw: str, value: str) -> Iterator[Check]:
    """Yield checks for the `VARIANT` expression `raw`, whose coerced form is `value`."""
    is_absent = variants.is_absent
    missing_counts = [f"int({is_absent(raw)})"] if field.required else []
    type_error_counts = [f"int({value} IS NULL AND NOT {is_absent(raw)})"]

    def count_item_errors(coerced_item: str, condition: str) -> str:
        # An invalid item always coerces to null, so arrays without nulls skip the second scan.
        count_sql = _count_items(variants.as_list(raw), condition)
        return f"IF(exists({value}, _item -> {coerced_item} IS NULL), {count_sql}, 0)"

    is_object = f"{variants.as_object('_item')} IS NOT NULL"
    if field.repeated:
        coerced_item = f"_item.`{field.members[0].name}`" if field.members else "_item"
        is_coercible = (
            is_object
            if field.members
            else f"{variants.coerce_item('_item', field)} IS NOT NULL"
        )
        missing_counts.append(count_item_errors(coerced_item, is_absent("_item")))
        type_error_counts.append(
            count_item_errors(
                coerced_item, f"NOT {is_absent('_item')} AND NOT ({is_coercible})"
            )
        )
    if missing_counts:
        yield Check(field.name, "missing", " + ".join(missing_counts))
    yield Check(field.name, "type", " + ".join(type_error_counts))

    for member in field.members:
        path, coerced_item = f"{field.name}.{member.name}", f"_item.`{member.name}`"
        raw_member = variants.get_member("_item", member.name)
        if member.required:
            yield Check(
                path,
                "missing",
                count_item_errors(
                    coerced_item, f"{is_absent(raw_member)} AND {is_object}"
                ),
            )
        has_type_error = f"NOT {is_absent(raw_member)} AND {variants.coerce_item(raw_member, member)} IS NULL"
        yield Check(path, "type", count_item_errors(coerced_item, has_type_error))


def single_part_columns_sql(model: Model) -> dict[str, str]:
    """Return SQL for the part columns of a document stored in a single row."""
    sizes = [f"coalesce(array_size(`{field.name}`), 0)" for field in model.record_lists]
    return {"_offset": "0L", "_records": " + ".join(["0L", *sizes]), "_split": "false"}


def validate(
    documents: DataFrame, model: Model, extra_checks: Sequence[Check] = ()
) -> DataFrame:
    """Conform documents to `model` and flag invalid ones; see the module docstring for the output.

    Undeclared columns are dropped and missing ones are null. Columns with a mismatched type are
    coerced using the rules for JSON input. `extra_checks` run against the conformed fields.
    """
    dtypes = dict(documents.dtypes)
    metadata_cols = [name for name in dtypes if name.startswith("_")]
    metadata_cols = [
        name for name in metadata_cols if name not in ("_id", "_errors", "_rejected")
    ]
    raw_cols = {}
    field_exprs = []
    checks = list(extra_checks)
    for field in model.fields:
        column = f"`{field.name}`"
        if dtypes.get(field.name, "void") == "void":
            field_exprs.append(f"cast(NULL AS {field.sql_type}) AS {column}")
            checks += build_null_checks(field, column, None)
        elif dtypes[field.name] == field.sql_type:
            field_exprs.append(column)
            checks += build_null_checks(
                field, column, documents.schema[field.name].dataType
            )
        else:
            raw = f"_raw_{field.name}"
            variant_sql = f"parse_json(to_json(named_struct('value', {column})))"
            raw_cols[raw] = F.expr(variants.get_member(variant_sql, "value"))
            field_exprs.append(f"{variants.coerce(raw, field)} AS {column}")
            checks += build_coercion_checks(field, raw, column)

    part_defaults = [
        f"{sql} AS {name}"
        for name, sql in single_part_columns_sql(model).items()
        if name not in dtypes
    ]
    validated = (
        documents.withColumns(raw_cols)
        .selectExpr(*field_exprs, *metadata_cols, *raw_cols)
        .selectExpr(
            "id AS _id", "*", *part_defaults, f"{errors_sql(checks)} AS _errors"
        )
        .drop(*raw_cols)
    )
    if "_split" in dtypes:
        validated = _propagate_errors_across_parts(validated)
    return validated.selectExpr("*", "array_size(_errors) > 0 AS _rejected")


def _propagate_errors_across_parts(validated: DataFrame) -> DataFrame:
    """Copy a split document's errors to all its parts, so they are accepted or rejected together."""
    unsplit = validated.filter("NOT _split")
    parts, metrics = stage_with_metrics(
        validated.filter("_split"), faulty=F.expr("count_if(array_size(_errors) > 0)")
    )
    if not metrics["faulty"]:
        return unsplit.unionByName(parts)

    key_cols = [name for name in ("_id", "_version") if name in parts.columns]
    parts = parts.withColumn("_document", F.struct(*key_cols))
    # Scalar fields repeat in every part, so count their errors in the first part only.
    document_errors = stage(
        parts.selectExpr("_document", "_offset", "inline(_errors)")
        .filter("_offset = 0 OR contains(path, '.')")
        .groupBy("_document", "path", "problem")
        .agg(F.expr("sum(count) AS count"))
        .groupBy("_document")
        .agg(
            F.expr("sort_array(collect_list(struct(path, problem, count))) AS _shared")
        )
    )
    parts = parts.join(document_errors, "_document", "left").withColumn(
        "_errors", F.coalesce("_shared", "_errors")
    )
    return unsplit.unionByName(parts.drop("_document", "_shared"))


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the valid documents from a `validate` result."""
    return validated.filter("NOT _rejected").drop("_errors", "_rejected")
