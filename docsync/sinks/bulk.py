"""The line-delimited bulk format of search servers: an action line, then a source line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.model import Model

DOCUMENTS_PER_FILE = 100_000

# Every index action starts with this. It cannot match inside a string, as JSON escapes the quotes.
_INDEX_ACTION_PREFIX = '{"index":{"_index":'


def action_sql(op_type: str, model: Model) -> str:
    """Return SQL for the `index` or `delete` action line of a stored document."""
    metadata = f"named_struct('_index', '{model.index}', '_id', _id)"
    return f"to_json(named_struct('{op_type}', {metadata}))"


def source_sql(model: Model) -> str:
    """Return SQL that serializes exactly the model's fields to JSON, including nulls."""
    fields = ", ".join(f"`{name}`" for name in model.names)
    return f"to_json(struct({fields}), map('ignoreNullFields', 'false'))"


def _actions(df: DataFrame, model: Model, id_expr: str, lines_expr: str) -> DataFrame:
    return df.selectExpr(
        f"'{model.index}' AS index_name", f"{id_expr} AS id", f"{lines_expr} AS lines"
    )


def build_index_actions(
    documents: DataFrame, model: Model, id_expr: str = "_id"
) -> DataFrame:
    """Return (index_name, id, lines) per row; `id` identifies the stored document it belongs to.

    The action and source lines share one value, so they cannot be separated.
    """
    lines_expr = rf"concat({action_sql('index', model)}, '\n', {source_sql(model)})"
    return _actions(documents, model, id_expr, lines_expr)


def build_delete_actions(
    documents: DataFrame, model: Model, id_expr: str = "_id"
) -> DataFrame:
    """Like `build_index_actions`, but for deleting the documents from the server."""
    return _actions(documents, model, id_expr, action_sql("delete", model))


def write_files(
    actions: DataFrame, path: str, documents_per_file: int = DOCUMENTS_PER_FILE
) -> None:
    """Write actions to a new directory of UTF-8 files, each a valid bulk request body."""
    actions.select("lines").write.option("maxRecordsPerFile", documents_per_file).text(
        path
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of bulk files as (file_name, action_line, source_line) per index action.

    The action prefix is the record delimiter, so the files are splittable like any other text.
    """
    records = spark.read.text(path, lineSep=_INDEX_ACTION_PREFIX).filter("value <> ''")
    return records.selectExpr(
        "_metadata.file_name", r"split(value, '\n') AS lines"
    ).select(
        "file_name",
        F.concat(F.lit(_INDEX_ACTION_PREFIX), F.get("lines", 0)).alias("action_line"),
        F.get("lines", 1).alias("source_line"),
    )


def parse_lines(lines: DataFrame, source_ddl: str) -> DataFrame:
    """Add the parsed `action`, with `_index` and `_id`, and the parsed `source`."""
    action = F.from_json("action_line", "index struct<_index: string, _id: string>")[
        "index"
    ]
    return lines.withColumns(
        {"action": action, "source": F.from_json("source_line", source_ddl)}
    )
