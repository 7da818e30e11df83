"""SQL fragments that read parsed JSON (`VARIANT` values) and coerce it to a model's types.

Models expand to hundreds of these, so they are composed as strings and parsed by Spark once.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from docsync.model import Field, Kind

# Digits with an optional minus sign and an optional fractional part.
PLAIN_DECIMAL = r"^-?[0-9]+([.][0-9]+)?\\z"

# From the previous match, skip strings and other values up to the next integer over 38 digits.
_LONG_INTEGER = r"-?[1-9][0-9]{38,}+(?=\s*+[,\]}])"
_OTHER_JSON = r'"(?:[^"\\]++|\\.)*+"|[-+.0-9eE]++|[^"]'
_NEXT_LONG_INTEGER = rf"\G((?:(?!{_LONG_INTEGER})(?:{_OTHER_JSON}))*+)({_LONG_INTEGER})"


def quote_long_integers(text: str) -> str:
    """Quote JSON integers that would otherwise lose precision when parsed.

    Coercion treats the quoted value like the original number: as digits in a text field, and as a
    number in a numeric field such as a rating.
    """
    quoted = f"""regexp_replace({text}, r'{_NEXT_LONG_INTEGER}', '$1"$2"')"""
    return f"IF({text} RLIKE '[0-9]{{39}}', {quoted}, {text})"


def allow_repeated_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark rejects them by default.

    This is only available as a session setting, which Spark reads at query execution time.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(text: str) -> str:
    """Parse text into a map if it is exactly one JSON object, otherwise return null.

    The parser ignores trailing content after the first value. To detect it, the text is wrapped in
    an array with its hash as a final sentinel, and accepted only if the parser reaches that hash.
    """
    items = as_list(f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))")
    is_valid = f"array_size(_items) = 2 AND try_cast(get(_items, 1) AS bigint) = xxhash64({text})"
    return f"transform(array({items}), _items -> IF({is_valid}, {as_object('_items[0]')}, NULL))[0]"


def as_object(value: str) -> str:
    return f"try_cast({value} AS map<string, variant>)"


def as_list(value: str) -> str:
    return f"try_cast({value} AS array<variant>)"


def get_member(value: str, name: str) -> str:
    """Extract an object member; return null if it is missing or the value is not an object."""
    return f"try_variant_get({value}, '$.{name}')"


def is_absent(value: str) -> str:
    return f"({value} IS NULL OR is_variant_null({value}))"


def json_type(value: str) -> str:
    """Return the JSON type name: null, boolean, number, string, array or object."""
    type_names = "'VOID', 'null', 'BOOLEAN', 'boolean', 'STRING', 'string'"
    type_names += ", 'ARRAY', 'array', 'OBJECT', 'object'"
    base_type = f"substring_index(schema_of_variant({value}), '<', 1)"
    return f"coalesce(try_element_at(map({type_names}), {base_type}), 'number')"


def as_text(value: str) -> str:
    """Cast a scalar to a string, expanding whole numbers written in scientific notation."""
    number = f"try_cast({value} AS double)"
    digits = f"IF({number} % 1 = 0, format_string('%.0f', {number} + 0D), NULL)"
    text = f"try_cast({value} AS string)"
    return (
        f"CASE WHEN schema_of_variant({value}) IN ('STRING', 'BOOLEAN', 'BIGINT') THEN {text}"
        f" WHEN schema_of_variant({value}) LIKE 'DECIMAL%' THEN {text}"
        f" WHEN schema_of_variant({value}) = 'DOUBLE' THEN coalesce({digits}, {text}) END"
    )


def as_number(value: str, sql_type: str) -> str:
    """Cast a number or a plain decimal string to `sql_type`. Other values become null."""
    is_plain_decimal = f"try_cast({value} AS string) RLIKE '{PLAIN_DECIMAL}'"
    is_numeric = f"{is_plain_decimal} OR schema_of_variant({value}) = 'DOUBLE'"
    return f"IF({is_numeric}, try_cast({value} AS {sql_type}), NULL)"


def coerce_item(value: str, field: Field) -> str:
    """Coerce a single scalar or struct. Values that cannot be converted become null."""
    if field.members:
        pairs = (
            f"'{m.name}', {coerce_item(get_member(value, m.name), m)}"
            for m in field.members
        )
        return f"named_struct({', '.join(pairs)})"
    if field.kind in (Kind.FLOAT, Kind.LONG):
        return as_number(value, field.item_type)
    return as_text(value)


def coerce(value: str, field: Field) -> str:
    """Coerce an entire field, dropping undeclared members and setting missing ones to null."""
    if field.repeated:
        return f"transform({as_list(value)}, _item -> {coerce_item('_item', field)})"
    return coerce_item(value, field)
