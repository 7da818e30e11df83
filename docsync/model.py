"""Document models.

A single declaration defines the storage schema, the validation and coercion rules, the fields
allowed by a strict mapping, and how each field is indexed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from enum import StrEnum
from typing import Any


class Kind(StrEnum):
    """Index field types, named after their search server equivalents."""

    KEYWORD = "keyword"
    TEXT = "text"
    FLOAT = "float"
    LONG = "long"
    NESTED = "nested"


_SCALAR_TYPES = {
    Kind.KEYWORD: "string",
    Kind.TEXT: "string",
    Kind.FLOAT: "double",
    Kind.LONG: "bigint",
}


@dataclass(frozen=True)
class Field:
    """A scalar, a list of scalars (`repeated`) or a list of records (see `records`).

    A text field with `raw` set is also indexed untokenized, as the keyword field `<name>.raw`.
    """

    name: str
    kind: Kind
    required: bool = False
    repeated: bool = False
    raw: bool = False
    members: tuple[Field, ...] = ()

    def __post_init__(self) -> None:
        if not (
            self.name.isascii() and self.name.isidentifier()
        ) or self.name.startswith("_"):
            raise ValueError(
                f"A field name must be a plain identifier, not {self.name!r}"
            )
        if (self.kind is Kind.NESTED) != bool(self.members and self.repeated):
            raise ValueError(f"{self.name}: declare nested fields with records()")
        if any(member.repeated for member in self.members):
            raise ValueError(f"{self.name}: the members of a record must be scalars")

    @property
    def item_type(self) -> str:
        """SQL type of the value, or the element type for a repeated field."""
        if self.members:
            return (
                "struct<"
                + ",".join(f"{m.name}:{m.item_type}" for m in self.members)
                + ">"
            )
        return _SCALAR_TYPES[self.kind]

    @property
    def sql_type(self) -> str:
        return f"array<{self.item_type}>" if self.repeated else self.item_type


def records(name: str, *members: Field, required: bool = False) -> Field:
    """Create a nested field: a list of records that are indexed independently."""
    return Field(name, Kind.NESTED, required=required, repeated=True, members=members)


@dataclass(frozen=True)
class Model:
    """Document schema for one index. `id` is the primary key; `label` names the display field."""

    index: str
    fields: tuple[Field, ...]
    label: str = "id"

    def __post_init__(self) -> None:
        if (
            "id" not in self.names
            or not self["id"].required
            or self["id"].sql_type != "string"
        ):
            raise ValueError(
                f"{self.index}: a model needs a required string field named id"
            )

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> Model:
        """Deserialize a model from the output of `dataclasses.asdict`."""

        def parse_field(field_data: Mapping[str, Any]) -> Field:
            members = tuple(map(parse_field, field_data["members"]))
            return Field(
                **{**field_data, "kind": Kind(field_data["kind"]), "members": members}
            )

        return cls(
            data["index"], tuple(map(parse_field, data["fields"])), data["label"]
        )

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def record_lists(self) -> list[Field]:
        return [field for field in self.fields if field.members]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.sql_type}" for field in self.fields)

    def widened(self, index: str, *fields: Field) -> Model:
        """Return a copy of this model for `index`, with `fields` appended."""
        return replace(self, index=index, fields=self.fields + fields)
