"""Field definitions and types for declaring text record schemas."""

from dataclasses import dataclass

from milepost.functions.text import DECIMAL, INTEGER


@dataclass(frozen=True)
class FieldType:
    """A type whose values must match ``pattern``, cast to ``sql_type`` and fall within ``bounds``.

    ``plain`` is a stricter fast-path pattern that matches only common, valid values. Loaders
    combine these patterns into one check per record, and fall back to field-by-field validation
    only for records that do not match.
    """

    name: str
    sql_type: str
    pattern: str | None = None
    plain: str | None = None
    bounds: tuple[int, int] | None = None


TEXT = FieldType("text", "string")
BIT = FieldType("bit", "boolean", "[01]", plain="[01]")
BYTE = FieldType("byte", "smallint", INTEGER, plain="[0-9]{1,2}", bounds=(0, 255))
SMALLINT = FieldType("smallint", "smallint", INTEGER, plain="[0-9]{1,4}")
INT = FieldType("int", "int", INTEGER, plain="[0-9]{1,9}")
BIGINT = FieldType("bigint", "bigint", INTEGER, plain="[0-9]{1,18}")
DOUBLE = FieldType("double", "double", DECIMAL, plain=DECIMAL)
DEGREES = FieldType(
    "degrees", "decimal(9,6)", DECIMAL, plain=r"-?1?[0-9]{1,2}(?:\.[0-9]+)?"
)
INSTANT = FieldType("instant", "timestamp")


@dataclass(frozen=True)
class Field:
    """A record field definition. ``max_length`` is in characters; ``width`` is in bytes."""

    name: str
    type: FieldType
    required: bool = True
    max_length: int | None = None
    width: int | None = None
    key: bool = False


def fields(names: str, field_type: FieldType, **field_options) -> list[Field]:
    """Build fields with the same type and options from a space-separated string of names."""
    return [Field(name, field_type, **field_options) for name in names.split()]
