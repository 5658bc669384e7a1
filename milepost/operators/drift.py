"""Handle schema drift: build one typed table from JSON objects with varying keys and value types.

Each object is flattened into *cells*, a map from key path to value. Tasks report the value types
seen for each path, these are merged, and each column gets the narrowest type that fits them all.
Results do not depend on how the objects are distributed across files.

Spark's parser can return any value as text, but then ``5`` and ``"5"`` are indistinguishable. Every
string is therefore prefixed with a marker before parsing, and a cell that starts with the marker
holds the unescaped content of a string.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.text import DECIMAL, is_full_match
from milepost.operators.evaluation import let

# Dynamic keys, such as IDs, would produce a table too wide to read.
MOST_COLUMNS = 10_000

_MARK = "'"
_STRING_CONTENT = r'((?:[^"\\]++|\\.)*+)'

_INTEGER, _FRACTION, _DECIMAL_TEXT, _BOOLEAN, _OTHER = (1 << bit for bit in range(5))


def mark_json_strings(json: Column) -> Column:
    return F.regexp_replace(json, f'"{_STRING_CONTENT}"', f'"{_MARK}$1"')


def _deduplicate_keys(cells: Column) -> Column:
    def is_last(cell: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.slice(cells["name"], index + 2, F.size(cells)), cell["name"]
        )

    has_unique_keys = F.size(F.array_distinct(cells["name"])) == F.size(cells)
    return F.when(has_unique_keys, cells).otherwise(F.filter(cells, is_last))


def object_entries(marked_object: Column, prefix: Column | str = "") -> Column:
    """Return the ``name, value`` entries of an object marked by :func:`mark_json_strings`.

    Duplicate keys keep their last value.
    """

    def to_cell(entry: Column) -> Column:
        name = F.concat(F.lit(prefix), F.substr(entry["key"], F.lit(2)))
        return F.struct(name.alias("name"), entry["value"].alias("value"))

    entries = F.map_entries(F.from_json(marked_object, "map<string, string>"))
    return let(F.transform(entries, to_cell), _deduplicate_keys)


def flatten_entries(top: Column) -> Column:
    """Flatten :func:`object_entries` output, at any nesting depth, into a map of dotted paths."""

    def is_object(cell: Column) -> Column:
        return cell["value"].startswith("{")

    def expand_cell(cell: Column) -> Column:
        children = object_entries(cell["value"], F.concat(cell["name"], F.lit(".")))
        return F.when(is_object(cell), children).otherwise(F.array(cell))

    def flatten_one_level(cells: Column, _: Column) -> Column:
        flattened = F.flatten(F.transform(cells, expand_cell))
        return F.when(F.exists(cells, is_object), flattened).otherwise(cells)

    def flatten_all_levels(cells: Column) -> Column:
        # Iterate once per opening brace; the brace count is an upper bound on the nesting depth.
        braces = F.split(F.array_join(F.filter(cells, is_object)["value"], ""), "[{]")
        initial = cells.cast("array<struct<name: string, value: string>>")
        return F.aggregate(braces, initial, flatten_one_level, _deduplicate_keys)

    return F.map_from_entries(let(top, flatten_all_levels))


def _type_flag(value: Column) -> Column:
    is_decimal = is_full_match(value, _MARK + DECIMAL)
    return (
        F.when(value.isNull(), 0)
        .when(
            value.startswith(_MARK), F.when(is_decimal, _DECIMAL_TEXT).otherwise(_OTHER)
        )
        .when(value.isin("true", "false"), _BOOLEAN)
        .when(value.startswith("["), _OTHER)
        .when(
            is_full_match(value, "-?[0-9]+") & value.try_cast("bigint").isNotNull(),
            _INTEGER,
        )
        .otherwise(_FRACTION)
    )


def _widen_type(type_flags: int) -> str:
    if not type_flags & ~_INTEGER:
        return "bigint"
    if not type_flags & (_BOOLEAN | _OTHER) and type_flags != _DECIMAL_TEXT:
        return "double"
    return "boolean" if type_flags == _BOOLEAN else "string"


def infer_column_types(rows: DataFrame) -> dict[str, str]:
    """Infer a type for each key in the ``cells`` column, sorted by key.

    Use the first of ``bigint``, ``double``, ``boolean`` and ``string`` that fits all values.
    ``double`` also accepts decimal strings, provided at least one value is a JSON number.
    """
    flags = (
        rows.select(F.explode("cells"))
        .groupBy("key")
        .agg(F.bit_or(_type_flag(F.col("value"))))
    )
    collected = flags.take(MOST_COLUMNS + 1)
    if len(collected) > MOST_COLUMNS:
        raise ValueError(
            f"The input has over {MOST_COLUMNS} keys, too many to be columns."
        )
    return {name: _widen_type(type_flags) for name, type_flags in sorted(collected)}


def typed_columns(types: Mapping[str, str]) -> list[Column]:
    """Extract typed columns from ``cells``. Missing keys are null and arrays remain JSON text."""

    def extract_column(name: str) -> Column:
        value = F.try_element_at("cells", F.lit(name))
        unmarked = F.regexp_replace(value, f'"{_MARK}{_STRING_CONTENT}"', '"$1"')
        text = F.when(value.startswith(_MARK), F.substr(value, F.lit(2)))
        return (
            text.when(value.startswith("["), unmarked)
            .otherwise(value)
            .try_cast(types[name])
        )

    return [extract_column(name).alias(name) for name in types]


def non_null_cells(types: Mapping[str, str]) -> Column:
    """Pack the non-null typed columns into an array of ``name, type, number, text`` structs."""

    def to_cell(name: str) -> Column:
        value = F.col(f"`{name.replace('`', '``')}`")
        is_number = F.lit(types[name] in ("bigint", "double"))
        cell = F.struct(
            F.lit(name).alias("name"),
            F.lit(types[name]).alias("type"),
            F.when(is_number, value.try_cast("double")).alias("number"),
            F.when(~is_number, value.cast("string")).alias("text"),
        )
        return F.when(value.isNotNull(), cell)

    cells = F.array(*map(to_cell, types))
    schema = "array<struct<name: string, type: string, number: double, text: string>>"
    return F.array_compact(cells.cast(schema))
