"""Enforce declared types, lengths, ranges and nullability on string values."""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.text import is_non_empty, is_full_match
from milepost.operators.evaluation import with_columns_evaluated_once
from milepost.schemas.fields import TEXT, Field, FieldType

VALIDATION_COLUMNS = ("_fault", "_source")


class ValidationSplit(NamedTuple):
    """Records split into typed ``valid`` rows and ``rejected`` rows with a ``reason`` column."""

    valid: DataFrame
    rejected: DataFrame

    def or_fail(self) -> DataFrame:
        """Return the valid rows, or raise ``ValueError`` if any record was rejected."""
        first_rejected = self.rejected.first()
        if first_rejected is not None:
            raise ValueError(f"Rejected record: {first_rejected.asDict()}")
        return self.valid


@dataclass(frozen=True)
class ValidatedRecords:
    """Records and their validation results in one DataFrame. Unpacks like :class:`ValidationSplit`.

    In addition to the typed columns, a rejected row holds its validation error in ``_fault`` and
    its raw values in ``_source``.
    """

    rows: DataFrame

    @property
    def verdict(self) -> Column:
        return F.when(F.isnull("_fault"), "valid").otherwise("rejected")

    @property
    def valid(self) -> DataFrame:
        return self.rows.where("_fault IS NULL").drop(*VALIDATION_COLUMNS)

    @property
    def rejected(self) -> DataFrame:
        return self.rows.where("_fault IS NOT NULL").select("_source.*", "_fault.*")

    def __iter__(self) -> Iterator[DataFrame]:
        return iter((self.valid, self.rejected))

    def or_fail(self) -> DataFrame:
        return ValidationSplit(*self).or_fail()


def literal_rows(rows: Sequence[dict], schema: str) -> Column:
    """Build a constant array of structs that is a single plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")


def fault(reason: Column | str, field_name: Column | None = None) -> Column:
    """Build a validation error struct. ``field_name`` is null for record-level errors."""
    return F.struct(
        F.lit(reason).alias("reason"),
        F.lit(field_name).cast("string").alias("field_name"),
    )


def _matches_type(value: Column, field_type: FieldType) -> Column:
    typed_value = value.try_cast(field_type.sql_type)
    is_valid = typed_value.isNotNull()
    if field_type.bounds:
        is_valid &= typed_value.between(*field_type.bounds)
    return (
        is_full_match(value, field_type.pattern) & is_valid
        if field_type.pattern
        else is_valid
    )


def first_validation_error(
    values: Column, fields: Sequence[Field], forbid_tabs: bool = False
) -> Column:
    """Return the first validation error in an array of one string per field, or null if none.

    Reasons are ``empty``, ``tab``, ``too_long`` and ``bad_value``. The rules are encoded as a
    literal array, so the expression tree does not grow with the number of fields.
    """
    rules = literal_rows(
        [
            {
                "field": f.name,
                "type": f.type.name,
                "required": f.required,
                "longest": f.max_length,
            }
            for f in fields
        ],
        "field: string, type: string, required: boolean, longest: int",
    )

    def validate_value(value: Column, rule: Column) -> Column:
        reason = F.when(~is_non_empty(value), F.when(rule["required"], "empty"))
        if forbid_tabs:
            reason = reason.when(value.contains("\t"), "tab")
        reason = reason.when(F.length(value) > rule["longest"], "too_long")
        for field_type in dict.fromkeys(f.type for f in fields if f.type != TEXT):
            is_malformed = (rule["type"] == field_type.name) & ~_matches_type(
                value, field_type
            )
            reason = reason.when(is_malformed, "bad_value")
        return fault(reason, rule["field"])

    results = F.zip_with(values, rules, validate_value)
    return F.get(F.filter(results, lambda result: result["reason"].isNotNull()), 0)


def cast_field_sql(text_sql: str, field: Field) -> str:
    """Build SQL that casts and aliases a field's validated string. Empty strings become null."""
    cast_sql = f"try_cast({text_sql} AS {field.type.sql_type})"
    if not field.required:
        cast_sql = f"CASE WHEN {text_sql} <> '' THEN {cast_sql} END"
    return f"{cast_sql} AS `{field.name}`"


def with_validation_error(df: DataFrame, record_error: Column) -> DataFrame:
    """Add the ``_fault`` and ``_source`` columns that :class:`ValidatedRecords` expects."""
    source = F.when(
        F.col("_fault").isNotNull(), F.struct(*[f"`{name}`" for name in df.columns])
    )
    return with_columns_evaluated_once(df, _fault=record_error).withColumn(
        "_source", source
    )


def _passes_fast_check(field: Field) -> Column:
    """Build a fast-path check that may fail valid values but never passes invalid ones."""
    value = F.col(f"`{field.name}`")
    if field.type.plain:
        is_valid = is_full_match(value, field.type.plain)
    else:
        is_valid = _matches_type(value, field.type)
    if field.max_length:
        is_valid &= F.length(value) <= field.max_length
    return F.when(is_non_empty(value), is_valid).otherwise(not field.required)


def enforce_schema(
    df: DataFrame, fields: Sequence[Field], record_error: Column | None = None
) -> ValidatedRecords:
    """Validate and cast the string columns named by ``fields``. Other columns pass through.

    A non-null ``record_error`` takes precedence over field-level errors.
    """
    fields_by_name = {field.name: field for field in fields}
    passes_fast_checks = F.array_min(F.array(*map(_passes_fast_check, fields)))
    field_error = F.when(
        ~passes_fast_checks, first_validation_error(F.array(*fields_by_name), fields)
    )
    validated = with_validation_error(df, F.coalesce(F.lit(record_error), field_error))
    select_exprs = [
        (
            cast_field_sql(f"`{name}`", fields_by_name[name])
            if name in fields_by_name
            else f"`{name}`"
        )
        for name in df.columns
    ]
    return ValidatedRecords(validated.selectExpr(*select_exprs, *VALIDATION_COLUMNS))
