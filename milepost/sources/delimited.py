"""Parse delimited text into typed records."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.text import is_full_match, uri_decode
from milepost.operators.validation import (
    VALIDATION_COLUMNS,
    ValidatedRecords,
    enforce_schema,
    fault,
    first_validation_error,
    cast_field_sql,
    with_validation_error,
)
from milepost.schemas.fields import TEXT, Field
from milepost.sources.lines import read_lines

_NEVER_MATCH = "(?!)"


def _fast_path_pattern(field: Field, separator: str) -> str:
    if field.type == TEXT:
        pattern = f"[^{separator}]{{1,{field.max_length or ''}}}"
    else:
        pattern = field.type.plain or _NEVER_MATCH
    return f"(?>{pattern})" + ("" if field.required else "?")


def parse_delimited(
    lines: DataFrame, fields: Sequence[Field], separator: str = ",", first_line: int = 1
) -> ValidatedRecords:
    """Split lines on the separator, without quote handling or trimming, and cast by position.

    Lines before ``first_line`` of each file are skipped as headers. A line with the wrong number
    of fields is rejected as ``field_count``. Rejected rows keep their ``line``.
    """
    line = F.col("line")
    separator = re.escape(separator)
    values = F.split(line, separator)
    fast_path_regex = separator.join(
        _fast_path_pattern(field, separator) for field in fields
    )
    validation_error = (
        F.when(is_full_match(line, fast_path_regex), None)
        .when(F.size(values) != len(fields), fault("field_count"))
        .otherwise(first_validation_error(values, fields))
    )
    records_df = lines.where((F.col("line_no") >= first_line) & line.isNotNull())
    validated_df = with_validation_error(records_df, validation_error)
    typed_df = validated_df.withColumn("_values", values).selectExpr(
        *[name for name in lines.columns if name != "line"],
        *[
            cast_field_sql(f"get(_values, {index})", field)
            for index, field in enumerate(fields)
        ],
        *VALIDATION_COLUMNS,
    )
    return ValidatedRecords(typed_df)


def load_delimited(
    spark: SparkSession,
    path: str,
    fields: Sequence[Field],
    separator: str = ",",
    first_line: int = 1,
) -> ValidatedRecords:
    """Parse the files at ``path`` with :func:`parse_delimited`. A missing file is an error."""
    return parse_delimited(read_lines(spark, path), fields, separator, first_line)


def load_quoted(
    spark: SparkSession, path: str, fields: Sequence[Field], separator: str = ","
) -> ValidatedRecords:
    """Read typed records from CSV files with a header and optionally quoted values.

    A record with the wrong number of fields is rejected as ``field_count`` and keeps its raw
    ``record``. Rejected rows include their file path. A quoted value may span lines, so each file
    is read by one task; parallelism relies on exports having many part files.
    """
    raw_df = spark.read.csv(
        path,
        schema=", ".join(
            f"`{name}` string" for name in [*(f.name for f in fields), "record"]
        ),
        sep=separator,
        header=True,
        escape='"',
        charToEscapeQuoteEscaping='"',
        multiLine=True,
        lineSep="\n",
        columnNameOfCorruptRecord="record",
    ).withColumn("file_path", uri_decode(F.col("_metadata.file_path")))
    field_count_error = F.when(F.col("record").isNotNull(), fault("field_count"))
    return ValidatedRecords(
        enforce_schema(raw_df, fields, field_count_error).rows.drop(
            "record", "file_path"
        )
    )
