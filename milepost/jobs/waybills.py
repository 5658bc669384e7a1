"""Convert, load and correct fixed-width rail waybills."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.operators.validation import ValidationSplit, ValidatedRecords
from milepost.operators.waybills import override_junctions, remap_audit, remap_codes
from milepost.schemas.waybills import CARRIER_COLUMNS, KEY_COLUMNS, WAYBILL_FIELDS
from milepost.sinks.tables import replace_table, write_validated, update_table
from milepost.sinks.text import write_lines
from milepost.sources.fixed_width import scan_fixed_width, to_tab_delimited
from milepost.sources.lines import read_lines
from milepost.sources.tables import Table
from milepost.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)


class ConversionResult(NamedTuple):
    records: DataFrame
    count: int


def convert_waybills(
    spark: SparkSession,
    files: str,
    export: str,
    quarantine: Table,
    key_fields_only: bool = False,
) -> ConversionResult:
    """Convert waybill files to tab-delimited text with a header, keeping all values as strings."""
    columns = (
        KEY_COLUMNS if key_fields_only else [field.name for field in WAYBILL_FIELDS]
    )
    validated = to_tab_delimited(read_lines(spark, files), WAYBILL_FIELDS, columns)
    # Materialize so the input is read once, and in full, before the old export is overwritten.
    converted_df, rejected_df = ValidatedRecords(materialize(validated.rows))
    replace_table(rejected_df, quarantine)
    count = write_lines(converted_df, "tsv_line", export, header="\t".join(columns))
    log.info("Converted %d waybill records", count)
    return ConversionResult(converted_df, count)


def load_waybills(
    spark: SparkSession,
    files: str,
    table: Table,
    quarantine: Table,
    key_fields_only: bool = False,
    most_rejected_percent: float = 100,
) -> ValidationSplit:
    """Overwrite the typed waybill table, normalizing carrier aliases.

    Logs the number of remapped waybills per alias and column.
    Fails without making changes if more than ``most_rejected_percent`` of records are rejected.
    """
    columns = KEY_COLUMNS if key_fields_only else None
    with scratch_scope(spark):
        validated = scan_fixed_width(spark, files, WAYBILL_FIELDS, columns)
        normalized = ValidatedRecords(
            remap_codes(validated.rows.withColumn("filed", F.struct(*CARRIER_COLUMNS)))
        )
        valid_df, rejected_df = write_validated(
            normalized,
            table,
            quarantine,
            WAYBILL_FIELDS,
            ["filed"],
            most_rejected_percent,
        )
    if log.isEnabledFor(logging.INFO):
        for column, old_code, new_code, count in sorted(
            remap_audit(valid_df.select("filed.*")).collect()
        ):
            log.info(
                "Changed %s to %s in %s of %d waybills",
                old_code,
                new_code,
                column,
                count,
            )
    return ValidationSplit(valid_df.drop("filed"), rejected_df)


def correct_junctions(spark: SparkSession, table: Table) -> DataFrame:
    """Remap ambiguous junction codes in the waybill table, leaving other values unchanged."""
    return update_table(spark, table, override_junctions, WAYBILL_FIELDS)
