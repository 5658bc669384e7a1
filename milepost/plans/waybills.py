"""Queries over the fixed-width rail waybills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.jobs import rail_flow
from milepost.jobs import waybills as jobs
from milepost.operators import legs, waybills
from milepost.plans import inputs
from milepost.schemas.waybills import JUNCTION_COLUMNS, KEY_COLUMNS, WAYBILL_FIELDS
from milepost.sinks.tables import replace_table
from milepost.sources.fixed_width import scan_fixed_width
from milepost.sources.lines import LINE_KEY
from milepost.workspace import new_temp_path


def _waybills_path(data_dir: str) -> str:
    return inputs.path(data_dir, "waybill_lines")


def _read_raw_waybills(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_fixed_width(spark, _waybills_path(data_dir), WAYBILL_FIELDS).valid


def _read_cleaned_waybills(spark: SparkSession, data_dir: str) -> DataFrame:
    return rail_flow.read_waybills(spark, _waybills_path(data_dir))


def waybill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all 238 fields into a typed table and normalize carrier aliases."""
    table_path = new_temp_path(spark, "waybills")
    quarantine_path = new_temp_path(spark, "quarantine")
    return jobs.load_waybills(
        spark, _waybills_path(data_dir), table_path, quarantine_path
    ).valid


def waybill_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected records with the first validation error for each."""
    rejected_df = scan_fixed_width(
        spark, _waybills_path(data_dir), WAYBILL_FIELDS
    ).rejected
    return replace_table(rejected_df, new_temp_path(spark, "quarantine")).select(
        *LINE_KEY, F.octet_length("line").alias("record_bytes"), "reason", "field_name"
    )


def waybill_tsv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the records to tab-delimited text."""
    export_path = new_temp_path(spark, "export")
    quarantine_path = new_temp_path(spark, "quarantine")
    return jobs.convert_waybills(
        spark, _waybills_path(data_dir), export_path, quarantine_path
    ).records


def waybill_key_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse only the 37 key fields into typed columns. Other fields are not validated."""
    return scan_fixed_width(
        spark, _waybills_path(data_dir), WAYBILL_FIELDS, KEY_COLUMNS
    ).valid


def carrier_remap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count remapped waybills per carrier alias and column."""
    return waybills.remap_audit(_read_raw_waybills(spark, data_dir))


def junction_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the waybills and correct ambiguous junction codes in the stored table."""
    table_path = new_temp_path(spark, "waybills")
    quarantine_path = new_temp_path(spark, "quarantine")
    jobs.load_waybills(spark, _waybills_path(data_dir), table_path, quarantine_path)
    corrected_df = jobs.correct_junctions(spark, table_path)
    return corrected_df.select(*LINE_KEY, *JUNCTION_COLUMNS, "junctions_changed")


def waybill_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each waybill's route into one movement per carrying railroad."""
    measure_cols = ("expanded_carloads", "expanded_tons")
    movements_df = waybills.explode_movements(
        _read_cleaned_waybills(spark, data_dir), *LINE_KEY, *measure_cols
    )
    return movements_df.select(
        *LINE_KEY, "movement_no", *legs.LEG_KEY, "miles", *measure_cols
    )


def leg_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write frequency, median miles and total tons per railroad, origin and destination."""
    return rail_flow.build_leg_totals(
        spark, _waybills_path(data_dir), new_temp_path(spark, "legs")
    )


def intermodal_leg_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate intermodal (trailer or container on flatcar) legs in carloads instead of tons."""
    intermodal_filter = "tofc_service_code IS NOT NULL"
    return waybills.leg_totals(
        _read_cleaned_waybills(spark, data_dir), "expanded_carloads", intermodal_filter
    )


def carrier_interchange_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate interchange traffic between railroads at each junction."""
    return waybills.interchange_volumes(_read_cleaned_waybills(spark, data_dir))


def monthly_commodity_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rail traffic by month and commodity group."""
    return waybills.monthly_commodity_traffic(_read_raw_waybills(spark, data_dir))


def state_through_tonnage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and through-traffic tonnage per state."""
    return waybills.state_tonnage(_read_raw_waybills(spark, data_dir))


def waybill_flow_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each railroad's tonnage by leg status: new, unrouted, mismatched or OK."""
    routed_legs_df = inputs.table(spark, data_dir, "waybill_legs")
    return legs.flow_check(
        waybills.leg_totals(_read_cleaned_waybills(spark, data_dir)), routed_legs_df
    )


def freight_rate_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute freight rates (cents per ton-mile) with exact quartiles, per commodity and overall."""
    return waybills.freight_rates(_read_raw_waybills(spark, data_dir))
