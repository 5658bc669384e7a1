"""Export alerts with every key found in the feed, including keys unknown to the decoder."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.times import DEFAULT_ZONE, Period
from milepost.operators import drift
from milepost.operators.captures import stripped
from milepost.operators.decoding import good_lines
from milepost.operators.evaluation import with_columns_evaluated_once
from milepost.operators.snapshots import enrich, filter_period
from milepost.schemas.snapshots import WINDOW_COLUMNS, json_key
from milepost.settings import with_settings
from milepost.sinks.tables import overwrite_parquet
from milepost.sinks.text import write_csv
from milepost.sources.lines import LINE_KEY, log_failures, read_lines
from milepost.sources.listing import read_listed
from milepost.sources.manifest import get_file_listing
from milepost.workspace import materialize

log = logging.getLogger(__name__)


class KeyExport(NamedTuple):
    """The exported ``rows``, starting with two source columns and ending with those in ``types``."""

    rows: DataFrame
    types: dict[str, str]


def _read_capture_cells(spark: SparkSession, captures: str) -> DataFrame:
    lines_df = good_lines(read_lines(spark, captures, skip_unreadable=True))
    cells = drift.flatten_entries(
        drift.object_entries(drift.mark_json_strings(stripped(F.col("line"))))
    )
    return materialize(lines_df.select(*LINE_KEY, cells.alias("cells")))


def _read_document_cells(spark: SparkSession, documents: str) -> DataFrame:
    """Flatten each alert with its document's window fields, skipping hidden (in-progress) files."""
    listing_df = get_file_listing(spark, documents).where("NOT hidden")
    raw_df = read_listed(listing_df, skip_unreadable=True, whole=True)
    parsed_df = with_columns_evaluated_once(
        raw_df,
        top=drift.object_entries(drift.mark_json_strings(F.expr("string(value)"))),
    )
    alerts = F.expr(
        "from_json(try_element_at(map_from_entries(top), 'alerts'), 'array<string>')"
    )
    window_entries = F.filter(
        "top", lambda entry: entry["name"].isin(*map(json_key, WINDOW_COLUMNS))
    )
    error = F.coalesce("error", F.when(F.isnull("top"), "It is no JSON object.")).alias(
        "error"
    )
    exploded_df = parsed_df.select(
        "file_path", error, window_entries.alias("window"), F.posexplode_outer(alerts)
    )

    cells = drift.flatten_entries(
        F.concat(drift.object_entries(F.col("col")), "window")
    ).alias("cells")
    records_df = exploded_df.where("error IS NOT NULL OR startswith(col, '{')")
    records_df = materialize(
        records_df.select("file_path", F.expr("pos + 1 AS alert_pos"), cells, "error")
    )
    log_failures(records_df)
    return records_df.where("error IS NULL").drop("error")


def _filter_and_enrich_alerts(
    cells_df: DataFrame, period: Period, zone: str
) -> DataFrame:
    """Filter alerts to ``period`` and add local time, calendar features and the road label."""
    numeric_cols = {
        name: F.col("cells")[json_key(name)] for name in ("pub_millis", "road_type")
    }
    typed_df = cells_df.withColumn(
        "pub_millis", numeric_cols["pub_millis"].try_cast("bigint")
    )
    typed_df = typed_df.withColumn(
        "road_type", numeric_cols["road_type"].try_cast("int")
    )
    return enrich(filter_period(typed_df, period), zone).drop(*numeric_cols)


def _pivot_keys_to_columns(
    cells_df: DataFrame, column_types: dict[str, str]
) -> DataFrame:
    """Append one column per key, prefixing existing columns with ``_`` on name collisions."""
    reserved_names = {name.lower() for name in column_types}

    def resolve_collision(name: str) -> str:
        return resolve_collision(f"_{name}") if name in reserved_names else name

    if len(reserved_names) < len(column_types):
        cells_df = with_settings(cells_df, {"spark.sql.caseSensitive": "true"})
    other_cols = [
        F.col(name).alias(resolve_collision(name))
        for name in cells_df.drop("cells").columns
    ]
    return cells_df.select(*other_cols, *drift.typed_columns(column_types))


def export_all_keys(
    spark: SparkSession,
    folder: str,
    export: str,
    snapshots: bool = False,
    as_csv: bool = False,
    after: str = "",
    before: str = "",
    zone: str = DEFAULT_ZONE,
) -> KeyExport:
    """Overwrite ``export`` with one typed column per key found in the capture files or snapshots.

    Nested objects are flattened to dotted column names, which are case-sensitive. If ``snapshots``
    is set, the files are read as feed documents and their window fields are copied to each alert.
    Given two local dates, only alerts strictly between them are exported, with local time features.
    The output is Parquet unless ``as_csv`` is set. Unreadable files are logged, counted and skipped.
    """
    period = Period.strictly_between(after, before, zone) if after or before else None
    cells_df = (_read_document_cells if snapshots else _read_capture_cells)(
        spark, folder
    )
    column_types = drift.infer_column_types(cells_df)
    export_df = _pivot_keys_to_columns(
        _filter_and_enrich_alerts(cells_df, period, zone) if period else cells_df,
        column_types,
    )
    if as_csv:
        write_csv(export_df, export)
    else:
        export_df = overwrite_parquet(export_df, export)
    log.info("Exported %d keys: %s", len(column_types), column_types)
    return KeyExport(export_df, column_types)
