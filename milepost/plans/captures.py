"""Queries over the JSON Lines alert capture files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.functions.codes import SAFETY_SUBTYPES
from milepost.functions.times import Period
from milepost.jobs import alert_reports, alert_study, all_keys, capture_files
from milepost.jobs.alert_store import AlertStore
from milepost.operators import alerts, capture_audits, captures, decoding, jams, regions
from milepost.operators.content_index import may_have_alert, subtype_codes
from milepost.operators.drift import non_null_cells
from milepost.operators.validation import ValidationSplit
from milepost.plans import inputs
from milepost.schemas.alerts import DECODED_SCHEMA
from milepost.sources.lines import LINE_KEY, LineSource
from milepost.workspace import new_temp_path

# The standard study periods in epoch seconds. The upper bound is exclusive.
YEAR_2016 = (1451606400, 1483228799)
AUGUST_2017 = (1501545600, 1504223999)
JUNE_8_2017 = (1496880000, 1496966400)
JUNE_8_2017_FILE_SEARCH = (1496880000, 1496966399)

# Regexes that analysts run on raw captures: key order, a trailing timestamp, equal scores,
# case-insensitive accident subtypes, bracket-only lines, and flags set to true.
STANDARD_SEARCHES = (
    r'"location":{"x"',
    r"\d{,13}}$",
    r'"reportRating":(?P<value>\d),"confidence":(?P=value),',
    r'(?i)"subtype":"(?P<value>accident_\w+)',
    r"\A(?P<value>[][]+)\Z",
    r'(?<=,)"(?P<value>\w+)":true(?#flag)',
)


def _captures_path(data_dir: str) -> str:
    return inputs.path(data_dir, "alert_lines")


def _run_study(
    spark: SparkSession, data_dir: str, period: tuple[int, int], *patterns: str
) -> alert_study.StudyResult:
    paths = (
        _captures_path(data_dir),
        new_temp_path(spark, "subset"),
        new_temp_path(spark, "study"),
    )
    return alert_study.run_alert_study(spark, *paths, *period, *patterns)


def alert_study_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the yearly study, exporting every alert with a timestamp in 2016."""
    return _run_study(spark, data_dir, YEAR_2016).alerts


def accident_file_study_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all August 2017 alerts from the files that mention an accident in that month."""
    return _run_study(spark, data_dir, AUGUST_2017, "ACCIDENT").alerts


def named_group_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 2016 study on accident files and return the values of the named regex groups."""
    timestamp_regex = r"(.*)(?P<pubMillis>\d{13})}$"
    return _run_study(
        spark,
        data_dir,
        YEAR_2016,
        "(?P<type>ACCIDENT)+" + timestamp_regex,
        timestamp_regex,
    ).trace()


def capture_ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute file and line ingestion counters for the yearly study, without exporting it."""
    lines = inputs.alert_lines(spark, data_dir)
    rule = captures.LineRule(Period.of_seconds(*YEAR_2016))
    records = decoding.parse_lines(lines.where(rule.holds(F.col("line"))))
    file_stats = lines.groupBy("file_path").agg(*captures.file_aggregates(rule))
    return captures.ingest_counters(file_stats, records)


def capture_corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and lines recursively for each capture directory."""
    return captures.corpus_counts(inputs.table(spark, data_dir, "alert_lines"))


def distinct_capture_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct line with its occurrence and file counts."""
    return captures.distinct_lines(inputs.table(spark, data_dir, "alert_lines"))


def alert_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate lines within each file."""
    return alert_reports.report_duplicates(
        spark, _captures_path(data_dir), new_temp_path(spark, "report")
    )


def subtype_file_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three rules for selecting files with a safety alert on 8 June 2017."""
    lines = inputs.alert_lines(spark, data_dir)
    day = Period.of_seconds(*JUNE_8_2017_FILE_SEARCH)
    return capture_audits.compare_file_rules(lines, SAFETY_SUBTYPES, day)


def capture_subset_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a subset holding a full copy of each file with a safety alert on 8 June 2017."""
    subset_path = new_temp_path(spark, "subset")
    return alert_study.write_subtype_subset(
        spark, _captures_path(data_dir), subset_path, *JUNE_8_2017
    )


def subtype_day_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the accident and stopped-car alerts for 8 June 2017."""
    extract_path = new_temp_path(spark, "extract")
    return alert_study.extract_subtypes(
        spark, _captures_path(data_dir), extract_path, *JUNE_8_2017
    )


def capture_pattern_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the capture lines with each standard pattern and return the matches."""
    table_path = new_temp_path(spark, "matches")
    return alert_study.search_captures(
        spark, _captures_path(data_dir), table_path, STANDARD_SEARCHES
    )


def capture_content_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the capture files and use the index to prune a search for one day's safety alerts."""
    index_path = new_temp_path(spark, "index")
    day = Period.of_seconds(*JUNE_8_2017)
    capture_files.index_captures(spark, _captures_path(data_dir), index_path)
    source = LineSource(spark, _captures_path(data_dir), skip_unreadable=True)
    selected_files = alert_study.find_files_with_subtypes(
        source, SAFETY_SUBTYPES, day, index_path
    ).files
    entries = capture_files.ContentIndex(spark, index_path).read()
    return entries.join(
        selected_files.withColumn("selected", F.lit(True)), "file_path", "left"
    ).select(
        "file_path",
        "good_lines",
        "min_pub_millis",
        "max_pub_millis",
        subtype_codes().alias("subtypes"),
        "min_stamp",
        "max_stamp",
        may_have_alert(day, SAFETY_SUBTYPES).alias("candidate"),
        F.col("selected").isNotNull().alias("selected"),
    )


def alert_all_keys_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every alert JSON key as a typed column and return each row's non-null cells."""
    df, column_types = all_keys.export_all_keys(
        spark, _captures_path(data_dir), new_temp_path(spark, "export")
    )
    return df.select(*df.columns[:2], non_null_cells(column_types)).toDF(
        *LINE_KEY, "cells"
    )


def decode_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each captured alert into a flat, typed row with type and subtype codes."""
    return inputs.alerts(spark, data_dir)


def alert_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines that cannot be decoded, with the rejection reason."""
    quarantine_path = new_temp_path(spark, "quarantine")
    return alert_reports.quarantine_alert_lines(
        spark, _captures_path(data_dir), quarantine_path
    )


def jam_record_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each jam's level, time, start point and length from the records the alert jobs skip."""
    return jams.decode_jams(inputs.alert_lines(spark, data_dir))


def _export_and_load_alerts(spark: SparkSession, data_dir: str) -> ValidationSplit:
    extract_path, table_path, quarantine_path = (
        new_temp_path(spark, p) for p in ("extract", "alerts", "quarantine")
    )
    alert_reports.extract_all_alerts(spark, _captures_path(data_dir), extract_path)
    return alert_reports.load_alert_table(
        spark, extract_path, table_path, quarantine_path
    )


def alert_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all alerts and load the extract into the typed alert table."""
    return _export_and_load_alerts(spark, data_dir).valid


def alert_table_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts rejected by the typed table load, each with its first validation error."""
    decoded_fields = [
        c for c in StructType.fromDDL(DECODED_SCHEMA) if c.name not in LINE_KEY
    ]
    typed_cols = [
        F.nullif(c.name, F.lit("")).try_cast(c.dataType).alias(c.name)
        for c in decoded_fields
    ]
    return _export_and_load_alerts(spark, data_dir).rejected.select(
        *typed_cols, "reason", "field_name"
    )


def alert_store_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the alert store in incremental batches and summarise it by report date."""
    store = AlertStore(spark, new_temp_path(spark, "store"))
    for batch in inputs.split_into_batches(
        inputs.alert_lines(spark, data_dir), F.hash("file_path"), 2
    ):
        store.load(batch)
    return store.daily_summary()


def alert_observation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all observations of each alert, numbered chronologically."""
    detail_cols = ("pub_millis", "alert_subtype", "confidence", "reliability")
    observations = inputs.alerts(spark, data_dir).select(
        *LINE_KEY, "uuid", *detail_cols
    )
    history = alerts.number_sightings(observations)
    return history.select(
        *LINE_KEY, "uuid", "observation_no", "observations", *detail_cols
    )


def collapse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest version of each alert, with its first report time and observation count."""
    extract_path = new_temp_path(spark, "extract")
    return alert_reports.extract_collapsed_alerts(
        spark, _captures_path(data_dir), extract_path
    )


def alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations by New York hour, road type, type, subtype, and type with subtype."""
    return alert_reports.report_alert_counts(
        spark, _captures_path(data_dir), new_temp_path(spark, "counts")
    )


def weekly_subtype_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly rating statistics for accident and stopped-car alerts."""
    lines = inputs.alert_lines(spark, data_dir)
    return alerts.weekly_ratings(
        decoding.select_alerts(lines, subtypes=SAFETY_SUBTYPES)
    )


def unknown_alert_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and subtype names missing from the code lookups."""
    return capture_audits.unknown_codes(inputs.alert_lines(spark, data_dir))


def alert_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON keys and value types in the captures to detect schema drift in the feed."""
    return capture_audits.key_inventory(inputs.alert_lines(spark, data_dir))


def text_filter_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid alerts per month that the study's text filters drop or date incorrectly."""
    return capture_audits.text_filter_losses(inputs.alert_lines(spark, data_dir))


def assign_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join alerts to region polygons, returning one row per alert and containing region."""
    points = inputs.alerts(spark, data_dir)
    polygons = inputs.table(spark, data_dir, "feed_regions")
    assigned = regions.assign_regions(points, polygons, "longitude", "latitude")
    return assigned.select(*LINE_KEY, "region_code", "uuid")
