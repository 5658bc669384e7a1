"""Parse, timestamp, deduplicate and summarize fatal-crash records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.ordering import last_per_key
from milepost.operators.statistics import describe, percent
from milepost.operators.validation import ValidatedRecords, cast_field_sql
from milepost.schemas.crashes import CRASH_COLUMNS, CRASH_FIELDS
from milepost.sources.delimited import parse_delimited
from milepost.sources.lines import LINE_KEY

LAST_DATED_YEAR = 2015
CASE_KEY = ("year", "st_case")
VERSION_ORDER = ("release_no", *LINE_KEY)

RURAL, URBAN = 1, 2


def with_release(lines: DataFrame, otherwise: int | None = 1) -> DataFrame:
    """Add ``release_no``, if missing, from the innermost ``releaseN`` directory in the path."""
    if "release_no" in lines.columns:
        return lines
    release = F.nullif(
        F.regexp_extract("file_path", r"\A(?:.*/)?release(\d+)/", 1), F.lit("")
    )
    return lines.withColumn(
        "release_no", F.coalesce(release.try_cast("int"), F.lit(otherwise))
    )


def parse_crashes(lines: DataFrame) -> ValidatedRecords:
    """Parse crash files into typed records, skipping the header line."""
    return parse_delimited(with_release(lines), CRASH_FIELDS, first_line=2)


def get_latest_records(lines: DataFrame) -> DataFrame:
    """Return the latest valid record for each case. ``lines`` must have a ``release_no``.

    Records are shuffled as raw lines because each typed field adds eight bytes to a shuffled row.
    """
    metadata_cols = lines.drop("line").columns
    valid = parse_crashes(lines.withColumn("_line", F.col("line"))).valid
    latest = last_per_key(
        valid.select(*metadata_cols, *CASE_KEY, "_line"), CASE_KEY, VERSION_ORDER
    )
    # Reuse the key columns instead of recasting them, so a join on them avoids another shuffle.
    fields = [
        name if name in CASE_KEY else cast_field_sql(f"get(_values, {index})", field)
        for index, (name, field) in enumerate(zip(CRASH_COLUMNS, CRASH_FIELDS))
    ]
    return latest.withColumn("_values", F.split("_line", ",")).selectExpr(
        *metadata_cols, *fields
    )


def crash_local_datetime() -> Column:
    """Return the local crash timestamp, or null if it is invalid (e.g. hour 24 or 99)."""
    return F.try_make_timestamp_ntz("year", "month", "day", "hour", "minute", F.lit(0))


def add_crash_datetime(
    crashes: DataFrame, last_year: int = LAST_DATED_YEAR
) -> DataFrame:
    """Add ``crash_datetime`` for years up to ``last_year``. Other rows are kept with a null."""
    is_in_range = F.col("year").between(1, last_year)
    return crashes.withColumn(
        "crash_datetime", F.when(is_in_range, crash_local_datetime())
    )


def time_audit(crashes: DataFrame, last_year: int = LAST_DATED_YEAR) -> DataFrame:
    """Count records and fatalities by year and ``crash_datetime`` validation status."""
    status = (
        F.when(~F.col("year").between(1, last_year), "year_out_of_range")
        .when(
            F.expr("month > 12 OR day > 31 OR hour > 24 OR minute > 60"), "unknown_code"
        )
        .when(crash_local_datetime().isNull(), "impossible")
        .otherwise("ok")
    )
    return crashes.groupBy("year", status.alias("status")).agg(
        F.count("*").alias("records"), F.sum("fatals").alias("fatals")
    )


def upsert_cases(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``cases`` by case key. Both must have one row per case."""
    value_cols = [name for name in cases.columns if name not in CASE_KEY]
    old, new = (
        df.select(*CASE_KEY, F.struct(*value_cols).alias(side))
        for side, df in (("old", cases), ("new", updates))
    )
    merged = old.join(new, list(CASE_KEY), "full").withColumn(
        "row", F.coalesce("new", "old")
    )
    return merged.select(*CASE_KEY, "row.*").select(*cases.columns)


def diff_cases(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the cases ``added``, ``restated`` or ``removed`` between ``old`` and ``new``.

    Fields are compared by typed value. ``changed_fields`` lists those that differ, in file order.
    """
    before, after = (
        cases.select(*CASE_KEY, F.struct(*CRASH_COLUMNS).alias(side))
        for side, cases in (("old", old), ("new", new))
    )
    diff_sql = ", ".join(
        f"if(old.`{c}` <> new.`{c}`, '{c}', NULL)" for c in CRASH_COLUMNS
    )
    changes = before.join(after, list(CASE_KEY), "full").where("NOT old <=> new")
    return changes.selectExpr(
        *CASE_KEY,
        "if(old IS NULL, 'added', if(new IS NULL, 'removed', 'restated')) AS change",
        f"array_compact(array({diff_sql})) AS changed_fields",
        "new.state",
        "new.fatals",
        "old.fatals AS previous_fatals",
    )


def current_crashes(crashes: DataFrame, *columns: str) -> DataFrame:
    """Return the case key and the given columns from the latest record for each case."""
    projected = crashes.select(*CASE_KEY, *VERSION_ORDER, *columns)
    return last_per_key(projected, CASE_KEY, VERSION_ORDER).drop(*VERSION_ORDER)


def state_summary(crashes: DataFrame, states: DataFrame) -> DataFrame:
    """Summarize current crashes, fatalities and rural and drunk-driving rates by state and year."""
    names = last_per_key(states, ["code"], LINE_KEY).selectExpr(
        "code AS state", "statename"
    )
    totals = (
        current_crashes(crashes, "state", "fatals", "rur_urb", "drunk_dr")
        .groupBy("state", "year")
        .agg(
            F.count("*").alias("crashes"),
            F.sum("fatals").alias("fatals"),
            percent(F.count_if(F.col("rur_urb") == RURAL), F.count("*")).alias(
                "rural_pct"
            ),
            percent(F.count_if(F.col("drunk_dr") > 0), F.count("*")).alias("drunk_pct"),
        )
    )
    return totals.join(names, "state", "left").select(
        "state", "year", "statename", "crashes", "fatals", "rural_pct", "drunk_pct"
    )


def response_times(crashes: DataFrame) -> DataFrame:
    """Summarize minutes from notification to responder arrival by state and rural or urban area."""
    area = (
        F.when(F.col("rur_urb") == RURAL, "rural")
        .when(F.col("rur_urb") == URBAN, "urban")
        .otherwise("other")
    )
    has_times = F.expr(
        "greatest(not_hour, arr_hour) <= 23 AND greatest(not_min, arr_min) <= 59"
    )
    minutes = F.expr("pmod(60 * (arr_hour - not_hour) + arr_min - not_min, 24 * 60)")
    responses = current_crashes(
        crashes, "state", "rur_urb", "not_hour", "not_min", "arr_hour", "arr_min"
    ).select("state", area.alias("area"), F.when(has_times, minutes).alias("minutes"))
    return describe(
        responses, ["state", "area"], "minutes", percentiles=(50, 90)
    ).selectExpr(
        "state",
        "area",
        "rows AS crashes",
        "n AS timed",
        "mean AS mean_minutes",
        "q50 AS median_minutes",
        "q90 AS p90_minutes",
    )
