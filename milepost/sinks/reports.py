"""Writers for the text reports and extracts delivered to analysts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators.legs import LEG_COLUMNS
from milepost.schemas.alerts import ALERT_COLUMNS
from milepost.sinks.text import write_csv, write_lines, write_lists

EXTRACT_SEPARATOR = "|"

# Maps each overview column to its labels in the first and second header rows.
OVERVIEW_HEADINGS = {
    "railroad": ("Statistics", "Railroad"),
    "legs": ("Overall", "Number of Legs"),
    "freq": ("", "Total frequency"),
    "no_flow_legs": ("Did not flow", "Number of legs"),
    "no_flow_legs_pct": ("", "Percent of legs"),
    "no_flow_freq": ("", "Total frequency"),
    "no_flow_freq_pct": ("", "Percent of frequency"),
    "mismatch_legs": ("Flow did not match Waybill", "Number of legs"),
    "mismatch_legs_pct": ("", "Percent of legs"),
    "mismatch_freq": ("", "Total frequency"),
    "mismatch_freq_pct": ("", "Percent of frequency"),
}

# Header labels for the six leg columns in the flagged legs report.
FLAGGED_HEADINGS = (
    "Railroad",
    "Leg Origin",
    "Leg Destination",
    "Frequency",
    "Waybill Distance",
    "Flowed Distance",
)


def write_extract(alerts: DataFrame, path: str, *extra_columns: str) -> None:
    """Overwrite ``path`` with a pipe-delimited extract of the decoded alert columns."""
    write_csv(alerts.select(*ALERT_COLUMNS, *extra_columns), path, EXTRACT_SEPARATOR)


def write_study(alerts: DataFrame, path: str) -> None:
    """Overwrite ``path`` with an extract sorted by uuid and publication time.

    The sort key includes the source file and line, so a skewed uuid can span multiple part files.
    """
    write_extract(alerts.orderBy("uuid", "pub_millis", "file_path", "line_no"), path)


def write_duplicate_report(duplicates: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one CSV record per ``line``, listing a ``file_name`` per duplicate.

    Only per-file counts are shuffled. They are expanded into repeated file names at write time.
    """
    renamed = duplicates.withColumnRenamed("file_path", "file_name")
    write_lists(renamed, "line", "file_name", "extra_copies", path)


def write_flow_overview(overview: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the 11-column overview: two header rows, then data in roster order."""
    header_structs = [
        F.struct(
            F.lit(row_index).alias("section"),
            *[
                F.lit(labels[row_index]).alias(name)
                for name, labels in OVERVIEW_HEADINGS.items()
            ],
        )
        for row_index in (0, 1)
    ]
    header = overview.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*header_structs))
    )
    body = overview.select(
        F.lit(2).alias("section"),
        "roster_position",
        *[F.col(name).cast("string") for name in OVERVIEW_HEADINGS],
    )
    report = body.unionByName(header, allowMissingColumns=True).orderBy(
        "section", "roster_position"
    )
    write_csv(report.select(*OVERVIEW_HEADINGS), path, header=False)


def write_flagged_legs(flagged_legs: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the 6-column flagged legs report, in roster order."""
    sorted_legs = flagged_legs.orderBy("roster_position", *LEG_COLUMNS)
    write_csv(sorted_legs.select(*LEG_COLUMNS).toDF(*FLAGGED_HEADINGS), path)


def write_neighbor_report(neighbor_lists: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one ``id -> neighbors`` line per site, with the neighbors as JSON."""
    line = F.concat("apt_id", F.lit(" -> "), F.to_json("neighbors"))
    write_lines(neighbor_lists.select(line.alias("line")), "line", path)
