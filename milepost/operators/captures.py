"""Filter, count and compare the raw lines of capture files without decoding them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions import patterns
from milepost.functions.text import strip
from milepost.functions.times import Period

_TIME_GROUP = "pubMillis"


def is_jam(line: Column) -> Column:
    """Detect jam records by substring, so an alert on "Logjams Rd" also matches."""
    return line.contains("jams")


def drop_jam_lines(lines: DataFrame) -> DataFrame:
    """Drop null and jam lines, leaving those that may contain an alert."""
    return lines.where(~is_jam(F.col("line")))


def stripped(line: Column) -> Column:
    """Strip surrounding whitespace. Nearly all lines have none and take the fast path."""
    return F.when(line.startswith("{") & line.endswith("}"), line).otherwise(
        strip(line)
    )


def stamp(line: Column) -> Column:
    """Extract the trailing timestamp: the 13 digits before a line's final brace.

    This is the publication time only if that is the last JSON key.
    """
    tail = F.substring(stripped(line).cast("binary"), -14, 14).cast("string")
    return F.when(
        tail.rlike(r"[0-9]{13}\}"), F.substring(tail, 1, 13).try_cast("bigint")
    )


@dataclass(frozen=True)
class LineRule:
    """Selects non-jam lines by a period and, optionally, a regular expression.

    The pattern is searched for in the stripped line. The line's time comes from the group
    ``(?P<pubMillis>...)`` if the pattern has one, and otherwise from the trailing timestamp.
    An invalid pattern raises an error on construction.
    """

    period: Period
    pattern: str = ""

    def __post_init__(self):
        patterns.pattern(self.pattern)

    @property
    def goes_by_stamp(self) -> bool:
        return _TIME_GROUP not in patterns.pattern(self.pattern).names

    def group(self, line: Column, name: str) -> Column:
        """Extract a named capture group from the line, or null if the pattern has no such group."""
        return patterns.pattern(self.pattern).group(stripped(line), name)

    def millis(self, line: Column) -> Column:
        if self.goes_by_stamp:
            return stamp(line)
        return self.group(line, _TIME_GROUP).try_cast("bigint")

    def holds(self, line: Column) -> Column:
        regex = patterns.pattern(self.pattern)
        cond = (
            ~is_jam(line)
            & line.contains(self.period.leading_digits())
            & regex.may_occur(line)
        )
        if self.pattern and self.goes_by_stamp:
            cond &= regex.occurs(stripped(line))
        return cond & self.period.holds(self.millis(line))


def _has(line: Column, regex: patterns.Pattern) -> Column:
    return regex.may_occur(line) & regex.occurs(stripped(line))


def filter_lines_regex(lines: DataFrame, pattern: str) -> DataFrame:
    """Keep lines whose stripped text matches ``pattern``, adding a column per named group."""
    line = F.col("line")
    regex = patterns.pattern(pattern)
    groups = {name: regex.group(stripped(line), name) for name in regex.names}
    return lines.where(_has(line, regex)).withColumns(groups)


def search_lines(
    lines: DataFrame, regexes: Sequence[str], group: str = "value"
) -> DataFrame:
    """Return one row per pattern and matching non-jam line, using a single scan for all patterns.

    ``line`` is replaced by the 1-based ``pattern_no`` and the leftmost match in the stripped text:
    its ``match_start``, the ``matched`` text, and the value of the named ``group``, if any.
    """
    line = F.col("line")
    text = stripped(F.col("line"))
    prefilter, matches = F.lit(False), []
    for pattern_no, regex in enumerate(
        map(patterns.pattern, regexes or ["(?!)"]), start=1
    ):
        match_info = F.struct(
            F.lit(pattern_no).alias("pattern_no"),
            regex.start(text).alias("match_start"),
            regex.matched(text).alias("matched"),
            regex.group(text, group).alias(group),
        )
        matches.append(F.when(_has(line, regex), match_info))
        prefilter |= regex.may_occur(line)
    exploded = (
        drop_jam_lines(lines).where(prefilter).select("*", F.inline(F.array(*matches)))
    )
    columns = "pattern_no", *lines.drop("line").columns, "match_start", "matched", group
    return exploded.where("pattern_no IS NOT NULL").select(*columns)


def matching_files(lines: DataFrame, rule: LineRule) -> DataFrame:
    """Return the ``file_path`` of each file with at least one line matching the rule."""
    return lines.where(rule.holds(F.col("line"))).select("file_path").distinct()


def file_aggregates(rule: LineRule) -> list[Column]:
    """Return per-file aggregates: whether any line matches, and the total and jam line counts."""
    line = F.col("line")
    return [
        (F.count(F.when(rule.holds(line), 1)) > 0).alias("matched"),
        F.count(line).alias("total_lines"),
        F.count_if(is_jam(line)).alias("jams_skipped"),
    ]


def first_matching_lines(lines: DataFrame, rule: LineRule) -> DataFrame:
    """Return the line number, ``type`` group and timestamp of each file's first matching line."""
    line = F.col("line")
    hit = F.struct(
        F.col("line_no").alias("selected_by_line_no"),
        rule.group(line, "type").alias("selected_type"),
        rule.millis(line).alias("selected_millis"),
    )
    first_hits = (
        lines.where(rule.holds(line)).groupBy("file_path").agg(F.min(hit).alias("hit"))
    )
    return first_hits.select("file_path", "hit.*")


def ingest_counters(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row of counts reconciling a study's files and all lines of its matched files.

    ``files`` has the :func:`file_aggregates` columns; ``records`` are the parsed selected lines.
    ``study_size`` counts distinct uuids, treating all null uuids as one.
    """
    matched = F.col("matched")
    per_file = files.select(
        F.lit(1).alias("files_examined"),
        matched.cast("int").alias("files_matched"),
        F.when(matched, F.col("total_lines")).alias("total_lines"),
        F.when(matched, F.col("jams_skipped")).alias("jams_skipped"),
    )
    per_uuid = (
        records.groupBy("uuid")
        .agg(
            F.count("reason").alias("rejected"),
            F.count_if(F.isnull("reason")).alias("decoded"),
        )
        .select("rejected", "decoded", F.least("decoded", F.lit(1)).alias("study_size"))
    )
    counts = per_file.unionByName(per_uuid, allowMissingColumns=True)
    totals = counts.agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in counts.columns]
    )
    filtered_out = F.expr("total_lines - jams_skipped - rejected - decoded").alias(
        "filtered_out"
    )
    return totals.select(*per_file.columns, filtered_out, *per_uuid.columns)


def corpus_counts(lines: DataFrame) -> DataFrame:
    """Count files, empty files and lines recursively per folder. The root's name is empty."""
    folders = F.expr(
        """transform(
            split(file_path, '/'),
            (name, depth) -> if(depth = 0, '', substring_index(file_path, '/', depth) || '/'))"""
    )
    return (
        lines.groupBy("file_path")
        .agg(F.count("line").alias("lines"))
        .select(F.explode(folders).alias("folder"), "lines")
        .groupBy("folder")
        .agg(
            F.count("*").alias("files"),
            F.count_if(F.col("lines") == 0).alias("empty_files"),
            F.sum("lines").alias("line_count"),
        )
    )


def _count_copies_per_file(lines: DataFrame) -> DataFrame:
    return (
        drop_jam_lines(lines)
        .groupBy("line", "file_path")
        .agg(F.count("*").alias("copies"))
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return non-jam lines duplicated within a file, with their per-file ``extra_copies`` count."""
    duplicates = _count_copies_per_file(lines).where("copies > 1")
    return duplicates.select(
        "line", "file_path", (F.col("copies") - 1).alias("extra_copies")
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct non-jam lines with their occurrence and file counts."""
    return (
        _count_copies_per_file(lines)
        .groupBy("line")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("files"),
            F.min("file_path").alias("first_file_path"),
        )
    )
