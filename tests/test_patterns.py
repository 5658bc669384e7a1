"""Test that regex matching in Spark is consistent with ``re.search``."""

import re
import warnings

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from milepost.functions.patterns import Pattern
from milepost.jobs.alert_study import run_alert_study, search_captures
from milepost.operators.captures import filter_lines_regex, search_lines
from milepost.plans.captures import STANDARD_SEARCHES
from tests.builders import alert_line, lines_df, rows, write_files

ATOMS = r"a b B 1 . \d \W \s [^a] [][a-c&] { é 😀 \n ^ $ \A \Z \b \B (?P=x) \1 (?#c)".split()
QUANTIFIERS = "* + ? *? +? ?? *+ ++ ?+ {2} {,2} {1,3}? {2,}".split()
GROUP_PREFIXES = (
    "( (?: (?P<x> (?P<y> (?= (?! (?<= (?<! (?> (?i: (?s: (?m: (?-i: (?(1)".split()
)


def _extend_patterns(smaller):
    quantifiers = st.sampled_from(QUANTIFIERS)
    return st.one_of(
        st.lists(smaller, min_size=2, max_size=3).map("".join),
        st.tuples(smaller, smaller).map("|".join),
        st.tuples(st.sampled_from(ATOMS[:14]), quantifiers).map("".join),
        st.tuples(st.sampled_from(GROUP_PREFIXES), smaller, st.just(")")).map("".join),
        st.builds(
            "{}{}){}".format, st.sampled_from(GROUP_PREFIXES[:4]), smaller, quantifiers
        ),
    )


PATTERNS = st.tuples(
    st.sampled_from(["", "", "(?i)", "(?ms)", "(?x) "]),
    st.recursive(st.sampled_from(ATOMS), _extend_patterns, max_leaves=8),
).map("".join)
TEXTS = st.lists(st.text("aabbAB1 {]é😀\n\r", max_size=7), min_size=4, max_size=4)


@settings(max_examples=1500, database=None, deadline=None, derandomize=True)
@given(source=PATTERNS, texts=TEXTS)
def test_java_regex_matches_python_regex(spark, source, texts):
    try:
        with warnings.catch_warnings(action="ignore"):
            pattern = Pattern(source)
    except ValueError:
        return
    compiled = pattern.java and spark._jvm.java.util.regex.Pattern.compile(
        pattern.java.text
    )
    for text in texts:
        match = re.search(source, text, re.ASCII)
        assert not match or all(
            any(literal in text for literal in options) for options in pattern.required
        )
        if compiled:
            matcher = compiled.matcher(text)
            assert matcher.find() == bool(match)
        if compiled and match:
            utf16_offset = len(text[: match.start()].encode("utf-16-le")) // 2
            groups = {
                name: matcher.group(index)
                for name, index in pattern.java.groups.items()
            }
            assert (matcher.start(), matcher.group()) == (utf16_offset, match[0])
            assert groups == match.groupdict()
            for name, captured in groups.items():
                assert (
                    captured is not None
                    if name in pattern.java.may_be_empty
                    else captured != ""
                )


JVM_PATTERNS = [
    *STANDARD_SEARCHES,
    r"é(?P<value>x*)",
    r"(?P<value>b)?c",
    r"(?<=😀).",
    r"(.*)\d}$",
]
PYTHON_FALLBACK_PATTERNS = [
    r'(")?(?P<value>x)(?(1)")',
    r'"(?P<value>(?:[^"\\]|\\.)*)"',
    r"(?u:\w)x",
    "(a*)*b",
]


def test_search_lines_matches_re_search_in_both_engines(spark):
    assert not any(Pattern(source).why_python for source in JVM_PATTERNS)
    assert all(Pattern(source).why_python for source in PYTHON_FALLBACK_PATTERNS)
    lines = [
        alert_line(street="😀", seen=True),
        " [][] ",
        "😀😀éx",
        "é",
        "c",
        "bc",
        "",
        "jams}",
    ]
    lines += [
        '"reportRating":3,"confidence":3,',
        '"SubType":"ACCIDENT_é',
        f'"{"x" * 50_000}"',
    ]
    sources = JVM_PATTERNS + PYTHON_FALLBACK_PATTERNS
    expected = [
        (
            pattern_no,
            "a",
            line_no,
            match.start() + 1,
            match[0],
            match.groupdict().get("value"),
        )
        for pattern_no, source in enumerate(sources, start=1)
        for line_no, line in enumerate(lines, start=1)
        if "jams" not in line and (match := re.search(source, line.strip(), re.ASCII))
    ]
    assert {row[0] for row in expected} == set(range(1, len(sources) + 1))
    assert rows(search_lines(lines_df(spark, lines), sources)) == expected
    assert search_lines(lines_df(spark, lines), []).isEmpty()


@pytest.mark.parametrize(
    "source, required",
    [
        (r"(?P<type>ACCIDENT)+.*\d{13}}$", [("ACCIDENT",), ("}",)]),
        (r'"type":"(JAM|HAZARD)"', [('"type":"',), ("JAM", "HAZARD"), ('"',)]),
        (r"(?i)i-95(north)?", [("-95",)]),
        (r"a|(?!b)", []),
    ],
)
def test_extracts_required_literals(source, required):
    assert Pattern(source).required == required


def test_required_literals_are_pushed_down(spark, data_root, capsys):
    input_df = spark.read.parquet(f"{data_root}/sf0.001/alert_lines.parquet")
    matched_df = filter_lines_regex(input_df, r"(?P<kind>ACCIDENT)_M.*\d}$")
    matched_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "StringContains(line,ACCIDENT_M)" in plan and "Python" not in plan
    assert (
        matched_df.where(F.col("kind") == "ACCIDENT").count() == matched_df.count() > 0
    )


def test_alert_study_supports_full_python_regex_syntax(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a": [alert_line(), alert_line(location=None)]}
    )
    paths = input_dir, str(tmp_path / "subset"), str(tmp_path / "out")
    patterns = r'(")?type(?(1)"):.*\d{,13}}$', '"location":{"x"'
    study = run_alert_study(spark, *paths, 1496880000, 1496966400, *patterns)
    assert (study.counters["decoded"], study.counters["filtered_out"]) == (1, 1)


@pytest.mark.parametrize(
    "source, reason", [("(", "unterminated"), ("(?<=a*)b", "fixed-width")]
)
def test_invalid_pattern_raises_before_writing_output(spark, tmp_path, source, reason):
    input_dir = write_files(tmp_path / "in", {"a": ["x"]})
    output_dir = tmp_path / "out"
    with pytest.raises(ValueError, match=reason):
        search_captures(spark, input_dir, str(output_dir), ["x", source])
    with pytest.raises(ValueError, match=reason):
        run_alert_study(
            spark,
            input_dir,
            str(output_dir / "subset"),
            str(output_dir),
            0,
            1,
            "",
            source,
        )
    assert not output_dir.exists()
