"""Test that the single-regex fill-in-the-middle transform matches list slicing and is reversible."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from milepost.llm.fill_in_middle import (
    CHARACTER_PATTERN,
    WORD_PATTERN,
    InfillConfig,
    fill_in_middle,
    restore_original_text,
)
from tests.llm import corpus


def reference_infill(doc_id: int | None, text: str | None, rule: InfillConfig) -> tuple:
    """Return the expected unit count, form, output, prefix and middle for a document."""
    text = text or ""
    units = re.findall(rule.unit, text, re.ASCII)
    digest = hashlib.sha256(
        f"{rule.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if (
        not text
        or any(mark in text for mark in rule.marks)
        or draws[2] % 100 >= rule.percent
    ):
        return len(units), "plain", text, None, None
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix = "".join(units[:start])
    middle = "".join(units[start:end])
    suffix = "".join(units[end:])
    segments = [rule.prefix_mark + prefix, rule.suffix_mark + suffix]
    form = "spm" if draws[3] % 100 < rule.spm_percent else "psm"
    output = (
        "".join(segments[::-1] if form == "spm" else segments)
        + rule.middle_mark
        + middle
    )
    return len(units), form, output, prefix, middle


@pytest.mark.parametrize(
    "rule",
    [
        InfillConfig(seed=7),
        InfillConfig(unit=WORD_PATTERN, percent=60, spm_percent=20),
        InfillConfig(
            unit=CHARACTER_PATTERN,
            prefix_mark="[$1\\",
            suffix_mark="[é.",
            middle_mark="[*]",
        ),
    ],
)
def test_output_matches_reference_and_round_trips(spark, rule):
    rng = random.Random(3)
    fragments = [
        "a",
        "b c",
        "\n",
        "\n",
        "\r\n",
        " ",
        "\x85",
        "\U0001f600",
        "$1",
        "\\",
        "<P",
        ">",
    ]
    rows = [(10 + n, "".join(rng.choices(fragments, k=n % 25))) for n in range(400)]
    rows += [
        *corpus.edge_case_rows(),
        (7, "x\n" * 200_000),
        (8, "a <M> b\n"),
        (9, "\n"),
    ]
    result = fill_in_middle(corpus.documents(spark, rows), rule)
    result = result.withColumn(
        "restored", restore_original_text(F.col("output"), F.col("form"), rule)
    ).collect()
    assert [(row.doc_id, row.text) for row in result] == rows
    assert {row.form for row in result} == {"plain", "psm", "spm"}
    for row in result:
        assert (row.n_units, row.form, row.output) == reference_infill(
            row.doc_id, row.text, rule
        )[:3]
        assert row.restored == (row.text or "")


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = corpus.with_conflicting_columns(corpus.documents(spark, ["a\nb"]))
    result = fill_in_middle(docs.selectExpr("*", "'mine' AS _row", "1 AS Form"))
    assert result.columns == [*docs.columns, "_row", "n_units", "form", "output"]
    assert set(result.first()[2:-3]) == {"mine"}
    assert fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("mark", ["", "<S>", "<P><", "S", ">x", "aa"])
def test_rejects_ambiguous_sentinel_tokens(mark):
    with pytest.raises(ValueError, match="ambiguous"):
        InfillConfig(prefix_mark=mark)
