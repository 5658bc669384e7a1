"""Rearrange texts for fill-in-the-middle (FIM) training (Bavarian et al., 2022).

One regex counts the units in a text. Two split points are derived from a hash of the document id
and used as repetition counts in a second regex, which captures the prefix, middle and suffix in a
single match. All quantifiers are possessive, so matching takes linear time and constant stack space
for any text length. The transform uses only column expressions and requires no shuffle.
"""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.text import contains_any
from milepost.llm.tables import text_or_empty, with_derived_columns
from milepost.operators.evaluation import with_columns_evaluated_once

# Regexes for one unit. Matched repeatedly from left to right, each covers any text without gaps.
LINE_PATTERN = r"[^\n]*+\n|[^\n]++"
WORD_PATTERN = r"\S++\s*+|\s++"
CHARACTER_PATTERN = r"(?s:.)"

_HEX_DIGITS_PER_DRAW = 8


@dataclass(frozen=True)
class InfillConfig:
    """Settings to rearrange ``percent`` of the texts, ``spm_percent`` of those suffix-first.

    Texts are split at unit boundaries. The three sentinels start the prefix, suffix and middle.
    """

    seed: int = 0
    unit: str = LINE_PATTERN
    percent: int = 100
    spm_percent: int = 50
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self):
        has_overlap = any(
            other.startswith(sentinel[start:]) or sentinel[start:].startswith(other)
            for (index, sentinel), (other_index, other) in product(
                enumerate(self.marks), repeat=2
            )
            for start in range(index == other_index, len(sentinel))
        )
        if has_overlap or not all(self.marks):
            raise ValueError(
                "Marks that are empty or can overlap would make the output ambiguous."
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def _seeded_random_values(config: InfillConfig) -> list[Column]:
    """Return four pseudorandom 32-bit values determined only by the seed and document id."""
    hash_input = F.concat_ws(
        "", F.lit(f"{config.seed}:"), F.col("doc_id").cast("string")
    )
    digest = F.sha2(hash_input, 256)
    hex_chunks = [
        F.substring(digest, 1 + _HEX_DIGITS_PER_DRAW * n, _HEX_DIGITS_PER_DRAW)
        for n in range(4)
    ]
    return [F.conv(chunk, 16, 10).cast("long") for chunk in hex_chunks]


def _rearrange_text(
    text: Column, start: Column, end: Column, form: Column, config: InfillConfig
) -> Column:
    def capture_units(count: Column) -> Column:
        return F.concat(
            F.lit(f"((?:{config.unit}){{"), count.cast("string"), F.lit("}+)")
        )

    pattern = F.concat(
        F.lit(r"\A"),
        capture_units(start),
        capture_units(end - start),
        F.lit(r"((?s:.*+))"),
    )
    prefix, suffix, middle = (
        "".join(f"\\{character}" for character in sentinel) + group
        for sentinel, group in zip(config.marks, ("$1", "$3", "$2"))
    )
    replacement = F.when(form == "spm", suffix + prefix + middle).otherwise(
        prefix + suffix + middle
    )
    return F.regexp_replace(text, pattern, replacement)


def split_infill_output(
    output: Column, form: Column, config: InfillConfig = InfillConfig()
) -> Column:
    """Parse a FIM output into a ``prefix, middle, suffix`` struct, or null if it is ``plain``."""

    def extract_between(opening: str, closing: str) -> Column:
        return F.substring_index(F.substring_index(output, closing, 1), opening, -1)

    prefix, suffix, middle = config.marks
    is_spm = form == "spm"
    segments = F.struct(
        F.when(is_spm, extract_between(prefix, middle))
        .otherwise(extract_between(prefix, suffix))
        .alias("prefix"),
        F.substring_index(output, middle, -1).alias("middle"),
        F.when(is_spm, extract_between(suffix, prefix))
        .otherwise(extract_between(suffix, middle))
        .alias("suffix"),
    )
    return F.when(form != "plain", segments)


def restore_original_text(
    output: Column, form: Column, config: InfillConfig = InfillConfig()
) -> Column:
    """Reconstruct the exact original text from a FIM output."""
    segments = split_infill_output(output, form, config)
    return F.coalesce(
        F.concat(segments["prefix"], segments["middle"], segments["suffix"]), output
    )


def fill_in_middle(docs: DataFrame, config: InfillConfig = InfillConfig()) -> DataFrame:
    """Add ``n_units``, ``form`` and the training text ``output`` to every document.

    The ``psm`` form is prefix, suffix, middle, each preceded by its sentinel; ``spm`` puts the
    suffix first. The ``plain`` form leaves the text unchanged, and applies when it is not sampled,
    is empty, or contains a sentinel.

    Null text is treated as empty, and long texts are never truncated. Equal split points produce an
    empty middle. Rows with the same id, including null, get the same random values, so duplicate
    rows stay identical. Existing columns with an output name are overwritten and all others pass
    through. Empty input produces empty output.
    """
    text, num_units = F.col("text"), F.col("n_units")
    split_draw_a, split_draw_b, sample_draw, form_draw = _seeded_random_values(config)
    is_plain = (
        (text == "")
        | contains_any(text, config.marks)
        | (sample_draw % 100 >= config.percent)
    )
    form = (
        F.when(is_plain, "plain")
        .when(form_draw % 100 < config.spm_percent, "spm")
        .otherwise("psm")
    )
    split_points = split_draw_a % (num_units + 1), split_draw_b % (num_units + 1)

    def add_infill_columns(df: DataFrame) -> DataFrame:
        unit_count = F.regexp_count(text, F.lit(config.unit)).cast("long")
        rearranged = _rearrange_text(
            text,
            F.least(*split_points),
            F.greatest(*split_points),
            F.col("form"),
            config,
        )
        output = F.when(F.col("form") == "plain", text).otherwise(rearranged)
        return with_columns_evaluated_once(
            df, n_units=unit_count, form=form
        ).withColumn("output", output)

    return with_derived_columns(
        docs,
        ["doc_id", text_or_empty()],
        add_infill_columns,
        ["n_units", "form", "output"],
    )
