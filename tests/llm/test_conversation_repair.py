"""Test conversation repair against an exhaustive search. All chat turns are synthetic."""

import random
import re
from functools import cache
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.limits import BROADCAST_BYTES
from milepost.llm.conversation_repair import repair_conversations
from milepost.llm.limits import PARTS_PER_GROUP, TURNS_PER_PART
from milepost.llm.repair_search import (
    find_min_cost_repair,
    compose_transitions,
    crossings,
)
from tests.llm import corpus

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
WELL_FORMED = re.compile("(s?(ua)+)?")


def _find_turn_errors(turns: list[tuple[str, str]]) -> list[str]:
    def classify_turn(index: int, role: str, text: str) -> str:
        content = text.rstrip(" \t\n\v\f\r")
        if not content:
            return "b"
        return (
            "d"
            if (role, text) in turns[:index]
            else "-" if content[-1] in ".!?" else "t"
        )

    return [classify_turn(index, *turn) for index, turn in enumerate(turns)]


def reference_repair(rows: list[tuple]) -> tuple:
    """Recursively repair ``(turn, role, text)`` rows. Return error counts, cost, audit and turns."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    turns = [row[1:] for row in rows]
    errors = _find_turn_errors(turns)

    @cache
    def search(index: int, role_codes: str, inserts: int) -> tuple:
        candidates = [(10**6, "", ())]
        if index == len(turns) and WELL_FORMED.fullmatch(role_codes):
            candidates.append((0, "", ()))

        def try_edit(edit: str, cost: int, *added: tuple) -> None:
            next_codes = role_codes + "".join(role[:1] or "-" for role, _ in added)
            if any(
                WELL_FORMED.fullmatch(next_codes + suffix) for suffix in ("", "a", "ua")
            ):
                state = next_codes.replace("uaua", "ua"), (
                    inserts + 1 if edit == "I" else 0
                )
                remaining_cost, audit, repaired = search(index + (edit != "I"), *state)
                candidates.append(
                    (cost + remaining_cost, edit + audit, added + repaired)
                )

        for role in ("user", "assistant") if inserts < 2 else ():
            try_edit("I", 3, (role, ""))
        if index < len(turns):
            try_edit("D", 4)
            if errors[index] not in "bd":
                penalty = 3 * (errors[index] == "t")
                try_edit("K", penalty, turns[index])
                for role in ("user", "assistant"):
                    try_edit("R", 3 + penalty, (role, turns[index][1]))
        return min(candidates)

    turn_numbers = {row[0] for row in rows} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    return gaps, *map(errors.count, "bdt"), invalid_transitions, *search(0, "", 0)


def _merge_conversation_parts(result) -> dict:
    """Merge each conversation's parts into the format returned by :func:`reference_repair`."""
    merged = {}
    for conv_id, _, *values, turns in sorted(
        result.collect(), key=lambda row: row.part
    ):
        values.append(tuple((turn.role, turn.text) for turn in turns))
        totals = merged.get(conv_id, (0, 0, 0, 0, 0, 0, "", ()))
        merged[conv_id] = tuple(a + b for a, b in zip(totals, values, strict=True))
    return merged


def test_min_cost_repair_and_tie_break_match_reference_for_short_conversations():
    turn_types = list(product(["system", "user", "assistant", "tool"], [".", ""]))
    for count in range(4):
        for sequence in product([*turn_types, ("user", None)], repeat=count):
            turns = [
                (r, "" if end is None else f"{n}{end}")
                for n, (r, end) in enumerate(sequence)
            ]
            pattern = "".join(
                role[0] + error
                for (role, _), error in zip(turns, _find_turn_errors(turns))
            )
            expected = reference_repair([(n, *turn) for n, turn in enumerate(turns)])
            assert find_min_cost_repair(pattern) == expected[5:7]


CODES = [role + error for role in "suat" for error in "bdt--"]
CONVERSATION_PATTERNS = st.lists(st.sampled_from(CODES), min_size=1, max_size=5).map(
    "".join
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    shapes=st.lists(CONVERSATION_PATTERNS, min_size=1, max_size=5),
    is_last=st.booleans(),
)
def test_composed_transitions_match_search_over_concatenated_turns(shapes, is_last):
    def sort_by_entry(transitions: list) -> list:
        return sorted(transitions, key=lambda transition: transition.entry)

    segments = [
        *(crossings(shape, False) for shape in shapes[:-1]),
        crossings(shapes[-1], is_last),
    ]
    assert sort_by_entry(compose_transitions(segments)) == sort_by_entry(
        crossings("".join(shapes), is_last)
    )


@pytest.mark.parametrize("turns_per_part, broadcast_bytes", [(64, 2**20), (3, 0)])
def test_single_and_multi_part_conversations_match_reference(
    spark, set_limit, turns_per_part, broadcast_bytes
):
    set_limit(TURNS_PER_PART, turns_per_part)
    set_limit(PARTS_PER_GROUP, 4)
    set_limit(BROADCAST_BYTES, broadcast_bytes)
    rng = random.Random(5)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "tool",
        "",
        None,
        "\U0001f600",
        "User",
    ]
    texts = [
        "Hi.",
        "Why? \n",
        " \t",
        "",
        None,
        "cut of",
        "nbsp.\xa0",
        "long " * 5000 + "!",
    ]
    lengths = {None: 4, -1: 80, **{n: 1 + n % 12 for n in range(150)}}
    rows = [
        (conv_id, rng.choice([n, n, n, 2 * n, None]), rng.choice(roles), text)
        for conv_id, length in lengths.items()
        for n in range(length)
        for text in [rng.choice([*texts, *[f"Turn {n}."] * 12])]
    ]
    rows += rows[::9]
    turns_df = corpus.with_conflicting_columns(
        spark.createDataFrame(rng.sample(rows, len(rows)), TURN_SCHEMA)
    )
    expected = {
        conv_id: reference_repair(
            [(r[1], r[2] or "", r[3] or "") for r in rows if r[0] == conv_id]
        )
        for conv_id in lengths
    }
    assert (
        _merge_conversation_parts(
            repair_conversations(turns_df.selectExpr("*", "1 AS part"))
        )
        == expected
    )


def test_repaired_turns_include_source_turn_number(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", "Yes."),
        (1, 3, "assistant", "Yes."),
    ]
    [row] = repair_conversations(spark.createDataFrame(rows, TURN_SCHEMA)).collect()
    assert row[:-1] == (1, 0, 1, 0, 1, 0, 2, 7, "KIKD")
    assert row.turns == [
        ("system", "Be brief.", 0),
        ("user", "", None),
        ("assistant", "Yes.", 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert repair_conversations(spark.createDataFrame([], TURN_SCHEMA)).count() == 0
