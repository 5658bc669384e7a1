"""Detect defects in chat transcripts and repair their role order at minimum cost.

Defect detection and edits use column expressions. Only a conversation's shape, encoded as two
characters per turn, is passed to the search in :mod:`milepost.llm.repair_search`.

A long conversation is never collected into one task. It is split into parts whose state
transitions are computed independently. Only those few numbers per part are combined, in groups of
bounded size, to find the minimum-cost path.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm import repair_search
from milepost.llm.limits import PARTS_PER_GROUP, TURNS_PER_PART
from milepost.llm.repair_search import FINISHED, NOTHING, Transition
from milepost.operators.bloom import bloom_join
from milepost.operators.evaluation import with_columns_evaluated_once
from milepost.operators.ordering import row_number_per_key
from milepost.workspace import materialize, scratch_scope

DEFECT_TYPES = ("blank", "duplicate", "truncated")

# The search recurses once per edit, so a part must stay well within Python's recursion limit.
_MAX_TURNS_PER_PART = 200

_PART_KEY = ["conversation", "part"]
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_TRANSITIONS_SCHEMA = "array<struct<entry: int, exit: int, cost: long>>"
_REPAIR_SCHEMA = "cost long, audit string, sources array<int>, roles array<string>"


def _build_turn(
    text: Column, role: Column, turn_number: Column, is_duplicate: Column
) -> Column:
    """Build a turn struct labeled with the first defect that applies."""
    content = F.rtrim(text, F.lit(" \t\n\v\f\r"))
    is_complete = content.endswith(".") | content.endswith("!") | content.endswith("?")
    defect = F.when(content == "", "blank").when(is_duplicate, "duplicate")
    defect = defect.when(~is_complete, "truncated").alias("fault")
    return F.struct(
        turn_number.alias("turn"), role.alias("role"), text.alias("text"), defect
    )


def _first_char(column: Column) -> Column:
    return F.rpad(F.coalesce(column, F.lit("")), 1, "-")


def _encode_shape() -> Column:
    codes = F.transform(
        "turns", lambda turn: F.concat(_first_char(turn.role), _first_char(turn.fault))
    )
    return F.array_join(codes, "")


def _to_single_parts(rows: DataFrame) -> DataFrame:
    """Aggregate each conversation into a single part."""
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("turn", F.struct("role", "text").alias("said")))
    )

    def label_turn(row: Column, index: Column) -> Column:
        is_duplicate = F.array_position("said", row.said) <= index
        return _build_turn(row.said.text, row.said.role, row.turn, is_duplicate)

    grouped = rows.groupBy("conversation").agg(sorted_rows.alias("rows"))
    return with_columns_evaluated_once(grouped, said=F.col("rows.said")).select(
        "conversation",
        F.lit(0).cast("long").alias("part"),
        F.transform("rows", label_turn).alias("turns"),
        F.lit(NOTHING).alias("entry"),
        F.lit(FINISHED).alias("exit"),
    )


def _split_into_parts(rows: DataFrame, part_size: int) -> DataFrame:
    """Split into parts of ``part_size`` turns, with the preceding turn and role in ``before``."""
    numbered = row_number_per_key(
        rows, "conversation", ["turn", "role", "text"], "place", "places"
    )
    numbered = materialize(
        numbered.withColumn("part", F.expr(f"(place - 1) DIV {part_size}"))
    )
    first_occurrences = numbered.groupBy(
        "conversation", "role", F.sha2("text", 256)
    ).agg(F.min("place").alias("place"), F.lit(True).alias("is_first"))
    turn = _build_turn(
        F.col("text"), F.col("role"), F.col("turn"), F.col("is_first").isNull()
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("place", turn.alias("judged")))
    )["judged"]
    preceding_turns = numbered.where(F.col("place") % part_size == 0).select(
        "conversation",
        (F.col("part") + 1).alias("part"),
        F.struct("turn", "role").alias("before"),
    )
    join_keys = ["conversation", "place"]
    return (
        numbered.join(
            first_occurrences.select(*join_keys, "is_first"), join_keys, "left"
        )
        .groupBy("conversation", "part")
        .agg(
            sorted_turns.alias("turns"),
            F.expr("bool_or(place = places)").alias("is_last"),
        )
        .join(preceding_turns, ["conversation", "part"], "left")
    )


def _to_transitions(parts: list) -> list[list[Transition]]:
    return [[Transition(*fields) for fields in part] for part in parts]


def _select_best_transitions(parts: DataFrame, group_size: int) -> DataFrame:
    """Select each part's optimal ``entry`` and ``exit`` states from its transitions in ``ways``.

    Consecutive parts form groups of up to ``group_size``. If a conversation has several groups,
    they are treated as parts in a recursive call that resolves the states at their boundaries.
    """

    @F.udf(_TRANSITIONS_SCHEMA, useArrow=True)
    def compose(transitions: list) -> list[Transition]:
        return repair_search.compose_transitions(_to_transitions(transitions))

    @F.udf(_TRANSITIONS_SCHEMA, useArrow=True)
    def find_path(
        transitions: list, entry_state: int, exit_state: int
    ) -> list[Transition]:
        return repair_search.find_transition_path(
            _to_transitions(transitions), entry_state, exit_state
        )

    sorted_transitions = F.sort_array(F.collect_list(F.struct("part", "ways")))["ways"]
    groups = parts.groupBy(
        "conversation", F.expr(f"part DIV {group_size}").alias("group")
    )
    groups = materialize(
        groups.agg(sorted_transitions.alias("runs")).withColumnRenamed("group", "part")
    )
    is_only_group = (F.col("part") == 0) & (
        F.element_at("runs", -1)[0]["exit"] == FINISHED
    )
    resolved = groups.where(is_only_group).withColumns(
        {"entry": F.lit(NOTHING), "exit": F.lit(FINISHED)}
    )
    if not (unresolved := groups.where(~is_only_group)).isEmpty():
        states = _select_best_transitions(
            unresolved.select(*_PART_KEY, compose("runs").alias("ways")), group_size
        )
        resolved = resolved.unionByName(unresolved.join(states, _PART_KEY))
    steps = F.posexplode(find_path("runs", "entry", "exit")).alias("place", "way")
    return resolved.select(*_PART_KEY, steps).selectExpr(
        "conversation", f"part * {group_size} + place AS part", "way.entry", "way.exit"
    )


def _split_and_chain_parts(rows: DataFrame, part_size: int) -> DataFrame:
    """Split long conversations into parts and add each part's optimal entry and exit states."""
    transitions_udf = F.udf(repair_search.crossings, _TRANSITIONS_SCHEMA, useArrow=True)
    group_size = max(PARTS_PER_GROUP.of(rows.sparkSession), 2)
    with scratch_scope(rows.sparkSession) as keep:
        parts = materialize(_split_into_parts(rows, part_size))
        transitions = parts.select(
            *_PART_KEY, transitions_udf(_encode_shape(), "is_last").alias("ways")
        )
        return keep(
            parts.join(_select_best_transitions(transitions, group_size), _PART_KEY)
        )


def _repair_shapes(
    shapes: pd.Series, entries: pd.Series, exits: pd.Series
) -> pd.DataFrame:
    """Repair a batch of shapes, searching each distinct input once since most shapes repeat."""
    inputs = list(zip(shapes, entries, exits))
    repairs = {}
    for shape, entry_state, exit_state in set(inputs):
        cost, audit = repair_search.find_min_cost_repair(shape, entry_state, exit_state)
        turns = repair_search.apply_repair(shape, audit, entry_state)
        repairs[shape, entry_state, exit_state] = (
            cost,
            audit,
            [t[0] for t in turns],
            [t[1] for t in turns],
        )
    return pd.DataFrame(
        [repairs[key] for key in inputs], columns=["cost", "audit", "sources", "roles"]
    )


def _defect_counts() -> list[Column]:
    """Count defects per part. A defect between two turns belongs to the second turn's part."""
    turns = F.col("turns")
    current = F.transform(
        turns, lambda t: F.struct(t.turn.alias("turn"), t.role.alias("role"))
    )
    previous = F.slice(F.concat(F.array("before"), current), 1, F.size(turns))

    def sum_over_pairs(count_fn) -> Column:
        counts = F.zip_with(
            previous, turns, lambda a, b: F.zeroifnull(count_fn(a, b).cast("long"))
        )
        return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, n: acc + n)

    def is_illegal(first: Column, second: Column) -> Column:
        pair = F.concat(F.rpad(first.role, 1, "-"), _first_char(second.role))
        return ~pair.isin(*_VALID_ROLE_PAIRS)

    def count_defect(defect: str) -> Column:
        return (
            F.size(F.filter(turns, lambda turn: turn.fault == defect))
            .cast("long")
            .alias(defect)
        )

    gaps = sum_over_pairs(
        lambda first, second: F.greatest(second.turn - first.turn - 1, F.lit(0))
    )
    return [
        gaps.alias("gaps"),
        *map(count_defect, DEFECT_TYPES),
        sum_over_pairs(is_illegal).alias("illegal"),
    ]


def _build_repaired_turn(source: Column, role: Column) -> Column:
    original = F.get("turns", source)
    return F.struct(
        F.coalesce(role, original.role).alias("role"),
        F.coalesce(original.text, F.lit("")).alias("text"),
        original.turn.alias("source_turn"),
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair ``conv_id, turn, role, text`` rows, returning one row per conversation and ``part``.

    Parts are numbered from 0, and only conversations over 64 turns have more than one. Sum or
    concatenate the following columns across parts to get the results for a whole conversation:

    - ``gaps``: number of missing turn numbers between existing turns.
    - ``blank``, ``duplicate``, ``truncated``: number of turns that are whitespace-only, repeat an
      earlier role and text, or do not end in one of ``.!?``. Only a turn's first defect counts.
    - ``illegal``: number of adjacent role pairs other than system-user, user-assistant and
      assistant-user. Roles are compared by their first letter.
    - ``cost, audit``: the minimum-cost edits that produce a well-formed conversation, with ties
      broken by ASCII order. Keep costs 0, Rerole 3, Insert (an empty turn) 3 and Delete 4. Blank
      and duplicate turns must be deleted, and retaining a truncated turn adds 3.
    - ``turns``: the repaired ``role, text, source_turn``.

    Turns are sorted by number (nulls first), then by role and text. A null role or text is treated
    as empty, and a repeated row counts as a duplicate. Rows with a null id form one conversation.
    Texts are compared in full regardless of length. Other columns are ignored, and empty input
    produces empty output.
    """
    part_size = min(TURNS_PER_PART.of(turns.sparkSession), _MAX_TURNS_PER_PART)
    rows = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long"),
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")],
    )
    long_ids = (
        rows.groupBy("conversation")
        .count()
        .where(F.col("count") > part_size)
        .drop("count")
    )
    long_ids = materialize(long_ids)
    if long_ids.isEmpty():
        null_turn = F.lit(None).cast("struct<turn: long, role: string>")
        parts = _to_single_parts(rows).withColumn("before", null_turn)
    else:
        short_parts = _to_single_parts(
            bloom_join(rows, long_ids, "conversation", "left_anti")
        )
        long_parts = _split_and_chain_parts(
            bloom_join(rows, long_ids, "conversation", "left_semi"), part_size
        )
        parts = short_parts.unionByName(long_parts, allowMissingColumns=True)

    repair = F.pandas_udf(_repair_shapes, _REPAIR_SCHEMA)(
        _encode_shape(), "entry", "exit"
    )
    return with_columns_evaluated_once(parts, repair=repair).select(
        "conversation.conv_id",
        "part",
        *_defect_counts(),
        "repair.cost",
        "repair.audit",
        F.zip_with("repair.sources", "repair.roles", _build_repaired_turn).alias(
            "turns"
        ),
    )
