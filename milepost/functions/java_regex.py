"""Translate a Python regular expression into an equivalent one for Spark's Java regex engine.

Patterns are parsed with Python's own parser, so the syntax is interpreted exactly. Character
classes, anchors and case folding are then expanded into constructs both engines treat the same.
Edge cases where they differ, such as group captures after backtracking, are not translated.
"""

import re
import string
import sys
from collections.abc import Iterator
from re import _constants as sre
from re import _parser

Ranges = list[tuple[int, int]]

_CLASSES = {
    sre.CATEGORY_DIGIT: string.digits,
    sre.CATEGORY_SPACE: string.whitespace,
    sre.CATEGORY_WORD: string.ascii_letters + string.digits + "_",
}
_NEGATED_CLASSES = {
    sre.CATEGORY_NOT_DIGIT: sre.CATEGORY_DIGIT,
    sre.CATEGORY_NOT_SPACE: sre.CATEGORY_SPACE,
    sre.CATEGORY_NOT_WORD: sre.CATEGORY_WORD,
}
_CHARACTER_OPCODES = (sre.LITERAL, sre.NOT_LITERAL, sre.ANY, sre.IN)
_LOOKAROUND_OPCODES = (sre.ASSERT, sre.ASSERT_NOT)
QUANTIFIER_SUFFIXES = {
    sre.MAX_REPEAT: "",
    sre.MIN_REPEAT: "?",
    sre.POSSESSIVE_REPEAT: "+",
}

_WORD_BOUNDARY = r"(?:(?<=\w)(?!\w)|(?<!\w)(?=\w))"
_ANCHORS = {
    sre.AT_BEGINNING_STRING: r"\A",
    sre.AT_END_STRING: r"\z",
    sre.AT_BEGINNING: r"\A",
    sre.AT_END: r"(?=\n?\z)",
    sre.AT_BOUNDARY: _WORD_BOUNDARY,
    sre.AT_NON_BOUNDARY: f"(?!{_WORD_BOUNDARY})"
    + ("" if re.search(r"\B", "") else r"(?!\A\z)"),
}
_LINE_ANCHORS = {sre.AT_BEGINNING: r"(?:\A|(?<=\n))", sre.AT_END: r"(?=\n|\z)"}

# Java counts code points rather than UTF-16 units only if the pattern has a supplementary character.
_FORCE_CODE_POINT_MATCHING = "\U00010000{0}"

# Java consumes stack space for each repetition of a subpattern that contains branching.
_MAX_BRANCHING_REPEATS = 50


class UntranslatablePatternError(Exception):
    """Raised when no Java pattern is guaranteed to produce the same matches."""


def parse(pattern: str) -> _parser.SubPattern:
    return _parser.parse(pattern, re.ASCII)


def scoped_flags(flags: int, group: tuple) -> int:
    _, added, removed, _ = group
    return (flags | added) & ~removed


def _walk_nodes(nodes) -> Iterator[tuple]:
    for opcode, value in nodes:
        yield opcode, value
        if opcode is sre.BRANCH:
            for branch in value[1]:
                yield from _walk_nodes(branch)
        elif opcode is sre.ATOMIC_GROUP:
            yield from _walk_nodes(value)
        elif opcode in (sre.SUBPATTERN, *_LOOKAROUND_OPCODES, *QUANTIFIER_SUFFIXES):
            yield from _walk_nodes(value[-1])


def _has_branching(nodes) -> bool:
    return any(
        opcode in (sre.BRANCH, sre.AT, sre.GROUPREF)
        or opcode in QUANTIFIER_SUFFIXES
        and value[0] != value[1]
        for opcode, value in _walk_nodes(nodes)
    )


def _complement(ranges: Ranges) -> Ranges:
    gaps, start = [], 0
    for low, high in [*sorted(ranges), (sys.maxunicode + 1, 0)]:
        if start < low:
            gaps.append((start, low - 1))
        start = max(start, high + 1)
    return gaps


def _to_code_point_ranges(opcode, value) -> Ranges:
    if opcode is sre.CATEGORY and value in _NEGATED_CLASSES:
        return _complement(_to_code_point_ranges(opcode, _NEGATED_CLASSES[value]))
    if opcode is sre.CATEGORY:
        return [(code, code) for code in _CLASSES[value].encode()]
    return {sre.NEGATE: [], sre.RANGE: [value]}.get(opcode, [(value, value)])


def _translate_character(opcode, value, flags: int) -> str:
    if opcode is sre.ANY:
        return "(?s:.)" if flags & re.DOTALL else r"[^\n]"
    members = value if opcode is sre.IN else [(opcode, value)]
    ranges = [
        code_range
        for member in members
        for code_range in _to_code_point_ranges(*member)
    ]
    if flags & re.IGNORECASE:
        letters = [
            c for c in string.ascii_letters if any(a <= ord(c) <= b for a, b in ranges)
        ]
        ranges += [(code, code) for code in "".join(letters).swapcase().encode()]
    negated_ranges = _complement(ranges)
    ranges = (
        negated_ranges
        if members[0][0] in (sre.NEGATE, sre.NOT_LITERAL)
        else _complement(negated_ranges)
    )

    def escape(code: int) -> str:
        return chr(code) if code < 128 and chr(code).isalnum() else rf"\x{{{code:x}}}"

    class_body = "".join(
        escape(a) if a == b else f"{escape(a)}-{escape(b)}" for a, b in ranges
    )
    return (
        f"[{class_body}]"
        if len(ranges) > 1 or "-" in class_body
        else class_body or "(?!)"
    )


class TranslatedPattern:
    """A translated regex: ``text`` is the Java pattern, ``groups`` maps names to its group numbers.

    Groups in ``may_be_empty`` participate in every match. For any other group, an empty capture
    means that it did not participate.
    """

    def __init__(self, tree: _parser.SubPattern):
        named_groups = tree.state.groupdict
        backreferences = {
            value for opcode, value in _walk_nodes(tree) if opcode is sre.GROUPREF
        }
        self._wanted = sorted({*named_groups.values(), *backreferences})
        self._empty = set()
        anchor = "" if backreferences else self._needless_starts(tree, tree.state.flags)
        self.text = (
            anchor
            + self._sequence(tree, tree.state.flags, True, True)
            + _FORCE_CODE_POINT_MATCHING
        )
        self.groups = {
            name: 1 + self._wanted.index(number)
            for name, number in named_groups.items()
        }
        self.may_be_empty = {
            name for name, number in named_groups.items() if number in self._empty
        }

    def _needless_starts(self, nodes, flags: int) -> str:
        """Return an anchor for a leading ``.*``, so a failed match isn't retried at every position."""
        opcode, value = nodes[0] if len(nodes) else (None, None)
        if opcode is sre.SUBPATTERN:
            return self._needless_starts(value[-1], scoped_flags(flags, value))
        if (
            opcode in QUANTIFIER_SUFFIXES
            and value[1] == sre.MAXREPEAT
            and list(value[2]) == [(sre.ANY, None)]
        ):
            return r"\A" if flags & re.DOTALL else _LINE_ANCHORS[sre.AT_BEGINNING]
        return ""

    def _sequence(
        self, nodes, flags: int, is_required: bool, resets_captures: bool
    ) -> str:
        """Translate a node sequence. ``is_required`` means every match passes through the nodes;
        ``resets_captures`` means Java discards their captures when it backtracks.
        """
        return "".join(
            self._node(opcode, value, flags, is_required, resets_captures)
            for opcode, value in nodes
        )

    def _node(
        self, opcode, value, flags: int, is_required: bool, resets_captures: bool
    ) -> str:
        if flags & re.UNICODE:
            raise UntranslatablePatternError("it asks for Unicode classes")
        if opcode in _CHARACTER_OPCODES:
            return _translate_character(opcode, value, flags)
        if opcode is sre.AT:
            return (_ANCHORS | _LINE_ANCHORS if flags & re.MULTILINE else _ANCHORS)[
                value
            ]
        if opcode is sre.BRANCH:
            return f"(?:{'|'.join(self._sequence(branch, flags, False, resets_captures) for branch in value[1])})"
        if opcode is sre.SUBPATTERN:
            return self._group(
                value, scoped_flags(flags, value), is_required, resets_captures
            )
        if opcode in QUANTIFIER_SUFFIXES:
            return self._repeat(opcode, *value, flags, is_required, resets_captures)
        if opcode is sre.ATOMIC_GROUP:
            return f"(?>{self._sequence(value, flags, is_required, False)})"
        if opcode in _LOOKAROUND_OPCODES:
            direction, body = value
            if direction < 0 and _has_branching(
                node for node in body if node[0] is not sre.AT
            ):
                raise UntranslatablePatternError(
                    "it looks behind for one of several things"
                )
            prefix = (
                "(?" + "<" * (direction < 0) + ("=" if opcode is sre.ASSERT else "!")
            )
            return prefix + self._sequence(body, flags, False, False) + ")"
        if opcode is sre.GROUPREF and not flags & re.IGNORECASE:
            return rf"\k<g{value}>"
        if opcode is sre.FAILURE:
            return "(?!)"
        raise UntranslatablePatternError(
            "it has a condition, or repeats a group's text in any case"
        )

    def _group(
        self, group: tuple, flags: int, is_required: bool, resets_captures: bool
    ) -> str:
        number, body = group[0], group[-1]
        body_regex = self._sequence(body, flags, is_required, resets_captures)
        if number not in self._wanted:
            return f"(?:{body_regex})"
        if not body.getwidth()[0]:
            self._empty.add(number)
        if not resets_captures or not is_required and number in self._empty:
            raise UntranslatablePatternError(
                "the engines may differ in what one of its groups captures"
            )
        return f"(?<g{number}>{body_regex})"

    def _repeat(
        self,
        opcode,
        min_count: int,
        max_count: int,
        body,
        flags,
        is_required: bool,
        resets_captures: bool,
    ) -> str:
        if max_count > 1 and not body.getwidth()[0]:
            raise UntranslatablePatternError("it repeats something that can be empty")
        if _has_branching(body) and (
            max_count > _MAX_BRANCHING_REPEATS or QUANTIFIER_SUFFIXES[opcode] == "+"
        ):
            raise UntranslatablePatternError(
                "a long line could overflow the stack in one of its repeats"
            )
        if max_count != sre.MAXREPEAT and max_count >= 2**31 or min_count >= 2**31:
            raise UntranslatablePatternError("one of its counts is too large")
        is_required = is_required and min_count > 0
        resets_captures = resets_captures and opcode is not sre.POSSESSIVE_REPEAT
        if (min_count, max_count) == (0, 1):
            return f"(?:{self._sequence(body, flags, is_required, resets_captures)})?{QUANTIFIER_SUFFIXES[opcode]}"
        quantifier = f"{{{min_count},{'' if max_count == sre.MAXREPEAT else max_count}}}{QUANTIFIER_SUFFIXES[opcode]}"
        captures = [
            v
            for k, v in _walk_nodes(body)
            if k is sre.SUBPATTERN and v[0] in self._wanted
        ]
        if (
            is_required
            and len(captures) == 1
            and list(body) == [(sre.SUBPATTERN, captures[0])]
        ):
            # On backtracking, Java restores a directly quantified group, but not a nested one.
            return (
                self._sequence(body, flags, is_required, resets_captures) + quantifier
            )
        body_regex = self._sequence(body, flags, is_required, False)
        is_single_char = len(body) == 1 and body[0][0] in _CHARACTER_OPCODES
        return (body_regex if is_single_char else f"(?:{body_regex})") + quantifier
