r"""Search text columns with Python-syntax regular expressions.

Patterns follow ``re.search`` semantics with ``re.ASCII``, so ``\d``, ``\w``, ``\s`` and
case-insensitive matching cover ASCII only. Most patterns are translated and run in the JVM; those
with no Java equivalent fall back to a Python UDF. In both cases, rows are prefiltered on the
literals a match must contain, using predicates that can be pushed down to a Parquet scan.
"""

import re
from collections.abc import Iterator
from functools import cache, reduce
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions import java_regex
from milepost.functions.java_regex import QUANTIFIER_SUFFIXES, scoped_flags, sre
from milepost.functions.text import contains_any

_MAX_PREFILTERS = 3


def _iter_required_literals(nodes, flags: int) -> Iterator[str | tuple[str, ...]]:
    """Yield required characters in order, with runs separated by tuples of alternative literals."""
    for opcode, value in nodes:
        if opcode is sre.LITERAL and chr(value).isprintable():
            is_exact = (
                not flags & re.IGNORECASE or chr(value).upper() == chr(value).lower()
            )
            yield (
                chr(value)
                if is_exact and chr(value) != "\N{REPLACEMENT CHARACTER}"
                else ()
            )
        elif opcode is sre.SUBPATTERN:
            yield from _iter_required_literals(value[-1], scoped_flags(flags, value))
        elif opcode is sre.BRANCH:
            sets_per_branch = [
                _get_required_literal_sets(branch, flags) for branch in value[1]
            ]
            yield (
                tuple(
                    literal
                    for literal_sets in sets_per_branch
                    for literal in literal_sets[0]
                )
                if all(sets_per_branch)
                else ()
            )
        else:
            yield ()
            if opcode is sre.ASSERT or opcode in QUANTIFIER_SUFFIXES and value[0] > 0:
                yield from _get_required_literal_sets(value[-1], flags)


def _get_required_literal_sets(nodes, flags: int) -> list[tuple[str, ...]]:
    """Return sets of literals, longest literals first. A matching line contains one from each set."""
    literal_sets = []
    for item_type, items in groupby(_iter_required_literals(nodes, flags), type):
        literal_sets += [("".join(items),)] if item_type is str else filter(None, items)
    return sorted(
        dict.fromkeys(literal_sets), key=lambda literals: -min(map(len, literals))
    )


class Pattern:
    """A validated regex. ``why_python`` is the reason for a UDF fallback; None if it runs in the JVM."""

    def __init__(self, source: str):
        try:
            self._compiled = re.compile(source, re.ASCII)
        except (re.error, ValueError, OverflowError) as error:
            raise ValueError(f"Cannot search for {source!r}: {error}") from error
        tree = java_regex.parse(source)
        self.names = tuple(self._compiled.groupindex)
        self.required = _get_required_literal_sets(tree, tree.state.flags)[
            :_MAX_PREFILTERS
        ]
        try:
            self.java = java_regex.TranslatedPattern(tree)
            self.why_python = None
        except java_regex.UntranslatablePatternError as reason:
            self.java, self.why_python = None, str(reason)

    def may_occur(self, text: Column) -> Column:
        """Build a cheap prefilter that is true whenever the pattern matches the text or a substring."""
        predicates = [contains_any(text, literals) for literals in self.required]
        return reduce(lambda acc, predicate: acc & predicate, predicates, F.lit(True))

    def occurs(self, text: Column) -> Column:
        if self.java:
            return text.rlike(self.java.text)
        return F.when(text.isNotNull(), self._by_python(text).isNotNull())

    def start(self, text: Column) -> Column:
        """Return the first match's 1-based position in code points. Assumes the text has a match."""
        if self.java:
            return (
                F.length(
                    F.regexp_extract(text, rf"\A((?s:.*?))(?:{self.java.text})", 1)
                )
                + 1
            )
        return F.get(self._by_python(text), 0).cast("int")

    def matched(self, text: Column) -> Column:
        """Extract the first match. Assumes the text has a match."""
        if self.java:
            return F.regexp_extract(text, self.java.text, 0)
        return F.get(self._by_python(text), 1)

    def group(self, text: Column, name: str) -> Column:
        """Extract a named group; null if there is no match or the group did not participate."""
        if name not in self.names:
            return F.lit(None).cast("string")
        if not self.java:
            return F.get(self._by_python(text), 2 + self.names.index(name))
        capture = F.regexp_extract(text, self.java.text, self.java.groups[name])
        non_empty_capture = F.get(F.array_remove(F.array(capture), ""), 0)
        if name in self.java.may_be_empty:
            return F.coalesce(non_empty_capture, F.when(self.occurs(text), ""))
        return non_empty_capture

    def _by_python(self, text: Column) -> Column:
        """Return the first match's position, text and named groups, using a Python UDF."""
        search = self._compiled.search
        group_names = self.names

        @F.udf("array<string>", useArrow=True)
        def extract_match(line: str | None) -> list | None:
            match = None if line is None else search(line)
            return match and [
                str(match.start() + 1),
                match[0],
                *(match[name] for name in group_names),
            ]

        return extract_match(F.when(self.may_occur(text), F.make_valid_utf8(text)))


@cache
def pattern(source: str) -> Pattern:
    """Compile and cache a pattern. Raises ``ValueError`` with the reason if it is invalid."""
    return Pattern(source)
