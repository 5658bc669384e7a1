"""Count the n-grams of a corpus into a sharded table for Kneser-Ney smoothing.

Highest-order n-grams use raw occurrence counts. Lower orders use continuation counts (the number
of distinct preceding symbols), so each order is derived from the distinct n-grams of the order
above. Every step shards by the hash of the full n-gram and pre-aggregates before the shuffle, so
frequent words do not cause skew.

In the table, an n-gram's ``kind`` is its length. Its own columns come first, followed by sums over
the n-grams that have it as their context. Partial counts have a negative ``kind`` and also carry
the n-gram's symbols.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from milepost.llm import tallies
from milepost.llm.alphabet import END, START
from milepost.llm.count_table import CountTable, choose_num_passes, estimate_text_bytes
from milepost.llm.hashing import GOLDEN_GAMMA, mix
from milepost.llm.limits import COUNTING_PASSES, NGRAMS_PER_SHARD
from milepost.llm.ragged import Ragged
from milepost.llm.tallies import PACKED_COUNTS_SCHEMA, sum_by_key
from milepost.llm.text import LARGE_BLOCK, split_batches

FAMILY = 0

_BYTES_PER_WORD = 6

# Size of each pass relative to the previous one. Passes shrink as the table uses more space.
_PASS_RATIO = 0.8

Columns = Sequence[np.ndarray]


@dataclass(frozen=True)
class NgramCountSpec:
    """N-gram counting settings. Each n-gram has one count for each of the ``classes`` of text.

    For n-grams of two or more symbols, ``own`` maps those counts to the n-gram's columns, and
    ``context`` maps them to its contribution to its context. Unigram counts are also aggregated
    by their ``family`` keys.
    """

    order: int
    symbols: Callable[[pa.Array], Ragged]
    context: Callable[[Columns], Columns]
    own: Callable[[Columns], Columns] = list
    classes: int = 1
    family: Callable[[np.ndarray], np.ndarray] | None = None


def _extend_keys(keys: np.ndarray, preceding: np.ndarray) -> np.ndarray:
    return (
        mix(keys.view(np.uint64) * GOLDEN_GAMMA + preceding.view(np.uint64)) >> 1
    ).view(np.int64)


def _hash_ngrams(symbols: Columns) -> np.ndarray:
    """Hash n-grams, given as one column per position. A unigram's key is the symbol itself."""
    return (
        _extend_keys(_hash_ngrams(symbols[1:]), symbols[0])
        if len(symbols) > 1
        else symbols[0]
    )


def ngram_keys_by_end_position(
    texts: Ragged, order: int
) -> tuple[Ragged, dict[int, np.ndarray]]:
    """Return the START/END-padded texts and, per length, the n-gram key at each end position."""
    padded = texts.framed([START], [END])
    preceding = padded.values
    keys = {1: padded.values}
    for length in range(2, order + 1):
        preceding = np.roll(preceding, 1)
        preceding[padded.offsets[:-1]] = START
        keys[length] = _extend_keys(keys[length - 1], preceding)
    return padded, keys


def _emit_ngram_occurrences(
    batches: Iterator[pa.RecordBatch],
    counting: NgramCountSpec,
    due: range,
    deal: Callable,
) -> Iterator[pa.RecordBatch]:
    """Emit partial counts for n-grams whose second-to-last symbol is in the ``due`` range.

    An n-gram shares that symbol with its shorter suffixes, so they are counted in the same pass.
    """
    order = counting.order
    for block in split_batches(batches, LARGE_BLOCK):
        padded = counting.symbols(block["text"]).framed([START] * (order - 1), [END])
        previous = padded.values[:-1]
        last = padded.values[1:]
        ends = 1 + np.flatnonzero(
            (previous >= due.start) & (previous <= due[-1]) & (last != START)
        )
        symbols = [padded.values[ends - lag] for lag in reversed(range(order))]
        labels = block["label"].to_numpy()[
            np.searchsorted(padded.offsets, ends, "right") - 1
        ]
        counts = [labels == label for label in range(counting.classes)]
        partial_counts = sum_by_key(
            _hash_ngrams(symbols), [*symbols, *counts], labels=order
        )
        yield from deal([(-order, partial_counts)]).to_batches()


def _finalize_ngram_counts(
    shard: pa.Table, length: int, counting: NgramCountSpec, deal: Callable
) -> pa.Table:
    """Finalize a shard's n-grams of one length and emit counts for their contexts and suffixes."""
    finalized = shard.filter(shard["kind"].to_numpy() >= 0)
    if finalized.num_rows == shard.num_rows:
        return finalized
    keys, columns = tallies.merge_partial_counts(shard, -length)
    symbols = columns[:length]
    counts = columns[length:]
    ngram_columns = counting.own(counts)
    seen = [count > 0 for count in counts]
    nonzero = np.any(ngram_columns, axis=0)
    context = sum_by_key(_hash_ngrams(symbols[:-1]), counting.context(counts))
    zeros = [np.zeros(len(context.keys), dtype=np.int64)] * counting.classes
    updates = [
        (
            length,
            tallies.KeyedCounts(
                keys[nonzero], [column[nonzero] for column in ngram_columns]
            ),
        ),
        (length - 1, tallies.KeyedCounts(context.keys, [*zeros, *context.columns])),
    ]
    if length > 2:
        suffix = symbols[1:]
        updates.append(
            (
                1 - length,
                sum_by_key(_hash_ngrams(suffix), [*suffix, *seen], labels=length - 1),
            )
        )
    else:
        updates.append((1, sum_by_key(symbols[1], seen)))
        if counting.family:
            updates.append((FAMILY, sum_by_key(counting.family(symbols[1]), seen)))
    packed_updates = deal(updates)
    return pa.concat_tables([packed_updates, finalized.cast(packed_updates.schema)])


def count_ngrams(texts: DataFrame, counting: NgramCountSpec) -> CountTable:
    """Count the n-grams in the ``text`` column. ``label`` holds each row's class index."""
    spark = texts.sparkSession
    text_bytes = estimate_text_bytes(texts)
    order = counting.order
    estimated_ngrams = order * text_bytes / _BYTES_PER_WORD
    min_shards = min(spark.sparkContext.defaultParallelism, 1 + text_bytes // 2**18)
    table = CountTable(
        spark, max(min_shards, math.ceil(estimated_ngrams / NGRAMS_PER_SHARD.of(spark)))
    )
    # Counting shuffles every symbol of an n-gram, whereas a lookup shuffles only one key.
    num_passes = choose_num_passes(
        spark, order * text_bytes, COUNTING_PASSES.of(spark) * (order - 1)
    )
    boundaries = [
        (1 - _PASS_RATIO**i) / (1 - _PASS_RATIO**num_passes)
        for i in range(num_passes + 1)
    ]
    shared_kwargs = {"counting": counting, "deal": table.dealer}

    def finalize_counts(packed_counts: DataFrame, length: int) -> DataFrame:
        shards = table.by_shard(packed_counts)
        return shards.applyInArrow(
            lambda shard: _finalize_ngram_counts(shard, length, **shared_kwargs),
            PACKED_COUNTS_SCHEMA,
        )

    for start, stop in pairwise(int(fraction * 2**63) for fraction in boundaries):
        emit_occurrences = partial(
            _emit_ngram_occurrences, due=range(start, stop), **shared_kwargs
        )
        packed_counts = texts.mapInArrow(emit_occurrences, PACKED_COUNTS_SCHEMA)
        for length in range(order, 1, -1):
            packed_counts = finalize_counts(packed_counts, length)
        table.add(packed_counts)
    return table
