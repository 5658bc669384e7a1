"""Bloom filter joins for wide rows, such as full texts, that shuffle only candidate matches."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.limits import BLOOM_FILTER_WORDS
from milepost.operators.skew import fits_broadcast, key_hash, salted_join
from milepost.workspace import materialize

# Each key sets four bits in one 64-bit word. At the target number of keys per word, the false
# positive rate is about 0.5%. At the maximum it is 50%, and filtering is no longer worthwhile.
_BITS_PER_KEY = 4
_USUAL_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 32


def _word_and_mask(hashed: Column, num_words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a hashed key."""
    offsets = [
        F.shiftright(hashed, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in offsets
    ]
    word_idx = F.shiftrightunsigned(hashed, 6 * _BITS_PER_KEY) % num_words
    return word_idx, reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, key: str, num_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidate matches and definite non-matches.

    Uses a Bloom filter of ``num_words`` words built from the lookup's join keys.
    """
    word_idx, mask = _word_and_mask(key_hash(rows, lookup, [key]), num_words)
    bloom = materialize(
        lookup.groupBy(word_idx.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    probed = rows.withColumn("_word", word_idx).join(
        F.broadcast(bloom), "_word", "left"
    )
    may_match = F.zeroifnull("_bits").bitwiseAND(mask) == mask
    return tuple(
        probed.where(cond).drop("_word", "_bits") for cond in (may_match, ~may_match)
    )


def bloom_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow lookup table to wide rows. ``how`` is inner, left, left_semi or left_anti.

    A small lookup is broadcast. For a larger one, a Bloom filter is broadcast instead and only
    the rows that pass it are shuffled. If the filter would be saturated, all rows are shuffled.
    Hot keys are salted. Both sides are read more than once, so pass materialized tables.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    lookup_count = lookup.count()
    max_words = BLOOM_FILTER_WORDS.of(rows.sparkSession)
    hinted_lookup = lookup.hint("shuffle_hash")
    if lookup_count > _MOST_KEYS_PER_WORD * max_words:
        return salted_join(rows, hinted_lookup, [key], how)
    num_words = min(max_words, math.ceil(lookup_count / _USUAL_KEYS_PER_WORD))
    candidates, unmatched = split_by_bloom_filter(rows, lookup, key, num_words)
    joined = salted_join(candidates, hinted_lookup, [key], how)
    if how in ("left", "left_anti"):
        return joined.unionByName(unmatched, allowMissingColumns=True)
    return joined
