"""Tests that a Bloom filter join matches a regular join and prefilters most unmatched rows."""

import pytest

from milepost.limits import BROADCAST_BYTES, BLOOM_FILTER_WORDS, ROWS_PER_TASK
from milepost.operators.bloom import bloom_join, split_by_bloom_filter
from tests.builders import rows


@pytest.mark.parametrize("words", [0, 2, 1000])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_matches_regular_join_for_any_filter_size(spark, set_limit, how, words):
    set_limit(BROADCAST_BYTES, 0)
    set_limit(ROWS_PER_TASK, 50)
    set_limit(BLOOM_FILTER_WORDS, words)
    key_expr = "CASE WHEN id < 9 THEN NULL WHEN id % 3 = 0 THEN 0 ELSE id END AS key"
    large_df = spark.range(600).selectExpr("repeat('x', id) AS text", key_expr)
    lookup_df = spark.range(60).selectExpr(
        "nullif(int(id DIV 2), 5) AS key", "id AS value"
    )
    expected_df = large_df.join(lookup_df, "key", how)
    result_df = bloom_join(large_df, lookup_df, "key", how)
    assert result_df.dtypes == expected_df.dtypes
    assert rows(result_df) == rows(expected_df)


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 25), "id", 1000
    )
    assert candidates_df.where("id % 25 = 0").count() == 4000
    assert candidates_df.count() < 5000
    assert candidates_df.count() + unmatched_df.count() == 100_000
