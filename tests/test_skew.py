"""Skew-handling operators match the results of the equivalent plain joins and window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from milepost.limits import BROADCAST_BYTES, ROWS_PER_TASK
from milepost.operators.ordering import last_per_key, row_number_per_key, with_previous
from milepost.operators.skew import fits_broadcast, lookup_join
from tests.builders import rows


def make_skewed_df(spark, num_rows: int):
    """Build a skewed DataFrame where about half the rows have key 0 and a few have a null key."""
    key_expr = (
        "CASE WHEN id < 9 THEN NULL WHEN id & 1 = 0 THEN 0 ELSE id DIV 40 END AS key"
    )
    return spark.range(num_rows).selectExpr("id", key_expr, "hash(id) AS position")


@pytest.fixture
def without_broadcast(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, "0")
    session.conf.set(ROWS_PER_TASK.key, "50")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(without_broadcast, how):
    facts_df = make_skewed_df(without_broadcast, 1000)
    lookup_df = without_broadcast.range(30).selectExpr("id DIV 2 AS key", "id AS value")
    expected = facts_df.join(lookup_df, "key", how)
    assert rows(
        lookup_join(facts_df, lookup_df, ["key"], how), *expected.columns
    ) == rows(expected)


@pytest.mark.parametrize("key", ["key", "nullif(key, 0)"])
def test_salting_distributes_hot_key_including_null(without_broadcast, key):
    facts_df = make_skewed_df(without_broadcast, 4000).withColumn("key", F.expr(key))
    joined_df = lookup_join(
        facts_df, without_broadcast.range(100).toDF("key"), ["key"], "left"
    )
    max_rows = (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_rows < 1000


def test_salting_splits_all_hot_keys_regardless_of_count(without_broadcast):
    without_broadcast.conf.set(ROWS_PER_TASK.key, "1")
    facts_df = without_broadcast.range(12_000 * 24).selectExpr("id", "id DIV 24 AS key")
    lookup_df = without_broadcast.range(12_000).selectExpr("int(id) AS key")
    joined_df = lookup_join(facts_df, lookup_df, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    per_key_df = joined_df.groupBy("key").agg(
        F.expr("count(*) = 24 AND min(task) < max(task) AS split")
    )
    assert per_key_df.where("split").count() == 12_000


def test_fits_broadcast_uses_measured_size(spark, set_limit):
    set_limit(BROADCAST_BYTES, 1000)
    assert fits_broadcast(spark.range(10))
    assert not fits_broadcast(spark.range(1).selectExpr("repeat('x', 2000)"))


def test_row_number_per_key_matches_window_across_slices(spark):
    facts_df = make_skewed_df(spark, 150_000)
    window = Window.partitionBy("key")
    expected = facts_df.withColumns(
        {
            "number": F.row_number().over(window.orderBy("position", "id")),
            "size": F.count("*").over(window),
        }
    )
    actual = row_number_per_key(facts_df, "key", ["position", "id"], "number", "size")
    assert actual.count() == 150_000
    assert actual.exceptAll(expected).isEmpty()


def test_with_previous_matches_lag_across_buckets(spark):
    facts_df = make_skewed_df(spark, 1000).where(
        "key IS NOT NULL AND id NOT BETWEEN 200 AND 500"
    )
    expected = facts_df.withColumn(
        "was", F.lag("id").over(Window.partitionBy("key").orderBy("id"))
    )
    actual = with_previous(facts_df, "key", "id", F.expr("id DIV 30"), F.col("id"))
    assert rows(actual) == rows(expected)


def test_last_per_key_preserves_nulls_in_latest_row(spark):
    df = spark.createDataFrame(
        [("a", 2, None), ("a", 1, 5.0)], "id string, seq int, x double"
    )
    latest_df = last_per_key(df, ["id"], ["seq"], F.count("*").alias("versions"))
    assert rows(latest_df) == [("a", 2, None, 2)]
