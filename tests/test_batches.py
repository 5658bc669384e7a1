import pytest
from pyspark.sql import functions as F

from milepost.plans.inputs import split_into_batches
from tests.builders import column


@pytest.mark.parametrize(
    "positions", [[], [7], [1, 2, 3], [-(2**31), -1, 0, 0, 2**31 - 1]]
)
def test_every_row_is_in_exactly_one_batch(spark, positions):
    history_df = spark.createDataFrame(
        [(position,) for position in positions], "position int"
    )
    batches = split_into_batches(history_df, F.col("position"), 3)
    assert 1 <= len(batches) <= 3
    assert [
        position for batch in batches for position in column(batch, "position")
    ] == positions
