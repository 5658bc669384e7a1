"""Test that quantiles computed by histogram refinement match those from a full sort."""

import numpy as np
import pandas as pd
import pytest

from milepost.limits import BINS_PER_RANGE
from milepost.operators.quantiles import describe_continuous


@pytest.mark.parametrize("bins", [64, 2**20], ids=["in several passes", "at once"])
def test_describe_continuous_matches_pandas(spark, set_limit, bins):
    set_limit(BINS_PER_RANGE, bins)
    rng = np.random.default_rng(9)
    groups = {
        "hot": rng.lognormal(0, 3, 60_000),
        "ties": rng.integers(-2, 3, 1001) / 3,
        "close": 1e9 + rng.integers(0, 500, 1000) * 2.0**-22,
        "wide": rng.choice([-1, 1], 998) * 10.0 ** rng.uniform(-150, 150, 998),
        "gaps": [1.0, np.nan, 4.0],
        "one": [7.0],
        None: [0.0, -0.0, 1.0],
        "none": [np.nan],
    }
    pdf = pd.concat(
        pd.DataFrame({"group": name, "value": data}) for name, data in groups.items()
    )
    df = spark.createDataFrame(pdf.values.tolist(), "group string, value double")
    stats_df = describe_continuous(df, ["group"], "value", (1, 25, 50, 75))
    actual = {name: statistics for name, *statistics in stats_df.collect()}
    assert actual.keys() == groups.keys() - {"none"}
    for name, statistics in actual.items():
        expected = pd.Series(groups[name]).describe([0.01, 0.25, 0.5, 0.75]).tolist()
        assert statistics[3:] == pytest.approx(expected[3:], rel=1e-12, abs=0)
        assert np.array(statistics[:3], float) == pytest.approx(
            expected[:3], rel=1e-3, nan_ok=True
        )
