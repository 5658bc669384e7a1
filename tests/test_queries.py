"""Compare every query that has an exact result with its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from milepost.plans.catalog import QUERIES
from tests.duck import assert_same_rows, get_reference_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, odd_dir, empty_dir):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    data_dirs = {
        "sample": f"{data_root}/sf0.01",
        "edge_cases": odd_dir,
        "empty": empty_dir,
    }

    def compare(dataset: str, name: str) -> int:
        data_dir = data_dirs[dataset]
        return assert_same_rows(
            QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
        )

    tests = [test for test in request.session.items if test.module is request.module]
    cases = [
        (test.callspec.params["tables"], test.callspec.params["name"]) for test in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "edge_cases", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(comparisons, tables, name):
    row_count = comparisons[tables, name].result()
    assert row_count > 0 or tables == "empty"
