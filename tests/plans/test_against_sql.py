"""Tests that catalog queries match their reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from tallyframe.plans import custom_functions
from tallyframe.plans.catalog import all_queries, get_reference_sql
from tests.compare import assert_matches_sql, get_physical_plan
from tests.settings import NO_COALESCE_OR_BROADCAST

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def setups(request, spark, odd_dir, empty_dir):
    """Return a dedicated Spark session and the data directory for each dataset.

    The edge-case dataset runs without partition coalescing or broadcasts to simulate large inputs.
    """
    shuffle_session = spark.newSession()
    for key, value in NO_COALESCE_OR_BROADCAST.items():
        shuffle_session.conf.set(key, value)
    dataset_setups = {
        "odd": (shuffle_session, odd_dir),
        "empty": (spark.newSession(), empty_dir),
    }
    with suppress(pytest.skip.Exception):
        dataset_setups["sample"] = spark.newSession(), request.getfixturevalue(
            "sample_dir"
        )
    return dataset_setups


@pytest.fixture(scope="module", params=QUERIES_WITH_SQL)
def checks(request, setups):
    """Check one query on all datasets concurrently, since each check mostly waits for Spark."""
    query = QUERIES_WITH_SQL[request.param]
    with ThreadPoolExecutor() as pool:
        yield {
            dataset: pool.submit(check, query, *setup)
            for dataset, setup in setups.items()
        }


def check(query, spark, data_dir):
    result = query(spark, data_dir)
    plan = get_physical_plan(result)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    uses_python = "EvalPython" in plan or "MapInPandas" in plan
    assert uses_python == (query.__module__ == custom_functions.__name__)
    assert_matches_sql(result, get_reference_sql(query), data_dir)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(request, checks, tables):
    request.getfixturevalue(f"{tables}_dir")
    checks[tables].result()
