"""Check every built-in query on full tables against its reference SQL or reference model."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.expectations import check_query
from tests.odd_tables import write_edge_case_tables
from tests.support import data_folder
from tidewatch.plans.catalog import discover_queries

QUERIES = discover_queries()
GENERATED_ROWS = {"generated": 600, "single": 1, "empty": 0}


def pytest_generate_tests(metafunc):
    metafunc.parametrize(
        "data_dir",
        metafunc.config.getoption("--data").split(","),
        indirect=True,
        scope="module",
    )


@pytest.fixture(scope="module")
def data_dir(request, spark, tmp_path_factory):
    dataset = request.param
    if dataset not in GENERATED_ROWS:
        return data_folder(dataset)
    output_dir = str(tmp_path_factory.mktemp(dataset))
    write_edge_case_tables(output_dir, GENERATED_ROWS[dataset])
    return output_dir


@pytest.fixture(scope="module")
def results(request, spark, data_dir, conditions):
    """Run the selected queries concurrently, since a single query on small tables leaves most cores idle."""
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference(name, results, data_dir):
    check_query(name, results[name].result(), data_dir)
