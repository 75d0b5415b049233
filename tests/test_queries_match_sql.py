"""Check that each query with reference SQL returns the same rows as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from bookwright.queries.index import discover_queries, get_reference_sql
from tests.compare import assert_same_rows, records, run_sql

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def datasets(spark, slicing_spark, data_root, awkward_dir) -> dict:
    """Pair sample data with the default session, and edge-case data with hot-key slicing."""
    return {
        "sample": (spark, f"{data_root}/sf0.001"),
        "awkward": (slicing_spark, awkward_dir),
    }


@pytest.fixture(scope="module")
def results(request, datasets) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(dataset: str, name: str) -> list[dict]:
        return records(QUERIES[name](*datasets[dataset]))

    selected = [item for item in request.session.items if item.parent is request.node]
    cases = [
        (item.callspec.params["dataset"], item.callspec.params["name"])
        for item in selected
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_query_matches_reference_sql(datasets, results, dataset, name):
    _, data_dir = datasets[dataset]
    assert_same_rows(
        results[dataset, name].result(),
        run_sql(get_reference_sql(QUERIES[name]), data_dir),
    )
