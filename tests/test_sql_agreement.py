"""Compare each query's results with those of its equivalent SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from basisbook.queries import sql
from basisbook.queries.catalog import discover_queries
from basisbook.sources.store import Store
from basisbook.sources.tables import BASE_TABLES, LANDING_TABLES
from tests.support import assert_same_rows, collect_dicts, run_sql_query


def submit_queries(spark, query_names, data_path):
    """Run the queries and return a future of each query's rows, keyed by name.

    Queries run concurrently because a single small query leaves most cores idle.
    """
    queries = discover_queries()

    def run_query(name):
        return collect_dicts(queries[name](spark, str(data_path)))

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


def get_selected_queries(request, test_func):
    """Return the query names selected for `test_func` in this pytest session."""
    items = request.session.items
    return [
        item.callspec.params["name"] for item in items if item.function is test_func
    ]


@pytest.fixture(scope="module")
def on_sample(request, spark, data_dir):
    data_path = data_dir / "sf0.01"
    return data_path, submit_queries(
        spark, get_selected_queries(request, test_on_the_sample_data), data_path
    )


def assert_agrees_with_sql(name, data_path, futures):
    expected = run_sql_query(name, data_path)
    assert expected
    assert_same_rows(futures[name].result(), expected)


@pytest.mark.parametrize("name", sorted(sql.names()))
def test_on_the_sample_data(on_sample, name):
    assert_agrees_with_sql(name, *on_sample)


def test_every_query_runs_on_empty_tables(spark, tmp_path):
    for spec in BASE_TABLES + LANDING_TABLES:
        Store(spark, str(tmp_path)).table(spec).create()
    futures = submit_queries(spark, discover_queries(), tmp_path)
    non_empty_queries = {name for name, future in futures.items() if future.result()}
    assert non_empty_queries == {"init_store", "store_violations", "model_scores"}
