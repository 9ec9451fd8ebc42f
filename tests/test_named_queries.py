"""Run every query on typical, edge-case and empty tables. Approximation and model accuracy are tested separately."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from afterimage.audits import queries as audits
from afterimage.audits import sql as audits_sql
from afterimage.models import queries as models
from afterimage.operators.timeline import HOT_KEY_ROWS_SETTING
from afterimage.plans import queries as jobs
from afterimage.plans import sql as jobs_sql
from afterimage.plans import steps, steps_sql
from afterimage.queries import named_queries, discover_queries
from afterimage.reports import queries as reports
from afterimage.reports import sql as reports_sql
from afterimage.streaming import queries as streams
from afterimage.streaming import sql as streams_sql
from tests.support import assert_same_rows, run_sql, settings

QUERIES = named_queries()
STATEMENTS = {
    name: getattr(sql_module, name.upper())
    for query_module, sql_module in [
        (jobs, jobs_sql),
        (steps, steps_sql),
        (audits, audits_sql),
        (reports, reports_sql),
        (streams, streams_sql),
    ]
    for name in discover_queries(query_module)
    if hasattr(sql_module, name.upper())
}
APPROXIMATE_QUERIES = {
    "approx_distinct_by_load_month",
    "approx_load_lag_quantiles",
    "approx_heavy_keys",
    "seen_version_prefilter",
}


@pytest.fixture(scope="module", params=["typical", "awkward", "empty"])
def tables(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def folder(request, tables) -> str:
    return request.getfixturevalue(
        {"typical": "data_dir", "awkward": "awkward_dir", "empty": "empty_dir"}[tables]
    )


@pytest.fixture(scope="module")
def results(request, spark, tables, folder) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since small inputs leave most cores idle."""
    test_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    query_names = [case["name"] for case in test_cases if case["tables"] == tables]
    # Lower the threshold on the edge-case tables so any key with more than a few rows uses the hot-key path.
    with settings(spark, {HOT_KEY_ROWS_SETTING: "9"} if tables == "awkward" else {}):
        pool = ThreadPoolExecutor(5)
        yield {
            name: pool.submit(
                lambda query_name: QUERIES[query_name](spark, folder).toArrow(), name
            )
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


def test_only_approximate_and_model_queries_lack_reference_sql():
    assert (
        QUERIES.keys() - STATEMENTS.keys()
        == APPROXIMATE_QUERIES | discover_queries(models).keys()
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(tables, folder, results, name):
    actual = results[name].result()
    if name in STATEMENTS:
        assert_same_rows(actual, run_sql(STATEMENTS[name], folder))
    elif tables == "empty":
        assert actual.num_rows == 0
    assert tables == "empty" or actual.num_rows > 0
