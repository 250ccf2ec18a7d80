"""Check every query with an exact result against its reference SQL."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from barwright.queries import feed, indicators
from tests.building import setting, override_skew_threshold
from tests.comparing import assert_same, run_sql
from tests.statements import SQL_BY_QUERY

# The streaming jobs are run against the edge-case dataset in their own tests.
BATCH_QUERIES = [
    query for query in SQL_BY_QUERY if not query.__name__.startswith("stream_")
]


def submit_queries(
    spark: SparkSession, data_dir: str, queries: Iterable
) -> dict[Callable, Future]:
    """Run queries concurrently, since small queries spend most of their time in planning."""

    @inheritable_thread_target(spark)
    def run_query(query):
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(run_query, query) for query in queries}


@pytest.fixture(scope="module")
def typical_results(spark, dataset):
    return submit_queries(spark, dataset, BATCH_QUERIES)


@pytest.fixture(scope="module")
def awkward_results(spark, awkward):
    with setting(spark, "spark.sql.session.timeZone", "Asia/Kathmandu"):
        return submit_queries(spark, awkward, BATCH_QUERIES)


@pytest.fixture(scope="module")
def split_results(spark, awkward):
    with override_skew_threshold(spark, 8):
        return submit_queries(spark, awkward, BATCH_QUERIES)


@pytest.mark.parametrize("query", BATCH_QUERIES)
def test_matches_sql_on_typical_data(typical_results, dataset, query):
    assert_same(typical_results[query].result(), run_sql(dataset, SQL_BY_QUERY[query]))


@pytest.mark.parametrize(
    "query", [query for query in SQL_BY_QUERY if query not in BATCH_QUERIES]
)
def test_streaming_matches_sql_on_typical_data(spark, dataset, query):
    assert_same(query(spark, dataset), run_sql(dataset, SQL_BY_QUERY[query]))


@pytest.mark.parametrize("query", BATCH_QUERIES)
def test_matches_sql_on_edge_cases_in_non_utc_time_zone(
    awkward_results, awkward, query
):
    assert_same(awkward_results[query].result(), run_sql(awkward, SQL_BY_QUERY[query]))


@pytest.mark.parametrize("query", BATCH_QUERIES)
def test_matches_sql_with_skewed_groups(split_results, awkward, query):
    assert_same(split_results[query].result(), run_sql(awkward, SQL_BY_QUERY[query]))


@pytest.mark.parametrize(
    "query", [feed.coerce_bars, feed.file_column_check, indicators.momentum_factors]
)
def test_matches_sql_without_ansi_mode(spark, awkward, query):
    with setting(spark, "spark.sql.ansi.enabled", "false"):
        assert_same(query(spark, awkward), run_sql(awkward, SQL_BY_QUERY[query]))
