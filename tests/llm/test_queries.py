"""Test the built-in corpus queries against their reference SQL and on empty tables."""

import pyarrow.parquet as pq
import pytest

from barwright.llm import queries, queries_sql
from tests.building import make_arrow_table
from tests.comparing import run_sql
from tests.llm.corpus import DOCUMENTS_SCHEMA, PAGES_SCHEMA, make_embedding_table

SQL_BY_QUERY = {
    queries.repeated_line_removal: queries_sql.TEXTS_WITHOUT_REPEATED_RUNS,
    queries.archive_round_trip: queries_sql.ARCHIVED_PAGES,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.exact_duplicate_groups: queries_sql.EXACT_DUPLICATE_GROUPS,
    queries.embedding_clusters: queries_sql.EMBEDDING_CLUSTERS,
    queries.embedding_duplicate_groups: queries_sql.EMBEDDING_DUPLICATE_GROUPS,
}
QUERIES_WITHOUT_SQL = [
    queries.source_mix,
    queries.secret_scan,
    queries.token_round_trip,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.quality_verdicts,
]


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "pages": PAGES_SCHEMA,
        "labels": "doc_id bigint, toxic bigint",
    }
    for table_name, schema in schemas.items():
        pq.write_table(make_arrow_table(schema, []), data_dir / f"{table_name}.parquet")
    pq.write_table(make_embedding_table([]), data_dir / "embeddings.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, dataset, query):
    actual = query(spark, dataset).toArrow()
    expected = run_sql(dataset, SQL_BY_QUERY[query])
    assert actual.column_names == expected.column_names
    sort_key = actual.column_names[0]
    assert (
        actual.sort_by(sort_key).to_pylist() == expected.sort_by(sort_key).to_pylist()
    )


@pytest.mark.parametrize("query", [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL])
def test_empty_tables_produce_empty_results(spark, empty, query):
    assert query(spark, empty).collect() == []
