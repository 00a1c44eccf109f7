"""Test that every query with a SQL definition matches the result of running that SQL in DuckDB."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_tables_equal,
    configured,
    expected_result,
    run_queries_concurrently,
)
from tickloom.catalog import all_queries, load_sql_definition
from tickloom.sources.tables import TABLES

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if load_sql_definition(name)
}


@pytest.fixture(scope="module")
def sample_results(spark, data_root):
    return run_queries_concurrently(spark, QUERIES_WITH_SQL, str(data_root / "sf0.001"))


@pytest.fixture(scope="module")
def awkward_results(spark, awkward_dir):
    with configured(spark, LARGE_DATA_SETTINGS):
        return run_queries_concurrently(spark, QUERIES_WITH_SQL, awkward_dir)


@pytest.fixture(scope="module")
def empty_results(spark, awkward_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in TABLES:
        pq.write_table(
            pq.read_schema(f"{awkward_dir}/{table_name}.parquet").empty_table(),
            data_dir / f"{table_name}.parquet",
        )
    return run_queries_concurrently(spark, all_queries(), str(data_dir))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_duckdb_on_sample_data(sample_results, data_root, name):
    assert_tables_equal(
        sample_results[name].result(), expected_result(name, data_root / "sf0.001")
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_duckdb_on_edge_cases_with_large_data_plans(
    awkward_results, awkward_dir, name
):
    expected = expected_result(name, awkward_dir)
    assert expected.num_rows > 0
    assert_tables_equal(awkward_results[name].result(), expected)


@pytest.mark.parametrize("name", all_queries())
def test_empty_input_returns_no_rows(empty_results, name):
    assert empty_results[name].result().num_rows == 0
