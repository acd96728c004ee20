"""Test that every query with a SQL definition returns the same result as that reference SQL."""

import re

import pytest

from tests.awkward_data import generate_edge_case_drops, generate_edge_case_records
from tests.support import (
    assert_same_table,
    run_reference_query,
    get_physical_plan,
    write_tables,
)
from wardmart import sql_definitions
from wardmart.catalog import discover_queries
from wardmart.session import session_settings

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql_definitions.names()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

# Simulate large tables by disabling automatic broadcast joins and AQE partition coalescing.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 5,
}


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        generate_edge_case_records(),
        generate_edge_case_drops(),
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {}, {})


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    result = QUERIES[name](spark, data_dir)
    assert_same_table(result, run_reference_query(name, data_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    with session_settings(spark, LARGE_SCALE_CONF):
        assert_same_table(
            QUERIES[name](spark, awkward_dir), run_reference_query(name, awkward_dir)
        )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_same_table(
        QUERIES[name](spark, empty_dir), run_reference_query(name, empty_dir)
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_handle_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, name
):
    with session_settings(spark, LARGE_SCALE_CONF):
        assert QUERIES[name](spark, awkward_dir).collect()
    assert not QUERIES[name](spark, empty_dir).collect()
