"""Test that partition counts scale with input size, so task sizes stay bounded."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_same_table, run_reference_query, get_physical_plan
from wardmart.catalog import discover_queries
from wardmart.operators.pagerank import pagerank
from wardmart.operators.sequence import with_position_and_previous
from wardmart.session import session_settings
from wardmart.sources.scratch import materialize


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the plan of every Parquet write, with a small task size to simulate large tables."""
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(self, *args, **kwargs) -> None:
        captured_plans.append(get_physical_plan(self._df))
        original_write(self, *args, **kwargs)

    monkeypatch.setattr("wardmart.operators.sizing.TASK_BYTES", 2_000)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return captured_plans


@pytest.fixture
def plans_of(spark, data_root, plans):
    """Provide a helper that runs and verifies a query at simulated scale and returns its plans."""
    data_dir = str(data_root / "sf0.001")

    def run_query(name: str) -> str:
        original_conf = spark.conf.getAll
        result = discover_queries()[name](spark, data_dir)
        assert_same_table(result, run_reference_query(name, data_dir))
        assert spark.conf.getAll == original_conf
        return "".join([*plans, get_physical_plan(result)])

    return run_query


def get_min_shuffle_partitions(plan_text: str, column_pattern: str) -> int:
    """Return the lowest partition count of hash shuffles on a matching column, or 0 if none."""
    counts = re.findall(
        rf"Exchange hashpartitioning\(.*\b{column_pattern}#.*, (\d+)\), ", plan_text
    )
    return min(map(int, counts), default=0)


def test_cube_patient_shuffle_scales_with_input(plans_of):
    assert get_min_shuffle_partitions(plans_of("dashboard_cube"), "patient_id") > 16


def test_care_networks_stay_ordering_scales_with_input(plans_of):
    assert (
        get_min_shuffle_partitions(plans_of("care_networks"), r"patient_id#\d+, slice")
        > 16
    )


def test_column_profile_distributes_values_without_sort_aggregate(plans_of):
    plan_text = plans_of("raw_column_profile")
    assert get_min_shuffle_partitions(plan_text, "value") > 16
    assert "SortAggregate" not in plan_text


def test_handover_rank_stay_ordering_scales_with_input(plans_of):
    assert (
        get_min_shuffle_partitions(
            plans_of("doctor_handover_rank"), r"patient_id#\d+, slice"
        )
        > 16
    )


def test_slice_and_handover_aggregations_scale_with_input(plans_of):
    plan_text = plans_of("doctor_handover_rank")
    assert get_min_shuffle_partitions(plan_text, "slice") > 16
    assert get_min_shuffle_partitions(plan_text, r"source#\d+, target") > 16


def test_row_numbering_scan_parallelism_scales_with_input(spark, plans):
    materialized = materialize(
        spark.range(640, numPartitions=32).selectExpr("id % 7 AS key", "id")
    )
    df = materialized.selectExpr("*", "spark_partition_id() AS reader")
    with session_settings(spark, {"spark.sql.files.minPartitionNum": 1}):
        assert (
            with_position_and_previous(df, "key", ["id"], 4)
            .select("reader")
            .distinct()
            .count()
            > 16
        )


def test_pagerank_shuffles_scale_without_sorting_or_broadcasting_edges(spark, plans):
    num_nodes = 12_000
    nodes = spark.range(num_nodes, numPartitions=2).toDF("node")
    ring_edges = nodes.selectExpr(
        "node AS source", f"(node + 1) % {num_nodes} AS target", "1 AS weight"
    )
    scores = pagerank(nodes, ring_edges, iterations=2)
    assert [row.score for row in scores.collect()] == pytest.approx(
        [1 / num_nodes] * num_nodes, rel=1e-9
    )
    assert (
        get_min_shuffle_partitions("".join([*plans, get_physical_plan(scores)]), r"\w+")
        > 16
    )
    [iteration_plan] = [plan for plan in plans if "sum((amount" in plan]
    assert "Sort" not in iteration_plan and "Broadcast" not in iteration_plan
