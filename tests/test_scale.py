"""Test physical plan properties that only matter at scale."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import RUN_DATE, make_complete_drop, get_physical_plan, write_files
from wardmart.catalog import discover_queries
from wardmart.entities import ENTITIES
from wardmart.history import History
from wardmart.ingest.load import load_drop
from wardmart.ingest.records import read_csv_records
from wardmart.ingest.validation import classify_files
from wardmart.operators.lookup import enrich, lookup
from wardmart.operators.recurrence import flag_recurrences
from wardmart.operators.sequence import with_position_and_previous
from wardmart.reports import queries as reports
from wardmart.session import session_settings
from wardmart.sources.scratch import (
    materialize,
    materialize_bucketed,
    create_scratch_folder,
    working_folder,
)

NUM_ROWS = 900_000


@pytest.fixture
def history(spark, data_root) -> History:
    return History(spark, str(data_root / "sf0.001"))


@pytest.fixture
def skewed(spark):
    """Yield rows, a third of them identical, with auto-broadcast and AQE coalescing disabled."""
    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 32,
    }
    with session_settings(spark, large_scale_conf):
        yield spark.range(NUM_ROWS, numPartitions=64).selectExpr(
            "string(IF(id % 3 = 0, 0, id DIV 8)) AS key",
            "date_add(DATE'2024-01-01', int(IF(id % 3 = 0, 0, id % 700))) AS day",
        )


@pytest.fixture
def dimension(spark) -> DataFrame:
    grouped = spark.range(NUM_ROWS // 8).groupBy(F.expr("string(id) AS key"))
    return grouped.agg(F.max("id").alias("value"))


def measure_max_task_share(df: DataFrame) -> float:
    """Evaluate every column and return the largest fraction of rows in one final-stage task."""
    per_task = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash("*")))
        .collect()
    )
    assert sum(task[1] for task in per_task) == NUM_ROWS
    return max(task[1] for task in per_task) / NUM_ROWS


def test_flag_recurrences_distributes_hot_key(skewed):
    assert (
        measure_max_task_share(flag_recurrences(skewed, "key", "day", [], 30, "flag"))
        < 0.08
    )


def test_row_numbering_distributes_hot_key(skewed):
    assert (
        measure_max_task_share(with_position_and_previous(skewed, "key", ["day"]))
        < 0.13
    )


def test_large_dimension_uses_salted_join(skewed, dimension):
    joined = enrich(skewed, {"key": dimension})
    assert measure_max_task_share(joined) < 0.08
    assert joined.filter("string(value) IS DISTINCT FROM key").isEmpty()


def test_composite_join_key_is_salted(skewed):
    joined = enrich(skewed, {("key", "day"): skewed.groupBy("key", "day").count()})
    assert measure_max_task_share(joined) < 0.08
    assert joined.filter(F.col("count") == NUM_ROWS // 3).count() == NUM_ROWS // 3


def test_lookup_between_aggregations_uses_aqe_skew_join(spark, skewed, dimension):
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
    }
    with session_settings(spark, low_threshold_conf):
        joined = lookup(skewed.withColumn("noise", F.rand(1)), dimension, "key")
        totals = joined.groupBy("key").agg(F.sum(F.col("noise") * F.col("value")))
        totals.toArrow()
    assert "skew=true" in get_physical_plan(totals)


def test_salted_shuffles_are_deterministic_on_partial_recompute(
    spark, skewed, dimension
):
    """Executor loss reruns only some tasks, so salts must be deterministic."""
    flagged = flag_recurrences(skewed, "key", "day", [], 30, "flag")
    per_task = enrich(flagged, {"key": dimension}).groupBy(F.spark_partition_id())
    checksums = per_task.agg(F.count("*"), F.sum(F.hash("*")))
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    existing_ids = get_shuffle_ids()
    expected = sorted(checksums.collect())
    new_ids = get_shuffle_ids() - existing_ids
    assert len(new_ids) >= 4
    for shuffle_id in new_ids:
        map_statuses = list(tracker.shuffleStatuses().apply(shuffle_id).mapStatuses())
        for map_index in range(0, len(map_statuses), 2):
            tracker.unregisterMapOutput(
                shuffle_id, map_index, map_statuses[map_index].location()
            )
    assert sorted(checksums.collect()) == expected


def test_small_dimension_is_broadcast_to_avoid_shuffle(history):
    plan = get_physical_plan(
        enrich(history.admissions, {"treatment_id": history.treatments})
    )
    assert "BroadcastHashJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_reading_and_cleansing_avoid_shuffles_and_python_udfs(
    history, warehouse, entity
):
    write_files(f"{warehouse.raw_folder}/{RUN_DATE}", make_complete_drop())
    drops = warehouse.drops()
    for df in (
        read_csv_records(drops, classify_files(drops), [entity]),
        history.cleaned(entity),
    ):
        assert "Exchange" not in get_physical_plan(df)
        assert "Python" not in get_physical_plan(df)


def test_multiple_files_are_read_in_one_scan_without_python_udfs(spark, warehouse):
    write_files(f"{warehouse.raw_folder}/{RUN_DATE}", make_complete_drop())
    drops = warehouse.drops()
    records = read_csv_records(drops, classify_files(drops))
    assert records.sparkSession is spark and records.count() == 4
    assert "Python" not in get_physical_plan(records)
    assert get_physical_plan(records).count("FileScan text") == 1


def test_fact_without_skewed_patients_needs_one_shuffle(history):
    assert get_physical_plan(history.fact).count("Exchange hashpartitioning") == 1


def test_hot_key_detection_skips_date_parsing(spark, history, monkeypatch):
    def capture_plan(df: DataFrame, keys) -> dict:
        sampling_plans.append(get_physical_plan(df))
        return dict.fromkeys(keys, [])

    sampling_plans = []
    for module in ("lookup", "recurrence"):
        monkeypatch.setattr(f"wardmart.operators.{module}.crowded_hashes", capture_plan)
    names = [
        "stay_percentiles",
        "check_relationships",
        "late_dimension_keys",
        "fact_admissions",
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for name in names:
            discover_queries()[name](spark, history.data_dir)
    assert len(sampling_plans) == len(names)
    assert not any(
        "admission_date" in plan.partition("FileScan")[0] for plan in sampling_plans
    )


def test_load_runs_no_separate_count_jobs(spark, warehouse, monkeypatch):
    write_files(
        f"{warehouse.raw_folder}/{RUN_DATE}",
        make_complete_drop("A1,P1,D1,W1,T1,never,never"),
    )
    monkeypatch.setattr(type(spark.range(1)), "count", None)
    assert [counts.read for counts in load_drop(warehouse, RUN_DATE).values()] == [
        1
    ] * 5


def test_bucketed_dimension_is_not_reshuffled(skewed, dimension):
    joined = skewed.join(materialize_bucketed(dimension, "key"), "key", "left")
    assert get_physical_plan(joined).count("Exchange hashpartitioning") == 1
    assert joined.filter("string(value) IS DISTINCT FROM key").isEmpty()


def test_dates_are_parsed_once(spark, history):
    with session_settings(spark, {"spark.sql.debug.maxToStringFields": 1000}):
        plan = get_physical_plan(history.admissions.filter("length_of_stay > 3"))
    assert plan.count("try_cast") == 2 * 4


def test_predicate_pushdown_and_column_pruning(spark, history):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        filtered_plan = get_physical_plan(
            history.admissions.filter(F.col("run_date") == date(2023, 5, 1))
        )
        percentiles_plan = get_physical_plan(
            reports.stay_percentiles(spark, history.data_dir)
        )
    assert "EqualTo(run_date,2023-05-01)" in filtered_plan
    assert (
        "ReadSchema: struct<patient_id:string,age:string,run_date:date>"
        in percentiles_plan
    )
    assert "readmission_flag" not in percentiles_plan


def test_window_is_pruned_when_flag_is_unused(history):
    assert "Window" not in get_physical_plan(
        history.fact.select("department_id", "length_of_stay")
    )


def test_working_folder_is_deleted_on_exit(spark):
    with working_folder(spark) as work_dir:
        assert materialize(spark.range(3), work_dir).count() == 3
    folder = Path(work_dir.removeprefix("file:"))
    assert folder.parent.exists()
    assert not folder.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_materialize_truncates_lineage_using_checkpoint_dir(spark):
    materialized = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized.inputFiles()
    )
    assert "Range" not in get_physical_plan(materialized)
