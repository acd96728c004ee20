"""Scratch space on shared storage that survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardmart.operators import sizing
from wardmart.session import session_settings
from wardmart.sources import folders

# Used for full record tables, whose IDs are about 50% larger with Spark's default codec.
COMPACT_CODEC = "zstd"

# Prevents concurrent jobs from restoring each other's task size settings.
_RESIZE_LOCK = Lock()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardmart-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder under `spark.checkpoint.dir`, removed again when the application ends."""
    file_system, folder = folders.locate(
        spark, f"{_get_checkpoint_dir(spark)}/wardmart-{uuid4().hex}"
    )
    file_system.mkdirs(folder)
    file_system.deleteOnExit(folder)
    return file_system.makeQualified(folder).toString()


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a folder from `create_scratch_folder` and delete it when the context exits."""
    scratch_path = create_scratch_folder(spark)
    try:
        yield scratch_path
    finally:
        file_system, folder = folders.locate(spark, scratch_path)
        file_system.delete(folder, True)


def materialize(
    rows: DataFrame, folder: str | None = None, compression: str | None = None
) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to shared storage.

    Writes under `folder` if given, otherwise to scratch space kept until the application exits.
    """
    spark = rows.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/rows-{uuid4().hex}"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_in_small_tasks(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but scale the task count with the input to keep task size bounded.

    Intended for aggregations whose operators hold nearly a whole partition in memory.
    `repartition` can't do this, as it doesn't control the shuffle between the partial and final
    aggregates.
    """
    spark = rows.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    with _RESIZE_LOCK:
        overrides = {
            conf_key: max(
                int(spark.conf.get(conf_key)), sizing.estimate_task_count(rows)
            ),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": sizing.TASK_BYTES,
            "spark.sql.files.maxPartitionBytes": sizing.TASK_BYTES,
        }
        with session_settings(spark, overrides):
            return materialize(rows)


def materialize_bucketed(rows: DataFrame, join_key: str) -> DataFrame:
    """Like `materialize`, but bucket by `join_key` so that joins on it don't shuffle this side."""
    spark = rows.sparkSession
    table_name = f"wardmart_{uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        rows.repartition(num_buckets, join_key)
        .write.bucketBy(num_buckets, join_key)
        .sortBy(join_key)
    )
    writer.saveAsTable(
        table_name, "parquet", path=f"{create_scratch_folder(spark)}/buckets"
    )
    bucketed_df = spark.table(table_name)
    # The DataFrame retains its bucketing, and dropping an external table leaves the files in place.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def create_local_relation(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a local relation from a few metadata rows, so that Spark knows its exact size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
