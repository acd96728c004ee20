"""Process rows in small Arrow batches to limit Python worker memory usage."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Word-level processing uses roughly 50 times the input size in memory.
BATCH_BYTES = 1 << 20

BatchFunction = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def map_batches(
    rows: DataFrame, func: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Apply `mapInArrow` to batches of about `BATCH_BYTES`. A single row may exceed that size.

    Spark only supports this limit at the session level. An existing setting is not overridden.
    """
    if rows.sparkSession.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        rows.sparkSession.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)
