"""Pairwise item co-occurrence counts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_ITEMS = 1024


def cooccurrences(baskets: DataFrame, tile_size: int = TILE_ITEMS) -> DataFrame:
    """Count the baskets containing `both` items of each pair (a, b), where a < b.

    Each input row has an `items` array of distinct strings. Instead of exploding baskets into
    pairs, each batch is encoded as an incidence matrix M. M.T @ M gives the batch's counts, which
    Spark then sums, so a basket containing every item costs no more than any other.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _count_batch(batch["items"], tile_size)

    return (
        baskets.filter("size(items) > 1")
        .select("items")
        .mapInArrow(count_batches, "a string, b string, both bigint")
        .groupBy("a", "b")
        .agg(F.sum("both").alias("both"))
    )


def _count_batch(baskets: pa.ListArray, tile_size: int) -> Iterator[pa.RecordBatch]:
    items = baskets.flatten().unique().sort()
    item_indices = pc.index_in(baskets.flatten(), items).to_numpy()
    basket_indices = pc.list_parent_indices(baskets).to_numpy()

    def build_tile(offset: int) -> np.ndarray:
        width = min(tile_size, len(items) - offset)
        in_tile = (offset <= item_indices) & (item_indices < offset + width)
        tile = np.zeros((len(baskets), width), np.float32)
        tile[basket_indices[in_tile], item_indices[in_tile] - offset] = 1
        return tile

    for offset_a in range(0, len(items), tile_size):
        tile = build_tile(offset_a)
        for offset_b in range(offset_a, len(items), tile_size):
            on_diagonal = offset_a == offset_b
            counts = (
                np.triu(tile.T @ tile, 1)
                if on_diagonal
                else tile.T @ build_tile(offset_b)
            )
            a, b = np.nonzero(counts)
            yield pa.record_batch(
                [
                    items.take(offset_a + a),
                    items.take(offset_b + b),
                    counts[a, b].astype(np.int64),
                ],
                names=["a", "b", "both"],
            )
