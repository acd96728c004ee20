"""Document keys for joining results computed without the text back to their source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_COLUMNS = ["id", "tag"]
KEY_SCHEMA = "id long, tag int"


def build_key_columns(
    id_column: str = "doc_id", content: tuple[str, ...] = ("text",)
) -> list[Column]:
    """Build a non-null, two-column key that distinguishes rows even with null or duplicate ids."""
    null_flags = [F.isnull(name) for name in (id_column, *content)]
    return [
        F.coalesce(F.col(id_column).cast("long"), F.lit(0)).alias("id"),
        F.hash(*null_flags, *content).alias("tag"),
    ]


def replicate_documents(
    documents: DataFrame, copy_counts: DataFrame, content: tuple[str, ...] = ("text",)
) -> DataFrame:
    """Replicate each full document row according to the sum of `copies` for its key.

    Rows with the same id and content are first deduplicated to one arbitrary row.
    """
    totals = (
        copy_counts.groupBy(KEY_COLUMNS)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    return (
        documents.select(
            *build_key_columns(content=content), F.struct("*").alias("row")
        )
        .dropDuplicates(KEY_COLUMNS)
        .join(totals, KEY_COLUMNS)
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )
