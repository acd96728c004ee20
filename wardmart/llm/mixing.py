"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, randomly reordered for each epoch. A document's virtual finish
time is the queue's cumulative word count through that document, divided by the source's target.
A global sort on that time interleaves the queues proportionally, and the resulting stream is
truncated at the word budget.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmart.llm.identity import KEY_COLUMNS, build_key_columns, replicate_documents
from wardmart.llm.running import with_prefix_sums
from wardmart.operators.lookup import enrich
from wardmart.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CONTENT_COLUMNS = ("text", "source")


@dataclass(frozen=True)
class MixConfig:
    """Configuration for `mix_sources`.

    `weights` maps source names to weights, and unlisted sources get 0. A sequence is instead
    assigned round-robin to the sources in code point order, nulls last. `budget` is the output size
    as a multiple of the total input word count. Each source is capped at `epochs` times its own word
    count, and any excess is redistributed to the other sources by weight.
    """

    weights: Sequence[float] | Mapping[str | None, float] = (5, 2, 1)
    budget: float = 1.5
    epochs: int = 2
    seed: int = 0


@dataclass(frozen=True)
class MixResult:
    """The result of `mix_sources`."""

    _input: DataFrame
    _sized: DataFrame
    _sources: DataFrame
    _stream: DataFrame

    def schedule(self) -> DataFrame:
        """Return the schedule: doc_id, source, size, epoch, finish time and `offset` in words."""
        return self._stream.select(
            "doc_id", "source", "size", "epoch", "finish", "offset"
        )

    def shares(self) -> DataFrame:
        """Return one row per input row: doc_id, size, source_size, target, taken, source, copies."""
        return enrich(self._copies(), {"queue": self._sources}).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return the full input rows, each repeated as many times as it is scheduled."""
        return replicate_documents(
            self._input, self._stream.withColumn("copies", F.lit(1)), CONTENT_COLUMNS
        )

    def _copies(self) -> DataFrame:
        copy_counts_df = self._stream.groupBy("row").agg(F.count("*").alias("copies"))
        return self._sized.join(copy_counts_df, "row", "left").fillna(0, "copies")


def mix_sources(documents_df: DataFrame, config: MixConfig = MixConfig()) -> MixResult:
    """Plan the mix of `documents_df` (doc_id, text, source), shuffling word counts but not text.

    Documents are never split or truncated, and the result is deterministic. A null source is treated
    as its own source. Null and blank texts have size 0 and are never selected. Duplicate rows count
    as separate documents, and ties in finish time are broken by source. Other columns are ignored;
    empty input returns an empty result.
    """
    sizes_df = materialize(
        documents_df.select(
            *build_key_columns(content=CONTENT_COLUMNS),
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "source",
            _source_sort_key(F.col("source")).alias("queue"),
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
            .cast("long")
            .alias("size"),
        )
    )
    word_budget = config.budget * (sizes_df.agg(F.sum("size")).first()[0] or 0)
    targets_df = materialize(_compute_source_targets(sizes_df, config, word_budget))
    doc_epochs_df = (
        sizes_df.filter("size > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(config.epochs))))
        .withColumn("lot", F.xxhash64(F.lit(config.seed), "epoch", *KEY_COLUMNS))
    )
    queued_df = with_prefix_sums(
        doc_epochs_df, ["queue", "epoch", "lot", "row"], ahead=F.col("size")
    )
    cumulative_words = (
        F.col("ahead") + F.col("size") - config.epochs * F.col("earlier_sources")
    )
    finish_times_df = materialize(
        enrich(queued_df, {"queue": targets_df})
        .filter("target > 0")
        .select(
            *sizes_df.columns,
            "epoch",
            (cumulative_words / F.col("target")).alias("finish"),
        )
    )
    stream_df = with_prefix_sums(
        finish_times_df, ["finish", "queue"], offset=F.col("size")
    )
    return MixResult(
        documents_df,
        sizes_df,
        targets_df,
        stream_df.filter(F.col("offset") + F.col("size") <= word_budget),
    )


def _source_sort_key(source: Column) -> Column:
    """Return a non-null key that sorts by source, nulls last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _source_weight(weights: Sequence[float] | Mapping[str | None, float]) -> Column:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("queue") == _source_sort_key(F.lit(s)), float(w))
            for s, w in weights.items()
        ]
        return F.coalesce(*cases, F.lit(0.0))
    return F.lit([float(weight) for weight in weights])[F.col("turn") % len(weights)]


def _compute_source_targets(
    sizes_df: DataFrame, config: MixConfig, word_budget: float
) -> DataFrame:
    """Return each queue's source_size, target and preceding sources' word count (`earlier_sources`)."""
    sources_df = with_prefix_sums(
        sizes_df.groupBy("queue").agg(F.sum("size").alias("source_size")),
        ["queue"],
        turn=F.lit(1),
        earlier_sources=F.col("source_size"),
    ).withColumns(
        {
            "weight": _source_weight(config.weights),
            "most": config.epochs * F.col("source_size"),
        }
    )
    # Water-filling: sources hit their cap in order of words per unit weight. Assuming all earlier
    # sources are capped gives a candidate level for the rest, and the true level is the maximum.
    weighted_df = sources_df.filter("weight > 0").withColumn(
        "lasts", F.col("most") / F.col("weight")
    )
    cumulative_df = with_prefix_sums(
        weighted_df,
        ["lasts", "queue"],
        dry_words=F.col("most"),
        dry_weight=F.col("weight"),
    )
    total_weight = cumulative_df.agg(F.sum("weight")).first()[0] or 0.0
    candidate_levels = F.try_divide(
        word_budget - F.col("dry_words"), total_weight - F.col("dry_weight")
    )
    words_per_weight = cumulative_df.agg(F.max(candidate_levels)).first()[0] or 0.0
    target = F.least(F.col("most").cast("double"), words_per_weight * F.col("weight"))
    return sources_df.select(
        "queue", "source_size", "earlier_sources", target.alias("target")
    )
