from collections import Counter
from itertools import accumulate

from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from wardmart.llm.mixing import MixConfig, mix_sources
from wardmart.llm.running import with_prefix_sums
from wardmart.session import session_settings

# Sorted by code point (nulls last), the sources get weights 5, 2, 1 and 5.
# Every document has ten words.
DOCUMENT_COUNTS_BY_SOURCE = {"Z": 10, "a": 50, "é": 240, None: 100}
SOURCES = [
    source for source, count in DOCUMENT_COUNTS_BY_SOURCE.items() for _ in range(count)
]
ROWS = [(n, generate_text(n, 10), "en", source) for n, source in enumerate(SOURCES)]
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def test_prefix_sums_span_partitions(spark):
    with session_settings(spark, NO_COALESCE_CONF):
        totals_df = with_prefix_sums(
            spark.range(500), ["id"], rank=F.lit(1), total=F.col("id")
        )
    assert collect_row_counts(totals_df) == Counter(
        (n, n, sum(range(n))) for n in range(500)
    )


def test_schedule_interleaves_sources_proportionally_up_to_budget(spark):
    with session_settings(spark, NO_COALESCE_CONF):
        mix = mix_sources(documents(spark, ROWS))
    # Three sources hit their cap; the lowest-weight one fills the rest of the 6,000-word budget.
    totals_df = (
        mix.shares().groupBy("source", "source_size", "target").agg(F.sum("taken"))
    )
    assert collect_row_counts(totals_df) == Counter(
        [("Z", 100, 200, 200), ("a", 500, 1000, 1000), ("é", 2400, 2800, 2800)]
        + [(None, 1000, 2000, 2000)]
    )
    schedule = mix.schedule().orderBy("offset").collect()
    assert [row.offset for row in schedule] == [
        0,
        *accumulate(row.size for row in schedule[:-1]),
    ]
    assert [row.finish for row in schedule] == sorted(row.finish for row in schedule)
    assert Counter(row.source for row in schedule[:60]) == {
        "Z": 2,
        "a": 10,
        "é": 28,
        None: 20,
    }
    assert [row.epoch for row in schedule if row.source == "é"] == [1] * 240 + [2] * 40
    assert collect_row_counts(mix.documents(), "doc_id") == Counter(
        (row.doc_id,) for row in schedule
    )
    assert collect_row_counts(
        mix_sources(documents(spark, ROWS[::-1], 5)).shares()
    ) == collect_row_counts(mix.shares())


def test_applies_weights_by_source_name(spark):
    mix = mix_sources(documents(spark, ROWS), MixConfig({"é": 3, None: 1}, budget=0.5))
    words_by_source = dict(mix.shares().groupBy("source").sum("taken").collect())
    assert words_by_source == {"Z": 0, "a": 0, "é": 1500, None: 500}


def test_edge_case_rows(spark):
    df = documents(spark, make_edge_case_rows())
    mix = mix_sources(df, MixConfig(budget=3))
    sizes = [
        (doc_id, len(split_words(text))) for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert collect_row_counts(mix.shares(), "doc_id", "size", "taken") == Counter(
        (*s, 2 * s[1]) for s in sizes
    )
    non_blank_df = df.filter(r"text RLIKE '\\S'")
    assert collect_row_counts(mix.documents()) == collect_row_counts(
        non_blank_df.union(non_blank_df)
    )


def test_empty_input(spark):
    mix = mix_sources(documents(spark, []))
    assert mix.shares().isEmpty() and mix.documents().isEmpty()
