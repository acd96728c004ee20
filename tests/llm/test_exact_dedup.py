from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_row_counts,
    documents,
    lowercase_ascii,
    make_edge_case_rows,
)
from tests.support import get_physical_plan
from wardmart.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    split_by_bloom_filter,
)

ROWS = make_edge_case_rows() + [
    (1, "Abc"),
    (2, "aBC"),
    (3, "abc "),
    (4, "ÉA"),
    (5, "Éa"),
    (6, "éa"),
]
ROWS += [
    (7, "AΣ"),
    (8, "aΣ"),
    (9, "İ"),
    (10, "i"),
    *[(100 + n, "copy") for n in range(300)],
]


def group_by_text(rows) -> dict[str, list]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[sha256(lowercase_ascii(text).encode()).hexdigest()].append(doc_id)
    return groups


def get_max_id(ids):
    return max((doc_id for doc_id in ids if doc_id is not None), default=None)


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd rows", "no rows"])
def test_mark_and_drop_duplicates_match_reference_grouping(spark, rows):
    df = documents(spark, rows)
    groups = group_by_text(rows)
    assert collect_row_counts(mark_exact_duplicates(df)) == Counter(
        (doc_id, get_max_id(ids), len(ids), doc_id == get_max_id(ids), digest)
        for digest, ids in groups.items()
        for doc_id in ids
    )
    deduped_df = drop_exact_duplicates(df)
    assert collect_row_counts(deduped_df, "doc_id") == Counter(
        (get_max_id(ids),) for ids in groups.values()
    )
    assert deduped_df.columns == df.columns and deduped_df.exceptAll(df).isEmpty()


def test_saturated_bloom_filter_does_not_affect_result(spark):
    df = spark.range(90_000).selectExpr("id AS doc_id", "string(id % 89990) AS text")
    assert drop_exact_duplicates(df, max_filter_bytes=1).count() == 89_990


def test_unique_rows_skip_shuffle_and_plan_has_no_python_udfs(spark):
    unique_df, candidates_df = split_by_bloom_filter(
        spark.range(100_000), F.xxhash64(F.col("id") % 99_000)
    )
    assert candidates_df.filter("id % 99000 < 1000").count() == 2000
    assert unique_df.count() > 97_000
    assert "hashpartitioning" not in get_physical_plan(unique_df)
    plan = get_physical_plan(drop_exact_duplicates(documents(spark, ROWS[-9:])))
    assert "Python" not in plan and "Arrow" not in plan
