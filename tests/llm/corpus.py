"""Helpers for building small synthetic test corpora."""

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.sources.scratch import create_local_relation

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "id tag row hash block bitmap suspect digest count size node tokens start length spans team "
    "lot bucket position queue copies epoch target slice kept keep_id language accepted rank "
    "score shared lines belief prior n mass evidence col"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def generate_text(seed: int, length: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(length))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def documents(spark, rows: list[tuple], num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang[, source]]) rows, plus `CONFLICTING_COLUMNS`."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return with_conflicting_columns(
        create_local_relation(spark, padded_rows, DOCUMENT_SCHEMA).repartition(
            num_partitions
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("other") for name in CONFLICTING_COLUMNS})


def make_edge_case_rows() -> list[tuple]:
    """Return edge cases: nulls in each column, blank or very long texts, duplicate ids and rows."""
    return [
        (900, None, "en", "web"),
        (901, "", None, "web"),
        (902, " \t\r\n\x0b\x0c", "en", None),
        (None, generate_text(903, 60), "en", "web"),
        (None, generate_text(904, 60), None, None),
        (None, None, None, None),
        (0, generate_text(904, 60), "en", "web"),
        (905, generate_text(905, 80), "en", "web"),
        (905, generate_text(905, 80), "en", "web"),
        (905, generate_text(906, 80), "en", "web"),
        (-907, "Straße ÉCOLE \x1c 東京 🙂 <|endoftext|> \x00", "de", "wéb"),
        (908, generate_text(908, 400_000), "en", "web"),
    ]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))
