"""Extract the main text of web pages by diffing each page against its neighbours in URL order.

Pages with adjacent URLs on the same host usually share a template. Each page's lines are aligned
with each neighbour's by longest common subsequence, and the shared lines are removed. Lines that
the markup identifies as boilerplate are removed too. This covers content that varies between pages,
such as rotating ads and reader comments, as well as pages with no neighbours.

Only line hashes go through the sort. The sorted pages are split into fixed-size groups (runs) that
overlap by a few pages, so a large host is spread over many tasks and group boundaries do not affect
the result.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.llm.addresses import extract_host, extract_path
from wardmart.llm.alignment import find_longest_common_subsequence
from wardmart.llm.batches import map_batches
from wardmart.llm.identity import KEY_COLUMNS, KEY_SCHEMA, build_key_columns
from wardmart.llm.markup import ARTICLE, FURNITURE, Line, article_zone, extract_lines
from wardmart.llm.running import with_prefix_sums
from wardmart.operators.lookup import enrich
from wardmart.sources.scratch import materialize

# Maximum number of neighbours to compare on each side of a page.
NEIGHBOURS = 4
RUN_PAGES = 128
# The lowest bits of a line's fingerprint encode its zone.
NUM_ZONES = 4
HTML_LANG_PATTERN = r"""(?i)<html\b[^>]*?[\s:]lang\s*=\s*["']?([A-Za-z_-]*)"""


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Return page_id, url, text and the `declared` language for each page (page_id, url, html).

    A line is removed if it appears in two of the four nearest neighbours, or in the only neighbour.
    Inside an article element it must appear in all neighbours on both sides, and in at least two,
    because articles quote each other. Neighbours that duplicate the page are ignored, so duplicate
    rows keep their text. Pages with the same path are ordered by url and id.

    Null or empty html produces empty text, and a page without a host has no neighbours. Pages are
    not truncated. Other columns are ignored; empty input returns an empty result.
    """
    key_cols = build_key_columns("page_id", ("url", "html"))
    url = F.col("url")
    keyed_df = pages_df.select(
        *key_cols,
        F.col("page_id").cast("long"),
        "url",
        F.make_valid_utf8("html").alias("html"),
    )
    fingerprints_df = materialize(
        keyed_df.filter(extract_host(url) != "")
        .select(*KEY_COLUMNS, "url", "html")
        .transform(
            map_batches,
            _fingerprint_pages,
            f"{KEY_SCHEMA}, url string, lines array<long>",
        )
        .withColumns({"host": extract_host(url), "path": extract_path(url)})
    )
    ranked_df = with_prefix_sums(
        fingerprints_df, ["host", "path", "url", *KEY_COLUMNS], rank=F.lit(1)
    )
    run_bounds = [
        F.floor((F.col("rank") + offset) / RUN_PAGES)
        for offset in (-NEIGHBOURS, NEIGHBOURS)
    ]
    template_lines_df = materialize(
        ranked_df.withColumn("run", F.explode(F.sequence(*run_bounds)))
        .drop("url")
        .groupBy("run")
        .applyInArrow(_diff_page_group, f"{KEY_SCHEMA}, shared array<int>")
        .groupBy(KEY_COLUMNS)
        .agg(F.max_by("shared", F.struct(F.size("shared"), "shared")).alias("shared"))
    )
    declared_lang = F.nullif(F.regexp_extract("html", HTML_LANG_PATTERN, 1), F.lit(""))
    return (
        enrich(keyed_df, {tuple(KEY_COLUMNS): template_lines_df})
        .select("page_id", "url", "html", "shared", declared_lang.alias("declared"))
        .transform(
            map_batches,
            _build_main_texts,
            "page_id long, url string, text string, declared string",
        )
    )


def _fingerprint(line: Line) -> int:
    return (xxhash.xxh3_64_intdigest(line.text.encode()) >> 3) * NUM_ZONES + line.zone


def _fingerprint_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        line_hashes = [
            list(map(_fingerprint, extract_lines(html)))
            for html in batch["html"].to_pylist()
        ]
        fingerprints = pa.array(line_hashes, pa.list_(pa.int64()))
        yield batch.drop_columns("html").append_column("lines", fingerprints)


def _diff_page_group(run: pa.Table) -> pa.Table:
    """Return the key and template line indices of each page in the run that has lines to remove."""
    run = run.sort_by("rank")
    pages, template_lines = run.to_pylist(), []
    for page in pages:
        # Include a boilerplate flag so a headline doesn't match the same text in a neighbour's sidebar.
        page["texts"] = [
            line // NUM_ZONES * 2 + (line % NUM_ZONES == FURNITURE)
            for line in page["lines"]
        ]
    offsets = [
        sign * distance for distance in range(1, NEIGHBOURS + 1) for sign in (-1, 1)
    ]
    for i, page in enumerate(pages):
        candidates = [
            pages[i + offset] for offset in offsets if 0 <= i + offset < len(pages)
        ]
        neighbours = [other for other in candidates if other["host"] == page["host"]]
        is_primary_run = page["rank"] // RUN_PAGES == page["run"]
        template_lines.append(
            _find_template_lines(page, neighbours) if is_primary_run else []
        )
    result = run.select(KEY_COLUMNS).append_column(
        "shared", pa.array(template_lines, pa.list_(pa.int32()))
    )
    return result.filter([bool(lines) for lines in template_lines])


def _find_template_lines(page: dict, neighbours: list[dict]) -> list[int]:
    lines = page["lines"]
    zone = article_zone([line % NUM_ZONES for line in lines])
    content_indices = {i for i, line in enumerate(lines) if line % NUM_ZONES == zone}
    match_counts, n_compared = Counter(), 0
    for neighbour in neighbours:
        shared = content_indices.intersection(
            find_longest_common_subsequence(page["texts"], neighbour["texts"])
        )
        # Skip duplicates. A recrawl of the same path may differ by one line, such as a date.
        if len(content_indices) - len(shared) > (neighbour["path"] == page["path"]):
            match_counts.update(shared)
            n_compared += 1
            if n_compared == NEIGHBOURS and zone != ARTICLE:
                break
    min_matches = max(n_compared, 2) if zone == ARTICLE else min(n_compared, 2)
    return sorted(i for i, count in match_counts.items() if count >= min_matches)


def _build_main_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, shared in zip(batch["html"].to_pylist(), batch["shared"].to_pylist()):
            lines, template_indices = extract_lines(html), set(shared or ())
            zone = article_zone([line.zone for line in lines])
            remaining_lines = (
                line for i, line in enumerate(lines) if i not in template_indices
            )
            texts.append(
                " ".join(line.text for line in remaining_lines if line.zone == zone)
            )
        extracted = batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts)
        )
        yield extracted.append_column("declared", batch["declared"])
