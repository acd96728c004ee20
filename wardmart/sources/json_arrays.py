"""Splittable reader for JSON files of any size.

Spark reads a multi-line JSON file in one task and holds all of its records in memory. This module
splits large files at commas, at any nesting depth. Each split is padded with the brackets open at
its boundaries, so tasks parse splits independently. A file is valid if and only if all splits are.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from wardmart.sources.files import locate

SPLIT_BYTES = 8 * 2**20
# Maximum nesting depth that Spark's JSON parser accepts.
MAX_DEPTH = 1000

_ESCAPE = re.compile(rb"\\.", re.DOTALL)
_MAY_BE_OUTSIDE_STRINGS = np.isin(
    np.arange(256), list(b'"[]{}:, \t\r\n0123456789+-.Etruefalsn')
)

# Per text segment: how many earlier brackets it closes, which it leaves open, and their offsets.
_BRACKETS_TYPE = pa.struct(
    {"closes": pa.int64(), "opens": pa.string(), "at": pa.list_(pa.int64())}
)
_STRUCTURE_TYPE = pa.struct(
    {"comma": pa.int64(), "before": _BRACKETS_TYPE, "after": _BRACKETS_TYPE}
)
_BLOCK_TYPE = pa.struct({"quotes": pa.int64(), "outlines": pa.list_(_STRUCTURE_TYPE)})
_SPLIT_POINT_TYPE = pa.struct(
    {"offset": pa.int64(), "open": pa.string(), "record": pa.int64()}
)
_SPLIT_SCHEMA = pa.schema(
    {"path": pa.string(), "start": _SPLIT_POINT_TYPE, "end": _SPLIT_POINT_TYPE}
)


def read_json_splits(
    files_df: DataFrame, split_bytes: int = SPLIT_BYTES, earlier_members: str = '"":0'
) -> DataFrame:
    """Read the `text` of each file in a `DropFolder` listing, as one row per file or per split.

    `is_cut` marks the splits of a divided file, which start at `offset` and must not be empty.
    A record that spans splits gets a numeric ID, stored as `unfinished` in one split and as
    `continued` in the next, where it is reopened with `earlier_members`. A large file with
    unbalanced quotes or brackets yields one row with null text.
    """
    unsplit_df = files_df.selectExpr(
        "*",
        "named_struct('offset', -1L, 'open', '', 'record', bigint(NULL)) AS start",
        "named_struct('offset', size, 'open', '', 'record', bigint(NULL)) AS end",
    )
    splits_df = unsplit_df
    is_large = F.col("size") > split_bytes
    if not files_df.where(is_large).isEmpty():
        large_splits_df = _split_files(files_df.where(is_large), split_bytes).join(
            files_df, "path"
        )
        splits_df = _repartition_ranges(
            unsplit_df.where(~is_large).unionByName(large_splits_df), "start.offset"
        )
    return splits_df.mapInArrow(
        lambda batches: _read_texts(batches, earlier_members),
        f"{splits_df.schema.toNullable().toDDL()}, text string",
    ).selectExpr(
        *files_df.columns,
        "text",
        "start.open != '' OR end.open != '' AS is_cut",
        "start.offset",
        "start.record AS continued",
        "end.record AS unfinished",
    )


def _repartition_ranges(df: DataFrame, offset_col: str) -> DataFrame:
    """Distribute byte ranges across tasks; Spark can't tell that each tiny row is a large read."""
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "path", offset_col
    )


def _split_files(files_df: DataFrame, block_bytes: int) -> DataFrame:
    """Compute splits by scanning blocks in parallel, then combining the results per file.

    Each block is scanned twice, since it may start either outside or inside a string.
    """
    blocks_df = files_df.withColumn(
        "start", F.expr(f"explode(sequence(0L, size - 1, {block_bytes}L))")
    )
    scan_udf = F.arrow_udf(
        _scan_blocks, from_arrow_type(_BLOCK_TYPE)
    ).asNondeterministic()
    return (
        _repartition_ranges(blocks_df.select("path", "size", "start"), "start")
        .withColumn("block", scan_udf("path", "start", F.col("start") + block_bytes))
        .groupBy("path")
        .applyInArrow(_build_splits, from_arrow_schema(_SPLIT_SCHEMA))
    )


def _build_splits(blocks: pa.Table) -> pa.Table:
    path = blocks["path"][0].as_py()
    size = blocks["size"][0].as_py()
    bounds = _find_split_points(blocks.sort_by("start")["block"].to_pylist())
    if bounds is None:
        return pa.Table.from_pylist([{"path": path}], _SPLIT_SCHEMA)
    bounds = [{"offset": -1, "open": ""}, *bounds, {"offset": size, "open": ""}]
    splits = [
        {"path": path, "start": start, "end": end}
        for start, end in zip(bounds, bounds[1:])
    ]
    return pa.Table.from_pylist(splits, _SPLIT_SCHEMA)


def _find_split_points(blocks: list[dict]) -> list[dict] | None:
    """Return each block's split point and the brackets open there, or None for a malformed file."""
    split_points = []
    quote_count = 0
    stack = ""
    offsets = []
    for block in blocks:
        if not (summary := block["outlines"][quote_count % 2]):
            return None
        quote_count += block["quotes"]
        for segment, comma in (
            (summary["before"], summary["comma"]),
            (summary["after"], None),
        ):
            depth = len(stack) - segment["closes"]
            stack = stack[:depth] + segment["opens"]
            offsets = offsets[:depth] + segment["at"]
            if depth < 0 or len(stack) > MAX_DEPTH or (comma is not None and not stack):
                return None
            if comma is not None:
                record_offset = offsets[stack.index("{")] if "{" in stack else None
                split_points.append(
                    {"offset": comma, "open": stack, "record": record_offset}
                )
    return None if stack or quote_count % 2 else split_points


def _scan_blocks(paths: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    ranges = zip(paths.to_pylist(), starts.to_pylist(), ends.to_pylist(), strict=True)
    return pa.array([_scan_block(*byte_range) for byte_range in ranges], _BLOCK_TYPE)


def _scan_block(path: str, start: int, end: int) -> dict:
    file_system, fs_path = locate(path)
    with file_system.open_input_file(fs_path) as source:
        start, end = _skip_escape(source, start), _skip_escape(source, end)
        char_codes = np.frombuffer(
            _ESCAPE.sub(b"__", source.read_at(end - start, start)), np.uint8
        )
    is_quote = char_codes == ord('"')
    quote_parity = np.logical_xor.accumulate(is_quote)
    summaries = [
        _summarize_structure(char_codes, mask, start)
        for mask in (~quote_parity, quote_parity)
    ]
    return {"quotes": int(is_quote.sum()), "outlines": summaries}


def _summarize_structure(
    char_codes: np.ndarray, outside_strings: np.ndarray, start: int
) -> dict | None:
    """Return the block's shallowest comma and surrounding brackets, or None if it can't be JSON."""
    if not _MAY_BE_OUTSIDE_STRINGS[char_codes[outside_strings]].all():
        return None
    offsets = np.flatnonzero(np.isin(char_codes, list(b"[]{},")) & outside_strings)
    tokens = char_codes[offsets]
    deltas = np.isin(tokens, list(b"[{")).astype(int) - np.isin(tokens, list(b"]}"))

    def summarize_brackets(segment: slice) -> dict:
        depths = np.cumsum(deltas[segment])
        stays_open = (deltas[segment] > 0) & (
            depths == np.minimum.accumulate(depths[::-1])[::-1]
        )
        unclosed = np.flatnonzero(stays_open)[: MAX_DEPTH + 1]
        return {
            "closes": -int(depths.min(initial=0)),
            "opens": tokens[segment][unclosed].tobytes().decode(),
            "at": start + offsets[segment][unclosed],
        }

    commas = np.flatnonzero(deltas == 0)
    split_index = commas[np.argmin(np.cumsum(deltas)[commas])] if len(commas) else 0
    return {
        "comma": start + int(offsets[split_index]) if len(commas) else None,
        "before": summarize_brackets(slice(split_index)),
        "after": summarize_brackets(slice(split_index, None)),
    }


def _skip_escape(source: pa.NativeFile, offset: int) -> int:
    """Advance a block boundary until it no longer splits an escape sequence."""
    while 0 < offset < source.size() and source.read_at(1, offset - 1) == b"\\":
        offset += 1
    return min(offset, source.size())


def _read_texts(
    batches: Iterator[pa.RecordBatch], earlier_members: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, split in enumerate(batch.select(_SPLIT_SCHEMA.names).to_pylist()):
            text = split["start"] and _read_text(
                **split, earlier_members=earlier_members
            )
            yield batch.slice(index, 1).append_column(
                "text", pa.array([text], pa.string())
            )


def _read_text(path: str, start: dict, end: dict, earlier_members: str) -> str:
    """Read the text between two split points, adding placeholders for the surrounding JSON."""
    file_system, fs_path = locate(path)
    with file_system.open_input_file(fs_path) as source:
        text = source.read_at(end["offset"] - start["offset"] - 1, start["offset"] + 1)
    openers = [
        "[" if bracket == "[" else f'{{{earlier_members},"":'
        for bracket in start["open"]
    ]
    closers = ["]" if bracket == "[" else "}" for bracket in reversed(end["open"])]
    # The top-level array holds only records, so it gets no placeholder elements.
    if start["open"] not in ("", "["):
        openers.append("0,")
    if end["open"] not in ("", "["):
        closers.insert(0, ",0" if end["open"].endswith("[") else ',"":0')
    return "".join([*openers, text.decode("utf-8", errors="replace"), *closers])
