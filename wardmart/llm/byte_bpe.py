"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Token ids are stored as little-endian unsigned 32-bit integers, the format training jobs expect.
"""

import base64
import os
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmart.llm.batches import map_batches

RANK_FILE_NAME = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for the rank file. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Boundaries that no match spans: the start of whitespace, or punctuation after a letter or digit.
SAFE_BOUNDARY = re.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[A-Za-z0-9])(?=[!-/:-@\[-`{-~])")
CHUNK_CHARACTERS = 32_768
TOKEN_ID_DTYPE = np.dtype("<u4")


def read_ranks(rank_file: str | None = None) -> dict[bytes, int]:
    """Read BPE merge ranks from `rank_file`, defaulting to `RANK_FILE_NAME` in $TOKENIZER_DIR."""
    path = (
        Path(rank_file)
        if rank_file
        else Path(os.environ["TOKENIZER_DIR"], RANK_FILE_NAME)
    )
    entries = (line.split() for line in path.read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode_texts(
    documents: DataFrame, rank_file: str | None = None, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each document, returning doc_id, n_tokens, token_ids and optional `decoded` bytes.

    Null text is treated as empty and yields no tokens. Special tokens are encoded as ordinary text.
    Long texts are encoded in chunks, which does not affect the result. Duplicate rows and null ids
    are preserved. Other columns are ignored, and empty input produces empty output. The ranks are
    broadcast, so executors do not need access to the file.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = BpeTokenizer(ranks.value)
        for batch in batches:
            ids = [tokenizer.encode(text) for text in batch["text"].to_pylist()]
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": [len(packed) // TOKEN_ID_DTYPE.itemsize for packed in ids],
                "token_ids": ids,
            }
            if with_decoded:
                columns["decoded"] = [tokenizer.decode(packed) for packed in ids]
            yield pa.record_batch(columns)

    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    schema = (
        "doc_id long, n_tokens long, token_ids binary"
        + ", decoded binary" * with_decoded
    )
    return map_batches(
        documents.select(F.col("doc_id").cast("long"), text), encode, schema
    )


def decode_tokens(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Decode token_ids, returning doc_id and `decoded` bytes. Null decodes to empty bytes.

    The output is raw bytes because a token sequence may start or end inside a multi-byte character.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = BpeTokenizer(ranks.value)
        for batch in batches:
            decoded = [
                tokenizer.decode(packed or b"")
                for packed in batch["token_ids"].to_pylist()
            ]
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    tokens_df = encoded.select(F.col("doc_id").cast("long"), "token_ids")
    return map_batches(tokens_df, decode, "doc_id long, decoded binary")


def with_digests(df: DataFrame) -> DataFrame:
    """Add SHA-256 digests of `token_ids` and `decoded`, then drop `decoded`."""
    digests = {
        "ids_sha256": F.sha2("token_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return df.withColumns(digests).drop("decoded")


def split_at_safe_boundaries(
    text: str, chunk_size: int = CHUNK_CHARACTERS
) -> Iterator[str]:
    """Split text into chunks, each ending at the first safe boundary after `chunk_size` chars."""
    start = 0
    while boundary := SAFE_BOUNDARY.search(text, start + chunk_size):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class BpeTokenizer:
    """Byte-level BPE tokenizer, instantiated once per task."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._splitting = self._encoding(SPLIT_PATTERN)
        self._unsplit = None

    def encode(self, text: str) -> bytes:
        ids = (self._encode_piece(chunk) for chunk in split_at_safe_boundaries(text))
        return b"".join(
            np.asarray(chunk_ids, TOKEN_ID_DTYPE).tobytes() for chunk_ids in ids
        )

    def decode(self, packed: bytes) -> bytes:
        ids = np.frombuffer(packed, TOKEN_ID_DTYPE)
        chunks = (
            ids[i : i + CHUNK_CHARACTERS] for i in range(0, len(ids), CHUNK_CHARACTERS)
        )
        return b"".join(
            self._splitting.decode_bytes(chunk.tolist()) for chunk in chunks
        )

    def _encode_piece(self, chunk: str) -> list[int]:
        if len(chunk) <= 4 * CHUNK_CHARACTERS:
            return self._splitting.encode_ordinary(chunk)
        # A very long run of one character class would overflow tiktoken's regex stack.
        self._unsplit = self._unsplit or self._encoding(r"(?s).+")
        matches = regex.finditer(SPLIT_PATTERN, chunk)
        return [
            token
            for match in matches
            for token in self._unsplit.encode_ordinary(match[0])
        ]

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte_bpe", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )
