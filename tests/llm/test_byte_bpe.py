import base64
from collections import Counter

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import collect_row_counts, documents, make_edge_case_rows
from wardmart.llm import byte_bpe
from wardmart.llm.byte_bpe import (
    BpeTokenizer,
    decode_tokens,
    encode_texts,
    read_ranks,
    split_at_safe_boundaries,
)
from wardmart.sources.scratch import create_local_relation


@pytest.fixture(scope="module")
def encode():
    ranks = read_ranks()
    pattern = byte_bpe.SPLIT_PATTERN
    reference = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(reference.encode_ordinary(text or ""), "<u4").tobytes()


@settings(max_examples=500, deadline=None)
@given(st.text("astl1'.,é東 \n\t\r\x1c\x85\xa0 _", max_size=40), st.integers(1, 5))
def test_splitting_at_safe_boundaries_preserves_tokens(encode, text, chunk_size):
    assert b"".join(map(encode, split_at_safe_boundaries(text, chunk_size))) == encode(
        text
    )


def test_encodes_long_text_without_safe_boundaries(encode):
    tokenizer = BpeTokenizer(read_ranks())
    for text in ["ab" * 100_000 + " end", "東京。" * 50_000, "x" + " " * 200_000 + "y"]:
        assert tokenizer.encode(text) == encode(text)
    spaces = " " * 3_000_000 + "x"
    assert tokenizer.decode(tokenizer.encode(spaces)) == spaces.encode()


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), []], ids=["odd rows", "no rows"]
)
def test_round_trip(spark, encode, rows):
    encoded_df = encode_texts(documents(spark, rows), with_decoded=True)
    assert collect_row_counts(encoded_df) == Counter(
        (doc_id, len(encode(text)) // 4, encode(text), (text or "").encode())
        for doc_id, text, *_ in rows
    )
    assert collect_row_counts(decode_tokens(encoded_df)) == collect_row_counts(
        encoded_df, "doc_id", "decoded"
    )


def test_decodes_partial_utf8_to_raw_bytes_with_custom_rank_file(spark, tmp_path):
    ranks_path = tmp_path / "bytes.tiktoken"
    ranks_path.write_text(
        "".join(f"{base64.b64encode(bytes([n])).decode()} {n}\n" for n in range(256))
    )
    tokens_df = create_local_relation(
        spark, [(1, b"\xc3\0\0\0"), (2, None)], "doc_id long, token_ids binary"
    )
    assert collect_row_counts(decode_tokens(tokens_df, str(ranks_path))) == Counter(
        [(1, b"\xc3"), (2, b"")]
    )
