"""Splitting and hashing the words of an Arrow batch, inside a task."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where lists of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a value differs from the one before."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and each text's offset among them."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list of values, which does not depend on the lists around it."""
    filled = np.flatnonzero(np.diff(offsets))
    totals = np.zeros(len(offsets) - 1)
    totals[filled] = np.add.reduceat(values, offsets[filled], dtype=np.float64)
    return totals


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values one to one, which gives them an unrelated order."""
    for shift in (32, 29):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * ODD_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(32))


def ngram_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """For each position, a 64-bit hash of the `length` words that start there."""
    hashes = np.zeros_like(word_hashes)
    for ahead in range(min(length, len(hashes))):
        hashes[: len(hashes) - ahead] *= ODD_MULTIPLIER
        hashes[: len(hashes) - ahead] += word_hashes[ahead:]
    return mix_hashes(hashes)


@dataclass(frozen=True)
class Words:
    """The words of several texts, end to end. A word is a run without ASCII white space."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        parts = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.string()))
        values = parts.flatten()
        is_word = pc.binary_length(values).to_numpy() > 0
        bounds = lengths_to_offsets(parts.value_lengths().to_numpy())
        blanks_before = np.searchsorted(np.flatnonzero(~is_word), bounds)
        return cls(values.filter(is_word), bounds - blanks_before)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text in which each position lies."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def symbols(self) -> np.ndarray:
        """The words numbered from 0, equal words alike."""
        return self.values.dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every task."""
        encoded = self.values.cast(pa.binary()).dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        return hashes[encoded.indices.to_numpy()]

    def joined(self, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Texts made of the words at these positions, with one space between words."""
        return pc.binary_join(to_list_array(self.values.take(positions), offsets), " ")
