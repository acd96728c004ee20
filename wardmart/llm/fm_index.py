"""Per-shard FM-index that computes matching statistics by backward search.

Based on Ferragina and Manzini, "Opportunistic Data Structures with Applications", and Ohlebusch,
Gog and Kügel, "Computing Matching Statistics and Maximal Exact Matches on Compressed Full-Text
Indexes". Texts are symbol arrays in which `SEPARATOR` terminates each passage and never matches.
"""

import numpy as np

from wardmart.llm.words import lengths_to_offsets

SEPARATOR = 0
# Streamed query text is split into lanes of this many symbols, which are searched in lockstep.
LANE_SYMBOLS = 128


class WaveletTree:
    """Stores a sequence level by level, with one packed bit vector per symbol bit."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max()).bit_length())
        self._levels = []
        for level in range(self.bits):
            is_one = (symbols >> level & 1).astype(bool)
            padded = np.pad(is_one, (0, 64 - len(is_one) % 64))
            words = np.packbits(padded, bitorder="little").view("<u8")
            ones_before = lengths_to_offsets(np.bitwise_count(words)).astype(np.int32)
            self._levels.append(
                (words, ones_before, len(symbols) - int(ones_before[-1]))
            )
            symbols = np.concatenate([symbols[~is_one], symbols[is_one]])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count entries smaller than each symbol, plus equal entries before its position."""
        low_masks = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)
        for level, (words, ones_before, zeros) in enumerate(self._levels):
            word_idx = positions >> 6
            ones = ones_before[word_idx] + np.bitwise_count(
                words[word_idx] & low_masks[positions & 63]
            )
            positions = np.where(symbols >> level & 1, zeros + ones, positions - ones)
        return positions


class FMIndex:
    """Finds patterns of up to `depth` symbols without storing the text or its suffix array."""

    def __init__(self, text: np.ndarray, depth: int):
        self._size, self._depth = len(text), depth
        suffix_array, lcp = _sort_suffixes(text, depth)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._common = np.concatenate([[-1], lcp, [-1]]).astype(
            np.min_scalar_type(-depth - 1)
        )
        self._first, self._last = _find_enclosing_intervals(self._common, depth)

    def matching_statistics(self, text: np.ndarray, occurrences: int = 1) -> np.ndarray:
        """Return the length of the longest match at each position, capped at the index depth.

        A match must appear at least `occurrences` times in the index. Use 2 if `text` is indexed.
        """
        text = np.where(text >> self._transform.bits, SEPARATOR, text)
        lengths = np.zeros(len(text), np.int32)
        lane_start = np.arange(0, len(text), LANE_SYMBOLS)
        cursor = np.minimum(lane_start + LANE_SYMBOLS + self._depth - 1, len(text)) - 1
        interval = np.repeat([[0], [self._size]], len(lane_start), axis=1)
        match_len = np.zeros(len(lane_start), np.int64)
        while len(lane_start):
            self._make_room(interval, match_len)
            symbols = text[cursor]
            extended = self._transform.sorted_rank(symbols, interval)
            found = (extended[1] - extended[0] >= occurrences) & (symbols != SEPARATOR)
            resolved = found | (match_len == 0)
            interval = np.where(found, extended, interval)
            match_len += found
            write_mask = resolved & (cursor < lane_start + LANE_SYMBOLS)
            lengths[cursor[write_mask]] = match_len[write_mask]
            interval[:, ~resolved], match_len[~resolved] = self._parent(
                interval[:, ~resolved]
            )
            cursor -= resolved
            active = cursor >= lane_start
            lane_start = lane_start[active]
            cursor = cursor[active]
            match_len = match_len[active]
            interval = interval.compress(active, axis=1)
        return lengths

    def _make_room(self, interval: np.ndarray, match_len: np.ndarray) -> None:
        """Drop the last symbol of matches that have reached the index depth."""
        at_max_depth = np.flatnonzero(match_len == self._depth)
        parent, parent_length = self._parent(interval[:, at_max_depth])
        should_widen = parent_length == self._depth - 1
        interval[:, at_max_depth[should_widen]] = parent[:, should_widen]
        match_len[at_max_depth] -= 1

    def _parent(self, interval: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval and length of each match's longest prefix with more occurrences."""
        left_lcp, right_lcp = self._common[interval]
        bound = np.where(left_lcp >= right_lcp, *interval)
        return np.stack([self._first[bound], self._last[bound]]), np.maximum(
            left_lcp, right_lcp
        )


def _sort_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, sorted on at least `depth` symbols, and its capped LCP array."""
    size, width = len(text), 1
    ranks = {width: np.pad(text.astype(np.int32) + 1, (0, 4 * depth))}
    suffix_array = np.argsort(text) if depth == 1 else None
    while width < depth:
        pairs = (
            ranks[width][:size].astype(np.int64) << 32
            | ranks[width][width : size + width]
        )
        suffix_array = np.argsort(pairs)
        width *= 2
        ranks[width] = np.zeros_like(ranks[1])
        ranks[width][suffix_array] = np.cumsum(
            np.diff(pairs[suffix_array], prepend=0) != 0
        )
    lcp = np.zeros(size - 1, np.int64)
    for width, rank in reversed(ranks.items()):
        lcp += width * (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp])
    return suffix_array, np.minimum(lcp, depth)


def _find_enclosing_intervals(
    lcp: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and next smaller value indices for each LCP entry below `depth`."""
    prev_smaller, next_smaller = np.zeros((2, len(lcp)), np.int32)
    positions = np.flatnonzero(lcp < depth)
    for length in reversed(range(depth)):
        is_deepest = lcp[positions] == length
        current = positions[is_deepest]
        positions = positions[~is_deepest]
        next_idx = np.flatnonzero(is_deepest) - np.arange(len(current))
        prev_smaller[current], next_smaller[current] = (
            positions[next_idx - 1],
            positions[next_idx],
        )
    return prev_smaller, next_smaller
