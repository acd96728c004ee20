"""Longest common subsequence (LCS) of two pages' lines, via Hirschberg's linear-space algorithm."""

from collections.abc import Sequence

import numpy as np


def find_longest_common_subsequence(
    left: Sequence[int], right: Sequence[int]
) -> list[int]:
    """Return the indices in `left` of a longest common subsequence with `right`."""
    common_lines = set(left).intersection(right)
    positions = [position for position, line in enumerate(left) if line in common_lines]
    matched = _align(
        [left[i] for i in positions], [line for line in right if line in common_lines]
    )
    return [positions[i] for i in matched]


def _align(left: list[int], right: list[int]) -> list[int]:
    min_len, prefix_len, suffix_len = min(len(left), len(right)), 0, 0
    while prefix_len < min_len and left[prefix_len] == right[prefix_len]:
        prefix_len += 1
    while (
        prefix_len + suffix_len < min_len
        and left[-1 - suffix_len] == right[-1 - suffix_len]
    ):
        suffix_len += 1
    middle = _align_middle(
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
    return [
        *range(prefix_len),
        *(prefix_len + i for i in middle),
        *range(len(left) - suffix_len, len(left)),
    ]


def _align_middle(left: list[int], right: list[int]) -> list[int]:
    if len(left) <= 1 or not right:
        return [0] if left and left[0] in right else []
    mid = len(left) // 2
    backward_lengths = _compute_lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    split = int(np.argmax(_compute_lcs_lengths(left[:mid], right) + backward_lengths))
    tail_matches = _align(left[mid:], right[split:])
    return _align(left[:mid], right[:split]) + [mid + i for i in tail_matches]


def _compute_lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between `left` and each prefix of `right`."""
    right_array = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for line in left:
        match_lengths = lengths[:-1] + (right_array == line)
        lengths[1:] = np.maximum.accumulate(np.maximum(lengths[1:], match_lengths))
    return lengths
