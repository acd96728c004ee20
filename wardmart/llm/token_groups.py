"""One column of the token-group matrix: a small group of similar sets, indexed by token union.

Based on Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search". Similarity
thresholds are integer percentages, so every comparison is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields
from typing import Self

import numpy as np
import pyarrow as pa

from wardmart.llm.words import lengths_to_offsets

GROUP_SCHEMA = (
    "struct<nodes: array<long>, copies: array<long>, sizes: array<long>, "
    "tokens: array<long>, cells: array<int>>"
)


@dataclass(frozen=True)
class TokenGroup:
    """A group of token sets, where `copies` counts the documents that have each member set.

    `tokens` is the sorted union, and `cells` stores each member's tokens as indices into it.
    """

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Array, copies: pa.Array, token_sets: pa.ListArray) -> Self:
        tokens, cells = np.unique(token_sets.flatten().to_numpy(), return_inverse=True)
        sizes = token_sets.value_lengths().to_numpy().astype(np.int64)
        return cls(
            nodes.to_numpy(), copies.to_numpy(), sizes, tokens, cells.astype(np.int32)
        )

    @classmethod
    def read(cls, struct: pa.StructScalar) -> Self:
        return cls(**{name: field.values.to_numpy() for name, field in struct.items()})

    @classmethod
    def store(cls, groups: list[Self]) -> pa.StructArray:
        names = [field.name for field in fields(cls)]
        arrays = [
            pa.array([getattr(group, name) for group in groups]) for name in names
        ]
        return pa.StructArray.from_arrays(arrays, names)

    def prefixes(self, frequencies: np.ndarray, percent: int) -> dict[str, np.ndarray]:
        """Return prefix-filter tokens: those that may be a member's rarest match in an outside set.

        All rarer tokens are then unshared, which bounds the other set's size (the token's `reach`).
        `smallest` is the size of the smallest member with that prefix token. The smaller set of a
        pair always has the token within a shorter prefix; those tokens are marked `indexed`. Based
        on Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection".
        """
        frequency_order = np.argsort(frequencies, kind="stable")
        members = np.repeat(np.arange(len(self.sizes)), self.sizes)
        ranked = np.sort(
            members * len(self.tokens) + np.argsort(frequency_order)[self.cells]
        )
        cells = frequency_order[ranked % len(self.tokens)]
        sizes = self.sizes[members]
        suffix_lengths = lengths_to_offsets(self.sizes)[members + 1] - np.arange(
            len(cells)
        )
        max_match_sizes = suffix_lengths * (100 + percent) // percent - sizes
        is_candidate = (frequencies[cells] > 1) & (
            100 * max_match_sizes >= percent * sizes
        )
        order = np.flatnonzero(is_candidate)[np.argsort(cells[is_candidate])]
        distinct, starts = np.unique(cells[order], return_index=True)
        return {
            "token": self.tokens[distinct],
            "smallest": np.minimum.reduceat(sizes[order], starts),
            "reach": np.maximum.reduceat(max_match_sizes[order], starts),
            "indexed": np.logical_or.reduceat(
                (max_match_sizes >= sizes)[order], starts
            ),
        }

    def matches(self, queries: Self, percent: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index of each candidate query with the indices of its similar members.

        A query's overlap with the token union is an upper bound on its overlap with any member.
        Only queries whose bound meets the threshold are candidates and are compared with members.
        """
        union_indices = np.searchsorted(self.tokens, queries.tokens).clip(
            max=len(self.tokens) - 1
        )
        in_union = self.tokens[union_indices] == queries.tokens
        query_offsets = lengths_to_offsets(queries.sizes)
        member_offsets = lengths_to_offsets(self.sizes)[:-1]
        upper_bounds = np.add.reduceat(
            in_union[queries.cells], query_offsets[:-1], dtype=np.int64
        )
        for query in np.flatnonzero(100 * upper_bounds >= percent * queries.sizes):
            cells = queries.cells[query_offsets[query] : query_offsets[query + 1]]
            in_query = np.zeros(len(self.tokens), bool)
            in_query[union_indices[cells[in_union[cells]]]] = True
            overlaps = np.add.reduceat(
                in_query[self.cells], member_offsets, dtype=np.int64
            )
            union_sizes = queries.sizes[query] + self.sizes - overlaps
            yield query, np.flatnonzero(100 * overlaps >= percent * union_sizes)

    def spanning_links(self, queries: Self, percent: int) -> Iterator[tuple[int, int]]:
        """Yield similar (query, member) edges, skipping pairs that are already connected."""
        labels = np.concatenate([self.nodes, queries.nodes])
        for query, similar in self.matches(queries, percent):
            query_label = labels[len(self.nodes) + query]
            while len(similar := similar[labels[similar] != query_label]):
                yield queries.nodes[query], self.nodes[similar[0]]
                labels[labels == labels[similar[0]]] = query_label

    def link_counts(self, queries: Self, percent: int) -> Iterator[tuple[int, int]]:
        """Yield nodes from both groups with their count of similar documents in the other group."""
        is_self_join = np.array_equal(self.nodes, queries.nodes)
        for group, probe in (
            [(self, queries)] if is_self_join else [(self, queries), (queries, self)]
        ):
            for query, similar in group.matches(probe, percent):
                neighbours = similar[group.nodes[similar] != probe.nodes[query]]
                yield probe.nodes[query], group.copies[neighbours].sum()
