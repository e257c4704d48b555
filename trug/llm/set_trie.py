"""Trie-based set similarity join over a bounded number of sorted sets.

The indexed sets form a path-compressed trie, so sets with a common prefix share a path. All probe
sets traverse it as a batch. Each node adds its edge's overlap to that of its parent, so a prefix's
overlap is computed once per subtree. A probe is pruned from a subtree as soon as either has too
few shingles remaining for the overlap to reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np

from trug.llm.arrays import parent_indices, run_starts
from trug.llm.shingles import Similarity


@dataclass
class TrieNode:
    """A node of the compressed trie, holding its incoming edge and its subtree."""

    edge: np.ndarray
    longest_rest: int
    smallest_size: int
    ending_here: list[int]
    children: list[TrieNode] = field(default_factory=list)


def find_similar_sets(
    sets: Sequence[np.ndarray],
    indexed: np.ndarray,
    probes: np.ndarray,
    similarity: Similarity,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(set index, similar probes, overlaps)`` for each indexed set with a match.

    Each set must be non-empty and sorted ascending. ``indexed`` and ``probes`` index into ``sets``.
    """
    if not len(indexed) or not len(probes):
        return
    sizes = np.array([len(shingles) for shingles in sets])
    paths, width = _rank_shared_shingles(sets, sizes)
    bitmaps = _Bitmaps([paths[probe] for probe in probes], width)
    probe_sizes = sizes[probes]

    root = build_trie(paths, sizes, indexed.tolist())
    stack = [(root, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
    while stack:
        node, active, overlap = stack.pop()
        max_gain = node.longest_rest
        if len(node.edge):
            overlap = overlap + bitmaps.count_among(active, node.edge)
            max_gain = np.minimum(max_gain, bitmaps.count_after(active, node.edge[-1]))
        can_match = similarity.reached(
            overlap + max_gain, probe_sizes[active], node.smallest_size
        )
        active, overlap = active[can_match], overlap[can_match]
        if not len(active):
            continue
        for set_id in node.ending_here:
            is_similar = similarity.reached(overlap, probe_sizes[active], sizes[set_id])
            is_similar &= probes[active] != set_id
            if is_similar.any():
                yield set_id, probes[active[is_similar]], overlap[is_similar]
        stack += [(child, active, overlap) for child in node.children]


def build_trie(
    paths: Sequence[np.ndarray], sizes: np.ndarray, set_ids: list[int]
) -> TrieNode:
    """Build a compressed trie from the paths of ``set_ids``. ``sizes`` holds the full set sizes."""
    # Big-endian bytes sort numerically, so a range's first and last paths give its common prefix.
    set_ids = sorted(set_ids, key=lambda set_id: paths[set_id].astype(">u4").tobytes())
    roots = []
    stack = [(roots, set_ids, 0)]
    while stack:
        siblings, set_ids, depth = stack.pop()
        first = paths[set_ids[0]]
        last = paths[set_ids[-1]]
        end = min(len(first), len(last))
        if len(mismatches := np.flatnonzero(first[depth:end] != last[depth:end])):
            end = depth + int(mismatches[0])
        node = TrieNode(
            edge=first[depth:end],
            longest_rest=max(len(paths[set_id]) for set_id in set_ids) - end,
            smallest_size=int(sizes[set_ids].min()),
            ending_here=[set_id for set_id in set_ids if len(paths[set_id]) == end],
        )
        siblings.append(node)
        remaining = [
            (paths[set_id][end], set_id) for set_id in set_ids[len(node.ending_here) :]
        ]
        for _, branch in groupby(remaining, key=lambda entry: entry[0]):
            stack.append((node.children, [set_id for _, set_id in branch], end))
    return roots[0]


def _rank_shared_shingles(
    sets: Sequence[np.ndarray], sizes: np.ndarray
) -> tuple[list[np.ndarray], int]:
    """Map shingles to dense ranks, dropping those unique to one set since they add no overlap."""
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    keep_mask = is_shared[codes]
    ranks = (np.cumsum(is_shared) - 1)[codes[keep_mask]]
    return np.split(ranks, np.cumsum(keep_mask)[np.cumsum(sizes)[:-1] - 1]), int(
        is_shared.sum()
    )


class _Bitmaps:
    """Sets of ranks stored as bitmaps, with one row of 64-bit words per set."""

    def __init__(self, paths: Sequence[np.ndarray], width: int):
        ranks = np.concatenate(paths)
        rows = parent_indices(np.array([len(path) for path in paths]))
        self._words = np.zeros((len(paths), width // 64 + 1), np.uint64)
        np.add.at(self._words, (rows, ranks >> 6), _bits(ranks))
        cumulative_counts = np.cumsum(
            np.bitwise_count(self._words), axis=1, dtype=np.int32
        )
        self._after_word = cumulative_counts[:, -1:] - cumulative_counts

    def count_among(self, rows: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        starts = run_starts(ranks >> 6)
        masks = np.add.reduceat(_bits(ranks), starts)
        intersection = self._words[rows[:, None], ranks[starts] >> 6] & masks
        return np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)

    def count_after(self, rows: np.ndarray, rank: int) -> np.ndarray:
        word, bit = divmod(int(rank), 64)
        higher_bits = self._words[rows, word] >> np.uint64(bit) >> np.uint64(1)
        return self._after_word[rows, word] + np.bitwise_count(higher_bits)


def _bits(ranks: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (ranks & 63).astype(np.uint64)
