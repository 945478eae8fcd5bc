"""Word shingle sets and a grouped prefix-filter similarity join within a single task."""

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from settlekit.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    from_list_array,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from settlekit.llm.batches import Columns
from settlekit.llm.words import WordBatch


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their shingle sets have a Jaccard similarity of at least `percent`."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word at least, and a percentage from 1 to 100"
            )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets."""
        words = WordBatch(pc.ascii_lower(texts))
        widths = np.clip(words.counts, 1, self.shingle_words)
        starts, offsets = words.windows(widths)
        shingles = words.span_hashes(starts, np.repeat(widths, np.diff(offsets)))
        for start, stop in itertools.pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        return shingles[is_first[:-1]], lengths_to_offsets(
            row_sums(is_first[:-1], offsets)
        )

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix length within which matching sets overlap under any global ordering."""
        return size * (100 - self.percent) // 100 + 1

    def reach(self, size, n_skipped):
        """Return `percent` times the maximum size of a match missing the first `n_skipped` shingles."""
        return (size - n_skipped) * (100 + self.percent) - size * self.percent

    def links(self, size_sums: np.ndarray, distances: np.ndarray) -> np.ndarray:
        return 100 * (size_sums - distances) >= self.percent * (size_sums + distances)


class _SymmetricDifferences:
    """Compute symmetric difference sizes between shingle sets.

    Each set is delta-encoded against the shingles found in a majority of the sets. This preserves
    distances, and the cost of comparing near duplicates scales with their deltas, not their size.
    """

    def __init__(self, sets: pa.Array) -> None:
        shingles, offsets = from_binary(sets, np.uint64)
        _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
        majority_codes = np.flatnonzero(2 * counts > len(sets))
        rows = np.split(codes, offsets[1:-1])
        deltas = [np.setxor1d(row, majority_codes, assume_unique=True) for row in rows]
        self._edits = np.concatenate(deltas)
        self._lengths = np.fromiter(map(len, deltas), np.int64)
        self._bounds = lengths_to_offsets(self._lengths)
        self._marks = np.zeros(len(counts), bool)

    def between(self, probe: int, others: np.ndarray) -> np.ndarray:
        delta = self._edits[self._bounds[probe] : self._bounds[probe + 1]]
        lengths = self._lengths[others]
        self._marks[delta] = True
        is_common = self._marks[
            self._edits[concat_ranges(self._bounds[others], lengths)]
        ]
        self._marks[delta] = False
        return (
            len(delta) + lengths - 2 * row_sums(is_common, lengths_to_offsets(lengths))
        )


def _iter_candidate_groups(
    groups: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[np.ndarray]:
    """Yield a mask per group of the candidates that pass the prefix, size and positional filters.

    Only the group itself and later groups are considered.
    """
    tokens, offsets = from_list_array(groups["prefix"])
    group_indices = offsets_to_row_indices(offsets)
    sizes = groups["size"].to_numpy()[group_indices]
    size_limits = similarity.reach(
        sizes, concat_ranges(groups["n_unique"].to_numpy(), np.diff(offsets))
    )
    scaled_sizes = sizes * similarity.percent

    sort_order = np.argsort(tokens, kind="stable")
    ranks = np.argsort(sort_order)
    n_hits = np.searchsorted(tokens[sort_order], tokens, "right") - ranks
    for prefix in itertools.starmap(slice, itertools.pairwise(offsets)):
        hits = sort_order[concat_ranges(ranks[prefix], n_hits[prefix])]
        passes = (
            scaled_sizes[hits] <= np.repeat(size_limits[prefix], n_hits[prefix])
        ) & (scaled_sizes[prefix.start] <= size_limits[hits])
        is_candidate = np.zeros(len(groups), bool)
        is_candidate[group_indices[hits[passes]]] = True
        yield is_candidate


def link_members(similarity: SimilarityConfig, members: pa.RecordBatch) -> Columns:
    """Self-join one task's members and return an edge for each `component` merged into a lower id.

    Group pairs are filtered before being expanded into member pairs. Already connected members
    are skipped, so a near-duplicate cluster needs few comparisons and yields one edge per member.
    """
    sizes = members["size"].to_numpy()
    components = members["component"].to_numpy()
    _, representatives, group_indices = np.unique(
        members["group"], return_index=True, return_inverse=True
    )
    groups = members.select(["size", "n_unique", "prefix"]).take(representatives)
    get_differences = functools.cache(
        lambda: _SymmetricDifferences(members["shingles"])
    )

    roots = components.copy()
    for group, is_candidate in enumerate(_iter_candidate_groups(groups, similarity)):
        candidates = np.flatnonzero(is_candidate[group_indices])
        for member in np.flatnonzero(group_indices == group):
            others = candidates[roots[candidates] != roots[member]]
            if len(others):
                distances = get_differences().between(member, others)
                matches = others[
                    similarity.links(sizes[member] + sizes[others], distances)
                ]
                roots_to_merge = np.append(roots[matches], roots[member])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        if (roots == roots[0]).all():
            break
    nodes, first_indices = np.unique(components[roots != components], return_index=True)
    return {"node": nodes, "root": roots[roots != components][first_indices]}
