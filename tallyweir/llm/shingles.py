"""Shingle sets, bottom-k sketches, and near-duplicate detection within a task."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyweir.llm.arrays import lengths_to_offsets, concat_ranges, rolling_hashes
from tallyweir.llm.texts import TextBuffer, between, split_on_whitespace, hash_strings

# False negative probability of the sketch filter for a pair exactly at the similarity threshold.
MISS_PROBABILITY = 1e-9


class SimilarityConfig(NamedTuple):
    """Shingle size, Jaccard threshold and sketch size for near-duplicate detection."""

    shingle_words: int
    min_percent: int
    sketch_size: int

    def allowed_misses(self) -> int:
        """Return how many values in two near duplicates' union sketch may be in only one set."""
        size = self.sketch_size
        threshold = self.min_percent / 100
        tail_probability = 0.0
        for misses in range(size, 0, -1):
            tail_probability += (
                math.comb(size, misses)
                * (1 - threshold) ** misses
                * threshold ** (size - misses)
            )
            if tail_probability > MISS_PROBABILITY:
                return misses
        return 0

    def is_met(self, overlap: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        """Check in exact arithmetic whether sets with this overlap meet the Jaccard threshold."""
        return 100 * overlap >= self.min_percent * (summed_sizes - overlap)


def compute_shingle_sets(texts: TextBuffer, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order; the first k are its sketch."""
    lowercased = texts.data | (between(texts.data, "A", "Z").view(np.uint8) << 5)
    words = split_on_whitespace(TextBuffer(lowercased, texts.bounds))
    hashes = hash_strings(words.distinct)[words.codes]
    shingles = rolling_hashes(hashes, width)
    shingle_sets = []
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - start >= width:
            doc_shingles = shingles[start : end - width + 1]
        else:
            doc_shingles = rolling_hashes(hashes[start:end], max(end - start, 1))
        doc_shingles = np.sort(doc_shingles.view(np.int64))
        shingle_sets.append(
            np.concatenate(
                [
                    doc_shingles[:1],
                    doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]],
                ]
            )
        )
    return shingle_sets


class ShingleSetBlock:
    """A bounded block of non-empty shingle sets to compare with each other."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray, config: SimilarityConfig):
        self._likeness = config
        self._allowed_misses = config.allowed_misses()
        self._sizes = sizes.astype(np.int64)
        self._starts = lengths_to_offsets(sizes)[:-1]
        _, self._codes, counts = np.unique(
            values, return_inverse=True, return_counts=True
        )
        # Upper bound on a set's overlap: the number of its shingles that occur in any other set.
        self._reach = np.add.reduceat(counts[self._codes] > 1, self._starts)
        self._columns = np.arange(config.sketch_size)
        bottom_k = self._codes.take(self._starts[:, None] + self._columns, mode="clip")
        self._sketches = np.where(self._columns < sizes[:, None], bottom_k, len(counts))
        self._rank = np.full(len(counts) + 1, -1, np.int32)

    def spanning_links(self, labels: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield label pairs that form a spanning forest of the near-duplicate graph.

        Sets with the same label are already connected. A visited set is never a candidate again,
        so a cluster of n near duplicates takes about n comparisons.
        """
        unvisited = np.flatnonzero(
            self._likeness.is_met(self._reach, self._sizes + self._reach)
        )
        while len(unvisited) > 1:
            root = labels[unvisited[0]]
            is_connected = labels[unvisited] == root
            frontier = list(unvisited[is_connected])
            unvisited = unvisited[~is_connected]
            while frontier and len(unvisited):
                matched_labels = labels[self._near_copies(frontier.pop(), unvisited)]
                if len(matched_labels):
                    yield from ((root, label) for label in set(matched_labels))
                    is_connected = np.isin(labels[unvisited], matched_labels)
                    frontier.extend(unvisited[is_connected])
                    unvisited = unvisited[~is_connected]

    def _near_copies(self, query: int, candidates: np.ndarray) -> np.ndarray:
        query_size = self._sizes[query]
        meets_threshold = self._likeness.is_met
        max_overlap = np.minimum(self._reach[query], self._reach[candidates])
        candidates = candidates[
            meets_threshold(max_overlap, query_size + self._sizes[candidates])
        ]
        if not len(candidates):
            return candidates
        query_codes = self._codes[
            self._starts[query] : self._starts[query] + query_size
        ]
        self._rank[query_codes] = np.arange(query_size)
        candidates = candidates[
            self._union_sketch_misses(query_size, candidates) <= self._allowed_misses
        ]
        sizes = self._sizes[candidates]
        is_shared = (
            self._rank[self._codes[concat_ranges(self._starts[candidates], sizes)]] >= 0
        )
        self._rank[query_codes] = -1
        return candidates[
            meets_threshold(
                np.add.reduceat(is_shared, lengths_to_offsets(sizes)[:-1]),
                query_size + sizes,
            )
        ]

    def _union_sketch_misses(
        self, query_size: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Count the bottom-k values of each query/candidate union that are not in both sets.

        The query set's ranks must already be stored in `_rank`.
        """
        k = self._likeness.sketch_size
        ranks = self._rank[self._sketches[candidates]]
        is_shared = (ranks >= 0) & (ranks < k)
        cumulative_shared = is_shared.cumsum(axis=1)
        in_union_sketch = self._columns + ranks - (cumulative_shared - 1) < k
        union_sizes = (
            min(query_size, k)
            + np.minimum(self._sizes[candidates], k)
            - cumulative_shared[:, -1]
        )
        return np.minimum(union_sizes, k) - (is_shared & in_union_sketch).sum(axis=1)
