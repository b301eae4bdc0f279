"""Two-stage suffix sorting (Itoh and Tanaka, 1999) of one shard of text."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyweir.llm.arrays import lengths_to_offsets


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of the suffixes of `text`, sorted by their first `depth` bytes.

    Only S-type suffixes (smaller than their successors) are sorted directly. Each is placed at
    the tail of the bucket for its first byte. L-type suffixes (larger than their successors) are
    placed by induced sorting: an ascending scan of the buckets visits the successor first and
    appends the suffix to the head section of its own bucket.
    """
    suffix_array = np.empty(len(text), np.int64)
    if not len(text):
        return suffix_array
    bucket_offsets = lengths_to_offsets(np.bincount(text, minlength=256))
    s_suffixes = _sort_by_prefix(text, _find_s_type_suffixes(text), depth)
    s_ends = np.cumsum(np.bincount(text[s_suffixes], minlength=256))
    suffix_array[
        (bucket_offsets[1:] - s_ends)[text[s_suffixes]] + np.arange(len(s_suffixes))
    ] = s_suffixes

    next_free = bucket_offsets[:-1].copy()
    suffix_array[next_free[text[-1]]] = len(text) - 1
    next_free[text[-1]] += 1
    previous_byte = np.concatenate([[-1], text[:-1]], dtype=np.int16)
    for byte in np.flatnonzero(np.diff(bucket_offsets)).tolist():
        # Runs of this byte induce suffixes into the current bucket, one byte back per iteration.
        frontier = suffix_array[bucket_offsets[byte] : next_free[byte]]
        while len(frontier := frontier[previous_byte[frontier] == byte] - 1):
            suffix_array[next_free[byte] : next_free[byte] + len(frontier)] = frontier
            next_free[byte] += len(frontier)

        bucket = suffix_array[bucket_offsets[byte] : bucket_offsets[byte + 1]]
        induced = bucket[previous_byte[bucket] > byte] - 1
        induced = induced[np.argsort(text[induced], kind="stable")]
        counts = np.bincount(text[induced], minlength=256)
        next_free += counts
        suffix_array[
            np.repeat(next_free - counts.cumsum(), counts) + np.arange(len(induced))
        ] = induced
    return suffix_array


def compute_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix length of each adjacent suffix pair, capped at `depth`."""
    prefixes = _get_prefix_windows(text, depth)
    lengths = np.full(max(len(suffix_array) - 1, 0), depth)
    tied = np.arange(len(lengths))
    # Most adjacent suffixes differ early, so compare a short prefix before reading the rest.
    for start, end in ((0, 16), (16, depth)):
        if start < depth:
            mismatches = (
                prefixes[suffix_array[tied], start:end]
                != prefixes[suffix_array[tied + 1], start:end]
            )
            first_mismatch = mismatches.argmax(axis=1)
            has_mismatch = mismatches[np.arange(len(tied)), first_mismatch]
            lengths[tied[has_mismatch]] = start + first_mismatch[has_mismatch]
            tied = tied[~has_mismatch]
    return np.minimum(
        lengths, len(text) - np.maximum(suffix_array[:-1], suffix_array[1:])
    )


def _find_s_type_suffixes(text: np.ndarray) -> np.ndarray:
    """Find suffixes smaller than their successors, i.e. whose next differing byte is greater."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_type = text[run_ends] < text[run_ends + 1]
    return np.flatnonzero(np.repeat(is_s_type, np.diff(run_ends, prepend=-1)))


def _get_prefix_windows(text: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.concatenate([text, np.zeros(depth, np.uint8)]), depth)


def _sort_by_prefix(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    # Padding compares equal to zero bytes; reverse so the shorter suffix sorts first on a tie.
    starts = starts[::-1]
    keys = _get_prefix_windows(text, depth)[starts].view(f"V{depth}").ravel()
    return starts[np.argsort(keys, kind="stable")]
