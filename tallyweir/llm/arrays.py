"""NumPy helpers for the work inside tasks.

Lists of varying length are kept as one flat array and their `bounds`: list i is
`values[bounds[i]:bounds[i + 1]]`.
"""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def release_memory() -> None:
    """Give freed memory back to the system. A worker outlives its task and would keep its peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of lists with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each value, the number of its list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges with these starts and lengths, one range after another."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first index of each run of rows that are equal in all columns."""
    first = np.zeros(len(columns[0]), bool)
    first[:1] = True
    for column in columns:
        first[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(first)


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """The distinct keys in ascending order, followed by the sums of each array of values."""
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    return [
        keys[order[starts]],
        *(np.add.reduceat(column[order], starts) for column in values),
    ]


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """The value of each wanted key among the ascending `keys`; 0 where it is missing."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[places] == wanted, values[places], 0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one."""
    mixed = (values ^ (values >> np.uint64(30))) * np.uint64(_HASH_MULTIPLIERS[1])
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(_HASH_MULTIPLIERS[2])
    return mixed ^ (mixed >> np.uint64(31))


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every `width` consecutive values, in about log2(width) passes."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    base = _HASH_MULTIPLIERS[0]
    hashes = values = values.astype(np.uint64, copy=False)
    covered = 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-covered] * np.uint64(pow(base, covered, 1 << 64))
            + hashes[covered:]
        )
        covered *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(base) + values[covered:]
            covered += 1
    return mix64(hashes)


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def to_list_array(lists: list[np.ndarray]) -> pa.Array:
    """An Arrow column of at least one list."""
    bounds = lengths_to_offsets([len(values) for values in lists]).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, np.concatenate(lists))
