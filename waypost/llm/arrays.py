"""NumPy helpers for hashing, run-length encoding and ragged arrays, shared by operator tasks."""

import numpy as np

# The SplitMix64 finalizer multipliers and its odd increment, derived from the golden ratio.
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with SplitMix64. Distinct values never collide."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_RATIO_64
    hashes ^= hashes >> 30
    hashes *= _FIRST_MULTIPLIER
    hashes ^= hashes >> 27
    hashes *= _SECOND_MULTIPLIER
    hashes ^= hashes >> 31
    return hashes


def ngram_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` uint64 ``items``. The high bits are the best distributed."""
    num_ngrams = max(len(items) - length + 1, 0)
    hashes = np.full(num_ngrams, length, np.uint64)
    hashes *= _FIRST_MULTIPLIER
    for offset in range(length):
        hashes += items[offset : offset + num_ngrams]
        hashes *= GOLDEN_RATIO_64
    return hashes


def extend_ngram_hashes(
    prefix_hashes: np.ndarray, items: np.ndarray, length: int
) -> np.ndarray:
    """Compute `ngram_hashes` for ``length`` in one step from the hashes for ``length - 1``."""
    hashes = prefix_hashes[:-1] + items[length - 1 :]
    # Hashes are seeded with the n-gram length, so add 1 to the seed, scaled by the earlier rounds.
    hashes += int(_FIRST_MULTIPLIER) * int(GOLDEN_RATIO_64) ** (length - 1) % 2**64
    hashes *= GOLDEN_RATIO_64
    return hashes


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return each list's start offset in the flattened array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the index of the parent list for each element of the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs over which all ``keys`` are constant."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
