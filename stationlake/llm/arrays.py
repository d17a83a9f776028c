"""Helpers for ragged arrays, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

# The odd multipliers of the SplitMix64 generator.
SPLITMIX_GAMMA = 0x9E3779B97F4A7C15
SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def range_mask(starts: np.ndarray, lengths: np.ndarray | int, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range."""
    start_counts, end_counts = (
        np.bincount(bounds, minlength=size + 1) for bounds in (starts, starts + lengths)
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def alternating_mask(continues_run: np.ndarray) -> np.ndarray:
    """Mark the first, third, ... element of each run, given which elements continue a run."""
    index = np.arange(len(continues_run))
    return (index - np.maximum.accumulate(np.where(continues_run, 0, index))) % 2 == 0


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def gather_lists(lists: pa.ListArray, indices: pa.ListArray) -> pa.ListArray:
    """For each row of ``indices``, concatenate the lists at those indices."""
    flat_indices, offsets = from_list_array(indices)
    gathered = lists.take(flat_indices)
    return to_list_array(gathered.values, gathered.offsets.take(offsets))


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Reinterpret each row's values as raw bytes."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_shuffle(values: np.ndarray) -> bytes:
    """Split values into byte planes (all first bytes, then all second, ...) to aid compression."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def byte_unshuffle(shuffled: bytes, dtype: str) -> np.ndarray:
    byte_planes = np.frombuffer(shuffled, np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return byte_planes.T.flatten().view(dtype)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply a SplitMix64-style mixer, a deterministic pseudorandom permutation of uint64."""
    for multiplier in SPLITMIX_MULTIPLIERS:
        values = (values ^ (values >> 30)) * np.uint64(multiplier)
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    as_bytes = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(strings))


class RollingHash:
    """Polynomial rolling hash giving the 64-bit hash of any slice of a hash sequence in O(1)."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.full(len(hashes), SPLITMIX_GAMMA, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._inverse_powers = np.full(
            len(hashes), pow(SPLITMIX_GAMMA, -1, 2**64), np.uint64
        ).cumprod()

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        sums = self._sums[starts + lengths] - self._sums[starts]
        return splitmix64(sums * self._inverse_powers[starts])


def lookup_sorted(
    sorted_hashes: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the values found in ``sorted_hashes``, and their positions in it."""
    mask = 2 ** (16 * len(sorted_hashes)).bit_length() - 1
    prefilter = np.zeros(mask + 1, bool)
    prefilter[sorted_hashes & mask] = True
    candidates = np.flatnonzero(prefilter[values & mask])
    positions = np.minimum(
        sorted_hashes.searchsorted(values[candidates]), len(sorted_hashes) - 1
    )
    found = sorted_hashes[positions] == values[candidates]
    return candidates[found], positions[found]


def row_digests(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Return a 128-bit hash of each row."""
    return [
        xxhash.xxh3_128_digest(values[start:stop])
        for start, stop in pairwise(offsets.tolist())
    ]


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, and their offsets."""
    values = values.copy()
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    run_starts = run_offsets(values, offsets_to_row_indices(offsets))
    return values[run_starts[:-1]], np.searchsorted(run_starts, offsets)
