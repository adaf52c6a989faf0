"""NumPy utilities used inside Spark tasks: ragged arrays and 64-bit hashing."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


@dataclass(frozen=True)
class Lists:
    """A ragged array stored as flat values and offsets. Row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Lists":
        return cls(
            values, np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)
        )

    @classmethod
    def ranges(cls, starts: np.ndarray | int, sizes: np.ndarray) -> "Lists":
        """Build a ragged array whose row i holds `sizes[i]` consecutive integers starting at `starts[i]`."""
        offsets = np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)
        return cls(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes), offsets
        )

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> "Lists":
        """Convert an Arrow list array, treating null lists as empty."""
        return cls.of_sizes(
            list_array.flatten().to_numpy(),
            list_array.value_lengths().fill_null(0).to_numpy(),
        )

    @classmethod
    def from_bytes(cls, strings: pa.Array, dtype: type = np.uint8) -> "Lists":
        """View the bytes of an Arrow string or binary array as `dtype` values. The array must not contain nulls."""
        _, offsets_buffer, data_buffer = (
            binary := strings.cast(pa.large_binary())
        ).buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting uint64 as int64 because Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets, values)

    def to_bytes(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return self.spread(np.arange(len(self)))

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of `per_row` once per value in the corresponding row."""
        return np.repeat(per_row, self.sizes)

    def holding(self, values: np.ndarray) -> "Lists":
        """Return a ragged array with the given values and the same offsets."""
        return Lists(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Lists":
        indices = np.flatnonzero(mask)
        return Lists(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(self, operation: np.ufunc = np.add) -> np.ndarray:
        """Reduce each row with `operation` (sum by default). Empty rows yield 0."""
        is_nonempty = self.sizes > 0
        reduced = operation.reduceat(self.values, self.offsets[:-1][is_nonempty])
        result = np.zeros(len(self), reduced.dtype)
        result[is_nonempty] = reduced
        return result

    def counted(self) -> tuple["Lists", np.ndarray]:
        """Return each row's distinct values in ascending order, along with their counts within the row."""
        sorted_lists = self.holding(self.values.copy())
        for row in sorted_lists:
            row.sort()
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = sorted_lists.values[1:] != sorted_lists.values[:-1]
        is_run_start[self.offsets] = True
        return sorted_lists.where(is_run_start[:-1]), np.diff(
            np.flatnonzero(is_run_start)
        )

    def distinct(self) -> "Lists":
        return self.counted()[0]


def hash_integers(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values with SplitMix64. Each salt gives an independent bijection."""
    mixed = (
        values.astype(np.uint64, copy=False)
        + (np.atleast_1d(salt).astype(np.uint64) + 1) * GOLDEN_GAMMA
    )
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute an order-sensitive rolling hash of each `hashes[start:stop]`. Cost is independent of span length."""
    weighted = np.cumprod(np.full(len(hashes), GOLDEN_GAMMA)) * hashes
    prefix_sums = np.cumulative_sum(weighted, include_initial=True)
    inverse_powers = np.cumprod(np.full(len(hashes) + 1, _GOLDEN_GAMMA_INVERSE))
    return hash_integers(
        (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]
    )
