"""Ragged arrays backed by flat NumPy buffers, used within tasks to process texts, words and token ids."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row `i` is `values[offsets[i]:offsets[i + 1]]`. Offsets run from 0 to `len(values)`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(
        cls, values: np.ndarray, lengths: np.ndarray | Sequence[int]
    ) -> "Ragged":
        """Split `values` into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> "Ragged":
        """Create a ragged array from the rows of a matrix."""
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def from_bytes(cls, rows: Sequence[bytes], dtype: DTypeLike = np.uint8) -> "Ragged":
        """Read each byte string as a row of `dtype` values."""
        lengths = (
            np.fromiter(map(len, rows), np.int64, len(rows)) // np.dtype(dtype).itemsize
        )
        return cls.from_lengths(np.frombuffer(b"".join(rows), dtype), lengths)

    @classmethod
    def from_arrow(cls, column: pa.Array) -> "Ragged":
        """Convert Arrow strings or binaries to rows of bytes, or lists to rows of items. Nulls become empty rows."""
        if pa.types.is_list(column.type):
            return cls.from_lengths(
                column.flatten().to_numpy(),
                column.value_lengths().fill_null(0).to_numpy(),
            )
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row_slice: slice) -> "Ragged":
        offsets = self.offsets[row_slice.start : row_slice.stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row."""
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def nbytes(self) -> int:
        """The total size of the values and offsets in bytes."""
        return self.values.nbytes + self.offsets.nbytes

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Gather the rows at `indices`, in that order."""
        gathered = Ragged.from_arrow(self.to_binary().take(indices))
        return Ragged(
            gathered.values.view(self.values.dtype),
            gathered.offsets // self.values.itemsize,
        )

    def followed_by(self, other: "Ragged") -> "Ragged":
        """Concatenate these rows with the rows of `other`."""
        return Ragged(
            np.append(self.values, other.values),
            np.append(self.starts, other.offsets + len(self.values)),
        )

    def merged(self, row_offsets: np.ndarray) -> "Ragged":
        """Merge the rows between each consecutive pair of `row_offsets` into a single row."""
        return Ragged(self.values, self.offsets[row_offsets])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by `mask`, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, dtype: DTypeLike = np.int64) -> np.ndarray:
        """Return the sum of each row. Values may be vectors."""
        sums = np.zeros((len(self), *self.values.shape[1:]), dtype)
        is_nonempty = self.lengths > 0
        sums[is_nonempty] = np.add.reduceat(
            self.values, self.starts[is_nonempty], dtype=dtype
        )
        return sums

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self, arrow_type: pa.DataType = pa.large_binary()) -> pa.Array:
        """Convert the rows' bytes to an Arrow `large_binary` or `large_string` array."""
        offsets = (
            self.offsets
            if self.values.itemsize == 1
            else self.offsets * self.values.itemsize
        )
        return pa.Array.from_buffers(
            arrow_type,
            len(self),
            [None, pa.py_buffer(offsets), pa.py_buffer(self.values)],
        )

    def to_bytes(self) -> list[bytes]:
        """Convert each row to a byte string."""
        return self.to_binary().to_numpy(zero_copy_only=False).tolist()


def ragged_arange(starts: np.ndarray | int, lengths: np.ndarray) -> Ragged:
    """Build one row of consecutive integers for each start and length."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return Ragged(values, offsets)


def chunk_slices(offsets: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most `chunk_size` values. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Return row offsets, starting a new row wherever `is_run_start` is true."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def factorize(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode the values as consecutive integer codes starting at 0."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash in which each output bit depends on every input bit."""
    values = values.astype(np.uint64)
    # Shifts and multipliers from the SplitMix64 finaliser.
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def to_struct_list_array(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build an Arrow list array where row `i` contains the structs from `offsets[i]` up to `offsets[i + 1]`."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)
