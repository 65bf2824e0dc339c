"""Tokenized text batches, stored as flat arrays for vectorized NumPy and Arrow operations."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The multipliers and shifts of the SplitMix64 finalizer.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row i is `values[offsets[i]:offsets[i + 1]]`."""

    offsets: np.ndarray
    values: np.ndarray

    @classmethod
    def of_lengths(cls, lengths: np.ndarray, values: np.ndarray) -> "Ragged":
        return cls(np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), values)

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "Ragged":
        """Build from an Arrow array of numeric lists. Null lists become empty rows."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls.of_lengths(lengths, lists.flatten().to_numpy(zero_copy_only=False))

    @classmethod
    def of_bytes(cls, blobs: pa.BinaryArray, dtype: str) -> "Ragged":
        """Build from an Arrow binary array of packed numbers without copying the values."""
        offsets = np.frombuffer(
            blobs.buffers()[1], np.int32, len(blobs) + 1, 4 * blobs.offset
        )
        values = np.frombuffer(blobs.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        offsets = (offsets - offsets[0]) // np.dtype(dtype).itemsize
        return cls(offsets.astype(np.int64), values.view(dtype))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the per-value `weights` within each row."""
        totals = np.zeros(
            len(self), np.float64 if weights.dtype.kind == "f" else np.int64
        )
        nonempty = np.flatnonzero(self.lengths)
        totals[nonempty] = np.add.reduceat(
            weights, self.offsets[nonempty], dtype=totals.dtype
        )
        return totals

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the rows at `indices`, in the given order."""
        return Ragged.of_bytes(
            self.to_bytes(self.values.dtype).take(indices), self.values.dtype
        )

    def expand(self, table: "Ragged") -> "Ragged":
        """Replace each value with the row of `table` at that index."""
        gathered = table.take(self.values)
        return Ragged(gathered.offsets[self.offsets], gathered.values)

    def ended_by(self, value: int) -> "Ragged":
        """Return a copy with `value` appended to each row."""
        return Ragged.of_lengths(
            self.lengths + 1, np.insert(self.values, self.offsets[1:], value)
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bytes(self, dtype: str) -> pa.BinaryArray:
        """Serialize each row as packed values of `dtype`."""
        values = np.ascontiguousarray(self.values, dtype)
        offsets = pa.array(self.offsets * values.itemsize, pa.int32())
        buffers = [None, offsets.buffers()[1], pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts: each row of `codes` indexes into the batch's `distinct` words."""

    codes: Ragged
    distinct: pa.StringArray

    @classmethod
    def of_texts(cls, texts: pa.StringArray) -> "Words":
        """Tokenize on ASCII whitespace. `texts` must not contain nulls."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "Words":
        """Build from lists of tokens, dropping empty strings."""
        encoded = lists.flatten().dictionary_encode()
        codes = Ragged.of_lengths(
            pc.list_value_length(lists).to_numpy(), encoded.indices.to_numpy()
        )
        if (empty_code := pc.index(encoded.dictionary, "").as_py()) >= 0:
            is_word = codes.values != empty_code
            codes = Ragged.of_lengths(codes.sums(is_word), codes.values[is_word])
        return cls(codes, encoded.dictionary)

    def find_in(self, vocabulary: pa.StringArray) -> np.ndarray:
        """Return each distinct word's index in a larger vocabulary of unique words, or -1."""
        # Look up the vocabulary in the batch so the hash table is built on the smaller side.
        codes = pc.index_in(vocabulary, value_set=self.distinct)
        indices = np.full(len(self.distinct), -1)
        indices[codes.drop_null().to_numpy()] = pc.indices_nonzero(
            codes.is_valid()
        ).to_numpy()
        return indices

    def hashes(self) -> np.ndarray:
        """Hash every word of every text. Hashes are stable across batches."""
        distinct = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64)[
            self.codes.values
        ]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    ends = np.cumsum(lengths, dtype=np.int64)
    positions = np.repeat(starts - (ends - lengths), lengths)
    positions += np.arange(len(positions))
    return positions


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    for shift, multiplier in _MIX_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each full sliding window of `window_size` consecutive hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        combined *= _GOLDEN_GAMMA
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def count_pairs(
    row_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct (row ID, value) pairs with counts. Inputs must fit in 31 bits."""
    pairs, counts = np.unique(
        row_ids.astype(np.int64) << 32 | values, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
