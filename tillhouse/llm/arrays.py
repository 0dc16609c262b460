"""Vectorised NumPy utilities for processing Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.workers import prepare_workers

Batches = Iterable[pa.RecordBatch]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def map_partitions(
    frame: DataFrame, function: Callable[..., Batches], schema, **arguments
) -> DataFrame:
    """Run ``function(batches, **arguments)`` on the Arrow batches of each partition."""
    prepare_workers(frame.sparkSession)
    return frame.mapInArrow(partial(function, **arguments), schema)


def map_batches(
    frame: DataFrame, function: Callable[..., dict], schema, **arguments
) -> DataFrame:
    """Run ``function(batch, **arguments)`` on each Arrow batch. It must return a dict of the ``schema`` columns."""
    return map_partitions(
        frame,
        lambda batches: (pa.record_batch(function(b, **arguments)) for b in batches),
        schema,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    lengths = lengths.astype(np.int64, copy=False)
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any of ``columns``."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch so that no key group spans two batches. The input must be sorted by the integer column ``key``."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start or (buffer and buffer[-1][key][-1].as_py() != keys[-1]):
            yield pa.concat_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.concat_batches(buffer)


def coalesce_batches(batches: Batches, target_bytes: int) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``target_bytes``."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(part.nbytes for part in buffer) >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: np.ndarray | Sequence[int]
    ) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_rows(cls, rows: Sequence[Sequence[int]], dtype: type) -> RaggedArray:
        return cls.of_lengths(
            np.fromiter(chain.from_iterable(rows), dtype), list(map(len, rows))
        )

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> RaggedArray:
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def from_binary(
        cls, column: pa.Array, dtype: type | np.dtype = np.uint8
    ) -> RaggedArray:
        """Reinterpret a string or binary column as ``dtype`` values. Nulls become empty rows."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array) -> RaggedArray:
        """Convert a column of numeric lists. Nulls become empty rows."""
        lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
        return cls.of_lengths(column.flatten().to_numpy(zero_copy_only=False), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> RaggedArray:
        return self.cut(rows, 0, self.lengths[rows])

    def cut(
        self, rows: np.ndarray, starts: np.ndarray | int, lengths: np.ndarray
    ) -> RaggedArray:
        """Slice ``lengths`` values from each of ``rows``, beginning at ``starts``."""
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.offsets[rows] + starts, lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def followed_by(self, value: int) -> RaggedArray:
        return RaggedArray.of_lengths(
            np.insert(self.values, self.offsets[1:], value), self.lengths + 1
        )

    def preceded_by(self, value: int) -> RaggedArray:
        return RaggedArray.of_lengths(
            np.insert(self.values, self.offsets[:-1], value), self.lengths + 1
        )

    def to_binary(self) -> pa.Array:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )
