"""NumPy and Arrow steps for the work inside tasks. Hash arithmetic wraps around at 64 bits."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier with evenly spread bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one, with the finalizer of SplitMix64."""
    values = values.astype(np.uint64) + GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of each `values[start:end]`, at a cost that no run's length affects."""
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        np.cumprod(np.broadcast_to(GOLDEN_GAMMA, len(values))) * values, out=sums[1:]
    )
    undo = np.cumprod(np.broadcast_to(inverse, len(values) + 1))
    return mix64((sums[ends] - sums[starts]) * undo[starts])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray | int, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All integers of the ranges that begin at `starts`: each one's range, and the integer."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return (
        owners,
        np.arange(len(owners)) + (starts - counts_to_offsets(counts)[:-1])[owners],
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any column; the first row does."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return starts


def index_in_run(*columns: np.ndarray) -> np.ndarray:
    """How many equal rows come directly before each row."""
    rows = np.arange(len(columns[0]))
    return rows - np.maximum.accumulate(np.where(is_run_start(*columns), rows, 0))


def slice_by_weight(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that each weigh at most `budget` plus their last item."""
    starts = np.flatnonzero(is_run_start(counts_to_offsets(weights)[:-1] // budget))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(weights)]))


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """All items of the lists: each one's row, and the item. A null list has none."""
    counts = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), counts), lists.flatten()


def build_list_array(
    rows: np.ndarray, items: np.ndarray | pa.Array, row_count: int
) -> pa.ListArray:
    """A list for each of `row_count` rows, from items that are ordered by their row."""
    offsets = np.searchsorted(rows, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, items)


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """The arrays as the fields of one."""
    return pa.record_batch(fields).to_struct_array()


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets of the texts. Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The memory of `data`, cut at the byte `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def binary_to_matrix(blobs: pa.Array, dtype: type, width: int) -> np.ndarray:
    """The bytes of all blobs, read as rows of `width` numbers."""
    return to_bytes_and_offsets(blobs)[0].view(dtype).reshape(-1, width)
