"""Spans to remove from texts whose words or bytes are stored in one flat array."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from basisbook.llm.common.arrays import (
    expand_ranges,
    build_list_array,
    is_run_start,
    build_struct_array,
)

SPANS_TYPE = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class Spans:
    """Sorted spans, disjoint and non-adjacent within a text. `offsets` marks where texts start."""

    offsets: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def covering(
        cls, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> "Spans":
        """Merge overlapping or adjacent intervals. Each must be non-empty and within one text."""
        order = np.argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        is_start = is_run_start(row_indices)
        is_start[1:] |= starts[1:] > max_ends[:-1]
        return cls(
            offsets,
            row_indices[is_start],
            starts[is_start],
            max_ends[np.roll(is_start, -1)],
        )

    def inside(self) -> np.ndarray:
        """Return all positions covered by a span."""
        return expand_ranges(self.starts, self.ends - self.starts)[1]

    def outside(self) -> np.ndarray:
        """Return a mask of the positions not covered by any span."""
        is_uncovered = np.ones(self.offsets[-1], bool)
        is_uncovered[self.inside()] = False
        return is_uncovered

    def lengths(self) -> np.ndarray:
        """Return the number of covered positions in each text."""
        covered_counts = np.bincount(
            self.rows, self.ends - self.starts, len(self.offsets) - 1
        )
        return covered_counts.astype(np.int64)

    def by_text(self) -> pa.ListArray:
        """Return each text's spans as `SPANS_TYPE`, relative to the start of that text."""
        text_starts = self.offsets[self.rows]
        spans = build_struct_array(
            start=self.starts - text_starts, end=self.ends - text_starts
        )
        return build_list_array(self.rows, spans, len(self.offsets) - 1)
