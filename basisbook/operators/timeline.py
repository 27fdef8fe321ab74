"""Running sums, minima and maxima per key in time order, however many rows a key has.

A plain window sends all rows of a key to one task, and one exchange account can own a third of
a ledger. A `Timeline` therefore first counts the rows per key. Keys within the session's group
limit get a plain window. The others are set aside and cut into slices of time that each fit the
limit; their window runs per slice, and a small table of slice totals supplies what came before.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, ceil, coalesce, col, count, desc, greatest, least

from basisbook.functions import ColumnOrName
from basisbook.functions.amounts import add
from basisbook.functions.frames import lookup_join, force_repartition, union_by_name
from basisbook.functions.times import to_epoch_micros, floor_to_multiple
from basisbook.session import get_max_group_rows
from basisbook.sources.scratch import materialize, materialize_with_count

SLICE_COLUMN = "_slice"

# Slices are aimed at a fraction of the limit, so that uneven activity rarely needs a second cut.
_SLICES_PER_LIMIT = 8


@dataclass(frozen=True)
class Scan:
    """An aggregate of `value` whose results over two stretches of rows can be combined."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[str, str], Column]


def sum_of(value: ColumnOrName) -> Scan:
    """The exact sum of an amount; nulls are skipped."""
    return Scan(value, F.sum, lambda one, other: coalesce(add(one, other), one, other))


def max_of(value: ColumnOrName) -> Scan:
    """The largest value; nulls are skipped."""
    return Scan(value, F.max, greatest)


def min_of(value: ColumnOrName) -> Scan:
    """The smallest value; nulls are skipped."""
    return Scan(value, F.min, least)


@dataclass(frozen=True)
class Timeline:
    """Rows ordered in time within each key. Each scan returns a timeline with more columns.

    `whole` has the keys that fit one task. `sliced` has the others, if there are any, with a
    `SLICE` column that grows with time.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Timeline":
        """Order `rows` by an instant, the first column of `order`; the others break ties.

        Keys and instants must not be null. This runs a job that counts the rows per key.
        """
        keys, time = tuple(keys), order[0]
        cuts, crowded = materialize_with_count(_plan_slices(rows, keys, time))
        if not crowded:
            return cls(keys, tuple(order), rows)
        join = partial(lookup_join, spread_by=[time])
        whole = join(rows, cuts, keys, "left_anti", dimension_rows=crowded)
        sliced = materialize(
            _assign_slices(join(rows, cuts, keys, dimension_rows=crowded), time)
        )
        while True:
            # A burst of activity can leave a slice too large, which is then cut in turn.
            cuts, crowded = materialize_with_count(
                _plan_slices(sliced, (*keys, SLICE_COLUMN), time)
            )
            if not crowded:
                return cls(
                    keys,
                    tuple(order),
                    whole,
                    force_repartition(sliced, *keys, SLICE_COLUMN),
                )
            sliced = _assign_slices(
                join(
                    sliced, cuts, (*keys, SLICE_COLUMN), "left", dimension_rows=crowded
                ),
                time,
            )

    @property
    def rows(self) -> DataFrame:
        """The rows of all keys."""
        return self.summarize(lambda rows: rows.drop(SLICE_COLUMN))

    def summarize(self, per_key: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """`per_key(self.rows)` for a function that treats each key on its own.

        The whole keys are passed separately, as grouping them takes no further shuffle.
        """
        return union_by_name(
            *(per_key(part) for part in (self.whole, self.sliced) if part is not None)
        )

    def with_columns(self, **columns: Column) -> "Timeline":
        """Add columns that are computed row by row."""
        sliced = None if self.sliced is None else self.sliced.withColumns(columns)
        return replace(self, whole=self.whole.withColumns(columns), sliced=sliced)

    def so_far(self, **scans: Scan) -> "Timeline":
        """Aggregate over each row and the key's earlier rows."""
        return self._scan(scans, asc, last_offset=0)

    def before(self, **scans: Scan) -> "Timeline":
        """Aggregate over the key's earlier rows; null for its first."""
        return self._scan(scans, asc, last_offset=-1)

    def after(self, **scans: Scan) -> "Timeline":
        """Aggregate over the key's later rows; null for its last."""
        return self._scan(scans, desc, last_offset=-1)

    def _scan(
        self,
        scans: Mapping[str, Scan],
        direction: Callable[[str], Column],
        last_offset: int,
    ) -> "Timeline":
        def within(*partition: str) -> dict[str, Column]:
            ordered = Window.partitionBy(*partition).orderBy(
                *map(direction, self.order)
            )
            window = ordered.rowsBetween(Window.unboundedPreceding, last_offset)
            return {
                name: scan.aggregate(scan.value).over(window)
                for name, scan in scans.items()
            }

        whole = self.whole.withColumns(within(*self.keys))
        if self.sliced is None:
            return replace(self, whole=whole)
        sliced = (
            self.sliced.withColumns(within(*self.keys, SLICE_COLUMN))
            .join(
                self._carried_in(scans, direction), [*self.keys, SLICE_COLUMN], "left"
            )
            .withColumns(
                {
                    name: scan.combine(name, _carry_column_name(name))
                    for name, scan in scans.items()
                }
            )
            .drop(*map(_carry_column_name, scans))
        )
        return replace(self, whole=whole, sliced=sliced)

    def _carried_in(
        self, scans: Mapping[str, Scan], direction: Callable[[str], Column]
    ) -> DataFrame:
        """For each slice, the aggregates over the slices that the scan passes before it."""
        totals = self.sliced.groupBy(*self.keys, SLICE_COLUMN).agg(
            *[scan.aggregate(scan.value).alias(name) for name, scan in scans.items()]
        )
        ordered = Window.partitionBy(*self.keys).orderBy(direction(SLICE_COLUMN))
        passed = ordered.rowsBetween(Window.unboundedPreceding, -1)
        carried = [
            scan.aggregate(name).over(passed).alias(_carry_column_name(name))
            for name, scan in scans.items()
        ]
        return materialize(totals.select(*self.keys, SLICE_COLUMN, *carried))


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _plan_slices(rows: DataFrame, groups: Sequence[str], time: str) -> DataFrame:
    """The groups over the limit, each with its first instant and the width of its slices."""
    limit = get_max_group_rows(rows.sparkSession)
    extents = rows.groupBy(*groups).agg(
        count("*").alias("_rows"),
        F.min(time).alias("_first"),
        F.max(time).alias("_last"),
    )
    first = to_epoch_micros("_first")
    slices = col("_rows") * _SLICES_PER_LIMIT / limit
    width = ceil((to_epoch_micros("_last") - first) / slices)
    crowded = extents.filter((col("_rows") > limit) & (width > 0))
    return crowded.select(*groups, first.alias("_first"), width.alias("_width"))


def _assign_slices(rows: DataFrame, time: str) -> DataFrame:
    """Put each row that was joined to one of `_plan_cuts` in a slice, named after its start."""
    start = col("_first") + floor_to_multiple(
        to_epoch_micros(time) - col("_first"), col("_width")
    )
    new_slice = coalesce(start, SLICE_COLUMN) if SLICE_COLUMN in rows.columns else start
    return rows.withColumn(SLICE_COLUMN, new_slice).drop("_first", "_width")
