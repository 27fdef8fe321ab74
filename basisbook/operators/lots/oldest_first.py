"""First in, first out (FIFO) lot matching by interval intersection.

Each lot is an interval of offsets into the cumulative quantity of a coin acquired by an account.
Each sent leg also consumes an interval, starting where the previous one ended. Splitting at the
end offsets of both sets of intervals gives the same matches as a FIFO queue.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    inline,
    last,
    lead,
    least,
    lit,
    struct,
    when,
)

from basisbook.functions.amounts import amount_lit, coalesce_zero, subtract
from basisbook.functions.frames import force_repartition, union_by_name
from basisbook.operators.lots.stock import (
    HOLDING_KEY,
    quantity_on_hand,
    shortfall,
    inventory_change,
    with_inventory_levels,
)
from basisbook.operators.timeline import SLICE_COLUMN, Timeline, sum_of
from basisbook.sources.scratch import materialize


def oldest_first_pieces(
    legs: DataFrame, keys: Sequence[str] = HOLDING_KEY
) -> DataFrame:
    """Match legs from `get_lot_legs` in FIFO order.

    Each row is a lot match: a `quantity` with the details of its source `lot` and of the `outflow`
    that consumed it. `outflow` is null for quantities still held, and `lot` is null for quantities
    sent in excess of the available inventory.
    """
    return match_lots_fifo_with_offsets(legs, keys).drop("end")


def match_lots_fifo_with_offsets(
    legs: DataFrame, keys: Sequence[str] = HOLDING_KEY
) -> DataFrame:
    """Return the rows of `oldest_first_pieces` plus the `end` offset of each match with a lot."""
    timeline = _with_quantity_offsets(Timeline.of(legs, keys, ["date"]))
    segments = _match_intervals(timeline.whole, keys, amount_lit(0))
    if timeline.sliced is not None:
        cells = force_repartition(
            _split_into_cells(timeline.sliced, keys), *keys, "cell"
        )
        segments = union_by_name(
            segments,
            _match_intervals(cells, [*keys, "cell"], coalesce_zero("cell_start")),
        )
    matched = struct(
        when(col("lot").isNotNull(), col("length")).alias("quantity"), "lot", "outflow"
    )
    uncovered = struct(
        col("uncovered").alias("quantity"),
        lit(None).alias("lot"),
        col("details").alias("outflow"),
    )
    lot_matches = segments.select(*keys, inline(array(matched, uncovered)), "end")
    return lot_matches.filter(col("quantity") > 0)


def _with_quantity_offsets(timeline: Timeline) -> Timeline:
    """Add each leg's `end` offset and the `uncovered` quantity excluded from its interval."""
    is_lot = col("is_lot")
    cumulative_acquired = sum_of(coalesce_zero(when(is_lot, col("quantity"))))
    cumulative_consumed = subtract("acquired", quantity_on_hand("level"))
    return with_inventory_levels(
        timeline, {"level": inventory_change()}, acquired=cumulative_acquired
    ).with_columns(
        end=when(is_lot, col("acquired")).otherwise(cumulative_consumed),
        uncovered=shortfall("level"),
        has_stretch=shortfall("level") < col("quantity"),
    )


def _match_intervals(
    intervals: DataFrame, partition_keys: Sequence[str], start: Column
) -> DataFrame:
    """Split each partition into segments between consecutive end offsets, descending to `start`.

    The segment below each end offset gets a `length` and the last non-null `lot` and `outflow`
    in that order.
    """
    descending_window = Window.partitionBy(*partition_keys).orderBy(desc("end"))
    running_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def forward_fill_details(side_filter: Column) -> Column:
        details = when(side_filter & col("has_stretch"), col("details"))
        return last(details, ignorenulls=True).over(running_window)

    return intervals.withColumns(
        {
            "lot": forward_fill_details(col("is_lot")),
            "outflow": forward_fill_details(~col("is_lot")),
            "next_end": lead("end").over(descending_window),
        }
    ).withColumn("length", subtract("end", coalesce("next_end", start)))


def _split_into_cells(sliced_legs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partition each sliced key's offset range into cells and split legs at the cell boundaries.

    A slice's lots form one contiguous interval, as do its outflows. Intersecting these intervals
    gives cells that each span one slice of lots and one of outflows, and therefore fit in a task.
    """
    join_keys = [*keys, SLICE_COLUMN, "is_lot"]
    slice_intervals = (
        sliced_legs.filter("has_stretch")
        .groupBy(*join_keys, "has_stretch")
        .agg(F.max("end").alias("end"))
        .withColumn("details", col(SLICE_COLUMN))
    )
    both_sides = array(
        struct(col("lot").alias(SLICE_COLUMN), lit(True).alias("is_lot")),
        struct(col("outflow").alias(SLICE_COLUMN), lit(False).alias("is_lot")),
    )
    cells = materialize(
        _match_intervals(slice_intervals, keys, amount_lit(0))
        .filter(col("length") > 0)
        .select(
            *keys,
            inline(both_sides),
            subtract("end", "length").alias("cell_start"),
            col("end").alias("cell_end"),
        )
    )
    legs = sliced_legs.withColumn(
        "start", subtract("end", subtract("quantity", "uncovered"))
    )
    overlap_condition = [
        *[col(f"leg.{name}") == col(f"cell.{name}") for name in join_keys],
        col("has_stretch"),
        col("start") < col("cell_end"),
        col("end") > col("cell_start"),
    ]
    legs_with_cells = legs.alias("leg").join(
        cells.alias("cell"), overlap_condition, "left"
    )
    extends_past_cell = col("end") > col("cell_end")
    return legs_with_cells.select("leg.*", "cell_start", "cell_end").withColumns(
        {
            # Legs without a cell are partitioned by slice; a small key has only one slice.
            "cell": struct(
                "cell_end", when(col("cell_end").isNull(), col(SLICE_COLUMN))
            ),
            "end": least("end", "cell_end"),
            "uncovered": when(extends_past_cell, amount_lit(0)).otherwise(
                col("uncovered")
            ),
        }
    )
