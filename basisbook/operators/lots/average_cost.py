"""The moving average cost method."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from basisbook.functions.amounts import (
    add,
    to_double,
    coalesce_zero,
    safe_divide,
    total,
)
from basisbook.functions.frames import union_by_name
from basisbook.operators.lots.stock import (
    HOLDING_KEY,
    quantity_on_hand,
    inventory_change,
    with_inventory_levels,
)
from basisbook.operators.timeline import SLICE_COLUMN, Timeline


def compute_average_cost_positions(legs: DataFrame) -> DataFrame:
    """Compute each holding's remaining quantity, cost basis and realized gain from `get_lot_legs`.

    A sent leg reduces the pool's cost and quantity by the same fraction. Each leg is therefore an
    affine transform of the cost, and the transforms can be composed: first within each slice of a
    holding, then across its slices.
    """
    timeline = with_inventory_levels(
        Timeline.of(legs, HOLDING_KEY, ["date"]), {"level": inventory_change()}
    )
    pools = _reduce_steps(_build_pool_steps(timeline.whole), HOLDING_KEY)
    if timeline.sliced is not None:
        pools = union_by_name(
            pools,
            _reduce_steps(
                _reduce_steps(
                    _build_pool_steps(timeline.sliced), (*HOLDING_KEY, SLICE_COLUMN)
                ),
                HOLDING_KEY,
            ),
        )
    return pools.select(
        *HOLDING_KEY,
        "quantity",
        col("effect.cost_added").alias("cost_basis"),
        safe_divide("effect.cost_added", "quantity").alias("unit_cost"),
        (to_double("proceeds") - col("effect.cost_sold")).alias("realized_gain"),
    )


def _build_pool_steps(legs: DataFrame) -> DataFrame:
    """Add each leg's cost transform (`effect`), sale `proceeds` and resulting pool `quantity`."""
    is_lot = col("is_lot")
    is_sale = col("details.is_sale")
    has_inventory = col("level") > 0
    inventory_before = add("level", "quantity")
    share_kept = (
        when(is_lot, 1.0)
        .when(has_inventory, safe_divide("level", inventory_before))
        .otherwise(0.0)
    )
    share_sold = (
        when(~is_sale, 0.0)
        .when(has_inventory, safe_divide("quantity", inventory_before))
        .otherwise(1.0)
    )
    cost_added = coalesce_zero(when(is_lot, to_double("details.dollars")))
    return legs.withColumns(
        {
            "effect": _cost_transform(share_kept, cost_added, share_sold, lit(0.0)),
            "proceeds": when(is_sale, col("details.dollars")),
            "quantity": quantity_on_hand("level"),
        }
    )


def _cost_transform(
    share_kept: Column, cost_added: Column, share_sold: Column, cost_sold: Column
) -> Column:
    """Build a struct describing how a sequence of legs transforms a pool's cost.

    For an opening cost `c`, the closing cost is `share_kept * c + cost_added` and the cost of
    units sold is `share_sold * c + cost_sold`.
    """
    return struct(
        share_kept.alias("share_kept"),
        cost_added.alias("cost_added"),
        share_sold.alias("share_sold"),
        cost_sold.alias("cost_sold"),
    )


def _compose_transforms(first: Column, second: Column) -> Column:
    return _cost_transform(
        first["share_kept"] * second["share_kept"],
        first["cost_added"] * second["share_kept"] + second["cost_added"],
        first["share_sold"] + first["share_kept"] * second["share_sold"],
        first["cost_sold"]
        + first["cost_added"] * second["share_sold"]
        + second["cost_sold"],
    )


def _reduce_steps(steps: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Reduce each group's steps, in chronological order, to one step with the same structure."""
    sorted_transforms = sort_array(collect_list(struct("date", "effect")))["effect"]
    identity_transform = _cost_transform(lit(1.0), lit(0.0), lit(0.0), lit(0.0))
    return steps.groupBy(*group_keys).agg(
        F.max("date").alias("date"),
        max_by("quantity", "date").alias("quantity"),
        total("proceeds").alias("proceeds"),
        aggregate(sorted_transforms, identity_transform, _compose_transforms).alias(
            "effect"
        ),
    )
