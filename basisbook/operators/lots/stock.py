"""Leg selection and running inventory levels shared by all cost basis methods."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, struct, when

from basisbook.functions.amounts import amount_lit, negate, coalesce_zero, subtract
from basisbook.functions.text import is_coin
from basisbook.operators.legs import RECEIVED, SENT, explode_legs, on_side
from basisbook.operators.timeline import Scan, Timeline, min_of, sum_of

HOLDING_KEY = ("account_id", "currency")


def get_lot_legs(ledger: DataFrame) -> DataFrame:
    """Return the legs that increase or decrease an account's inventory of a coin.

    Excludes cash, fees, non-positive quantities and transfers between an account's own wallets.
    `is_lot` is true for received legs. `quantity` is the amount left to match, and `details`
    describes the whole leg: its `date` and `quantity`, the lot cost or sale proceeds (`dollars`),
    whether anything was received in exchange (`is_sale`), and the `reported_gain`.
    """
    external_transactions = ledger.filter(
        ~col("received_currency").eqNullSafe(col("sent_currency"))
    )
    details = struct(
        "date",
        "quantity",
        coalesce_zero("received_cost_basis").alias("dollars"),
        on_side(SENT, "received_currency").isNotNull().alias("is_sale"),
        on_side(SENT, "realized_return").alias("reported_gain"),
    )
    coin_legs = explode_legs(external_transactions).filter(
        is_coin("coin") & (col("quantity") > 0)
    )
    return coin_legs.select(
        "account_id",
        col("coin").alias("currency"),
        "date",
        (col("leg") == RECEIVED).alias("is_lot"),
        "quantity",
        details.alias("details"),
    )


def inventory_change() -> Column:
    """Return a `get_lot_legs` row's signed quantity: positive for lots, negative for outflows."""
    return when(col("is_lot"), col("quantity")).otherwise(negate("quantity"))


def with_inventory_levels(
    timeline: Timeline, changes: Mapping[str, Column], **extra_scans: Scan
) -> Timeline:
    """Add a running inventory level column for each entry in `changes`.

    Each column holds the inventory after the row. A negative value is that row's shortfall: the
    inventory is then zero, and the shortfall is not carried forward. No iteration is needed, since
    the level is the running balance minus its prior minimum, if that minimum is negative.
    `extra_scans` are additional running aggregates computed in the same pass.
    """
    running_min_cols = {name: f"_lowest_{name}" for name in changes}
    return (
        timeline.so_far(
            **{name: sum_of(change) for name, change in changes.items()}, **extra_scans
        )
        .before(**{running_min_cols[name]: min_of(name) for name in changes})
        .with_columns(
            **{
                name: subtract(name, least(running_min_cols[name], amount_lit(0)))
                for name in changes
            }
        )
    )


def quantity_on_hand(level: str) -> Column:
    """Return the quantity held after a row, given a `with_inventory_levels` column."""
    return greatest(level, amount_lit(0))


def shortfall(level: str) -> Column:
    """Return a row's outflow in excess of inventory, given a `with_inventory_levels` column."""
    return when(col(level) < 0, negate(level)).otherwise(amount_lit(0))
