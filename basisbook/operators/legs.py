"""The ledger seen as legs: what each transaction received, sent and paid as a fee."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, when

from basisbook.functions.amounts import negate, coalesce_zero, subtract

RECEIVED, SENT, FEE = "received", "sent", "fee"

POSITION_KEY = ("account_id", "coin")

_LEG_COLUMNS = {
    "coin": {RECEIVED: "received_currency", SENT: "sent_currency", FEE: "fee_currency"},
    "quantity": {
        RECEIVED: "received_quantity",
        SENT: "sent_quantity",
        FEE: "fee_amount",
    },
    "cost_basis": {
        RECEIVED: "received_cost_basis",
        SENT: "sent_cost_basis",
        FEE: "fee_cost_basis",
    },
}


def explode_legs(
    ledger: DataFrame, sides: Sequence[str] = (RECEIVED, SENT)
) -> DataFrame:
    """One row per transaction and side that names a currency.

    Adds `leg`, and that side's `coin`, `quantity` and `cost_basis` as written. The sides are
    picked by name after the explode, so that ledger columns which go unused are never read.
    """
    rows = ledger.withColumn("leg", explode(lit(list(sides))))
    picked = {
        name: coalesce(*[on_side(side, sources[side]) for side in sides])
        for name, sources in _LEG_COLUMNS.items()
    }
    return rows.withColumns(picked).filter(col("coin").isNotNull())


def on_side(side: str, name: str) -> Column:
    """The column on legs of that side, null on the others."""
    return when(col("leg") == side, col(name))


def signed_amount(name: str) -> Column:
    """A leg's amount as a change of the balance: negative when sent, 0 when null."""
    return coalesce_zero(
        when(col("leg") == RECEIVED, col(name)).otherwise(negate(name))
    )


def compute_movements(ledger: DataFrame) -> DataFrame:
    """The change of `quantity` and `cost_basis` that each transaction makes to each of its coins.

    A transaction with the same coin on both sides gives one row, with the two sides netted.
    """
    both_sides = col("received_currency").eqNullSafe(col("sent_currency"))

    def change(name: str) -> Column:
        netted = subtract(
            coalesce_zero(f"received_{name}"), coalesce_zero(f"sent_{name}")
        )
        return when(both_sides, netted).otherwise(signed_amount(name)).alias(name)

    once = explode_legs(ledger).filter(~both_sides | (col("leg") == RECEIVED))
    return once.select(*POSITION_KEY, "date", change("quantity"), change("cost_basis"))
