"""Queries for tax lots, capital gains and losses."""

from pyspark.sql import DataFrame, SparkSession

from basisbook.analytics import statements, transfers
from basisbook.functions.amounts import cast_decimals_to_double
from basisbook.operators.lots import (
    average_cost,
    comparison,
    gains,
    origins,
    wash_sales,
)
from basisbook.operators.lots.dearest_first import match_lots_hifo
from basisbook.operators.lots.oldest_first import match_lots_fifo_with_offsets
from basisbook.operators.lots.stock import get_lot_legs
from basisbook.plans import tax
from basisbook.queries.inputs import get_reporting_window
from basisbook.sources import tables
from basisbook.sources.scratch import new_scratch_location
from basisbook.sources.store import Store

_LEDGER_AND_SNAPSHOT = (tables.LEDGER, tables.MARKET_SNAPSHOT)


def fifo_disposals(spark: SparkSession, location: str) -> DataFrame:
    """Match sales to lots using FIFO and return proceeds, cost basis, gain and holding term."""
    store = Store(spark, location).branch([tables.LEDGER])
    tax.rebuild_disposals(store, tax.match_stored_lots(store))
    return store.read(tables.DISPOSALS)


def open_lots(spark: SparkSession, location: str) -> DataFrame:
    """Return the remaining balance of each lot after all sales and transfers."""
    store = Store(spark, location).branch([tables.LEDGER])
    tax.rebuild_open_lots(store, tax.match_stored_lots(store))
    return store.read(tables.OPEN_LOTS)


def tax_loss_candidates(spark: SparkSession, location: str) -> DataFrame:
    """Return open lots with an unrealized loss as of the reporting timestamp."""
    store = Store(spark, location).branch(_LEDGER_AND_SNAPSHOT)
    tax.rebuild_loss_candidates(store, get_reporting_window(spark).end)
    return store.read(tables.LOSS_CANDIDATES)


def coin_summary(spark: SparkSession, location: str) -> DataFrame:
    """Summarize bought, sold and current amounts, value and returns per account and coin."""
    store = Store(spark, location).branch(_LEDGER_AND_SNAPSHOT)
    tax.rebuild_coin_summary(store)
    return store.read(tables.COIN_SUMMARY)


def yearly_capital_gains(spark: SparkSession, location: str) -> DataFrame:
    """Export capital gains with line items and return totals per account, tax year and term."""
    disposals = gains.get_disposals(tax.match_stored_lots(Store(spark, location)))
    return tax.export_capital_gains(
        disposals, new_scratch_location(spark, "capital-gains")
    )


def close_tax_years(spark: SparkSession, location: str) -> DataFrame:
    """Compute each coin's annual cost basis roll-forward and year-end value."""
    store = Store(spark, location).branch([*_LEDGER_AND_SNAPSHOT, tables.PRICE_HISTORY])
    window = get_reporting_window(spark)
    return cast_decimals_to_double(tax.close_tax_years(store, window.end, window.today))


def amend_tax_reports(spark: SparkSession, location: str) -> DataFrame:
    """Return the tax years whose disposals change when imports are merged into the tax tables."""
    source = Store(spark, location)
    store = source.branch(_LEDGER_AND_SNAPSHOT)
    imports = source.read(tables.LEDGER_IMPORTS)
    return tax.amend_tax_reports(store, imports, get_reporting_window(spark).end)


def carry_basis_across_transfers(spark: SparkSession, location: str) -> DataFrame:
    """Return disposals and open lots with cost basis and purchase date carried across transfers."""
    ledger = Store(spark, location).read(tables.LEDGER)
    lot_matches = match_lots_fifo_with_offsets(get_lot_legs(ledger))
    return cast_decimals_to_double(
        origins.carry_over_basis(lot_matches, transfers.match_transfers(ledger))
    )


def reconcile_realized_returns(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile the ledger's reported gains with FIFO gains per account, coin and year."""
    reconciliation = gains.reconcile_reported_gains(
        tax.match_stored_lots(Store(spark, location))
    )
    return cast_decimals_to_double(
        reconciliation.withColumnRenamed("matched_gain", "fifo_gain")
    )


def highest_cost_disposals(spark: SparkSession, location: str) -> DataFrame:
    """Match sales to the highest-cost lots held at the time (HIFO), which tends to lower gains."""
    legs = get_lot_legs(Store(spark, location).read(tables.LEDGER))
    return cast_decimals_to_double(gains.get_disposals(match_lots_hifo(legs)))


def average_cost_positions(spark: SparkSession, location: str) -> DataFrame:
    """Compute each position's remaining cost basis and realized gain using moving average cost."""
    legs = get_lot_legs(Store(spark, location).read(tables.LEDGER))
    return cast_decimals_to_double(average_cost.compute_average_cost_positions(legs))


def compare_cost_methods(spark: SparkSession, location: str) -> DataFrame:
    """Compare each account's realized gain under the FIFO, HIFO and average cost methods."""
    return comparison.compute_gains_by_method(
        get_lot_legs(Store(spark, location).read(tables.LEDGER))
    )


def wash_sale_flags(spark: SparkSession, location: str) -> DataFrame:
    """Flag loss sales where the account acquired the same coin within 30 days before or after."""
    return cast_decimals_to_double(
        wash_sales.flag_wash_sales(Store(spark, location).read(tables.LEDGER))
    )


def wash_sale_basis_adjustments(spark: SparkSession, location: str) -> DataFrame:
    """Return disposals and open lots adjusted for wash sales.

    Disallowed losses and holding periods carry over to the replacement lots.
    """
    return cast_decimals_to_double(
        wash_sales.adjust_for_wash_sales(tax.match_stored_lots(Store(spark, location)))
    )


def yearly_income_and_fees(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate reward, interest and airdrop income, fees and reported gains by account and year."""
    return cast_decimals_to_double(
        statements.compute_yearly_income_and_fees(
            Store(spark, location).read(tables.LEDGER)
        )
    )
