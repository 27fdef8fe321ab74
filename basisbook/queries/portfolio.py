"""Queries for portfolio holdings and valuation."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from basisbook.functions.amounts import cast_decimals_to_double
from basisbook.operators import holdings, valuation
from basisbook.operators.calendar import ReportingWindow
from basisbook.plans import portfolio, tracker
from basisbook.plans.market import MarketInputs
from basisbook.queries.inputs import get_reporting_window, load_valuation_inputs
from basisbook.sources import tables
from basisbook.sources.store import Store

# Cutoff time for the month-end close.
MONTH_CLOSE = time(18)


def net_positions(spark: SparkSession, location: str) -> DataFrame:
    """Return received and sent totals per account and currency, and whether a balance is held."""
    positions = holdings.compute_net_positions(
        Store(spark, location).read(tables.LEDGER)
    )
    return cast_decimals_to_double(positions.drop("realized_return"))


def portfolio_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Value each account's holdings as of the reporting timestamp."""
    ledger, prices, window = load_valuation_inputs(spark, location)
    positions = valuation.value_portfolio_as_of(ledger, prices, window.end)
    return cast_decimals_to_double(
        positions.select("account_id", "coin", "quantity", "value", "cost_basis")
    )


def daily_portfolio(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild and return the portfolio table: valued holdings per account and day in the window."""
    store = _create_valuation_branch(spark, location)
    portfolio.rebuild_positions(store, get_reporting_window(spark))
    return store.read(tables.PORTFOLIO)


def portfolio_at_cutoffs(spark: SparkSession, location: str) -> DataFrame:
    """Return the portfolio at the requested cutoffs; later requests take precedence within a day."""
    store = _create_valuation_branch(spark, location)
    requests = Store(spark, location).read(tables.VALUATION_REQUESTS)
    portfolio.rebuild_requested_positions(
        store, requests, get_reporting_window(spark).today
    )
    return store.read(tables.REQUESTED_PORTFOLIO)


def daily_totals(spark: SparkSession, location: str) -> DataFrame:
    """Run a full build and return each account's daily value and cost basis in date order."""
    store = _create_valuation_branch(spark, location)
    portfolio.build_portfolio(store, get_reporting_window(spark))
    return portfolio.read_totals(store).sortWithinPartitions(*valuation.ACCOUNT_DAY_KEY)


def upsert_daily_value(spark: SparkSession, location: str) -> DataFrame:
    """Return the daily value series after upserting the last month-end build, then today's."""
    return _upsert_series_across_builds(spark, location, tables.DAILY_VALUE)


def upsert_daily_cost_basis(spark: SparkSession, location: str) -> DataFrame:
    """Return the daily cost basis series after upserting the last month-end build, then today's."""
    return _upsert_series_across_builds(spark, location, tables.DAILY_COST_BASIS)


def refresh_and_revalue(spark: SparkSession, location: str) -> DataFrame:
    """Run setup, market refresh and build, then return positions and totals per account and day."""
    source = Store(spark, location)
    store = source.branch(tables.BASE_TABLES)
    tracker.refresh_and_revalue(
        store, MarketInputs.read(source), get_reporting_window(spark)
    )
    key_columns = list(valuation.ACCOUNT_DAY_KEY)
    positions = valuation.compute_daily_totals(store.read(tables.PORTFOLIO)).select(
        *key_columns, "positions"
    )
    return portfolio.read_totals(store, positions)


def restate_after_imports(spark: SparkSession, location: str) -> DataFrame:
    """Return the days whose totals change when imports are merged into an existing portfolio."""
    store = _create_valuation_branch(spark, location)
    window = get_reporting_window(spark)
    portfolio.rebuild_positions(store, window)
    imports = Store(spark, location).read(tables.LEDGER_IMPORTS)
    return portfolio.restate_after_imports(store, imports, window)


def value_ledger_legs(spark: SparkSession, location: str) -> DataFrame:
    """Value each received, sent and fee leg at the market price on its transaction date."""
    ledger, prices, _ = load_valuation_inputs(spark, location)
    return cast_decimals_to_double(valuation.value_legs(ledger, prices))


def daily_totals_last_known_price(spark: SparkSession, location: str) -> DataFrame:
    """Compute daily totals with forward-filled prices and report price staleness."""
    return valuation.compute_forward_filled_totals(
        *load_valuation_inputs(spark, location)
    )


def unpriced_positions(spark: SparkSession, location: str) -> DataFrame:
    """Return unpriced holdings excluded from the daily portfolio, with the reason and duration."""
    return valuation.find_unpriced_positions(*load_valuation_inputs(spark, location))


def _create_valuation_branch(spark: SparkSession, location: str) -> Store:
    required_tables = [tables.LEDGER, tables.PRICE_HISTORY, tables.MARKET_SNAPSHOT]
    return Store(spark, location).branch(required_tables)


def _upsert_series_across_builds(
    spark: SparkSession, location: str, series: tables.TableSpec
) -> DataFrame:
    store = _create_valuation_branch(spark, location)
    current_window = get_reporting_window(spark)
    month_end = current_window.last_day.replace(day=1) - timedelta(days=1)
    month_end_window = ReportingWindow(
        datetime.combine(month_end, MONTH_CLOSE),
        current_window.days,
        current_window.today,
    )
    for window in (month_end_window, current_window):
        portfolio.rebuild_positions(store, window)
        portfolio.upsert_totals(store, [series])
    return store.read(series)
