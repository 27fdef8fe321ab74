"""Queries for portfolio performance, risk and concentration."""

from pyspark.sql import DataFrame, SparkSession

from basisbook.analytics import exposure, performance
from basisbook.analytics.market import compute_market_index
from basisbook.analytics.money_weighted import compute_money_weighted_returns
from basisbook.functions.amounts import cast_decimals_to_double
from basisbook.operators import valuation
from basisbook.operators.holdings import get_holdings_at
from basisbook.queries.inputs import load_valuation_inputs
from basisbook.sources.store import Store
from basisbook.sources.tables import PRICE_HISTORY


def portfolio_concentration(spark: SparkSession, location: str) -> DataFrame:
    """Compute each portfolio's daily concentration in its largest holding."""
    return exposure.compute_portfolio_concentration(
        *load_valuation_inputs(spark, location)
    )


def daily_coin_exposure(spark: SparkSession, location: str) -> DataFrame:
    """Compute daily exposure to each coin, aggregated across all accounts."""
    return exposure.compute_daily_coin_exposure(*load_valuation_inputs(spark, location))


def top_holders(spark: SparkSession, location: str) -> DataFrame:
    """Return the ten largest holders of each coin as of the reporting timestamp."""
    ledger, prices, window = load_valuation_inputs(spark, location)
    holdings = get_holdings_at(ledger, window.end)
    return cast_decimals_to_double(
        exposure.get_top_holders(holdings, valuation.get_prices_on(prices, window.end))
    )


def monthly_value_attribution(spark: SparkSession, location: str) -> DataFrame:
    """Attribute each portfolio's monthly change in value to changes in prices and holdings."""
    position_changes = performance.compute_daily_position_changes(
        *load_valuation_inputs(spark, location)
    )
    return performance.compute_monthly_value_attribution(position_changes)


def return_and_drawdown(spark: SparkSession, location: str) -> DataFrame:
    """Compute each portfolio's time-weighted return, volatility and max drawdown over the window."""
    position_changes = performance.compute_daily_position_changes(
        *load_valuation_inputs(spark, location)
    )
    return performance.compute_return_and_drawdown(
        performance.compute_daily_growth_factors(position_changes)
    )


def returns_against_market(spark: SparkSession, location: str) -> DataFrame:
    """Compare each portfolio's return to the market index, including beta and tracking error."""
    position_changes = performance.compute_daily_position_changes(
        *load_valuation_inputs(spark, location)
    )
    market_index = compute_market_index(Store(spark, location).read(PRICE_HISTORY))
    return performance.compare_returns_to_market(
        performance.compute_daily_growth_factors(position_changes), market_index
    )


def value_at_risk(spark: SparkSession, location: str) -> DataFrame:
    """Compute each portfolio's one-day 95% value at risk and expected shortfall."""
    ledger, prices, window = load_valuation_inputs(spark, location)
    positions = valuation.value_portfolio_as_of(ledger, prices, window.end)
    return performance.value_at_risk(
        positions, Store(spark, location).read(PRICE_HISTORY), window
    )


def money_weighted_return(spark: SparkSession, location: str) -> DataFrame:
    """Compute the annualized money-weighted return of each open position."""
    ledger, prices, window = load_valuation_inputs(spark, location)
    symbol_prices = valuation.get_prices_on(prices, window.end)
    return cast_decimals_to_double(
        compute_money_weighted_returns(ledger, symbol_prices, window.end)
    )
