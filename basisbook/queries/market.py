"""Statistics and data quality checks for stored market data."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from basisbook.analytics import market, price_series
from basisbook.functions.amounts import cast_decimals_to_double
from basisbook.operators.prices import rank_by_market_cap
from basisbook.queries.inputs import get_reporting_window
from basisbook.sources.store import Store
from basisbook.sources.tables import MARKET_SNAPSHOT, PRICE_HISTORY


def top_coins_by_market_cap(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 250 tickers by market cap, one coin per ticker, with their market share."""
    return cast_decimals_to_double(
        rank_by_market_cap(Store(spark, location).read(MARKET_SNAPSHOT))
    )


def price_history_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Find the date ranges, up to yesterday, for which a coin's prices need a backfill."""
    return price_series.find_price_gaps(
        Store(spark, location).read(PRICE_HISTORY), _yesterday(spark)
    )


def price_spikes(spark: SparkSession, location: str) -> DataFrame:
    """Find daily prices over three times or under a third of the median of surrounding prices."""
    return cast_decimals_to_double(
        price_series.find_price_spikes(Store(spark, location).read(PRICE_HISTORY))
    )


def price_changes_and_extremes(spark: SparkSession, location: str) -> DataFrame:
    """Recompute the snapshot's percentage changes and all-time highs and lows for every day."""
    return cast_decimals_to_double(
        price_series.compute_price_changes_and_extremes(
            Store(spark, location).read(PRICE_HISTORY)
        )
    )


def rolling_price_stats(spark: SparkSession, location: str) -> DataFrame:
    """Compute simple and exponential moving averages and 30-day volatility per coin and day."""
    return price_series.compute_rolling_stats(
        Store(spark, location).read(PRICE_HISTORY)
    )


def monthly_candles(spark: SparkSession, location: str) -> DataFrame:
    """Compute each coin's monthly open, high, low, close and volume (OHLCV)."""
    return price_series.compute_monthly_candles(
        Store(spark, location).read(PRICE_HISTORY)
    )


def market_index(spark: SparkSession, location: str) -> DataFrame:
    """Compute a daily benchmark index of the whole market, weighted by market cap."""
    return market.compute_market_index(Store(spark, location).read(PRICE_HISTORY))


def coin_betas(spark: SparkSession, location: str) -> DataFrame:
    """Compute each coin's beta against the market index."""
    return market.compute_coin_betas(Store(spark, location).read(PRICE_HISTORY))


def coin_correlations(spark: SparkSession, location: str) -> DataFrame:
    """Correlate the daily returns of the 250 largest coins over the window ending yesterday."""
    source = Store(spark, location)
    return market.compute_coin_correlations(
        source.read(PRICE_HISTORY),
        source.read(MARKET_SNAPSHOT),
        _yesterday(spark),
        get_reporting_window(spark).days,
    )


def _yesterday(spark: SparkSession) -> date:
    """Return the last date whose price was final at the as-of time."""
    return get_reporting_window(spark).last_day - timedelta(days=1)
