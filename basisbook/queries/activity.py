"""Holdings and trading activity across all accounts."""

from pyspark.sql import DataFrame, SparkSession

from basisbook.analytics import activity, co_holding, peers, swaps
from basisbook.operators.holdings import get_held_symbols
from basisbook.queries.inputs import get_reporting_window
from basisbook.sources.store import Store
from basisbook.sources.tables import LEDGER


def coins_held_together(spark: SparkSession, location: str) -> DataFrame:
    """Return coin pairs held by multiple accounts, with their co-occurrence lift."""
    ledger = Store(spark, location).read(LEDGER)
    return co_holding.compute_co_holding_lift(
        get_held_symbols(ledger, get_reporting_window(spark).end)
    )


def approx_similar_portfolios(spark: SparkSession, location: str) -> DataFrame:
    """Find an approximate nearest neighbor by holdings for each account with at least 3 coins."""
    ledger = Store(spark, location).read(LEDGER)
    return peers.find_similar_portfolios(
        get_held_symbols(ledger, get_reporting_window(spark).end)
    )


def cash_out_routes(spark: SparkSession, location: str) -> DataFrame:
    """Return the number of swaps from each currency to cash; tokens with no route have no count."""
    return swaps.find_cash_out_routes(Store(spark, location).read(LEDGER))


def currency_flow_rank(spark: SparkSession, location: str) -> DataFrame:
    """Compute each currency's PageRank in the swap graph."""
    return swaps.compute_currency_page_rank(Store(spark, location).read(LEDGER))


def approx_active_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the number of active accounts for each coin per month, per year and overall."""
    return activity.estimate_active_accounts(Store(spark, location).read(LEDGER))


def approx_trade_size_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile purchase size per coin and year."""
    return activity.compute_trade_size_quantiles(Store(spark, location).read(LEDGER))


def approx_frequent_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Return the most frequently traded currency pairs with their counts."""
    return activity.find_frequent_pairs(Store(spark, location).read(LEDGER))
