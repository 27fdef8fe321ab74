"""Queries for resolving ledger tickers to coin IDs and maintaining the mappings."""

from pyspark.sql import DataFrame, SparkSession

from basisbook.operators import symbols
from basisbook.plans import market
from basisbook.sources.store import Store
from basisbook.sources.tables import COIN_CHOICES, COIN_LIST, LEDGER, USER_COINS


def resolve_symbols(spark: SparkSession, location: str) -> DataFrame:
    """Return every received ticker with its coin ID and resolution method."""
    source = Store(spark, location)
    return market.resolve_against_store(
        source, market.get_ledger_symbols(source), source.read(COIN_CHOICES)
    )


def save_symbol_mappings(spark: SparkSession, location: str) -> DataFrame:
    """Save newly resolved tickers and return the updated mappings."""
    store = Store(spark, location).branch([USER_COINS])
    market.save_mappings(store, resolve_symbols(spark, location))
    return store.read(USER_COINS)


def symbol_candidate_menu(spark: SparkSession, location: str) -> DataFrame:
    """Return numbered candidate coins for each ambiguous ticker without a saved mapping."""
    source = Store(spark, location)
    return symbols.build_candidate_menu(
        market.get_ledger_symbols(source),
        source.read(USER_COINS),
        source.read(COIN_LIST),
        source.read(COIN_CHOICES),
    )


def market_request_lists(spark: SparkSession, location: str) -> DataFrame:
    """Build each account's comma-separated list of coin IDs for market feed requests."""
    ledger = Store(spark, location).read(LEDGER)
    return symbols.build_request_lists(ledger, resolve_symbols(spark, location))


def stale_mappings(spark: SparkSession, location: str) -> DataFrame:
    """Find saved mappings that appear invalid or unused; refreshes never revalidate them."""
    source = Store(spark, location)
    return symbols.find_stale_mappings(
        source.read(USER_COINS), source.read(COIN_LIST), source.read(LEDGER)
    )
