"""Load market data feeds and report on their contents."""

from pyspark.sql import DataFrame, SparkSession

from basisbook.functions.amounts import cast_decimals_to_double
from basisbook.functions.frames import union_by_name
from basisbook.operators import constraints, market_data
from basisbook.plans import market
from basisbook.queries.inputs import get_reporting_window
from basisbook.sources import feeds, landing, tables
from basisbook.sources.scratch import new_scratch_location
from basisbook.sources.store import Store


def load_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Reload and return the coin catalog; a failed download leaves it unchanged."""
    source = Store(spark, location)
    store = source.branch([tables.COIN_LIST])
    market.load_catalog(store, source.read(tables.CATALOG_RESPONSES))
    return store.read(tables.COIN_LIST)


def read_catalog_files(spark: SparkSession, location: str) -> DataFrame:
    """The catalogue records by way of a landing folder with one JSON file per response."""
    source = Store(spark, location)
    folder = new_scratch_location(spark, "landing")
    landing.land_payloads(source.read(tables.CATALOG_RESPONSES), folder)
    return market.read_catalog_files(source.branch([]), folder)


def load_market_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Reload and return the snapshot with the latest records for the ledger's 250 largest coins."""
    source = Store(spark, location)
    store = source.branch([tables.MARKET_SNAPSHOT])
    choices = source.read(tables.COIN_CHOICES)
    resolved = market.resolve_against_store(
        source, market.get_ledger_symbols(source), choices
    )
    market.load_snapshot(store, source.read(tables.MARKET_RESPONSES), resolved)
    return cast_decimals_to_double(store.read(tables.MARKET_SNAPSHOT))


def load_price_history(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the landed charts for all mapped coins and return the updated price history."""
    source = Store(spark, location)
    store = source.branch([tables.PRICE_HISTORY, tables.USER_COINS])
    market.load_price_history(store, source.read(tables.CHART_RESPONSES))
    return cast_decimals_to_double(store.read(tables.PRICE_HISTORY))


def refresh_market(spark: SparkSession, location: str) -> DataFrame:
    """Run a full market refresh and return each saved symbol's name, price and history coverage."""
    source = Store(spark, location)
    store = source.branch(tables.BASE_TABLES)
    market.refresh_market(store, market.MarketInputs.read(source))
    return cast_decimals_to_double(market.summarize_coverage(store))


def archive_market_quotes(spark: SparkSession, location: str) -> DataFrame:
    """Archive all records from usable market polls and return them as typed rows."""
    source = Store(spark, location)
    store = source.branch([])
    market.archive_quotes(store, source.read(tables.MARKET_RESPONSES))
    return store.read(tables.QUOTE_ARCHIVE)


def flatten_chart_points(spark: SparkSession, location: str) -> DataFrame:
    """Flatten usable charts into one dated row per price point, including unmapped coins."""
    responses = Store(spark, location).read(tables.CHART_RESPONSES)
    return feeds.explode_chart_points(
        feeds.parse_charts(responses, tables.DOUBLE)
    ).select(
        "response_id",
        "position",
        "id",
        "point_time",
        "date",
        "price",
        "market_cap",
        "total_volume",
    )


def feed_violations(spark: SparkSession, location: str) -> DataFrame:
    """Find failed catalog and market responses, and records that violate table constraints."""
    source = Store(spark, location)
    catalog = feeds.parse_catalog(source.read(tables.CATALOG_RESPONSES))
    checked_fields = tuple(tables.MARKET_SNAPSHOT.max_lengths)
    polls = feeds.parse_market(source.read(tables.MARKET_RESPONSES), checked_fields)
    return union_by_name(
        constraints.find_feed_violations(catalog, feeds.CATALOG_FEED, tables.COIN_LIST),
        constraints.find_feed_violations(
            polls, feeds.MARKET_FEED, tables.MARKET_SNAPSHOT
        ),
    )


def charts_to_refetch(spark: SparkSession, location: str) -> DataFrame:
    """Find mapped coins with no chart received today, so that a download can resume."""
    source = Store(spark, location)
    return market_data.find_charts_to_refetch(
        feeds.check_charts(source.read(tables.CHART_RESPONSES)),
        source.read(tables.USER_COINS),
        source.read(tables.PRICE_HISTORY),
        get_reporting_window(spark).today,
    )


def price_revisions(spark: SparkSession, location: str) -> DataFrame:
    """Find the stored daily prices that would change if the landed charts were loaded."""
    source = Store(spark, location)
    charts = feeds.parse_charts(source.read(tables.CHART_RESPONSES))
    incoming_prices = market_data.extract_prices(charts, source.read(tables.USER_COINS))
    return cast_decimals_to_double(
        market_data.find_price_revisions(
            source.read(tables.PRICE_HISTORY), incoming_prices
        )
    )


def catalog_changes(spark: SparkSession, location: str) -> DataFrame:
    """Find coins that were listed, delisted or renamed relative to the stored catalog."""
    source = Store(spark, location)
    return market_data.find_catalog_changes(
        source.read(tables.COIN_LIST),
        feeds.parse_catalog(source.read(tables.CATALOG_RESPONSES)),
        source.read(tables.USER_COINS),
    )
