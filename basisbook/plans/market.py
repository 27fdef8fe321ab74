"""Refresh market data: catalog, symbol mappings, snapshot and price history.

Each load records rejected data in `feed_rejects`. A download with no usable response leaves its
target table unchanged.
"""

import logging
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from basisbook.operators import market_data, symbols
from basisbook.operators.constraints import find_failed_responses, find_feed_violations
from basisbook.operators.prices import TOP_COINS
from basisbook.plans.runs import run_stages
from basisbook.session import run_concurrently
from basisbook.sources import feeds, landing, tables
from basisbook.sources.scratch import cached, materialize
from basisbook.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MarketInputs:
    """Market refresh inputs: the three response logs and user choices for ambiguous symbols."""

    catalog: DataFrame
    market: DataFrame
    charts: DataFrame
    choices: DataFrame

    @classmethod
    def read(cls, source: Store) -> "MarketInputs":
        """Read the landed inputs from `source`."""
        return cls(
            source.read(tables.CATALOG_RESPONSES),
            source.read(tables.MARKET_RESPONSES),
            source.read(tables.CHART_RESPONSES),
            source.read(tables.COIN_CHOICES),
        )


def refresh_market(
    store: Store, inputs: MarketInputs, run_id: str | None = None
) -> None:
    """Run the four load stages in order, each using the output of earlier stages."""
    # Read the ledger lazily: at most once, and only if a pending stage needs it.
    get_received_symbols = cache(lambda: materialize(get_ledger_symbols(store)))

    def get_mapped_coins() -> DataFrame:
        return store.read(tables.USER_COINS).join(
            get_received_symbols(), "symbol", "left_semi"
        )

    stages = {
        "catalog": lambda: load_catalog(store, inputs.catalog),
        "mappings": lambda: save_mappings(
            store, resolve_against_store(store, get_received_symbols(), inputs.choices)
        ),
        "snapshot": lambda: load_snapshot(store, inputs.market, get_mapped_coins()),
        "history": lambda: load_price_history(store, inputs.charts),
    }
    run_stages(store, stages, run_id)


def get_ledger_symbols(store: Store) -> DataFrame:
    """Return the symbols in the stored ledger that need market data."""
    return symbols.get_received_symbols(store.read(tables.LEDGER))


def resolve_against_store(
    store: Store, received_symbols: DataFrame, choices: DataFrame
) -> DataFrame:
    """Resolve symbols against the store's current mappings and catalog."""
    user_coins = store.read(tables.USER_COINS)
    coin_list = store.read(tables.COIN_LIST)
    return symbols.resolve_symbols(received_symbols, user_coins, coin_list, choices)


def load_catalog(store: Store, responses: DataFrame) -> None:
    """Overwrite `coin_list` with the catalog parsed from the responses."""
    with cached(feeds.parse_catalog(responses)) as parsed:
        catalog = market_data.extract_catalog(parsed)
        _replace_from_feed(store, tables.COIN_LIST, catalog, parsed, feeds.CATALOG_FEED)


def save_mappings(store: Store, resolved: DataFrame) -> None:
    """Upsert newly resolved symbols into `user_coins` and write the rest to `unresolved_symbols`."""
    unsaved = materialize(resolved.filter(col("status") != symbols.CACHED))
    is_resolved = col("status").isin(symbols.UNIQUE, symbols.CHOSEN)
    run_concurrently(
        store.spark,
        lambda: store.table(tables.USER_COINS).upsert(unsaved.filter(is_resolved)),
        lambda: store.table(tables.UNRESOLVED_SYMBOLS).replace(
            unsaved.filter(~is_resolved)
        ),
    )


def load_snapshot(
    store: Store,
    responses: DataFrame,
    resolved: DataFrame,
    count: int | None = TOP_COINS,
) -> None:
    """Overwrite `market_snapshot` with the `count` largest resolved coins (all if None)."""
    with cached(feeds.parse_market(responses)) as parsed:
        snapshot = market_data.extract_snapshot(parsed, resolved.select("id"), count)
        _replace_from_feed(
            store, tables.MARKET_SNAPSHOT, snapshot, parsed, feeds.MARKET_FEED
        )


def load_price_history(store: Store, responses: DataFrame) -> None:
    """Upsert chart prices for all mapped coins into `price_history`, preserving other dates."""
    with cached(feeds.parse_charts(responses)) as parsed:
        incoming_prices = market_data.extract_prices(
            parsed, store.read(tables.USER_COINS)
        )
        run_concurrently(
            store.spark,
            lambda: store.table(tables.PRICE_HISTORY).upsert(incoming_prices),
            lambda: record_feed_rejects(
                store, find_failed_responses(parsed, feeds.CHART_FEED)
            ),
        )


def archive_quotes(store: Store, responses: DataFrame) -> None:
    """Append every market poll record, valid or not, to `quote_archive` as a typed row.

    Polls that are already archived are not parsed again.
    """
    archive = store.table(tables.QUOTE_ARCHIVE).create()
    archived_ids = archive.read().select("response_id").distinct()
    parsed = feeds.parse_market(
        responses.join(archived_ids, "response_id", "left_anti")
    )
    archive.append(
        feeds.cast_market_records(feeds.explode_records(parsed), tables.DOUBLE)
    )


def read_catalog_files(store: Store, folder: str) -> DataFrame:
    """The records of a landing folder of catalogue files; corrupt files are set aside."""
    parsed = materialize(landing.parse_catalog_files(store.spark, folder))
    record_feed_rejects(
        store,
        find_failed_responses(
            landing.find_corrupt_files(parsed, folder), feeds.CATALOG_FEED
        ),
    )
    return feeds.explode_records(parsed)


def summarize_coverage(store: Store) -> DataFrame:
    """Return the coin name, price and price history coverage for each saved symbol."""
    history_stats = (
        store.read(tables.PRICE_HISTORY)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("history_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            max_by("price", "date").alias("last_price"),
        )
    )
    return (
        store.read(tables.USER_COINS)
        .join(store.read(tables.COIN_LIST).select("id", "name"), "id", "left")
        .join(
            store.read(tables.MARKET_SNAPSHOT).select("id", "current_price"),
            "id",
            "left",
        )
        .join(history_stats, "symbol", "left")
        .fillna(0, "history_days")
    )


def record_feed_rejects(store: Store, violations: DataFrame) -> None:
    """Record rejected responses and records in `feed_rejects`."""
    store.table(tables.FEED_REJECTS).upsert(violations)


def _replace_from_feed(
    store: Store, spec: tables.TableSpec, rows: DataFrame, parsed: DataFrame, feed: str
) -> None:
    def replace_if_usable() -> None:
        if market_data.filter_usable_responses(parsed).isEmpty():
            log.warning("No usable response, so %s stays as it was", spec.name)
        else:
            store.table(spec).replace(rows)

    def record_rejects() -> None:
        record_feed_rejects(store, find_feed_violations(parsed, feed, spec))

    run_concurrently(store.spark, replace_if_usable, record_rejects)
