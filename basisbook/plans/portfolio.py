"""Build the portfolio tables: daily positions and the totals aggregated from them."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from basisbook.functions.frames import force_repartition, union_by_name
from basisbook.operators import valuation
from basisbook.operators.calendar import ReportingWindow
from basisbook.operators.cutoffs import value_portfolio_at_requests
from basisbook.operators.prices import get_daily_prices
from basisbook.operators.restatement import (
    compute_position_changes,
    compute_restated_totals,
)
from basisbook.plans.ledger import import_ledger
from basisbook.plans.runs import run_stages
from basisbook.session import run_concurrently
from basisbook.sources import tables
from basisbook.sources.scratch import materialize
from basisbook.sources.store import Store

TOTALS_TABLES = (tables.DAILY_COST_BASIS, tables.DAILY_VALUE)


def read_daily_prices(store: Store, today: date) -> DataFrame:
    """Return daily prices from the store's price history and market snapshot."""
    return get_daily_prices(
        store.read(tables.PRICE_HISTORY), store.read(tables.MARKET_SNAPSHOT), today
    )


def build_portfolio(
    store: Store, window: ReportingWindow, run_id: str | None = None
) -> None:
    """Rebuild the positions, then update both daily totals tables."""
    stages = {
        "positions": lambda: rebuild_positions(store, window),
        "totals": lambda: upsert_totals(store),
    }
    run_stages(store, stages, run_id)


def rebuild_positions(store: Store, window: ReportingWindow) -> None:
    """Overwrite `portfolio` with the valued positions at each cutoff in the window."""
    ledger = store.read(tables.LEDGER)
    prices = read_daily_prices(store, window.today)
    store.table(tables.PORTFOLIO).replace(
        valuation.build_daily_portfolio(ledger, prices, window)
    )


def rebuild_requested_positions(store: Store, requests: DataFrame, today: date) -> None:
    """Overwrite `portfolio` with the valued positions at the requested timestamps."""
    ledger = store.read(tables.LEDGER)
    prices = read_daily_prices(store, today)
    store.table(tables.REQUESTED_PORTFOLIO).replace(
        value_portfolio_at_requests(ledger, requests, prices)
    )


def upsert_totals(
    store: Store, specs: Sequence[tables.TableSpec] = TOTALS_TABLES
) -> None:
    """Upsert daily totals of the stored positions, keeping rows for dates they no longer cover."""
    # Market value changes daily, whereas cost basis only changes when the positions do.
    by_month = tables.DAILY_VALUE not in specs
    totals = valuation.compute_daily_totals(
        store.read(tables.PORTFOLIO), by_month
    ).drop("positions")
    if len(specs) > 1:
        totals = materialize(totals)
    upserts = [partial(store.table(spec).upsert, totals, bulk=True) for spec in specs]
    run_concurrently(store.spark, *upserts)


def read_totals(store: Store, *extra_dfs: DataFrame) -> DataFrame:
    """Combine any `extra_dfs` with both totals tables on the accounts and dates common to all.

    Partitioning by account alone keeps an account's days in one task and colocated in the shuffle.
    """
    dfs = [
        *extra_dfs,
        store.read(tables.DAILY_VALUE),
        store.read(tables.DAILY_COST_BASIS),
    ]
    combined = force_repartition(union_by_name(*dfs), "account_id")
    measures = [
        F.max(name).alias(name)
        for name in combined.drop(*valuation.ACCOUNT_DAY_KEY).columns
    ]
    daily_totals = combined.groupBy(*valuation.ACCOUNT_DAY_KEY).agg(
        *measures, count("*").alias("series")
    )
    return daily_totals.filter(col("series") == len(dfs)).drop("series")


def restate_after_imports(
    store: Store, imports: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Import transactions, merge the changes into `portfolio`, and return the restated totals.

    `portfolio` must have been built with the same window and prices. The result then matches a full
    rebuild, although only the changed rows are written.
    """
    added = materialize(import_ledger(store, imports))
    ledger = store.read(tables.LEDGER)
    prices = read_daily_prices(store, window.today)
    changes = materialize(compute_position_changes(ledger, added, prices, window))
    portfolio = store.table(tables.PORTFOLIO)
    previous_positions = portfolio.read()
    portfolio.upsert(changes, delete_where=col("quantity").isNull(), bulk=True)
    return compute_restated_totals(changes, previous_positions)
