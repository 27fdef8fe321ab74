"""Build tax tables and reports using first-in, first-out (FIFO) lot matching."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from basisbook.functions.amounts import cast_decimals_to_double
from basisbook.functions.frames import lookup_join, split_by_bloom_filter, union_by_name
from basisbook.operators import valuation
from basisbook.operators.holdings import filter_to_cutoff
from basisbook.operators.lots import gains, tax_years
from basisbook.operators.lots.oldest_first import oldest_first_pieces
from basisbook.operators.lots.stock import get_lot_legs
from basisbook.plans.ledger import import_ledger
from basisbook.plans.portfolio import read_daily_prices
from basisbook.plans.runs import run_stages
from basisbook.session import run_concurrently
from basisbook.sources import tables
from basisbook.sources.scratch import materialize, materialize_with_count
from basisbook.sources.store import Store


def match_stored_lots(store: Store) -> DataFrame:
    """Match the stored ledger's sent legs to its lots in FIFO order."""
    return oldest_first_pieces(get_lot_legs(store.read(tables.LEDGER)))


def rebuild_tax_tables(store: Store, now: datetime) -> None:
    """Overwrite `disposals`, `open_lots`, `loss_candidates` and `coin_summary`."""
    _store_tax_tables(store, materialize(match_stored_lots(store)), now)


def rebuild_disposals(store: Store, pieces: DataFrame) -> None:
    """Overwrite `disposals` with the sold lot portions from `match_stored_lots`."""
    store.table(tables.DISPOSALS).replace(gains.get_disposals(pieces))


def rebuild_open_lots(store: Store, pieces: DataFrame) -> None:
    """Overwrite `open_lots` with the lot portions from `match_stored_lots` that are still held."""
    store.table(tables.OPEN_LOTS).replace(gains.open_lots(pieces))


def rebuild_loss_candidates(store: Store, now: datetime) -> None:
    """Overwrite `loss_candidates` with the lots open at `now` that have an unrealized loss."""
    ledger = store.read(tables.LEDGER)
    snapshot = store.read(tables.MARKET_SNAPSHOT)
    pieces = materialize(
        oldest_first_pieces(get_lot_legs(filter_to_cutoff(ledger, now))).filter(
            "outflow IS NULL"
        )
    )
    store.table(tables.LOSS_CANDIDATES).replace(
        gains.find_loss_candidates(pieces, snapshot, now)
    )


def rebuild_coin_summary(store: Store) -> None:
    """Overwrite `coin_summary` with totals per account and coin at snapshot prices."""
    summary = valuation.coin_summary(
        store.read(tables.LEDGER), store.read(tables.MARKET_SNAPSHOT)
    )
    store.table(tables.COIN_SUMMARY).replace(summary)


def amend_tax_reports(
    store: Store, imports: DataFrame, now: datetime, run_id: str | None = None
) -> DataFrame:
    """Build the four tax tables, import transactions, update the tables, and return the amendments.

    Only accounts with new transactions are rematched. Their previous disposals are derived from the
    ledger without the imported rows, so restarting at any point produces the same report.
    """
    initial_ledger = store.read(tables.LEDGER)
    initial_pieces = materialize(match_stored_lots(store))
    run_stages(
        store,
        {"tax-tables": lambda: _store_tax_tables(store, initial_pieces, now)},
        run_id,
    )
    join_keys = list(tables.LEDGER.key)
    added = materialize(import_ledger(store, imports).select(join_keys))
    affected_accounts, account_count = materialize_with_count(
        added.select("account_id").distinct()
    )

    def join_affected_accounts(
        df: DataFrame, how: str, spread_by: Sequence[str]
    ) -> DataFrame:
        join_options = {"spread_by": spread_by, "dimension_rows": account_count}
        return lookup_join(df, affected_accounts, ["account_id"], how, **join_options)

    def replace_affected_rows(spec: tables.TableSpec, new_rows: DataFrame) -> None:
        unaffected_rows = join_affected_accounts(
            store.read(spec), "left_anti", spec.key
        )
        store.table(spec).replace(
            union_by_name(unaffected_rows, cast_decimals_to_double(new_rows))
        )

    ledger = materialize(
        join_affected_accounts(store.read(tables.LEDGER), "left_semi", join_keys)
    )
    snapshot = store.read(tables.MARKET_SNAPSHOT)
    pieces = materialize(oldest_first_pieces(get_lot_legs(ledger)))
    updates = {
        tables.DISPOSALS: gains.get_disposals(pieces),
        tables.OPEN_LOTS: gains.open_lots(pieces),
        tables.LOSS_CANDIDATES: gains.find_loss_candidates(
            gains.get_lots_held_at(pieces, now), snapshot, now
        ),
        tables.COIN_SUMMARY: valuation.coin_summary(ledger, snapshot),
    }
    run_concurrently(
        store.spark,
        *[partial(replace_affected_rows, *update) for update in updates.items()]
    )

    if (
        split_by_bloom_filter(initial_ledger, added, *join_keys)[0]
        .join(added, join_keys, "left_semi")
        .count()
    ):
        # An earlier run already imported some of the rows, so the initial match included them.
        old_pieces = oldest_first_pieces(
            get_lot_legs(ledger.join(added, join_keys, "left_anti"))
        )
    else:
        old_pieces = join_affected_accounts(
            initial_pieces, "left_semi", ["outflow.date"]
        )
    return tax_years.find_amendments(
        gains.get_disposals(old_pieces), updates[tables.DISPOSALS]
    )


def close_tax_years(store: Store, last_close: datetime, today: date) -> DataFrame:
    """Overwrite `closing_lots` and return each holding's annual cost basis roll-forward.

    Earlier years close at year end, and the final year closes at `last_close`. A close uses
    snapshot prices only if it falls on `today`.
    """
    ledger = filter_to_cutoff(store.read(tables.LEDGER), last_close)
    pieces = materialize(oldest_first_pieces(get_lot_legs(ledger)))
    lots_table = store.table(tables.CLOSING_LOTS)
    last_day = last_close.date()
    lots_table.replace(tax_years.get_closing_lots(pieces, last_day))
    return tax_years.roll_forward(
        pieces, lots_table.read(), read_daily_prices(store, today), last_day
    )


def export_capital_gains(disposals: DataFrame, location: str) -> DataFrame:
    """Write a capital gains report to the new folder `location` and read back its totals.

    Each `tax_year=<year>` partition contains the disposals in `section=lines` and their totals per
    account and term in `section=totals`.
    """

    def write_section(df: DataFrame, section: str, mode: str) -> DataFrame:
        section_df = df.withColumn("section", lit(section))
        section_df.write.mode(mode).partitionBy("tax_year", "section").parquet(location)
        written_df = df.sparkSession.read.schema(section_df.schema).parquet(location)
        return written_df.filter(col("section") == section).select(*df.columns)

    lines = write_section(
        gains.with_tax_year(cast_decimals_to_double(disposals)),
        "lines",
        "errorifexists",
    )
    return write_section(gains.aggregate_yearly_gains(lines), "totals", "append")


def _store_tax_tables(store: Store, pieces: DataFrame, now: datetime) -> None:
    snapshot = store.read(tables.MARKET_SNAPSHOT)
    loss_candidates = gains.find_loss_candidates(
        gains.get_lots_held_at(pieces, now), snapshot, now
    )
    run_concurrently(
        store.spark,
        partial(rebuild_disposals, store, pieces),
        partial(rebuild_open_lots, store, pieces),
        partial(store.table(tables.LOSS_CANDIDATES).replace, loss_candidates),
        partial(rebuild_coin_summary, store),
    )
