"""Command-line interface: `python -m basisbook COMMAND ...`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from basisbook.operators.calendar import ReportingWindow
from basisbook.plans import ledger, market, models, portfolio, setup, tax, tracker
from basisbook.queries.catalog import discover_queries
from basisbook.queries.inputs import (
    AS_OF_CONF,
    DEFAULT_WINDOW_DAYS,
    TODAY_CONF,
    WINDOW_DAYS_CONF,
)
from basisbook.session import build_session
from basisbook.sources import tables
from basisbook.sources.store import Store
from basisbook.sources.streams import watch_folder
from basisbook.streaming import prices, transactions
from basisbook.streaming.runner import run_continuously, run_until_caught_up

# Maps each stream name to its jobs and the input tables passed to them after the store argument.
STREAMS = {
    "imports": ([transactions.import_transactions], [tables.LEDGER_IMPORTS]),
    "holdings": ([transactions.track_holdings], [tables.LEDGER]),
    "flows": ([transactions.track_daily_flows], [tables.LEDGER]),
    "sessions": ([transactions.track_sessions], [tables.LEDGER]),
    "history": (
        [prices.track_price_history, prices.track_failed_charts],
        [tables.CHART_RESPONSES],
    ),
    "quotes": ([prices.track_latest_quotes], [tables.MARKET_RESPONSES]),
    "alerts": ([prices.track_price_alerts], [tables.MARKET_RESPONSES]),
    "candles": ([prices.track_hourly_candles], [tables.MARKET_RESPONSES]),
    "trades": ([prices.track_trade_values], [tables.LEDGER, tables.MARKET_RESPONSES]),
}

CommandHandler = Callable[[Store, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if `spark` is not provided."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("basisbook").setLevel(logging.INFO)
    spark = spark or build_session(
        f"basisbook {options.command}", dict(options.conf or ())
    )
    options.handler(Store(spark, options.store), options)


def _cmd_init(store: Store, options: argparse.Namespace) -> None:
    """Create the missing tables of a store."""
    if options.adopt:
        setup.adopt_base_tables(store, Store(store.spark, options.adopt))
    setup.init_store(store)


def _cmd_import(store: Store, options: argparse.Namespace) -> None:
    """Add landed transactions to the ledger."""
    ledger.import_ledger(
        store, _open_landing_store(store, options).read(tables.LEDGER_IMPORTS)
    )


def _cmd_refresh(store: Store, options: argparse.Namespace) -> None:
    """Load the landed catalogue, market polls and charts."""
    market.refresh_market(
        store,
        market.MarketInputs.read(_open_landing_store(store, options)),
        options.run_id,
    )


def _cmd_archive(store: Store, options: argparse.Namespace) -> None:
    """Add every record of the landed market polls to the quote archive."""
    market.archive_quotes(
        store, _open_landing_store(store, options).read(tables.MARKET_RESPONSES)
    )


def _cmd_build(store: Store, options: argparse.Namespace) -> None:
    """Rebuild the daily positions and update the daily totals."""
    portfolio.build_portfolio(store, _build_reporting_window(options), options.run_id)


def _cmd_totals(store: Store, options: argparse.Namespace) -> None:
    """Update the daily totals from the positions as they are stored."""
    portfolio.upsert_totals(store)


def _cmd_run(store: Store, options: argparse.Namespace) -> None:
    """Do init, refresh and build in one go."""
    inputs = market.MarketInputs.read(_open_landing_store(store, options))
    tracker.refresh_and_revalue(
        store, inputs, _build_reporting_window(options), options.run_id
    )


def _cmd_restate(store: Store, options: argparse.Namespace) -> None:
    """Import transactions, patch the built positions, and report the restated days."""
    imports = _open_landing_store(store, options).read(tables.LEDGER_IMPORTS)
    _write_or_show(
        portfolio.restate_after_imports(
            store, imports, _build_reporting_window(options)
        ),
        options,
    )


def _cmd_value_requests(store: Store, options: argparse.Namespace) -> None:
    """Replace the positions by those at the landed valuation requests."""
    requests = _open_landing_store(store, options).read(tables.VALUATION_REQUESTS)
    portfolio.rebuild_requested_positions(
        store, requests, _build_reporting_window(options).today
    )


def _cmd_tax(store: Store, options: argparse.Namespace) -> None:
    """Rebuild the tax tables; with --output, also export the yearly capital gains."""
    tax.rebuild_tax_tables(store, options.at)
    if options.output:
        tax.export_capital_gains(store.read(tables.DISPOSALS), options.output)


def _cmd_amend(store: Store, options: argparse.Namespace) -> None:
    """Import transactions, bring the tax tables up to date, and report the years to amend."""
    imports = _open_landing_store(store, options).read(tables.LEDGER_IMPORTS)
    _write_or_show(
        tax.amend_tax_reports(store, imports, options.at, options.run_id), options
    )


def _cmd_close(store: Store, options: argparse.Namespace) -> None:
    """Keep the lots held at the close of each tax year, and report each year's cost and value."""
    _write_or_show(tax.close_tax_years(store, options.at, options.today), options)


def _cmd_evaluate(store: Store, options: argparse.Namespace) -> None:
    """Score the models on held-out data, and keep the scores."""
    _write_or_show(models.evaluate_models(store, options.at.date()), options)


def _cmd_query(store: Store, options: argparse.Namespace) -> None:
    """Run a query, without changing the store."""
    store.spark.conf.set(AS_OF_CONF, options.at.isoformat())
    store.spark.conf.set(TODAY_CONF, options.today.isoformat())
    store.spark.conf.set(WINDOW_DAYS_CONF, options.days)
    location = options.store
    if options.inputs:
        location = _branch_existing_tables(store, tables.BASE_TABLES).folder.uri
        _branch_existing_tables(
            _open_landing_store(store, options), tables.LANDING_TABLES, location
        )
    _write_or_show(discover_queries()[options.name](store.spark, location), options)


def _cmd_stream(store: Store, options: argparse.Namespace) -> None:
    """Keep a table current from the Parquet files that arrive in INPUTS/<table>/."""
    jobs, specs = STREAMS[options.name]
    sources = [
        watch_folder(
            store.spark, spec, f"{options.inputs}/{spec.name}", options.files_per_batch
        )
        for spec in specs
    ]
    writers = [job(store, *sources) for job in jobs]
    if options.every:
        run_continuously(store.spark, options.every, *writers)
    else:
        run_until_caught_up(*writers)


def _branch_existing_tables(
    source: Store, specs: Sequence[tables.TableSpec], location: str | None = None
) -> Store:
    return source.branch(
        [spec for spec in specs if source.table(spec).version()], location
    )


def _open_landing_store(store: Store, options: argparse.Namespace) -> Store:
    return Store(store.spark, options.inputs)


def _build_reporting_window(options: argparse.Namespace) -> ReportingWindow:
    return ReportingWindow(options.at, options.days, options.today)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.format(options.format).option("header", True).save(options.output)
    else:
        df.show(truncate=False)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _parse_utc_date(text: str) -> date:
    return _parse_utc_timestamp(text).date()


_OPTIONS = {
    "--store": {"required": True, "help": "location of the store"},
    "--conf": {
        "type": _parse_key_value,
        "action": "append",
        "help": "a Spark setting, as KEY=VALUE",
    },
    "--adopt": {
        "help": "folder of <table>.parquet files to start from; they stay where they are"
    },
    "--inputs": {"required": True, "help": "folder in which the inputs have landed"},
    "--at": {
        "type": _parse_utc_timestamp,
        "default": "now",
        "help": "reporting instant (default: now)",
    },
    "--days": {
        "type": int,
        "default": DEFAULT_WINDOW_DAYS,
        "help": "number of daily cutoffs",
    },
    "--today": {
        "type": _parse_utc_date,
        "default": "now",
        "help": "day of the snapshot (default: now)",
    },
    "--run-id": {"help": "name under which a stopped run can be resumed"},
    "--output": {"help": "new folder for the result (default: print its first rows)"},
    "--format": {"choices": ["parquet", "csv", "json"], "default": "parquet"},
    "--files-per-batch": {"type": int, "help": "most files to take in at once"},
    "--every": {
        "help": "keep running, at an interval such as '1 minute' (default: catch up once)"
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="basisbook", description="Portfolio tracking on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: CommandHandler, *flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for flag in ("--store", *flags, "--conf"):
            subparser.add_argument(flag, **_OPTIONS[flag])
        return subparser

    window_flags = ("--at", "--days", "--today")
    output_flags = ("--output", "--format")
    add_command("init", _cmd_init, "--adopt")
    add_command("import", _cmd_import, "--inputs")
    add_command("refresh", _cmd_refresh, "--inputs", "--run-id")
    add_command("archive", _cmd_archive, "--inputs")
    add_command("build", _cmd_build, *window_flags, "--run-id")
    add_command("totals", _cmd_totals)
    add_command("run", _cmd_run, "--inputs", *window_flags, "--run-id")
    add_command("restate", _cmd_restate, "--inputs", *window_flags, *output_flags)
    add_command("value-requests", _cmd_value_requests, "--inputs", *window_flags)
    add_command("tax", _cmd_tax, "--at", "--output")
    add_command("amend", _cmd_amend, "--inputs", "--at", "--run-id", *output_flags)
    add_command("close", _cmd_close, "--at", "--today", *output_flags)
    add_command("evaluate", _cmd_evaluate, "--at", *output_flags)
    query_parser = add_command("query", _cmd_query, *window_flags, *output_flags)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of %(choices)s"
    )
    query_parser.add_argument(
        "--inputs", help="folder of landed inputs, for the queries that read them"
    )
    stream_parser = add_command(
        "stream", _cmd_stream, "--inputs", "--files-per-batch", "--every"
    )
    stream_parser.add_argument("name", choices=STREAMS)
    return parser
