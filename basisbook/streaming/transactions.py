"""Streaming jobs for transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from basisbook.functions.amounts import multiply_as_double, subtract, total
from basisbook.functions.frames import union_by_name
from basisbook.functions.text import currency_to_symbol
from basisbook.functions.times import to_calendar_date
from basisbook.operators.holdings import BALANCE_COLUMNS, is_held
from basisbook.operators.imports import (
    STREAM_JOB,
    get_added_rows,
    deduplicate_imports,
    classify_imports,
)
from basisbook.operators.legs import (
    POSITION_KEY,
    RECEIVED,
    SENT,
    explode_legs,
    on_side,
    signed_amount,
)
from basisbook.operators.prices import filter_usable_prices
from basisbook.operators.sessions import SESSION_GAP, compute_session_changes
from basisbook.sources import tables
from basisbook.sources.scratch import materialize
from basisbook.sources.store import Store, materialize_with_month_partitions
from basisbook.streaming.runner import for_each_batch, upsert_each_batch


def import_transactions(store: Store, imports: DataFrame) -> DataStreamWriter:
    """Validate incoming imports, record them in `import_log` and add accepted ones to `ledger`.

    For each key, the import with the earliest arrival time takes precedence, even if the stream
    delivers it late. It then replaces the row this stream wrote for that key. Other ledger rows and
    log entries from batch imports are never modified. The log is the stream's only state, and each
    micro-batch reads only the month partitions of its own transactions.
    """
    key = list(tables.LEDGER.key)
    is_from_stream = col("screened_by") == STREAM_JOB

    def import_batch(store: Store, batch: DataFrame, batch_id: int) -> None:
        ledger = store.table(tables.LEDGER)
        import_log = store.table(tables.IMPORT_LOG)
        batch, months = materialize_with_month_partitions(
            deduplicate_imports(batch), "date"
        )
        log = import_log.read(months)
        matched = union_by_name(
            *(log.join(batch, join_key, "left_semi") for join_key in (key, "import_id"))
        )
        matched = materialize(matched.dropDuplicates(["import_id"]))
        stream_log = matched.filter(is_from_stream)
        other_log = matched.filter(~is_from_stream)

        candidates = (
            union_by_name(batch.join(other_log, "import_id", "left_anti"), stream_log)
            .groupBy(*tables.LEDGER_IMPORTS.columns)
            .agg(F.sum("deliveries").alias("deliveries"))
        )
        existing = ledger.read(months).join(batch, key, "left_semi")
        immutable_keys = union_by_name(
            existing.join(get_added_rows(stream_log), key, "left_anti"),
            get_added_rows(other_log),
        )
        immutable_keys = immutable_keys.select(key).distinct()
        classified = materialize(
            classify_imports(candidates, immutable_keys, STREAM_JOB)
        )
        # Commit the log first so a replayed batch can identify the ledger rows this stream wrote.
        import_log.upsert(classified, batch=batch_id)
        ledger.upsert(get_added_rows(classified))

    store.table(tables.LEDGER).partition_adopted_files()
    store.table(tables.IMPORT_LOG).create()
    return for_each_batch(imports, store, tables.IMPORT_LOG.name, import_batch)


def track_holdings(store: Store, transactions: DataFrame) -> DataStreamWriter:
    """Maintain `live_holdings`. Closed positions are deleted, but their balances stay in state."""
    balances = (
        explode_legs(transactions)
        .groupBy(*POSITION_KEY)
        .agg(
            *[F.sum(signed_amount(name)).alias(name) for name in BALANCE_COLUMNS],
            count("*").alias("legs"),
            F.max("date").alias("last_activity"),
        )
    )
    return upsert_each_batch(
        balances, store, tables.LIVE_HOLDINGS, delete_where=~is_held()
    )


def track_daily_flows(store: Store, transactions: DataFrame) -> DataStreamWriter:
    """Maintain `daily_flows`, revaluing a day at its stored price whenever its flows change."""
    flows = (
        explode_legs(transactions)
        .groupBy(
            currency_to_symbol("coin").alias("symbol"),
            to_calendar_date("date").alias("date"),
        )
        .agg(
            count("*").alias("legs"),
            total(on_side(RECEIVED, "quantity")).alias("inflow"),
            total(on_side(SENT, "quantity")).alias("outflow"),
        )
    )

    def upsert_priced_flows(store: Store, batch: DataFrame, _: int) -> None:
        batch, months = materialize_with_month_partitions(batch, "date")
        prices = filter_usable_prices(store.read(tables.PRICE_HISTORY, months))
        priced = batch.join(prices, ["symbol", "date"], "left")
        net_value = multiply_as_double(subtract("inflow", "outflow"), "price")
        store.table(tables.DAILY_FLOWS).upsert(
            priced.withColumn("net_value", net_value)
        )

    store.table(tables.PRICE_HISTORY).partition_adopted_files()
    store.table(tables.DAILY_FLOWS).create()
    return for_each_batch(flows, store, tables.DAILY_FLOWS.name, upsert_priced_flows)


def track_sessions(store: Store, transactions: DataFrame) -> DataStreamWriter:
    """Maintain `trading_sessions`.

    Spark's session windows can neither emit updates to open sessions nor retract merged ones, so
    the table itself holds the state, and each version records its last committed batch ID.
    """

    def merge_batch(store: Store, batch: DataFrame, batch_id: int) -> None:
        sessions = store.table(tables.TRADING_SESSIONS)
        time_bounds = [
            col("date") + lit(offset) for offset in (-SESSION_GAP, SESSION_GAP)
        ]
        batch, months = materialize_with_month_partitions(batch, *time_bounds)
        changes = compute_session_changes(sessions.read(months), batch)
        sessions.upsert(changes, col("superseded"), batch_id, from_months=months)

    store.table(tables.TRADING_SESSIONS).create()
    return for_each_batch(
        transactions, store, tables.TRADING_SESSIONS.name, merge_batch
    )
