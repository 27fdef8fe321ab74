"""Account holdings: overall, at a point in time, per day and per transaction.

A balance is the amount received minus the amount sent over the whole ledger. Transaction types,
fees and reported gains do not affect it, and coin names are matched exactly, without normalization.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from basisbook.functions.amounts import subtract, total
from basisbook.functions.text import is_coin, currency_to_symbol
from basisbook.functions.times import timestamp_lit
from basisbook.operators.calendar import ReportingWindow, build_cumulative_spans
from basisbook.operators.legs import (
    POSITION_KEY,
    RECEIVED,
    SENT,
    explode_legs,
    compute_movements,
    on_side,
)
from basisbook.operators.timeline import Timeline, max_of, sum_of

# Positions with a cost basis of at most this many dollars are dust and do not count as held.
MIN_COST_BASIS = 1

BALANCE_COLUMNS = ("quantity", "cost_basis")


def is_held(
    quantity_col: str = "quantity", cost_basis_col: str = "cost_basis"
) -> Column:
    """Return whether a net balance counts as a holding."""
    return (col(quantity_col) > 0) & (col(cost_basis_col) > MIN_COST_BASIS)


def filter_to_cutoff(ledger: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the transactions at or before the cutoff."""
    return ledger.filter(col("date") <= timestamp_lit(cutoff))


def compute_net_positions(ledger: DataFrame) -> DataFrame:
    """Compute received, sent and net totals and the reported gain per account and coin."""
    side_totals = [
        total(on_side(side, name)).alias(f"{side}_{name}")
        for side in (RECEIVED, SENT)
        for name in BALANCE_COLUMNS
    ]
    realized_return = total(on_side(SENT, "realized_return")).alias("realized_return")
    totals = (
        explode_legs(ledger).groupBy(*POSITION_KEY).agg(*side_totals, realized_return)
    )
    net_balances = {
        name: subtract(f"received_{name}", f"sent_{name}") for name in BALANCE_COLUMNS
    }
    return totals.withColumns(net_balances).withColumn("held", is_held())


def get_holdings_at(ledger: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the positions held at the cutoff, with their `symbol`, `quantity` and `cost_basis`."""
    sums = [F.sum(name).alias(name) for name in BALANCE_COLUMNS]
    balances = (
        compute_movements(filter_to_cutoff(ledger, cutoff))
        .groupBy(*POSITION_KEY)
        .agg(*sums)
    )
    return balances.filter(is_held()).withColumn("symbol", currency_to_symbol("coin"))


def get_held_symbols(ledger: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the distinct `account_id` and normalized `symbol` pairs held at the cutoff."""
    return get_holdings_at(ledger, cutoff).select("account_id", "symbol").distinct()


def get_daily_movements(ledger: DataFrame, window: ReportingWindow) -> DataFrame:
    """Return movements, each dated to the first day in the window whose cutoff includes it."""
    transactions = filter_to_cutoff(ledger, window.end)
    return compute_movements(
        transactions.withColumn("date", window.first_day_counting("date"))
    )


def build_balance_spans(ledger: DataFrame, window: ReportingWindow) -> DataFrame:
    """Build date spans of every position's balance at the window's cutoffs, held or not."""
    partition_cols = {
        "account_id": col("account_id"),
        "symbol": currency_to_symbol("coin"),
    }
    return build_cumulative_spans(
        get_daily_movements(ledger, window),
        POSITION_KEY,
        BALANCE_COLUMNS,
        window,
        **partition_cols,
    )


def build_held_spans(ledger: DataFrame, window: ReportingWindow) -> DataFrame:
    """Return the spans from `build_balance_spans` during which the position is held."""
    return build_balance_spans(ledger, window).filter(is_held())


def find_holding_periods(movements: DataFrame) -> DataFrame:
    """Find each run of consecutive movements that leave a coin held.

    `closed_at` is the timestamp of the transaction that ends the holding, or null if still open.
    """
    runs = _find_runs(
        movements, is_held(), peak_quantity=F.max(_when_in_run(col("quantity")))
    )
    return runs.withColumnsRenamed({"started_at": "opened_at", "ended_at": "closed_at"})


def find_negative_balance_periods(movements: DataFrame) -> DataFrame:
    """Find each run of consecutive movements that leave a coin's balance negative.

    Cash is excluded because purchases are commonly funded from outside the ledger.
    """
    min_balance = F.min(_when_in_run(struct("quantity", "date")))
    runs = _find_runs(
        movements.filter(is_coin("coin")), col("quantity") < 0, lowest=min_balance
    )
    return runs.select(
        *POSITION_KEY,
        "started_at",
        col("ended_at").alias("recovered_at"),
        "transactions",
        col("lowest.quantity").alias("lowest_balance"),
        col("lowest.date").alias("lowest_at"),
    )


def _when_in_run(value: Column) -> Column:
    return when(col("inside"), value)


def _find_runs(
    movements: DataFrame, condition: Column, **aggregates: Column
) -> DataFrame:
    """Find maximal runs in which the running balance satisfies `condition` (gaps and islands)."""
    gap_timestamp = when(~col("inside"), col("date"))
    timeline = (
        Timeline.of(movements, POSITION_KEY, ["date"])
        .so_far(**{name: sum_of(name) for name in BALANCE_COLUMNS})
        .with_columns(inside=condition)
        .before(last_outside=max_of(gap_timestamp))
    )

    def aggregate_runs(df: DataFrame) -> DataFrame:
        # Each `last_outside` group contains one run plus the row that ends it.
        return df.groupBy(*POSITION_KEY, "last_outside").agg(
            F.min(_when_in_run(col("date"))).alias("started_at"),
            F.max(gap_timestamp).alias("ended_at"),
            count_if("inside").alias("transactions"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )

    return (
        timeline.summarize(aggregate_runs)
        .filter(col("transactions") > 0)
        .drop("last_outside")
    )
