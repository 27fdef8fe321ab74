"""Restate stored daily positions for late-arriving and backdated transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, when

from basisbook.functions.amounts import cast_decimals_to_double, negate
from basisbook.functions.frames import (
    split_by_bloom_filter,
    union_by_name,
    prefiltered_anti_join,
)
from basisbook.functions.text import currency_to_symbol
from basisbook.functions.times import to_year_month
from basisbook.operators.calendar import (
    ReportingWindow,
    build_cumulative_spans,
    explode_spans_to_days,
)
from basisbook.operators.holdings import BALANCE_COLUMNS, get_daily_movements, is_held
from basisbook.operators.legs import POSITION_KEY
from basisbook.operators.prices import is_priced, filter_usable_prices
from basisbook.operators.valuation import ACCOUNT_DAY_KEY
from basisbook.sources.tables import PORTFOLIO

_OLD_BALANCE_COLUMNS = ("old_quantity", "old_cost_basis")


def compute_position_changes(
    ledger: DataFrame,
    new_transactions: DataFrame,
    prices: DataFrame,
    window: ReportingWindow,
) -> DataFrame:
    """Return the portfolio rows changed by `new_transactions`, which `ledger` already includes.

    Each row has its new `quantity`, `value` and `cost_basis` (null if the position was removed)
    and its `old_value` and `old_cost_basis` (null if the position is new). Only positions affected
    by a new transaction are recomputed, and old and new balances are compared exactly.
    """
    new_movements = get_daily_movements(new_transactions, window)
    # Bloom filter false positives have equal old and new balances, so they are filtered out below.
    history, _ = split_by_bloom_filter(
        get_daily_movements(ledger, window), new_movements, *POSITION_KEY
    )
    # Derive the old balance by subtracting the new movements from the new balance.
    deltas = union_by_name(
        history.withColumns({f"old_{name}": col(name) for name in BALANCE_COLUMNS}),
        new_movements.withColumns(
            {f"old_{name}": negate(name) for name in BALANCE_COLUMNS}
        ).drop(*BALANCE_COLUMNS),
    )
    spans = build_cumulative_spans(
        deltas, POSITION_KEY, [*BALANCE_COLUMNS, *_OLD_BALANCE_COLUMNS], window
    ).withColumns(
        {
            **{name: when(is_held(), col(name)) for name in BALANCE_COLUMNS},
            **{
                name: when(is_held(*_OLD_BALANCE_COLUMNS), col(name))
                for name in _OLD_BALANCE_COLUMNS
            },
            "symbol": currency_to_symbol("coin"),
        }
    )
    changed_spans = spans.filter(
        array(*BALANCE_COLUMNS) != array(*_OLD_BALANCE_COLUMNS)
    )
    daily_changes = explode_spans_to_days(
        cast_decimals_to_double(changed_spans),
        filter_usable_prices(prices),
        window,
        gather_by=["account_id"],
    )
    return daily_changes.filter(is_priced()).select(
        *PORTFOLIO.key,
        "quantity",
        (col("price") * col("quantity")).alias("value"),
        "cost_basis",
        (col("price") * col("old_quantity")).alias("old_value"),
        "old_cost_basis",
    )


def compute_restated_totals(changes: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Return the old and new totals for each account and day in `compute_position_changes` output.

    `portfolio` only supplies the unchanged rows, so it may be read before or after the changes
    are applied.
    """
    month = to_year_month("date")
    candidates, _ = split_by_bloom_filter(portfolio, changes, "account_id", month)
    unchanged = prefiltered_anti_join(
        candidates, changes, PORTFOLIO.key, [*POSITION_KEY, month]
    ).withColumns({"old_value": col("value"), "old_cost_basis": col("cost_basis")})
    return (
        union_by_name(changes.withColumn("changed", lit(True)), unchanged)
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(
            count("changed").alias("changed_positions"),
            F.sum("old_value").alias("old_value"),
            F.sum("value").alias("new_value"),
            F.sum("old_cost_basis").alias("old_cost_basis"),
            F.sum("cost_basis").alias("new_cost_basis"),
        )
        .filter(col("changed_positions") > 0)
    )
