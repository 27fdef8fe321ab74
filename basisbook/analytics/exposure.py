"""Concentration within portfolios, and coin exposure across all accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, least, struct

from basisbook.functions.amounts import (
    multiply_as_double,
    safe_divide,
    round_significant,
)
from basisbook.functions.frames import top_n_per_key
from basisbook.operators.calendar import ReportingWindow, sum_overlapping_spans
from basisbook.operators.holdings import BALANCE_COLUMNS, build_held_spans
from basisbook.operators.prices import is_priced, filter_usable_prices
from basisbook.operators.valuation import ACCOUNT_DAY_KEY, value_spans_daily
from basisbook.sources.scratch import materialize

_POSITION_KEYS = ("account_id", "symbol")


def compute_portfolio_concentration(
    ledger: DataFrame, prices: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Compute the top symbol by value, its weight and the Herfindahl index per account and day."""
    spans = sum_overlapping_spans(
        build_held_spans(ledger, window), _POSITION_KEYS, ["quantity"], window
    )
    value = col("value")
    top_weight = F.max(value) / F.sum(value)
    herfindahl_index = F.sum(value * value) / (F.sum(value) * F.sum(value))
    return (
        value_spans_daily(
            spans, filter_usable_prices(prices), window, gather_by=["account_id"]
        )
        .groupBy(*ACCOUNT_DAY_KEY, "month")
        .agg(
            count("*").alias("symbols"),
            F.sum(value).alias("value"),
            F.min(struct(-round_significant(value), "symbol"))["symbol"].alias(
                "top_symbol"
            ),
            top_weight.alias("top_weight"),
            # With equal weights the index equals the top weight; cap it so rounding cannot exceed that.
            least(herfindahl_index, top_weight).alias("concentration"),
        )
        .drop("month")
    )


def compute_daily_coin_exposure(
    ledger: DataFrame, prices: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Compute holder count, total holdings and share of total value per symbol and day.

    Spans are aggregated across accounts first, which avoids creating a row per account and day.
    """
    account_spans = sum_overlapping_spans(
        build_held_spans(ledger, window), _POSITION_KEYS, BALANCE_COLUMNS, window
    )
    symbol_spans = sum_overlapping_spans(
        account_spans, ["symbol"], BALANCE_COLUMNS, window
    )
    # Each symbol now has at most one span per day, regardless of how many accounts hold it.
    daily_values = value_spans_daily(
        symbol_spans, filter_usable_prices(prices), window, spread_by=[]
    )
    exposure = materialize(
        daily_values.select(
            "symbol",
            "date",
            col("members").alias("holders"),
            "quantity",
            "value",
            "cost_basis",
        )
    )
    # One row per day of the window, so it is small enough to broadcast.
    daily_totals = broadcast(
        exposure.groupBy("date").agg(F.sum("value").alias("all_value"))
    )
    return exposure.join(daily_totals, "date").select(
        *exposure.columns, safe_divide("value", "all_value").alias("value_share")
    )


def get_top_holders(
    holdings: DataFrame, symbol_prices: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` largest holders of each priced symbol, with their share of total quantity."""
    positions = materialize(
        holdings.groupBy(*_POSITION_KEYS).agg(F.sum("quantity").alias("quantity"))
    )
    symbol_totals = positions.groupBy("symbol").agg(
        count("*").alias("holders"), F.sum("quantity").alias("all_quantity")
    )
    top_holders = top_n_per_key(
        positions, ["symbol"], [desc("quantity"), "account_id"], top_n
    )
    return (
        top_holders.join(symbol_totals, "symbol")
        .join(symbol_prices.filter(is_priced()), "symbol")
        .select(
            "symbol",
            "place",
            "account_id",
            "quantity",
            multiply_as_double("price", "quantity").alias("value"),
            "holders",
            safe_divide("quantity", "all_quantity").alias("share"),
        )
    )
