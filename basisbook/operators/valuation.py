"""Value holdings at market prices.

A holding with no valid price on a given day is excluded from that day, along with its cost basis.
Prices are not forward-filled, except by `compute_forward_filled_totals`.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from basisbook.functions.amounts import (
    cast_decimals_to_double,
    to_double,
    coalesce_zero,
    multiply_as_double,
)
from basisbook.functions.frames import lookup_join
from basisbook.functions.text import currency_to_symbol
from basisbook.operators.calendar import (
    ReportingWindow,
    explode_spans_to_days,
    sum_days_by_month,
)
from basisbook.operators.holdings import (
    build_held_spans,
    get_holdings_at,
    compute_net_positions,
)
from basisbook.operators.legs import FEE, POSITION_KEY, RECEIVED, SENT, explode_legs
from basisbook.operators.prices import (
    get_current_prices,
    is_priced,
    forward_fill_prices,
    filter_usable_prices,
    with_daily_price,
)

ACCOUNT_DAY_KEY = ("account_id", "date")


def get_prices_on(prices: DataFrame, as_of: datetime) -> DataFrame:
    """Return each `symbol`'s `price` on the date of `as_of`, given `get_daily_prices` output."""
    return prices.filter(col("date") == as_of.date()).drop("date")


def with_value(positions: DataFrame, symbol_prices: DataFrame) -> DataFrame:
    """Add `price` and `value` to positions, dropping those whose `symbol` has no valid price."""
    priced = lookup_join(positions, symbol_prices.filter(is_priced()), ["symbol"])
    return priced.withColumn("value", multiply_as_double("price", "quantity"))


def value_portfolio_as_of(
    ledger: DataFrame, prices: DataFrame, cutoff: datetime
) -> DataFrame:
    """Value the positions held at the cutoff using that day's prices from `get_daily_prices`."""
    return with_value(get_holdings_at(ledger, cutoff), get_prices_on(prices, cutoff))


def value_spans_daily(
    spans: DataFrame,
    usable_prices: DataFrame,
    window: ReportingWindow,
    spread_by: Sequence[str] = ("account_id",),
    gather_by: Sequence[str] = (),
    join_by_month: bool = False,
) -> DataFrame:
    """Explode spans into daily rows with `price` and `value`, dropping days with no valid price."""
    daily_positions = explode_spans_to_days(
        cast_decimals_to_double(spans),
        usable_prices,
        window,
        spread_by=spread_by,
        gather_by=gather_by,
        join_by_month=join_by_month,
    )
    return daily_positions.filter(is_priced()).withColumn(
        "value", col("price") * col("quantity")
    )


def build_daily_portfolio(
    ledger: DataFrame, prices: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Value every account's positions at each cutoff in a single pass over the ledger."""
    spans = build_held_spans(ledger, window)
    usable_prices = filter_usable_prices(prices)
    daily_positions = value_spans_daily(
        spans, usable_prices, window, gather_by=["account_id"], join_by_month=True
    )
    return daily_positions.select(
        *ACCOUNT_DAY_KEY, "coin", "quantity", "value", "cost_basis"
    )


def compute_daily_totals(portfolio: DataFrame, by_month: bool = False) -> DataFrame:
    """Aggregate position count, `value` and `cost_basis` per account and day with any position.

    `by_month` returns the same rows, but shuffles one row per account and month, keeping its days
    colocated. Totals that repeat from day to day then compress well in shuffles and files.
    """
    if by_month:
        amount_columns = {name: col(name) for name in ("value", "cost_basis")}
        return sum_days_by_month(
            portfolio, ["account_id"], positions=lit(1), **amount_columns
        )
    return portfolio.groupBy(*ACCOUNT_DAY_KEY).agg(
        count("*").alias("positions"),
        F.sum("value").alias("value"),
        F.sum("cost_basis").alias("cost_basis"),
    )


def compute_forward_filled_totals(
    ledger: DataFrame, prices: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Compute daily totals, forward-filling missing prices with the last known price."""
    spans = build_held_spans(ledger, window)
    daily_positions = value_spans_daily(
        spans, forward_fill_prices(prices, window), window, gather_by=["account_id"]
    )
    totals = daily_positions.groupBy(*ACCOUNT_DAY_KEY, "month").agg(
        count("*").alias("positions"),
        count_if(col("price_age") > 0).alias("stale_positions"),
        F.max("price_age").alias("oldest_price_days"),
        F.sum("value").alias("value"),
        F.sum("cost_basis").alias("cost_basis"),
    )
    return totals.drop("month")


def find_unpriced_positions(
    ledger: DataFrame, prices: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Summarize the unpriced holdings that `build_daily_portfolio` excludes, by `reason`."""
    price_states = prices.select(
        "symbol", "date", lit(True).alias("listed"), is_priced().alias("priced")
    )
    spans = cast_decimals_to_double(build_held_spans(ledger, window))
    reason = (
        when(col("listed").isNull(), "no_row")
        .when(col("priced").isNull(), "null_price")
        .when(~col("priced"), "not_positive")
    )
    return (
        explode_spans_to_days(spans, price_states, window, keep_unlisted=True)
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .groupBy(*POSITION_KEY, "reason")
        .agg(
            count("*").alias("day_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.max("cost_basis").alias("max_cost_basis"),
        )
    )


def value_legs(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """Value every leg, including fees, at the price on its date, or at 0 if there is no price."""
    all_legs = explode_legs(ledger, (RECEIVED, SENT, FEE)).withColumn(
        "symbol", currency_to_symbol("coin")
    )
    priced = with_daily_price(all_legs, prices, "left")
    value = coalesce_zero(multiply_as_double("price", "quantity")).alias("value")
    return priced.select(
        "account_id", "date", "leg", "coin", "quantity", "price", value
    )


def coin_summary(ledger: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Summarize purchases, sales, holdings and returns to date per account and transacted coin."""
    positions = compute_net_positions(ledger).withColumn(
        "symbol", currency_to_symbol("coin")
    )
    value = coalesce_zero(multiply_as_double("price", "quantity"))
    return lookup_join(
        positions, get_current_prices(snapshot), ["symbol"], "left"
    ).select(
        *POSITION_KEY,
        "price",
        col("received_quantity").alias("quantity_bought"),
        col("sent_quantity").alias("quantity_sold"),
        col("quantity").alias("current_quantity"),
        col("received_cost_basis").alias("cost_basis_bought"),
        col("sent_cost_basis").alias("cost_basis_sold"),
        col("cost_basis").alias("current_cost_basis"),
        value.alias("value"),
        (value - to_double("cost_basis")).alias("unrealized_return"),
        "realized_return",
    )
