"""Portfolio return and risk metrics."""

import math
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    greatest,
    lag,
    least,
    lit,
    max_by,
    nvl2,
    product,
    sort_array,
    stddev_samp,
    when,
)

from basisbook.analytics.price_series import with_daily_returns
from basisbook.functions.amounts import to_double, coalesce_zero, subtract
from basisbook.functions.frames import union_by_name
from basisbook.functions.statistics import regression_slope
from basisbook.functions.times import truncate_to_month
from basisbook.operators.calendar import ReportingWindow, explode_spans_to_days
from basisbook.operators.holdings import build_balance_spans, is_held
from basisbook.operators.legs import POSITION_KEY
from basisbook.operators.prices import filter_usable_prices
from basisbook.operators.valuation import ACCOUNT_DAY_KEY


def compute_daily_position_changes(
    ledger: DataFrame, prices: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Return each position's daily `quantity` and `price`, with their values at the previous cutoff.

    Quantity is null when the position is not held, and price is null when it is not usable. Emits a
    row for each day after the window's first if the position is held on that day or the day before.
    """
    held_quantity = when(is_held(), col("quantity"))
    previous_span_quantity = lag(held_quantity).over(
        Window.partitionBy(*POSITION_KEY).orderBy("first_date")
    )
    spans = (
        build_balance_spans(ledger, window)
        .withColumns({"quantity": held_quantity, "opening": previous_span_quantity})
        .filter(coalesce("quantity", "opening").isNotNull())
        .select(
            "account_id",
            "symbol",
            "first_date",
            nvl2("quantity", "last_date", "first_date").alias("last_date"),
            to_double("quantity").alias("quantity"),
            to_double("opening").alias("opening"),
            to_double(subtract("quantity", "opening")).alias("step"),
        )
    )
    is_span_start = col("date") == col("first_date")
    previous_quantity = when(is_span_start, col("opening")).otherwise(col("quantity"))
    return (
        explode_spans_to_days(
            spans, _pair_with_previous_price(filter_usable_prices(prices)), window
        )
        .filter(col("date") > window.first_day)
        .select(
            *ACCOUNT_DAY_KEY,
            "quantity",
            "price",
            previous_quantity.alias("earlier_quantity"),
            "earlier_price",
            when(is_span_start, col("step")).otherwise(0.0).alias("quantity_change"),
        )
    )


def compute_monthly_value_attribution(position_changes: DataFrame) -> DataFrame:
    """Decompose each month's change in value into a price effect and a holdings effect.

    A position that enters or leaves the portfolio counts as a change in holdings, even if only
    the availability of its price changed.
    """
    value = col("quantity") * col("price")
    previous_value = col("earlier_quantity") * col("earlier_price")
    has_both_values = value.isNotNull() & previous_value.isNotNull()
    price_effect = col("earlier_quantity") * (col("price") - col("earlier_price"))
    holdings_effect = when(
        has_both_values, col("quantity_change") * col("price")
    ).otherwise(coalesce_zero(value) - coalesce_zero(previous_value))
    return (
        position_changes.filter(value.isNotNull() | previous_value.isNotNull())
        .groupBy("account_id", truncate_to_month("date").alias("month_start"))
        .agg(
            F.sum(when(has_both_values, price_effect).otherwise(0.0)).alias(
                "price_effect"
            ),
            F.sum(holdings_effect).alias("holdings_effect"),
        )
    )


def compute_daily_growth_factors(position_changes: DataFrame) -> DataFrame:
    """Compute the growth `factor` of the previous day's holdings, per account and day.

    The factor reflects price changes only, so deposits and withdrawals have no effect.
    """
    previous_quantity = col("earlier_quantity")
    growth_factor = F.sum(previous_quantity * col("price")) / F.sum(
        previous_quantity * col("earlier_price")
    )
    priced_positions = position_changes.dropna(
        subset=["earlier_quantity", "earlier_price", "price"]
    )
    return priced_positions.groupBy(*ACCOUNT_DAY_KEY).agg(growth_factor.alias("factor"))


def compute_return_and_drawdown(growth_factors: DataFrame) -> DataFrame:
    """Compute time-weighted return, daily volatility and maximum drawdown per account."""
    cumulative_window = Window.partitionBy("account_id").orderBy("date")
    return (
        growth_factors.withColumn("level", product("factor").over(cumulative_window))
        .withColumn("peak", greatest(F.max("level").over(cumulative_window), lit(1.0)))
        .groupBy("account_id")
        .agg(
            count("*").alias("return_days"),
            (max_by("level", "date") - 1).alias("total_return"),
            stddev_samp("factor").alias("volatility"),
            F.max(1 - col("level") / col("peak")).alias("max_drawdown"),
        )
    )


def compare_returns_to_market(
    growth_factors: DataFrame, market_index: DataFrame
) -> DataFrame:
    """Benchmark each account's returns against the market index over their common dates.

    Expects the outputs of `compute_daily_growth_factors` and `compute_market_index`.
    """
    # The index has one row per day, so it is small enough to broadcast.
    factors_with_market = growth_factors.join(
        broadcast(market_index.select("date", "growth")), "date"
    )
    return factors_with_market.groupBy("account_id").agg(
        count("*").alias("return_days"),
        (product("factor") - 1).alias("total_return"),
        (product("growth") - 1).alias("market_return"),
        regression_slope("factor", "growth").alias("beta"),
        stddev_samp(col("factor") - col("growth")).alias("tracking_error"),
    )


def value_at_risk(
    positions: DataFrame,
    history: DataFrame,
    window: ReportingWindow,
    tail_probability: Fraction = Fraction(5, 100),
) -> DataFrame:
    """Compute one-day value at risk and expected shortfall per account from valued positions.

    Uses historical simulation: the scenarios are the daily returns over `window.days` days, ending
    the day before the window's last. A missing return is treated as zero in that scenario.
    """
    scenario_window = ReportingWindow.ending(
        window.end - timedelta(days=1), window.days
    )
    returns = with_daily_returns(history).select("symbol", "date", "simple_return")
    spans = positions.select(
        "account_id",
        "symbol",
        "value",
        lit(scenario_window.first_day).alias("first_date"),
        lit(scenario_window.last_day).alias("last_date"),
    )
    scenario_pnl = (
        explode_spans_to_days(spans, returns, scenario_window, keep_unlisted=True)
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(
            F.sum("value").alias("value"),
            F.sum(col("value") * coalesce_zero("simple_return")).alias("result"),
        )
    )
    tail_days = math.ceil(tail_probability * scenario_window.days)
    tail_pnl = F.slice(sort_array(collect_list("result")), 1, tail_days)
    tail_pnl_sum = aggregate(tail_pnl, lit(0.0), lambda acc, pnl: acc + pnl)
    return scenario_pnl.groupBy("account_id").agg(
        F.max("value").alias("value"),
        _as_loss(array_max(tail_pnl)).alias("value_at_risk"),
        _as_loss(least(tail_pnl_sum / tail_days, array_max(tail_pnl))).alias(
            "expected_shortfall"
        ),
    )


def _as_loss(pnl: Column) -> Column:
    """Negate P&L to express it as a loss, without producing negative zero."""
    return 0.0 - pnl


def _pair_with_previous_price(usable_prices: DataFrame) -> DataFrame:
    """Return `price` and the previous day's `earlier_price` per symbol and date where either exists."""
    lagged_prices = usable_prices.select(
        "symbol", date_add("date", 1).alias("date"), col("price").alias("earlier_price")
    )
    price_aggs = [F.max(name).alias(name) for name in ("price", "earlier_price")]
    return (
        union_by_name(usable_prices, lagged_prices)
        .groupBy("symbol", "date")
        .agg(*price_aggs)
    )
