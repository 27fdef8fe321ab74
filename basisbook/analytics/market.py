"""Market index, coin betas and pairwise return correlations."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, product, struct

from basisbook.analytics.price_series import with_daily_returns
from basisbook.functions.amounts import to_double, safe_divide
from basisbook.functions.frames import force_repartition
from basisbook.functions.statistics import correlation, regression_slope
from basisbook.operators.prices import (
    TOP_COINS,
    get_largest_coins,
    get_largest_coin_per_symbol,
)
from basisbook.sources.scratch import materialize

INDEX_BASE_LEVEL = 100
MIN_OVERLAP_DAYS = 30


def compute_market_index(history: DataFrame) -> DataFrame:
    """Compute daily growth, weighted by previous-day market cap, and the chain-linked index level."""
    # An unpartitioned window is safe here because there is only one row per day.
    index_level = INDEX_BASE_LEVEL * product("growth").over(Window.orderBy("date"))
    return _aggregate_market_by_day(history).select(
        "date",
        "members",
        "growth",
        index_level.alias("index_level"),
        "top_symbol",
        "dominance",
    )


def compute_coin_betas(
    history: DataFrame, min_days: int = MIN_OVERLAP_DAYS
) -> DataFrame:
    """Regress each symbol's daily return on that of `compute_market_index`, by least squares."""
    # One row per day, so it is small enough to broadcast.
    market_returns = _aggregate_market_by_day(history).select(
        "date", (col("growth") - 1).alias("market")
    )
    coin_returns = with_daily_returns(history).select(
        "symbol", "date", col("simple_return").alias("own")
    )
    beta = regression_slope("own", "market")
    return (
        coin_returns.dropna()
        .join(broadcast(market_returns), "date")
        .groupBy("symbol")
        .agg(
            count("*").alias("day_count"),
            beta.alias("beta"),
            (avg("own") - beta * avg("market")).alias("alpha"),
            F.pow(correlation("own", "market"), 2).alias("r_squared"),
        )
        .filter(col("day_count") >= min_days)
    )


def compute_coin_correlations(
    history: DataFrame,
    snapshot: DataFrame,
    last_day: date,
    lookback_days: int = 365,
    top_n: int = TOP_COINS,
    min_days: int = MIN_OVERLAP_DAYS,
) -> DataFrame:
    """Compute pairwise correlations of daily log returns for the `top_n` largest symbols.

    Every pair is needed, but the self-join is bounded by `top_n` and `lookback_days` rather than
    by the input size.
    """
    top_symbols = get_largest_coins(
        get_largest_coin_per_symbol(snapshot), top_n
    ).select("symbol")
    recent_history = history.filter(
        col("date").between(last_day - timedelta(days=lookback_days), last_day)
    )
    returns = materialize(
        with_daily_returns(
            recent_history.join(broadcast(top_symbols), "symbol", "left_semi")
        )
        .select("symbol", "date", "log_return")
        .dropna()
    )
    returns_a = returns.toDF("symbol_a", "date", "a")
    returns_b = returns.toDF("symbol_b", "date", "b")
    return (
        force_repartition(returns_a, "symbol_a")
        .join(returns_b, "date")
        .filter(col("symbol_a") < col("symbol_b"))
        .groupBy("symbol_a", "symbol_b")
        .agg(count("*").alias("day_count"), correlation("a", "b").alias("correlation"))
        .filter(col("day_count") >= min_days)
    )


def _aggregate_market_by_day(history: DataFrame) -> DataFrame:
    weight = to_double("earlier_market_cap")
    top_constituent = F.min(struct(-col("earlier_market_cap"), "symbol"))
    return (
        with_daily_returns(history)
        .filter(col("earlier_market_cap") > 0)
        .groupBy("date")
        .agg(
            count("*").alias("members"),
            (
                F.sum(weight * safe_divide("price", "earlier_price")) / F.sum(weight)
            ).alias("growth"),
            top_constituent["symbol"].alias("top_symbol"),
            (F.max(weight) / F.sum(weight)).alias("dominance"),
        )
    )
