"""Daily price lookups by symbol."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
)

from basisbook.functions.amounts import AMOUNT_TYPE, to_double, safe_divide
from basisbook.functions.frames import lookup_join
from basisbook.functions.times import to_calendar_date
from basisbook.operators.calendar import ReportingWindow
from basisbook.sources.tables import LEDGER

# The market feed's page size, which also sets the size of the snapshot and the market ranking.
TOP_COINS = 250


def is_priced(price_column: str = "price") -> Column:
    """Check that a price is positive; the feed sends 0 for missing prices."""
    return col(price_column) > 0


def ohlc_aggs(price_column: str, time_column: str) -> list[Column]:
    """Return aggregate expressions for a period's open, high, low and close prices."""
    return [
        min_by(price_column, time_column).alias("open_price"),
        F.max(price_column).alias("high_price"),
        F.min(price_column).alias("low_price"),
        max_by(price_column, time_column).alias("close_price"),
    ]


def get_largest_coins(coins: DataFrame, limit: int | None = TOP_COINS) -> DataFrame:
    """Return the top `limit` rows by market cap, or all rows if `limit` is None."""
    return (
        coins if limit is None else coins.orderBy(_market_cap_sort_key()).limit(limit)
    )


def get_largest_coin_per_symbol(snapshot: DataFrame) -> DataFrame:
    """Return the coin with the largest market cap for each symbol.

    `namesakes` counts the other coins that share the symbol.
    """
    coin = struct("id", "current_price", "market_cap")
    return (
        snapshot.filter(col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            min_by(coin, _market_cap_sort_key()).alias("coin"),
            (count("*") - 1).alias("namesakes"),
        )
        .select("symbol", "coin.*", "namesakes")
    )


def rank_by_market_cap(snapshot: DataFrame, limit: int = TOP_COINS) -> DataFrame:
    """Rank each symbol's largest coin by market cap and return the top `limit`.

    `place` is the rank. `market_share` is relative to the total before the limit is applied.
    """
    largest_per_symbol = get_largest_coin_per_symbol(snapshot)
    total_market_cap = largest_per_symbol.select(
        F.sum(col("market_cap").cast("decimal(38,0)"))
    ).scalar()
    return get_largest_coins(largest_per_symbol, limit).select(
        "symbol",
        row_number().over(Window.orderBy(_market_cap_sort_key())).alias("place"),
        "id",
        "current_price",
        "market_cap",
        "namesakes",
        safe_divide("market_cap", total_market_cap).alias("market_share"),
    )


def get_current_prices(snapshot: DataFrame) -> DataFrame:
    """Return the snapshot `price` for each `symbol`, including unusable prices."""
    return get_largest_coin_per_symbol(snapshot).select(
        "symbol", col("current_price").alias("price")
    )


def get_daily_prices(history: DataFrame, snapshot: DataFrame, today: date) -> DataFrame:
    """Return prices by `symbol` and `date`: today's from the snapshot only, the rest from history."""
    # Unlike `!=`, this lets Spark prune the history scan when the result is filtered to today.
    is_not_today = (col("date") < today) | (col("date") > today)
    historical_prices = history.filter(is_not_today).select("symbol", "date", "price")
    return historical_prices.unionByName(
        get_current_prices(snapshot).withColumn("date", lit(today))
    )


def filter_usable_prices(prices: DataFrame) -> DataFrame:
    """Filter `get_daily_prices` output to positive prices and cast them to double."""
    return prices.filter(is_priced()).select(
        "symbol", "date", to_double("price").alias("price")
    )


def with_daily_price(df: DataFrame, prices: DataFrame, how: str = "inner") -> DataFrame:
    """Add `price` to ledger rows by joining on `symbol` and the calendar day of `date`."""
    prices_by_day = prices.select("symbol", col("date").alias("day"), "price")
    with_day = df.withColumn("day", to_calendar_date("date"))
    return lookup_join(
        with_day, prices_by_day, ["symbol", "day"], how, spread_by=LEDGER.key
    ).drop("day")


def forward_fill_prices(prices: DataFrame, window: ReportingWindow) -> DataFrame:
    """Forward-fill usable prices over gaps in the reporting window, adding `price_age` in days."""
    next_date = lead("date").over(Window.partitionBy("symbol").orderBy("date"))
    price_spans = filter_usable_prices(prices).withColumns(
        {
            "first_date": greatest("date", lit(window.first_day)),
            "last_date": least(date_sub(next_date, 1), lit(window.last_day)),
        }
    )
    filled = price_spans.filter(col("first_date") <= col("last_date")).withColumn(
        "day", explode(sequence("first_date", "last_date"))
    )
    return filled.select(
        "symbol",
        col("day").alias("date"),
        "price",
        datediff("day", "date").alias("price_age"),
    )


def _market_cap_sort_key() -> Column:
    """Return an ascending sort key: largest market cap first, nulls last, ties broken by id."""
    market_cap = col("market_cap")
    return struct(market_cap.isNull(), -market_cap.cast(AMOUNT_TYPE), "id")
