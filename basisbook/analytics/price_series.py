"""Time series statistics over each symbol's price history.

A symbol has at most one row per day, so every window partition is bounded by the number of days.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    date_add,
    date_sub,
    datediff,
    first,
    floor,
    get,
    last,
    lead,
    lit,
    log,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    unix_date,
    when,
)

from basisbook.functions.amounts import (
    add,
    to_double,
    multiply_by_int,
    coalesce_zero,
    safe_divide,
    subtract,
    total,
)
from basisbook.functions.times import truncate_to_month
from basisbook.operators.prices import ohlc_aggs, is_priced

# Lookback periods of the snapshot's percentage changes, in days.
CHANGE_PERIOD_DAYS = {"1d": 1, "7d": 7, "14d": 14, "30d": 30, "200d": 200, "1y": 365}
MOVING_AVERAGE_DAYS = (7, 30, 200)
EMA_DAYS = 30
VOLATILITY_DAYS = 30

# After this many rows, a price's weight in the exponential moving average decays below 1e-100.
_EMA_BLOCK_SIZE = 4096


def with_day_number(history: DataFrame) -> DataFrame:
    """Add `day` (days since the Unix epoch), the sort key for this module's windows."""
    return history.withColumn("day", unix_date("date"))


def day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-symbol range window between two calendar-day offsets from the current row."""
    return _symbol_window().rangeBetween(start_offset, end_offset)


def with_daily_returns(history: DataFrame) -> DataFrame:
    """Filter to rows with a usable price and add returns relative to the previous calendar day.

    Adds `simple_return`, `log_return` and `earlier_market_cap`, all null if that day has no usable
    price.
    """

    def lag_one_day(name: str) -> Column:
        return first(name).over(day_range_window(-1, -1))

    prices_with_lags = _filter_priced_days(history).withColumns(
        {
            "earlier_price": lag_one_day("price"),
            "earlier_market_cap": lag_one_day("market_cap"),
        }
    )
    return prices_with_lags.withColumns(
        {
            "simple_return": safe_divide(
                subtract("price", "earlier_price"), "earlier_price"
            ),
            "log_return": log(safe_divide("price", "earlier_price")),
        }
    )


def find_price_gaps(history: DataFrame, last_day: date) -> DataFrame:
    """Find date ranges without a usable price, from each symbol's first row through `last_day`.

    Each usable price starts a segment that runs until the next one; its remaining days form a gap.
    """
    last_priced_date = F.max(when(is_priced(), col("date"))).over(_symbol_window())
    segments = (
        with_day_number(history.filter(col("date") <= last_day))
        .withColumn("last_usable", last_priced_date)
        .groupBy("symbol", "last_usable")
        .agg(
            F.min("date").alias("date"),
            (F.count("*") - count_if(is_priced())).alias("stored_rows"),
        )
    )
    gaps = with_day_number(segments).withColumns(
        {
            "gap_start": coalesce(date_add("last_usable", 1), "date"),
            "gap_end": coalesce(
                date_sub(lead("date").over(_symbol_window()), 1), lit(last_day)
            ),
        }
    )
    return gaps.filter(col("gap_start") <= col("gap_end")).select(
        "symbol",
        "gap_start",
        "gap_end",
        (datediff("gap_end", "gap_start") + 1).alias("day_count"),
        "stored_rows",
        (col("gap_end") == last_day).alias("ongoing"),
    )


def find_price_spikes(
    history: DataFrame,
    radius_days: int = 3,
    min_neighbours: int = 3,
    spike_factor: int = 3,
) -> DataFrame:
    """Find prices more than `spike_factor` times above or below the median of neighbouring days."""
    preceding_prices = collect_list("price").over(day_range_window(-radius_days, -1))
    following_prices = collect_list("price").over(day_range_window(1, radius_days))
    neighbour_count = array_size("around")
    middle_prices = [
        get("around", (index / 2).cast("int"))
        for index in (neighbour_count - 1, neighbour_count)
    ]
    # Halving could need a 19th decimal place, so the comparisons use twice the median.
    is_high_outlier = multiply_by_int("price", 2) > multiply_by_int(
        "twice_median", spike_factor
    )
    is_low_outlier = multiply_by_int("price", 2 * spike_factor) < col("twice_median")
    return (
        _filter_priced_days(history)
        .withColumn("around", sort_array(concat(preceding_prices, following_prices)))
        .filter(neighbour_count >= min_neighbours)
        .withColumn("twice_median", add(*middle_prices))
        .filter(is_high_outlier | is_low_outlier)
        .select(
            "symbol",
            "date",
            "price",
            (to_double("twice_median") / 2).alias("median_price"),
            neighbour_count.alias("neighbours"),
            (2 * safe_divide("price", "twice_median")).alias("ratio"),
        )
    )


def compute_price_changes_and_extremes(history: DataFrame) -> DataFrame:
    """Compute each period's percentage change and the running all-time high and low per priced day."""
    cumulative_window = day_range_window(Window.unboundedPreceding, 0)
    price_stats = _filter_priced_days(history).withColumns(
        {
            **{
                f"price_{period}": first("price").over(day_range_window(-days, -days))
                for period, days in CHANGE_PERIOD_DAYS.items()
            },
            "high": F.min(struct((-col("price")).alias("negated"), "date")).over(
                cumulative_window
            ),
            "low": F.min(struct("price", "date")).over(cumulative_window),
        }
    )

    def pct_change(period: str) -> Column:
        lagged_price_col = f"price_{period}"
        return (
            100 * safe_divide(subtract("price", lagged_price_col), lagged_price_col)
        ).alias(f"change_{period}")

    return price_stats.select(
        "symbol",
        "date",
        "price",
        *map(pct_change, CHANGE_PERIOD_DAYS),
        (-col("high.negated")).alias("ath"),
        col("high.date").alias("ath_date"),
        col("low.price").alias("atl"),
        col("low.date").alias("atl_date"),
    )


def compute_rolling_stats(history: DataFrame) -> DataFrame:
    """Compute simple and exponential moving averages and return volatility per priced day."""
    running_totals = {}
    for days in (0, *MOVING_AVERAGE_DAYS):
        cumulative_window = day_range_window(Window.unboundedPreceding, -days)
        running_totals[f"sum_{days}"] = coalesce_zero(
            F.sum("price").over(cumulative_window)
        )
        running_totals[f"count_{days}"] = F.count("*").over(cumulative_window)

    def moving_average(days: int) -> Column:
        """Compute the mean from two exact running sums, to avoid re-summing every sliding frame."""
        count = col("count_0") - col(f"count_{days}")
        return safe_divide(subtract("sum_0", f"sum_{days}"), count).alias(
            f"mean_{days}d"
        )

    volatility = stddev_samp("log_return").over(
        day_range_window(1 - VOLATILITY_DAYS, 0)
    )
    rolling_stats = (
        with_daily_returns(history)
        .withColumns(running_totals)
        .select(
            "symbol",
            "date",
            "day",
            to_double("price").alias("price"),
            *map(moving_average, MOVING_AVERAGE_DAYS),
            volatility.alias("volatility"),
        )
    )
    return _with_ema(rolling_stats, EMA_DAYS).select(
        "symbol",
        "date",
        *[f"mean_{days}d" for days in MOVING_AVERAGE_DAYS],
        col("ema").alias(f"ema_{EMA_DAYS}"),
        col("volatility").alias(f"volatility_{VOLATILITY_DAYS}d"),
    )


def compute_monthly_candles(history: DataFrame) -> DataFrame:
    """Compute OHLC prices, volume and volume-weighted average price per symbol and month."""
    volume = when(col("total_volume") > 0, to_double("total_volume"))
    return (
        _filter_priced_days(history)
        .withColumn("price", to_double("price"))
        .groupBy("symbol", truncate_to_month("date").alias("month_start"))
        .agg(
            F.count("*").cast("int").alias("day_count"),
            *ohlc_aggs("price", "date"),
            total(volume).alias("volume"),
            safe_divide(F.sum(col("price") * volume), F.sum(volume)).alias(
                "weighted_price"
            ),
        )
    )


def _filter_priced_days(history: DataFrame) -> DataFrame:
    return with_day_number(history.filter(is_priced()))


def _symbol_window(*extra_partition_cols: str) -> WindowSpec:
    return Window.partitionBy("symbol", *extra_partition_cols).orderBy("day")


def _with_ema(df: DataFrame, days: int) -> DataFrame:
    """Add `ema`, the exponential moving average of `price` over each symbol's rows.

    The recurrence is unrolled into a running sum of weighted prices. Weights reset for each block
    of rows to avoid overflow, and each block carries over the final value of the previous one.
    """
    decay = (days - 1) / (days + 1)
    row_index = row_number().over(_symbol_window()) - 1
    cumulative_decay = F.pow(lit(decay), col("index") % _EMA_BLOCK_SIZE)
    weight = when(col("index") == 0, 1.0).otherwise(1 - decay)
    block_ema = cumulative_decay * F.sum(weight * col("price") / cumulative_decay).over(
        _symbol_window("block")
    )
    block_end_ema = when((col("index") + 1) % _EMA_BLOCK_SIZE == 0, col("own_block"))
    previous_block_ema = last(block_end_ema, ignorenulls=True).over(
        _symbol_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("index", row_index)
        .withColumn("block", floor(col("index") / _EMA_BLOCK_SIZE))
        .withColumn("own_block", block_ema)
        .withColumn(
            "ema",
            col("own_block")
            + coalesce_zero(previous_block_ema) * decay * cumulative_decay,
        )
        .drop("index", "block", "own_block")
    )
