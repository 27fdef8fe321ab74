"""Point-in-time portfolio valuation at arbitrary requested cutoffs.

For each account, day and coin, the latest request at whose cutoff the coin is held is used. Joining
every request to every coin or transaction is quadratic for a busy account. Instead, one pass over
the ledger builds the intervals in which a held position is constant, and each interval is joined
only to request days in the months it covers. The few intervals that start or end between a day's
cutoffs then look up their request in progressively finer time buckets.
"""

from datetime import timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from basisbook.functions.amounts import multiply_as_double
from basisbook.functions.frames import (
    latest_per_key,
    lookup_join,
    disable_broadcast,
    union_by_name,
)
from basisbook.functions.text import currency_to_symbol
from basisbook.functions.times import (
    to_calendar_date,
    to_epoch_micros,
    floor_to_multiple,
    duration_to_micros,
    to_year_month,
)
from basisbook.operators.holdings import BALANCE_COLUMNS, is_held
from basisbook.operators.legs import POSITION_KEY, compute_movements
from basisbook.operators.prices import filter_usable_prices
from basisbook.operators.timeline import Timeline, min_of, sum_of
from basisbook.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Time bucket widths from coarse to fine; each bucket contains at most 100 of the next level.
_BUCKET_WIDTHS = (
    timedelta(days=1),
    timedelta(hours=1),
    timedelta(minutes=1),
    timedelta(seconds=1),
    timedelta(milliseconds=10),
    timedelta(microseconds=100),
    timedelta(microseconds=1),
)


def value_portfolio_at_requests(
    ledger: DataFrame, requests: DataFrame, prices: DataFrame
) -> DataFrame:
    """Value positions per account, day and coin, with the `request_id` that produced each row."""
    requests = requests.filter(col("cutoff").isNotNull())
    request_days, metrics = materialize_with_metrics(
        _aggregate_requests_by_day(requests), months=collect_set("month")
    )
    intervals = materialize(
        _build_held_intervals(_get_relevant_movements(ledger, request_days, prices))
    )
    interval_days = _join_request_days(intervals, request_days, metrics["months"])
    interval_days = interval_days.withColumn("symbol", currency_to_symbol("coin"))
    interval_days = materialize(
        interval_days.join(filter_usable_prices(prices), ["symbol", "date"])
    )

    covers_cutoff = _overlaps("cutoff", "cutoff") & (
        to_calendar_date("cutoff") == col("date")
    )
    unmatched = interval_days.filter(~covers_cutoff).drop("request_id", "cutoff")
    candidates = union_by_name(
        interval_days, _find_boundary_candidates(unmatched, requests)
    ).filter(covers_cutoff)
    return latest_per_key(candidates, [*POSITION_KEY, "date"], ["request_id"]).select(
        "account_id",
        "date",
        "coin",
        "quantity",
        multiply_as_double("price", "quantity").alias("value"),
        "cost_basis",
        "request_id",
    )


def _aggregate_requests_by_day(requests: DataFrame) -> DataFrame:
    """Return the latest request and the `earliest` and `latest` cutoffs per account and `date`."""
    request_days = requests.groupBy(
        "account_id", to_calendar_date("cutoff").alias("date")
    ).agg(
        *_latest_request_aggs(),
        F.min("cutoff").alias("earliest"),
        F.max("cutoff").alias("latest")
    )
    return request_days.withColumn("month", to_year_month("date"))


def _get_relevant_movements(
    ledger: DataFrame, request_days: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return movements of accounts with requests, excluding cash and other never-priced coins."""
    accounts = request_days.select("account_id").distinct()
    symbols, num_symbols = materialize_with_count(
        filter_usable_prices(prices).select("symbol").distinct()
    )
    semi_join = partial(lookup_join, how="left_semi", spread_by=["date"])
    transactions = semi_join(ledger, accounts, ["account_id"])
    movements = compute_movements(transactions).withColumn(
        "symbol", currency_to_symbol("coin")
    )
    return semi_join(movements, symbols, ["symbol"], dimension_rows=num_symbols).drop(
        "symbol"
    )


def _build_held_intervals(movements: DataFrame) -> DataFrame:
    """Return each held balance, valid from `opened_at` until `closed_at` (next movement, if any)."""
    timeline = (
        Timeline.of(movements, POSITION_KEY, ["date"])
        .so_far(**{name: sum_of(name) for name in BALANCE_COLUMNS})
        .after(closed_at=min_of("date"))
    )
    return timeline.rows.filter(is_held()).withColumnRenamed("date", "opened_at")


def _overlaps(start_col: str, end_col: str) -> Column:
    """Return whether an interval overlaps the inclusive range from `start_col` to `end_col`."""
    is_still_open = col("closed_at").isNull() | (col("closed_at") > col(start_col))
    return (col("opened_at") <= col(end_col)) & is_still_open


def _join_request_days(
    intervals: DataFrame, request_days: DataFrame, months: list[int]
) -> DataFrame:
    """Join each interval to the request days whose cutoff range it overlaps.

    `months` must list every month in `request_days`.
    """
    month_bounds = {
        "first_month": to_year_month("opened_at"),
        "last_month": to_year_month("closed_at"),
    }
    first_month, last_month = map(col, month_bounds)

    def is_in_interval(month: Column) -> Column:
        return month.between(first_month, coalesce(last_month, month))

    matching_months = F.filter(lit(months).cast("array<int>"), is_in_interval)
    join_months = when(first_month == last_month, array(first_month)).otherwise(
        matching_months
    )
    monthly = (
        intervals.withColumns(month_bounds)
        .withColumn("month", explode(join_months))
        .drop(*month_bounds)
    )
    joined = lookup_join(
        monthly, request_days, ["account_id", "month"], spread_by=["coin", "opened_at"]
    )
    return joined.filter(_overlaps("earliest", "latest")).drop(
        "month", "earliest", "latest"
    )


def _find_boundary_candidates(intervals: DataFrame, requests: DataFrame) -> DataFrame:
    """Find candidate requests for the partially covered days on which an interval starts or ends.

    The covered part is a union of whole buckets, each sharing a parent bucket with one of the two
    boundaries. Checking the latest request in each such bucket is therefore sufficient, regardless
    of the number of requests.
    """
    levels = array(
        *[
            struct(
                lit(duration_to_micros(coarse)).alias("coarse"),
                lit(duration_to_micros(fine)).alias("fine"),
            )
            for coarse, fine in pairwise(_BUCKET_WIDTHS)
        ]
    )

    def to_bucket(timestamp_col: str, width_col: str) -> Column:
        return floor_to_multiple(to_epoch_micros(timestamp_col), col(width_col))

    parent_bucket = to_bucket("cutoff", "coarse").alias("around")
    child_bucket = to_bucket("cutoff", "fine")
    latest_per_bucket = (
        requests.select("*", inline(levels))
        .groupBy("account_id", "coarse", parent_bucket, child_bucket.alias("bucket"))
        .agg(*_latest_request_aggs())
    )
    boundary_buckets = array(
        to_bucket("opened_at", "coarse"), to_bucket("closed_at", "coarse")
    )
    probes = intervals.select("*", inline(levels)).withColumn(
        "around", explode(array_distinct(boundary_buckets))
    )
    candidates = probes.join(
        disable_broadcast(latest_per_bucket), ["account_id", "coarse", "around"]
    )
    return candidates.select(*intervals.columns, "request_id", "cutoff")


def _latest_request_aggs() -> list[Column]:
    """Return aggregate expressions for the `request_id` and `cutoff` of the latest request."""
    cutoff = max_by("cutoff", "request_id")
    return [F.max("request_id").alias("request_id"), cutoff.alias("cutoff")]
