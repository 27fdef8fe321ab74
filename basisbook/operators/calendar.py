"""Portfolio valuation dates, and operations on balances stored as date spans.

A span is a row whose values are constant from `first_date` to `last_date`. Keeping balances as
spans until the final step avoids shuffling one row per position and day.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_repeat,
    arrays_zip,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    date_add,
    date_sub,
    datediff,
    explode,
    flatten,
    get,
    greatest,
    lead,
    least,
    lit,
    make_dt_interval,
    month,
    nvl,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    trunc,
    when,
    year,
)

from basisbook.functions.amounts import negate, coalesce_zero
from basisbook.functions.frames import lookup_join, force_repartition
from basisbook.functions.times import to_calendar_date, timestamp_lit
from basisbook.session import get_shuffle_partitions

# Calendars are small, so a fixed number of salts is cheaper than recomputing spans to count them.
_CALENDAR_SALT_BUCKETS = 8


@dataclass(frozen=True)
class ReportingWindow:
    """A series of `days` daily cutoffs ending at `end`, all at the same time of day.

    `today` is the only day priced from the market snapshot rather than from history.
    """

    end: datetime
    days: int
    today: date

    def __post_init__(self):
        if self.days < 0:
            raise ValueError(f"A reporting window cannot have {self.days} days")
        if self.end.tzinfo is not None:
            raise ValueError(
                "The end of a reporting window is a naive datetime, meant as UTC"
            )

    @classmethod
    def ending(cls, now: datetime, days: int = 365) -> "ReportingWindow":
        """Create a window that ends at `now` and treats that date as today."""
        return cls(now, days, now.date())

    @property
    def first_day(self) -> date:
        """The date of the first cutoff."""
        return self.last_day - timedelta(days=self.days - 1)

    @property
    def last_day(self) -> date:
        """The date of the last cutoff."""
        return self.end.date()

    def cutoffs(self, spark: SparkSession) -> DataFrame:
        """Return one row per day, with its `date` and `cutoff`."""
        cutoff = timestamp_lit(self.end) - make_dt_interval(col("id").cast("int"))
        return spark.range(self.days).select(
            to_calendar_date(cutoff).alias("date"), cutoff.alias("cutoff")
        )

    def first_day_counting(self, timestamp_col: str) -> Column:
        """Return the first date in the window whose cutoff is at or after `timestamp_col`."""
        time_of_day = self.end - datetime.combine(self.last_day, time.min)
        prev_cutoff_date = to_calendar_date(
            col(timestamp_col) - lit(time_of_day + timedelta(microseconds=1))
        )
        return greatest(date_add(prev_cutoff_date, 1), lit(self.first_day))


def build_cumulative_spans(
    deltas: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    window: ReportingWindow,
    **partition_cols: Column,
) -> DataFrame:
    """Convert deltas, each with a `date` inside the window, into spans of running totals.

    Deltas are pre-aggregated by day, so the sort sees at most one row per key and day.
    `partition_cols` must be derived from the keys. They are added to the output and used to
    partition it, so `sum_overlapping_spans` on those columns needs no further shuffle.
    """
    if not window.days:
        deltas = deltas.limit(0)
    daily = deltas.groupBy(*keys, "date").agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    daily = daily.withColumns(partition_cols)
    keys = list(dict.fromkeys([*keys, *partition_cols]))
    ordered_window = Window.partitionBy(*keys).orderBy("date")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_date = coalesce(
        date_sub(lead("date").over(ordered_window), 1), lit(window.last_day)
    )
    return force_repartition(daily, *(partition_cols or keys)).select(
        *keys,
        col("date").alias("first_date"),
        last_date.alias("last_date"),
        *[F.sum(name).over(running_window).alias(name) for name in measures],
    )


def sum_overlapping_spans(
    spans: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    window: ReportingWindow,
) -> DataFrame:
    """Sum each key's overlapping spans into disjoint spans; `members` counts the spans summed."""
    is_active = col("members") > 0
    boundaries = spans.withColumn("members", explode(lit([1, -1]))).withColumns(
        {
            "date": when(is_active, col("first_date")).otherwise(
                date_add("last_date", 1)
            ),
            **{
                name: when(is_active, col(name)).otherwise(negate(name))
                for name in measures
            },
        }
    )
    in_window = boundaries.filter(col("date") <= window.last_day)
    return build_cumulative_spans(
        in_window, keys, ["members", *measures], window
    ).filter(is_active)


def explode_spans_to_days(
    spans: DataFrame,
    daily: DataFrame,
    window: ReportingWindow,
    keep_unlisted: bool = False,
    spread_by: Sequence[str] = ("account_id",),
    gather_by: Sequence[str] = (),
    join_by_month: bool = False,
) -> DataFrame:
    """Explode spans into one row per `date`, with the `daily` values for that `symbol` and date.

    Values are null on dates missing from `daily`. Dates outside the symbol's date range in `daily`
    are dropped unless `keep_unlisted` is set. Each symbol's values are joined as an array and only
    exploded afterwards. The join is salted by `spread_by`, which replicates the array across tasks;
    leave it empty if the spans are not skewed by symbol.

    With `gather_by`, spans are split at month boundaries and get a `month` column holding the first
    day of the month. They are repartitioned by `month` and `gather_by` before the explode, so the
    daily rows can be aggregated before any further shuffle.

    `join_by_month` splits the spans before the join and builds one array per symbol and month, each
    with its own date range. This shuffles more rows, but narrow ones instead of replicated arrays.
    """
    value_cols = [name for name in daily.columns if name not in ("symbol", "date")]
    how = "left" if keep_unlisted else "inner"
    keys = ["symbol"]
    num_salts = _CALENDAR_SALT_BUCKETS if spread_by else 1
    if join_by_month:
        # Joining by month already spreads a hot symbol across tasks, so only short windows need salting.
        spans, daily = _split_spans_by_month(spans), daily.withColumn(
            "month", trunc("date", "month")
        )
        keys = ["symbol", "month"]
        num_salts = math.ceil(num_salts / (window.days // 31 + 1))
    daily_arrays = _build_daily_arrays(daily, keys, value_cols, window)
    span_cols = spans.columns
    joined = lookup_join(
        spans,
        daily_arrays,
        keys,
        how,
        spread_by=spread_by or keys,
        fixed_salts=num_salts,
    )
    if gather_by and not join_by_month:
        joined = _split_spans_by_month(joined)
        span_cols = [*span_cols, "month"]

    end_exclusive = date_add("last_date", 1)
    start = least(greatest("first_date", "_listed_from"), end_exclusive)
    index = greatest(datediff(start, "_listed_from"), lit(0)) + 1
    length = datediff(end_exclusive, start)
    slices = [F.slice(name, index, length) for name in value_cols]
    if keep_unlisted:
        leading_days = datediff(start, "first_date")
        span_days = datediff(end_exclusive, "first_date")
        slices = [
            F.slice(
                concat(
                    _null_array(leading_days), nvl(values, array()), _null_array(length)
                ),
                1,
                span_days,
            )
            for values in slices
        ]
        start = col("first_date")
    packed = joined.select(*span_cols, start, *slices).toDF(
        *span_cols, "_start", *value_cols
    )
    if gather_by:
        # Range partitioning gives each task few months, so it writes few files to a month-partitioned table.
        num_partitions = get_shuffle_partitions(spans.sparkSession)
        packed = packed.repartitionByRange(num_partitions, "month", *gather_by)
    return packed.select(
        *span_cols,
        "_start",
        posexplode(arrays_zip(*value_cols)).alias("_offset", "_day"),
    ).select(*span_cols, date_add("_start", "_offset").alias("date"), "_day.*")


def sum_days_by_month(
    rows: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Sum `measures` per key and `date`, shuffling only one row per key and month."""
    # Rows with a null date map to day 0 of a null month.
    with_date_parts = rows.withColumns(
        {"_month": trunc("date", "month"), "_day": coalesce_zero(F.day("date"))}
    )
    day, days = col("_day"), list(range(32))
    day_bitmask = bit_or(call_function("shiftleft", lit(1), day)).alias("_seen")
    sums = [
        array(*[F.sum(when(day == day_number, measure)) for day_number in days]).alias(
            name
        )
        for name, measure in measures.items()
    ]
    return (
        with_date_parts.groupBy(*keys, "_month")
        .agg(day_bitmask, *sums)
        .withColumn("_day", explode(lit(days)))
        .filter(bit_get("_seen", day) == 1)
        .select(
            *keys,
            date_add("_month", day - 1).alias("date"),
            *[get(name, day).alias(name) for name in measures],
        )
    )


def _split_spans_by_month(spans: DataFrame) -> DataFrame:
    first_month = trunc("first_date", "month")
    last_date = col("last_date")
    month_diff = (
        12 * (year(last_date) - year(first_month))
        + month(last_date)
        - month(first_month)
    )
    return (
        spans.withColumn("month", explode(sequence(lit(0), month_diff)))
        .withColumn("month", add_months(first_month, col("month")))
        .withColumn("first_date", greatest("first_date", "month"))
        .withColumn("last_date", least(last_date, F.last_day("month")))
    )


def _build_daily_arrays(
    daily: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    window: ReportingWindow,
) -> DataFrame:
    """Build a daily array per key and value column, starting at `_listed_from`; gaps are null."""
    collected = (
        daily.filter(col("date").between(window.first_day, window.last_day))
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct("date", *value_cols))).alias("entries"))
    )
    entries = col("entries")

    def fill_gaps(name: str) -> Column:
        def prepend_nulls(entry: Column, index: Column) -> Column:
            gap_days = datediff(entry["date"], get(entries, index - 1)["date"]) - 1
            return concat(_null_array(coalesce_zero(gap_days)), array(entry[name]))

        return flatten(transform(entries, prepend_nulls)).alias(name)

    return collected.select(
        *keys, entries[0]["date"].alias("_listed_from"), *map(fill_gaps, value_cols)
    )


def _null_array(length: Column) -> Column:
    return array_repeat(lit(None), length)
