"""Tests for the skew-handling utilities that distribute a hot key's rows across tasks."""

from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from basisbook.functions import frames
from basisbook.operators.numbering import with_row_number
from basisbook.operators.timeline import SLICE_COLUMN, Timeline, max_of, min_of, sum_of
from basisbook.session import MAX_GROUP_ROWS_CONF
from basisbook.sources.tables import COIN_LIST, LEDGER
from tests.support import frame, make_transaction, collect_sorted_tuples


@pytest.fixture
def bursty(spark):
    """Return a ledger with a hot account (one old row, then a sub-second burst) and a one-row account."""
    burst_timestamps = [
        datetime(2025, 1, 1) + timedelta(microseconds=n * n) for n in range(199)
    ]
    rows = [
        make_transaction(ts, got=(n % 7 - 3,))
        for n, ts in enumerate(["1960-01-01", *burst_timestamps])
    ]
    return frame(
        spark, LEDGER, [*rows, make_transaction("2025-01-01", got=(5,), account=2)]
    )


@pytest.fixture
def skewed(spark, configure):
    """Disable automatic broadcast joins and return a DataFrame where a third of the rows share a key."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    return (
        spark.range(90_000, numPartitions=8)
        .select("id", join_key)
        .toDF("account_id", "key")
    )


def get_max_partition_size(df):
    return max(
        count
        for _, count in collect_sorted_tuples(df.groupBy(spark_partition_id()).count())
    )


def test_slices_respect_row_limit_for_bursty_data(bursty, configure):
    configure(MAX_GROUP_ROWS_CONF, 10)
    timeline = Timeline.of(bursty, ["account_id"], ["date"])
    slice_sizes = [
        size
        for _, size in collect_sorted_tuples(
            timeline.sliced.groupBy(SLICE_COLUMN).count()
        )
    ]
    assert max(slice_sizes) <= 10
    assert (sum(slice_sizes), timeline.whole.count()) == (200, 1)


def test_keys_below_row_limit_are_not_sliced(bursty):
    assert Timeline.of(bursty, ["account_id"], ["date"]).sliced is None


def test_running_aggregates_span_slices(bursty, any_group_limit):
    timeline = (
        Timeline.of(bursty, ["account_id"], ["date"])
        .so_far(balance=sum_of("received_quantity"))
        .before(lowest=min_of("balance"))
        .after(highest=max_of("balance"))
    )
    rows = collect_sorted_tuples(
        timeline.rows, "account_id", "date", "balance", "lowest", "highest"
    )
    balances = list(accumulate(n % 7 - 3 for n in range(200)))
    expected = [
        (balance, min(balances[:n], default=None), max(balances[n + 1 :], default=None))
        for n, balance in enumerate(balances)
    ]
    assert [row[2:] for row in rows] == [*expected, (5, None, None)]


def test_slicing_works_without_broadcast(bursty, configure, monkeypatch):
    configure(MAX_GROUP_ROWS_CONF, 50)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    timeline = Timeline.of(bursty, ["account_id"], ["date"])
    assert timeline.sliced is not None
    assert timeline.rows.count() == 201


def test_slicing_terminates_on_identical_timestamps(spark, configure):
    configure(MAX_GROUP_ROWS_CONF, 2)
    ledger_df = frame(spark, LEDGER, [make_transaction("2025-01-01")] * 5)
    assert Timeline.of(ledger_df, ["account_id"], ["date"]).rows.count() == 5


def test_salted_join_distributes_hot_key_across_partitions(skewed, configure):
    configure("spark.sql.adaptive.enabled", False)
    joined_df = frames.lookup_join(skewed, skewed.select("key").distinct(), ["key"])
    assert joined_df.count() == 90_000
    assert get_max_partition_size(joined_df) < 15_000
    partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
        F.min("key").alias("smallest_key")
    )
    assert collect_sorted_tuples(partition_stats_df, "smallest_key").count((0,)) > 8


def test_aqe_splits_skewed_partitions_in_join_with_aggregate(skewed, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    max_per_key_df = skewed.groupBy("key").agg(F.max("account_id").alias("largest"))
    joined_df = skewed.join(frames.prepare_for_skew_join(max_per_key_df), "key")
    assert get_max_partition_size(joined_df.filter("account_id <= largest")) < 15_000


def test_row_numbers_are_consecutive_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    coins = [(f"id{n:03}", "hot" if n % 10 else f"s{n}") for n in range(200)]
    numbered_df = with_row_number(frame(spark, COIN_LIST, coins), "symbol", "id", "n")
    numbered_rows = collect_sorted_tuples(numbered_df, "symbol", "id", "n")
    assert [n for symbol, _, n in numbered_rows if symbol == "hot"] == list(
        range(1, 181)
    )
    assert [n for symbol, _, n in numbered_rows if symbol != "hot"] == [1] * 20
