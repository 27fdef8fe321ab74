"""Sessionization: group each account's transactions into trading sessions by inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_and,
    col,
    count,
    explode,
    lit,
    sequence,
    when,
)

from basisbook.functions.amounts import total
from basisbook.functions.frames import union_by_name
from basisbook.functions.times import (
    to_calendar_date,
    to_epoch_micros,
    floor_to_multiple,
    duration_to_micros,
)

SESSION_GAP = timedelta(minutes=30)

_SUM_COLUMNS = ("transactions", "turnover", "fees", "realized_return")


def compute_session_changes(
    sessions: DataFrame, transactions: DataFrame, max_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the sessions that new transactions create, update or supersede.

    A late transaction can move a session's start or merge two sessions. Stored sessions whose
    `started_at` no longer starts a session are flagged `superseded`, with only their key populated.
    """
    nearby_sessions = _find_nearby_sessions(sessions, transactions, max_gap).withColumn(
        "stored", lit(True)
    )
    # Each time bucket or session accounts for at least one gap, so the date range bounds this window's size.
    account_window = Window.partitionBy("account_id").orderBy("started_at", "stored")
    max_previous_end = F.max("ended_at").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = col("started_at") <= max_previous_end + lit(max_gap)
    partial_sessions = (
        union_by_name(_build_partial_sessions(transactions, max_gap), nearby_sessions)
        .withColumn(
            "own_start", when(continues_session, None).otherwise(col("started_at"))
        )
        .withColumn("session_start", F.max("own_start").over(account_window))
    )
    # Also emit each stored session under its old key, where it counts only if that still starts a session.
    session_keys = array("session_start", when(col("stored"), col("started_at")))
    is_current_key = col("started_at") == col("session_start")
    return (
        partial_sessions.withColumn(
            "started_at", explode(array_distinct(array_compact(session_keys)))
        )
        .groupBy("account_id", "started_at")
        .agg(
            F.max(when(is_current_key, col("ended_at"))).alias("ended_at"),
            *[
                F.sum(when(is_current_key, col(name))).alias(name)
                for name in _SUM_COLUMNS
            ],
            bool_and(~is_current_key).alias("superseded"),
        )
    )


def _build_partial_sessions(transactions: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pre-aggregate by account and `max_gap`-wide time bucket; a bucket never spans two sessions."""
    time_bucket = floor_to_multiple(
        to_epoch_micros("date"), duration_to_micros(max_gap)
    ).alias("stretch")
    return transactions.groupBy("account_id", time_bucket).agg(
        F.min("date").alias("started_at"),
        F.max("date").alias("ended_at"),
        count("*").alias("transactions"),
        total("received_cost_basis").alias("turnover"),
        total("fee_cost_basis").alias("fees"),
        total("realized_return").alias("realized_return"),
    )


def _find_nearby_sessions(
    sessions: DataFrame, transactions: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return the sessions within `max_gap` of a day on which their account has a transaction."""
    gap = lit(max_gap)
    session_days = sequence(
        to_calendar_date(col("started_at") - gap),
        to_calendar_date(col("ended_at") + gap),
    )
    active_days = transactions.select(
        "account_id", to_calendar_date("date").alias("day")
    ).distinct()
    return (
        sessions.withColumn("day", explode(session_days))
        .join(active_days, ["account_id", "day"], "left_semi")
        .drop("day")
        .distinct()
    )
