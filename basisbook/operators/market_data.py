"""Derive updates to the stored catalog, snapshot and price history from parsed feed responses."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, max_by, struct, when

from basisbook.functions.amounts import coalesce_zero
from basisbook.functions.frames import latest_per_key
from basisbook.functions.times import to_calendar_date
from basisbook.operators.constraints import is_valid
from basisbook.operators.prices import TOP_COINS, get_largest_coins
from basisbook.sources.feeds import (
    DELIVERY_ORDER,
    HTTP_OK,
    HTTP_THROTTLED,
    explode_records,
    explode_chart_points,
    cast_market_records,
)
from basisbook.sources.tables import COIN_LIST, MARKET_SNAPSHOT, PRICE_HISTORY

_MEASURES = ("price", "market_cap", "total_volume")


def filter_usable_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that have a successfully parsed body."""
    return responses.filter(col("failure").isNull())


def extract_catalog(responses: DataFrame) -> DataFrame:
    """Extract the coin catalog from the responses, keeping the latest valid record per id."""
    valid = explode_records(responses).filter(is_valid(COIN_LIST))
    return latest_per_key(valid, COIN_LIST.key, DELIVERY_ORDER).select(
        *COIN_LIST.columns
    )


def extract_snapshot(
    responses: DataFrame, requested_ids: DataFrame, limit: int | None = TOP_COINS
) -> DataFrame:
    """Return the latest valid record for the top `limit` coins in `requested_ids` by market cap."""
    valid = explode_records(responses).filter(is_valid(MARKET_SNAPSHOT))
    requested = valid.join(requested_ids, "id", "left_semi")
    latest = latest_per_key(requested, MARKET_SNAPSHOT.key, DELIVERY_ORDER).drop(
        *DELIVERY_ORDER
    )
    return get_largest_coins(cast_market_records(latest), limit)


def extract_prices(responses: DataFrame, user_coins: DataFrame) -> DataFrame:
    """Return the last delivered chart point per mapped symbol and day, with its `response_id`.

    Only the charts of mapped coins are exploded, and their points are deduplicated per coin and
    day before the join to symbols. Supports streaming DataFrames.
    """
    mapped = responses.join(user_coins, "id", "left_semi")
    points = (
        explode_chart_points(mapped).filter(col("date").isNotNull()).drop("point_time")
    )
    latest = latest_per_key(points, ["id", "date"], DELIVERY_ORDER)
    return latest.join(user_coins, "id").select(*PRICE_HISTORY.columns, "response_id")


def find_price_revisions(history: DataFrame, new_prices: DataFrame) -> DataFrame:
    """Return the stored rows that `extract_prices` output would overwrite with different values."""
    joined = history.alias("old").join(new_prices.alias("new"), list(PRICE_HISTORY.key))
    change_flags = {
        f"{name}_changed": ~col(f"old.{name}").eqNullSafe(col(f"new.{name}"))
        for name in _MEASURES
    }
    return joined.filter(greatest(*change_flags.values())).select(
        *PRICE_HISTORY.key,
        col("old.price").alias("old_price"),
        col("new.price").alias("new_price"),
        *[is_changed.alias(name) for name, is_changed in change_flags.items()],
    )


def find_catalog_changes(
    coin_list: DataFrame, responses: DataFrame, user_coins: DataFrame
) -> DataFrame:
    """Return the coins that loading the responses would add, remove or rename.

    A download with no usable responses produces no changes.
    """

    def prefix_columns(coins: DataFrame, prefix: str) -> DataFrame:
        return coins.withColumnsRenamed(
            {"symbol": f"{prefix}_symbol", "name": f"{prefix}_name"}
        )

    new_catalog = (
        coin_list
        if filter_usable_responses(responses).isEmpty()
        else extract_catalog(responses)
    )
    change_type = (
        when(col("old_symbol").isNull(), "added")
        .when(col("new_symbol").isNull(), "removed")
        .when(col("old_symbol") != col("new_symbol"), "symbol_changed")
        .when(col("old_name") != col("new_name"), "renamed")
    )
    return (
        prefix_columns(coin_list, "old")
        .join(prefix_columns(new_catalog, "new"), "id", "full")
        .withColumn("change_type", change_type)
        .filter(col("change_type").isNotNull())
        .join(user_coins.groupBy("id").count(), "id", "left")
        .select(
            "id",
            "change_type",
            "old_symbol",
            "new_symbol",
            "old_name",
            "new_name",
            coalesce_zero("count").alias("mapped_symbols"),
        )
    )


def find_charts_to_refetch(
    responses: DataFrame, user_coins: DataFrame, history: DataFrame, today: date
) -> DataFrame:
    """Return the mapped symbols with no usable chart today and the outcome of their last attempt."""
    attempts = (
        responses.filter(to_calendar_date("fetched_at") == today)
        .groupBy("id")
        .agg(
            count("*").alias("attempts"),
            count_if(col("http_status") == HTTP_THROTTLED).alias("throttled"),
            count_if(col("failure").isNull()).alias("usable"),
            max_by("http_status", struct("fetched_at", "response_id")).alias(
                "last_status"
            ),
        )
    )
    last_stored_dates = history.groupBy("symbol").agg(
        F.max("date").alias("last_stored_date")
    )
    reason = (
        when(col("attempts").isNull(), "not_requested")
        .when(col("last_status") == HTTP_THROTTLED, "throttled")
        .when(col("last_status") == HTTP_OK, "bad_payload")
        .otherwise("failed")
    )
    return (
        user_coins.filter(col("id").isNotNull())
        .join(attempts, "id", "left")
        .filter(coalesce_zero("usable") == 0)
        .join(last_stored_dates, "symbol", "left")
        .select(
            "symbol",
            "id",
            coalesce_zero("attempts").alias("attempts"),
            coalesce_zero("throttled").alias("throttled"),
            reason.alias("reason"),
            "last_stored_date",
        )
    )
