"""Infer transfers between accounts, since the ledger has no key linking sends to receipts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from basisbook.analytics.graphs import connected_components
from basisbook.functions.amounts import coalesce_zero
from basisbook.functions.frames import (
    top_n_per_key,
    prepare_for_skew_join,
    union_by_name,
)
from basisbook.functions.text import is_coin, currency_to_symbol
from basisbook.operators.legs import RECEIVED, SENT
from basisbook.operators.timeline import Timeline, min_of
from basisbook.sources.scratch import materialize

MAX_TRANSIT_TIME = timedelta(hours=1)

_MATCH_KEYS = ["symbol", "quantity"]
_MATCH_KEYS_WITH_DATE = [*_MATCH_KEYS, "date"]


def match_transfers(
    ledger: DataFrame, max_transit: timedelta = MAX_TRANSIT_TIME
) -> DataFrame:
    """Match each coin send to the first receipt of that coin and quantity in another account.

    The receipt must occur within `max_transit`. A direct join of sends to receipts is quadratic
    for common quantities. Instead, each send timestamp looks ahead to two candidates: the next
    receipt, and the first one after it in a different account. Regardless of the sender, any match
    is one of these two.
    """
    sends = _filter_one_sided_transactions(ledger, SENT, RECEIVED)
    receipts = _filter_one_sided_transactions(ledger, RECEIVED, SENT)
    candidate_receipts = top_n_per_key(
        receipts, _MATCH_KEYS_WITH_DATE, ["account_id"], 2
    ).drop("place")
    # Send events have a null account_id, so they sort before receipts with the same timestamp.
    events = materialize(
        union_by_name(
            candidate_receipts, sends.select(_MATCH_KEYS_WITH_DATE).distinct()
        )
    )
    receipt = when(col("account_id").isNotNull(), struct("date", "account_id"))
    is_other_account = col("next.account_id") != col("account_id")
    next_receipts = (
        Timeline.of(events, _MATCH_KEYS, ["date", "account_id"])
        .after(next=min_of(receipt))
        .after(next_elsewhere=min_of(when(is_other_account, col("next"))))
        .rows.filter(col("account_id").isNull())
        .select(*_MATCH_KEYS_WITH_DATE, "next", "next_elsewhere")
    )
    candidate = when(is_other_account, col("next")).otherwise(col("next_elsewhere"))
    match = when(candidate["date"] <= col("date") + lit(max_transit), candidate)
    return sends.join(next_receipts, _MATCH_KEYS_WITH_DATE).select(
        "account_id",
        col("date").alias("sent_at"),
        *_MATCH_KEYS,
        match["account_id"].alias("to_account_id"),
        match["date"].alias("received_at"),
    )


def group_linked_accounts(ledger: DataFrame) -> DataFrame:
    """Assign each account to its connected component in the graph of matched transfers."""
    matches = match_transfers(ledger).filter(col("to_account_id").isNotNull())
    endpoint_cols = ("account_id", "to_account_id")
    edges = materialize(
        matches.select(
            greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
        ).distinct()
    )
    components = connected_components(edges).toDF("account_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    partner_counts = (
        edges.select(explode(array("high", "low")).alias("account_id"))
        .groupBy("account_id")
        .agg(count("*").alias("partners"))
    )
    linked_accounts = components.join(
        prepare_for_skew_join(group_sizes), "group_id"
    ).join(partner_counts, "account_id")
    accounts = ledger.select("account_id").distinct()
    return accounts.join(linked_accounts, "account_id", "left").select(
        "account_id",
        coalesce("group_id", "account_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce_zero("partners").alias("partners"),
    )


def _filter_one_sided_transactions(
    ledger: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Return transactions with a positive coin quantity on `side` and no currency on `other_side`."""
    currency = col(f"{side}_currency")
    quantity = col(f"{side}_quantity")
    return ledger.filter(
        is_coin(currency) & (quantity > 0) & col(f"{other_side}_currency").isNull()
    ).select(
        "account_id",
        "date",
        currency_to_symbol(currency).alias("symbol"),
        quantity.alias("quantity"),
    )
