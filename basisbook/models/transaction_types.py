"""Transaction type classification based on transaction legs and account history.

This is a backoff model that counts known types in progressively coarser *contexts* (prefixes of the
feature list). Each context votes for its most frequent type; the fewer examples it has, the more
weight it passes to the next coarser context. Counts are stored in a DataFrame, so types can be free
text of any cardinality.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    get,
    greatest,
    lit,
    log10,
    log2,
    posexplode,
    product,
    sort_array,
    struct,
    to_json,
    trim,
    when,
)

from basisbook.functions.amounts import to_double, coalesce_zero
from basisbook.functions.frames import (
    top_n_per_key,
    latest_per_key,
    lookup_join,
    prepare_for_skew_join,
)
from basisbook.functions.text import (
    CASH_SYMBOL,
    currency_to_symbol,
    normalize_transaction_type,
)
from basisbook.functions.times import timestamp_lit
from basisbook.sources.scratch import materialize, materialize_with_count
from basisbook.sources.tables import LEDGER

# Ordered from most to least informative. A context is any prefix, including the empty one.
_FEATURES = ("shape", "habit", "has_gain", "log_symbol_rows", "log_cents", "has_fee")
# Backoff pseudo-count: the coarser contexts carry the weight of this many examples in a finer one.
_BACKOFF = 3
_CONTEXT_KEY = ["account_id", "symbol", "shape", "magnitude"]
_NUM_LEG_PATTERNS = 10


def classify_transactions(ledger: DataFrame, holdout_start: datetime) -> DataFrame:
    """Predict the type of every unlabelled row and every row at or after `holdout_start`.

    `predicted_type` and `confidence` are null if there is no training data.
    """
    features = materialize(extract_transaction_features(ledger, holdout_start))
    features = features.withColumn("case", _feature_prefix_key(len(_FEATURES)))
    example_counts = materialize(
        features.groupBy("case", *_FEATURES, "known_type").count()
    )
    predictions, num_predictions = materialize_with_count(
        _predict_types(example_counts)
    )
    unlabelled = features.filter(col("known_type").isNull())
    return lookup_join(
        unlabelled,
        predictions,
        ["case"],
        "left",
        spread_by=LEDGER.key,
        dimension_rows=num_predictions,
    ).select("account_id", "date", "actual_type", "predicted_type", "confidence")


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the number of labelled predictions and their accuracy."""
    is_correct = to_double(col("predicted_type") == col("actual_type"))
    return predictions.agg(
        count("actual_type").alias("labelled"), avg(is_correct).alias("accuracy")
    )


def extract_transaction_features(
    ledger: DataFrame, holdout_start: datetime
) -> DataFrame:
    """Extract the model's features, using only types from before `holdout_start` as labels.

    Rewards, interest and airdrops have identical legs, so each row also gets a `habit` feature: the
    most frequent type among the account's other labelled transactions with the same coin, leg
    pattern (`shape`) and magnitude.
    """
    usd_amount = to_double(coalesce("received_cost_basis", "sent_cost_basis"))
    is_training = col("date") < timestamp_lit(holdout_start)
    features = ledger.select(
        "account_id",
        "date",
        normalize_transaction_type().alias("actual_type"),
        when(is_training, normalize_transaction_type()).alias("known_type"),
        currency_to_symbol(
            coalesce("received_currency", "sent_currency", lit(""))
        ).alias("symbol"),
        _encode_leg_pattern().alias("shape"),
        coalesce_zero(floor(log10(F.abs(usd_amount) + 1))).alias("magnitude"),
        coalesce_zero(floor(log2(F.abs(usd_amount) * 100 + 1))).alias("log_cents"),
        col("fee_amount").isNotNull().alias("has_fee"),
        col("realized_return").isNotNull().alias("has_gain"),
    )
    symbol_frequency = features.groupBy("symbol").agg(
        floor(log10(count("*"))).alias("log_symbol_rows")
    )
    features = lookup_join(features, symbol_frequency, ["symbol"]).join(
        prepare_for_skew_join(_get_most_frequent_types(features)), _CONTEXT_KEY, "left"
    )
    # Leave-one-out: exclude a training row's own label from the count to avoid target leakage.
    first = get("commonest", 0)
    second = get("commonest", 1)
    own_count = first["known_type"].eqNullSafe(col("known_type")).cast("int")
    first_is_mode = first["count"] - own_count >= greatest(second["count"], lit(1))
    most_frequent_type = when(first_is_mode, first["known_type"]).otherwise(
        second["known_type"]
    )
    return features.withColumn("habit", most_frequent_type).drop(
        "commonest", "symbol", "magnitude"
    )


def _encode_leg_pattern() -> Column:
    """Encode both legs (absent, cash or coin) as one integer; matching symbols get their own code."""

    def encode_leg(side: str) -> Column:
        is_absent = col(f"{side}_currency").isNull() & col(f"{side}_quantity").isNull()
        is_cash = trim(currency_to_symbol(f"{side}_currency")) == CASH_SYMBOL
        return when(is_absent, 0).when(is_cash, 1).otherwise(2)

    is_same_symbol = currency_to_symbol("received_currency") == currency_to_symbol(
        "sent_currency"
    )
    return when(is_same_symbol, _NUM_LEG_PATTERNS - 1).otherwise(
        3 * encode_leg("received") + encode_leg("sent")
    )


def _get_most_frequent_types(features: DataFrame) -> DataFrame:
    type_counts = (
        features.filter(col("known_type").isNotNull())
        .groupBy(*_CONTEXT_KEY, "known_type")
        .count()
    )
    ranked = sort_array(collect_list(struct("count", "known_type")), asc=False)
    top_types = top_n_per_key(
        type_counts, _CONTEXT_KEY, [desc("count"), desc("known_type")], 2
    )
    return top_types.groupBy(_CONTEXT_KEY).agg(ranked.alias("commonest"))


def _feature_prefix_key(facts: int) -> Column:
    return to_json(struct(lit(facts).alias("facts"), *_FEATURES[:facts]))


def _predict_types(example_counts: DataFrame) -> DataFrame:
    """Compute `predicted_type` and `confidence` for each `case` that has unlabelled rows."""
    contexts = array(*map(_feature_prefix_key, range(len(_FEATURES) + 1)))
    exploded = example_counts.select(
        "*", posexplode(contexts).alias("depth", "context")
    )
    is_labelled = col("known_type").isNotNull()
    type_counts = (
        exploded.filter(is_labelled)
        .groupBy("context", "known_type")
        .agg(F.sum("count").alias("n"))
    )
    top_types = latest_per_key(
        type_counts, ["context"], ["n", "known_type"], examples=F.sum("n")
    )

    pseudo_count = when(col("depth") > 0, _BACKOFF).otherwise(0)
    smoothed_total = col("examples") + pseudo_count
    finer_window = (
        Window.partitionBy("case")
        .orderBy("depth")
        .rowsBetween(1, Window.unboundedFollowing)
    )
    weight = coalesce(
        product(pseudo_count / smoothed_total).over(finer_window), lit(1.0)
    )
    # Decimal addition is order-independent, so ties are deterministic across runs.
    vote = (weight * col("n") / smoothed_total).cast("decimal(16,15)")
    votes = (
        exploded.filter(~is_labelled)
        .select("case", "depth", "context")
        .join(prepare_for_skew_join(top_types), "context")
        .withColumn("vote", vote)
        .groupBy("case", col("known_type").alias("predicted_type"))
        .agg(to_double(F.round(F.sum("vote"), 12)).alias("confidence"))
    )
    return latest_per_key(votes, ["case"], ["confidence", "predicted_type"])
