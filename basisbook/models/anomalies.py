"""Detect transactions that deviate from their account's baseline in size, fee, hour or coin.

Each feature gets an anomaly score (its *surprise*): the log-likelihood ratio of the account's most
typical transaction to this one. Size and fee are scored by their deviation from the account's mean
on a log scale. Hour and coin are scored by rarity. Baselines are leave-one-out, so they exclude the
transaction being scored, and accounts with little history are smoothed towards a global prior.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    floor,
    greatest,
    hour,
    lit,
    log,
    log1p,
    map_from_entries,
    struct,
    when,
    xxhash64,
)

from basisbook.functions.amounts import to_double, coalesce_zero, safe_divide
from basisbook.functions.frames import lookup_join, prepare_for_skew_join
from basisbook.functions.text import is_coin, currency_to_symbol
from basisbook.operators.numbering import with_row_number
from basisbook.sources.scratch import materialize

# Any single feature can reach this threshold on its own.
FLAG_SCORE = 12.0

# The global prior has the same weight as this many of the account's own transactions.
_PRIOR_PSEUDOCOUNT = 3
_HOURS_PER_BIN = 3
# Deviations are modelled with a Student's t-distribution because amounts are heavy-tailed.
_DEGREES_OF_FREEDOM = 8
# Tolerate roughly this relative deviation even if an account always trades the same amount.
_MIN_SCALE = 0.25
# Fee rates below this value are effectively zero.
_FEE_RATE_EPSILON = 1e-4


def score_transactions(ledger: DataFrame) -> DataFrame:
    """Return each transaction with its per-feature scores, total `score` and top feature as `reason`.

    A missing size or fee scores 0.
    """
    features = _extract_features(ledger)
    numeric = _numeric_features()
    bins = _categorical_features()
    rarity_scores = materialize(_score_bin_rarity(features, bins))
    account_stats = materialize(
        features.groupBy("account_id").agg(
            *[
                _moments(value).alias(f"{feature}_norm")
                for feature, value in numeric.items()
            ]
        )
    )
    # Hour bins are few enough to fit in one map per account; coin cardinality is too high for that.
    is_coin_bin = col("aspect") == "coin"
    scores_by_hour = map_from_entries(collect_list(struct("bin", "surprise"))).alias(
        "by_hour"
    )
    hour_profiles = (
        rarity_scores.filter(~is_coin_bin).groupBy("account_id").agg(scores_by_hour)
    )
    profiles = rarity_scores.filter(is_coin_bin).join(
        prepare_for_skew_join(hour_profiles.join(account_stats, "account_id")),
        "account_id",
    )

    scores = {
        name: _deviation_score(value, f"{name}_norm", account_stats)
        for name, value in numeric.items()
    }
    scores |= {"hour": col("by_hour")[bins["hour"]], "coin": col("surprise")}
    score_columns = [
        F.round(value, 9).alias(f"{feature}_surprise")
        for feature, value in scores.items()
    ]
    joined = features.withColumn("bin", bins["coin"]).join(
        profiles, ["account_id", "bin"]
    )
    labelled_scores = [
        struct(
            col(f"{feature}_surprise").alias("surprise"), lit(feature).alias("aspect")
        )
        for feature in scores
    ]
    score = sum(entry["surprise"] for entry in labelled_scores)
    reason = greatest(*labelled_scores)["aspect"]
    return joined.select(*features.columns, *score_columns).withColumns(
        {"score": score, "reason": reason}
    )


def rank_for_review(scored: DataFrame, flag_score: float = FLAG_SCORE) -> DataFrame:
    """Add each transaction's score rank within its account (`place`) and whether it is `flagged`."""
    with_sort_key = materialize(scored).withColumn(
        "order", struct(-col("score"), "date")
    )
    ranked = with_row_number(with_sort_key, "account_id", "order", "place").drop(
        "order"
    )
    return ranked.withColumn("flagged", col("score") >= flag_score)


def _extract_features(ledger: DataFrame) -> DataFrame:
    received_coin = when(is_coin("received_currency"), col("received_currency"))
    currency = coalesce(
        received_coin, "sent_currency", "received_currency", "fee_currency"
    )
    dollars = F.abs(
        to_double(coalesce("received_cost_basis", "sent_cost_basis", "fee_cost_basis"))
    )
    return ledger.select(
        "account_id",
        "date",
        currency_to_symbol(currency).alias("symbol"),
        dollars.alias("dollars"),
        safe_divide("fee_cost_basis", dollars).alias("fee_rate"),
    )


def _numeric_features() -> dict[str, Column]:
    return {"size": log1p("dollars"), "fee": log(F.abs("fee_rate") + _FEE_RATE_EPSILON)}


def _categorical_features() -> dict[str, Column]:
    """Return the hour and coin bins, hashed so that they share a type and null gets its own bin."""
    bins = {"hour": floor(hour("date") / _HOURS_PER_BIN), "coin": col("symbol")}
    return {feature: xxhash64(lit(feature), value) for feature, value in bins.items()}


def _moments(value: Column) -> Column:
    """Aggregate `value` into an array of its count, sum and sum of squares."""
    return array(to_double(F.count(value)), F.sum(value), F.sum(value * value))


def _deviation_score(
    value: Column, moments_column: str, account_stats: DataFrame
) -> Column:
    """Return the anomaly score of `value`, given its account's `_moments` in `moments_column`."""
    account_moments = [col(moments_column)[power] for power in range(3)]
    global_moments = [
        moment or 0.0
        for moment in account_stats.agg(*map(F.sum, account_moments)).first()
    ]
    prior = [
        _PRIOR_PSEUDOCOUNT * moment / (global_moments[0] or 1)
        for moment in global_moments
    ]
    count, total, sum_squares = (
        account_moments[power] - value**power + prior[power] for power in range(3)
    )
    mean = safe_divide(total, count)
    variance = safe_divide(sum_squares, count) - mean * mean + _MIN_SCALE**2
    return coalesce_zero(
        (_DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p((value - mean) ** 2 / variance / _DEGREES_OF_FREEDOM)
    )


def _score_bin_rarity(features: DataFrame, bins: dict[str, Column]) -> DataFrame:
    """Compute the rarity score (`surprise`) of each observed `bin` per account and feature (`aspect`)."""
    binned = features.withColumns(bins).unpivot(
        "account_id", list(bins), "aspect", "bin"
    )
    account_counts = materialize(binned.groupBy("account_id", "aspect", "bin").count())
    num_transactions = account_counts.select(F.sum("count") / len(bins)).scalar()
    global_counts = account_counts.groupBy("bin").agg(F.sum("count").alias("overall"))
    # Subtract one to exclude the transaction from its own baseline.
    weight = col("count") - 1 + _PRIOR_PSEUDOCOUNT * col("overall") / num_transactions
    weighted = lookup_join(account_counts, global_counts, ["bin"]).withColumn(
        "weight", weight
    )
    baselines = weighted.groupBy("account_id", "aspect").agg(
        F.max("weight").alias("usual"),
        ((count_if(col("count") == 1) - 1) / F.sum("count")).alias("novelty"),
    )
    # A new bin is less anomalous for an account that often uses a bin only once.
    rarity_score = log(col("usual") / greatest("weight", "novelty"))
    return weighted.join(
        prepare_for_skew_join(baselines), ["account_id", "aspect"]
    ).select(
        "account_id",
        "aspect",
        "bin",
        greatest(rarity_score, lit(0.0)).alias("surprise"),
    )
