"""Trading activity across all accounts, using sketches and counts with map-side aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from basisbook.analytics.swaps import extract_swaps
from basisbook.functions.amounts import to_double, total
from basisbook.functions.text import currency_to_symbol
from basisbook.functions.times import truncate_to_month
from basisbook.operators.legs import explode_legs
from basisbook.sources.scratch import materialize_with_metrics

# 2^13 HyperLogLog buckets give distinct counts a standard error of about 1.2%.
_HLL_LG_CONFIG_K = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_active_accounts(ledger: DataFrame) -> DataFrame:
    """Count legs and estimate distinct accounts per symbol and period (month, year or 'all').

    The monthly sketches are merged for the longer periods, so the ledger is read once.
    """
    monthly_sketches = (
        explode_legs(ledger)
        .groupBy(
            currency_to_symbol("coin").alias("symbol"),
            truncate_to_month("date").alias("month"),
        )
        .agg(
            count("*").alias("legs"),
            hll_sketch_agg("account_id", _HLL_LG_CONFIG_K).alias("seen"),
        )
    )
    month = date_format("month", "yyyy-MM")
    year = date_format("month", "yyyy")
    periods = array(month, year, lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("symbol", "period")
        .agg(
            F.sum("legs").alias("legs"),
            hll_sketch_estimate(hll_union_agg("seen")).alias("accounts"),
        )
    )


def compute_trade_size_quantiles(ledger: DataFrame) -> DataFrame:
    """Compute purchase count, maximum size and size quantiles (in USD) per symbol and year."""
    purchases = ledger.dropna(subset=["received_currency", "sent_currency"]).filter(
        col("received_cost_basis") > 0
    )
    trade_size = to_double("received_cost_basis")
    quantiles = percentile_approx(
        trade_size, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return purchases.groupBy(
        currency_to_symbol("received_currency").alias("symbol"),
        F.year("date").alias("trade_year"),
    ).agg(
        count("*").alias("purchases"),
        F.max(trade_size).alias("largest"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
    )


def find_frequent_pairs(ledger: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the directed currency pairs that make up at least `min_share` of all swaps.

    Pairs are partially aggregated before the shuffle, so exact counts are cheap.
    """
    pair_counts = (
        extract_swaps(ledger)
        .groupBy("sent_symbol", "received_symbol")
        .agg(count("*").alias("swaps"))
    )
    pair_counts, metrics = materialize_with_metrics(pair_counts, swaps=total("swaps"))
    frequent_pairs = pair_counts.filter(col("swaps") >= min_share * metrics["swaps"])
    return frequent_pairs.withColumn("total_swaps", lit(metrics["swaps"]).cast("long"))
