"""Behavioural segmentation of accounts, using k-means on their transaction type distribution."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, count, count_if, lit, sqrt

from basisbook.functions.text import normalize_transaction_type
from basisbook.session import run_concurrently
from basisbook.sources.scratch import materialize

PROFILE_TYPES = (
    "buy",
    "sell",
    "trade",
    "send",
    "receive",
    "reward",
    "interest",
    "airdrop",
)


def build_account_profiles(ledger: DataFrame) -> DataFrame:
    """Compute each account's number of `transactions` and the share of each transaction type."""
    shares = [
        (count_if(col("kind") == txn_type) / count("*")).alias(txn_type)
        for txn_type in PROFILE_TYPES
    ]
    return (
        ledger.withColumn("kind", normalize_transaction_type())
        .groupBy("account_id")
        .agg(count("*").alias("transactions"), *shares)
    )


def segment_accounts(
    ledger: DataFrame, num_segments: int = 5, num_runs: int = 8
) -> DataFrame:
    """Assign each account a `segment` and compute its `distance` from the segment centroid.

    K-means can converge to a poor local optimum, so the best of `num_runs` runs is kept. Fewer than
    `num_segments` segments are returned only if there are fewer distinct profiles.
    """
    profiles = materialize(build_account_profiles(ledger))
    num_segments = (
        profiles.select(*PROFILE_TYPES).distinct().limit(num_segments).count()
    )
    if num_segments > 1:
        features = profiles.withColumn(
            "features", array_to_vector(array(*PROFILE_TYPES))
        )
        assigned = _fit_best_model(features, num_segments, num_runs).transform(features)
    else:
        assigned = profiles.withColumn("segment", lit(0))
    centroids = assigned.groupBy("segment").agg(
        *[avg(txn_type).alias(f"mean_{txn_type}") for txn_type in PROFILE_TYPES]
    )
    squared_diffs = [
        F.pow(col(txn_type) - col(f"mean_{txn_type}"), 2) for txn_type in PROFILE_TYPES
    ]
    return assigned.join(broadcast(centroids), "segment").select(
        "account_id",
        "transactions",
        "segment",
        sqrt(sum(squared_diffs)).alias("distance"),
    )


def _fit_best_model(
    features: DataFrame, num_segments: int, num_runs: int
) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        # One initialization step per segment finds rare profiles even among many duplicates.
        kmeans = KMeans(
            k=num_segments, initSteps=num_segments, maxIter=50, predictionCol="segment"
        )
        return kmeans.setSeed(seed).fit(features)

    models = run_concurrently(
        features.sparkSession, *[partial(fit, seed) for seed in range(num_runs)]
    )
    return min(models, key=lambda model: model.summary.trainingCost)
