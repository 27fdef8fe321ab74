"""Latent factor model of which coins are bought together, trained on all purchases.

The factors are the leading eigenvectors of the coin co-occurrence matrix, computed by subspace
iteration. Each iteration sums the coin vectors per account and then the account vectors per coin,
so coin pairs are never materialized.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    lit,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from basisbook.functions import ColumnOrName
from basisbook.functions.frames import lookup_join, prepare_for_skew_join
from basisbook.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_NUM_FACTORS = 12
_NUM_ITERATIONS = 6
# Pseudo-count added to each coin's buyer count to down-weight rarely bought coins.
_SHRINKAGE = 10
# Factors below this fraction of the strongest factor are treated as rounding noise.
_EPSILON = 1e-6


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product of two array columns."""
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def fit_latent_factors(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit account factors (`taste`) and coin factors (`appeal`) to distinct account-symbol pairs.

    Their dot product estimates how strongly buyers of the account's coins favour that symbol.
    """
    buyer_counts = purchases.groupBy("symbol").agg(
        (count("*") + _SHRINKAGE).alias("buyers")
    )
    buyer_counts, num_symbols = materialize_with_count(buyer_counts)
    basket_sizes = purchases.groupBy("account_id").agg(count("*").alias("basket"))
    interactions = materialize(
        lookup_join(purchases, buyer_counts, ["symbol"], dimension_rows=num_symbols)
        .join(prepare_for_skew_join(basket_sizes), "account_id")
        .withColumn("weight", 1 / sqrt(col("basket") * col("buyers")))
    )

    def sum_by_account(coins: DataFrame) -> DataFrame:
        joined = lookup_join(
            interactions, coins.drop("buyers"), ["symbol"], dimension_rows=num_symbols
        )
        return joined.groupBy("account_id", "basket").agg(_weighted_sum())

    initial_vector = transform(
        lit([*range(_NUM_FACTORS)]), lambda i: xxhash64("symbol", i) / 2.0**63
    )
    coins = buyer_counts.withColumn("vector", initial_vector)
    for _ in range(_NUM_ITERATIONS):
        joined = interactions.join(
            prepare_for_skew_join(sum_by_account(coins).drop("basket")), "account_id"
        )
        coins, strengths = _orthonormalize(
            joined.groupBy("symbol", "buyers").agg(_weighted_sum())
        )

    account_factors = transform("vector", lambda x: x / sqrt("basket"))
    coin_factors = zip_with(
        "vector", lit(strengths), lambda x, s: x * sqrt(s * col("buyers"))
    )
    return (
        sum_by_account(coins).select("account_id", account_factors.alias("taste")),
        coins.select("symbol", coin_factors.alias("appeal")),
    )


def _weighted_sum() -> Column:
    sums_sql = ", ".join(f"sum(weight * vector[{i}])" for i in range(_NUM_FACTORS))
    return expr(f"array({sums_sql})").alias("vector")


def _orthonormalize(coins: DataFrame) -> tuple[DataFrame, list[float]]:
    """Return orthonormalized coin factors and their singular values relative to the largest."""
    lower_triangle = np.tril_indices(_NUM_FACTORS)
    sums_sql = ", ".join(
        f"sum(vector[{i}] * vector[{j}])" for i, j in zip(*lower_triangle)
    )
    coins, metrics = materialize_with_metrics(
        coins, products=expr(f"array({sums_sql})")
    )
    gram_matrix = np.zeros((_NUM_FACTORS, _NUM_FACTORS))
    gram_matrix[lower_triangle] = [product or 0 for product in metrics["products"]]
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    singular_values = np.sqrt(eigenvalues.clip(min=0))
    projection = eigenvectors / np.where(
        singular_values > _EPSILON * singular_values.max(), singular_values, np.inf
    )
    projected = transform(
        lit(projection.T.tolist()), lambda direction: dot(direction, "vector")
    )
    return (
        coins.withColumn("vector", projected),
        (singular_values / (singular_values.max() or 1)).tolist(),
    )
