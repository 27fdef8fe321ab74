"""Coin recommendations per account, scored by latent-factor affinity plus a popularity term.

The top-N result is exact, although only a few coins are scored per account. The account's most
popular unpurchased coins give a score threshold. A score is bounded by the product of the two
vector norms (Cauchy-Schwarz), so coins whose norm is too small to reach the threshold are pruned.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    lit,
    log2,
    sequence,
    sqrt,
    struct,
)

from basisbook.functions.frames import top_n_per_key, lookup_join, union_by_name
from basisbook.functions.text import is_coin, currency_to_symbol
from basisbook.functions.times import timestamp_lit
from basisbook.models.tastes import dot, fit_latent_factors
from basisbook.operators.numbering import with_row_number
from basisbook.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

NUM_RECOMMENDATIONS = 5

# Weight of a coin's share of all purchases, relative to its latent-factor affinity.
_POPULARITY_WEIGHT = 0.25
# Coins are bucketed into tiers by vector norm, with this many tiers per doubling of the norm.
_TIERS_PER_DOUBLING = 4
_ACCOUNT_SYMBOL_KEY = ["account_id", "symbol"]
_RECOMMENDATION_COLUMNS = ["account_id", "place", "symbol"]


class Recommender:
    """Coin recommender trained on purchases made before `holdout_start`."""

    def __init__(self, ledger: DataFrame, holdout_start: datetime):
        is_training = col("date") < timestamp_lit(holdout_start)
        purchases = _purchases(ledger)
        self._later = (
            purchases.filter(~is_training).select(_ACCOUNT_SYMBOL_KEY).distinct()
        )
        training_pairs = (
            purchases.filter(is_training).select(_ACCOUNT_SYMBOL_KEY).distinct()
        )
        self._bought, self._purchases = materialize_with_count(training_pairs)
        self._popularity = materialize(_rank_by_popularity(self._bought))

    def suggestions(self, top_n: int = NUM_RECOMMENDATIONS) -> DataFrame:
        """Return the `top_n` highest-scoring unpurchased coins for each account."""
        # Treat popularity as an extra factor, split across both vectors to keep their norms small.
        scale = max(self._purchases, 1) ** -0.5
        account_term = lit(_POPULARITY_WEIGHT * scale)
        coin_term = col("buyers") * scale
        affinity = greatest(dot("taste", "appeal"), lit(0.0))
        # Cast to single precision so that mathematically equal scores tie consistently across runs.
        score = (affinity + account_term * coin_term).cast("float")

        def norm_to_tier(norm: Column) -> Column:
            return ceil(_TIERS_PER_DOUBLING * log2(norm))

        accounts, coins = fit_latent_factors(self._bought)
        coin_norm = sqrt(dot("appeal", "appeal") + coin_term**2)
        coins = coins.join(self._popularity, "symbol").withColumn(
            "tier", norm_to_tier(coin_norm)
        )
        coins, metrics = materialize_with_metrics(
            coins, rows=count("*"), top=F.max("tier")
        )
        thresholds = (
            lookup_join(
                self.baseline(top_n), coins, ["symbol"], dimension_rows=metrics["rows"]
            )
            .join(accounts, "account_id")
            .groupBy("account_id", "taste")
            .agg((F.min(score) * (1 - 1e-6)).alias("bar"))
        )
        min_tier = norm_to_tier(
            col("bar") / sqrt(dot("taste", "taste") + account_term**2)
        )
        probes = thresholds.withColumn(
            "tier", explode(sequence(min_tier, lit(metrics["top"] or 0)))
        )
        candidates = lookup_join(
            probes, coins, ["tier"], dimension_rows=metrics["rows"]
        )
        scored = candidates.select(
            *_ACCOUNT_SYMBOL_KEY, "rank", "bar", score.alias("score")
        )
        above_threshold = scored.filter(col("score") >= col("bar"))
        return self._best_new(above_threshold, [desc("score"), "rank"], top_n).select(
            _RECOMMENDATION_COLUMNS
        )

    def baseline(self, top_n: int = NUM_RECOMMENDATIONS) -> DataFrame:
        """Return the `top_n` most popular unpurchased coins for each account."""
        return self._best_new(self._popular(top_n), ["rank"], top_n).select(
            _RECOMMENDATION_COLUMNS
        )

    def held_out_hits(
        self, recommendations: DataFrame, top_n: int = NUM_RECOMMENDATIONS
    ) -> DataFrame:
        """Count the accounts that bought a recommended coin during the holdout period.

        Returns a single row with the counts for the model and the popularity baseline.
        """
        combined = union_by_name(
            recommendations.withColumn("model_hits", col("account_id")),
            self.baseline(top_n).withColumn("baseline_hits", col("account_id")),
        )
        return combined.join(self._later, _ACCOUNT_SYMBOL_KEY, "left_semi").agg(
            *[
                count_distinct(name).alias(name)
                for name in ("model_hits", "baseline_hits")
            ]
        )

    def _popular(self, top_n: int) -> DataFrame:
        """Return enough top-ranked coins per account to include `top_n` unpurchased ones."""
        ranks = self._bought.groupBy("account_id").agg(
            explode(sequence(lit(1), count("*") + top_n)).alias("rank")
        )
        return lookup_join(ranks, self._popularity, ["rank"])

    def _best_new(
        self, candidates: DataFrame, order_by: list[Column | str], top_n: int
    ) -> DataFrame:
        unpurchased = candidates.join(self._bought, _ACCOUNT_SYMBOL_KEY, "left_anti")
        return top_n_per_key(unpurchased, ["account_id"], order_by, top_n)


def _purchases(ledger: DataFrame) -> DataFrame:
    """Return the transactions that acquire a coin in exchange for cash or a coin."""
    return ledger.filter(
        is_coin("received_currency")
        & col("sent_currency").isNotNull()
        & (col("received_quantity") > 0)
    ).select(
        "account_id", "date", currency_to_symbol("received_currency").alias("symbol")
    )


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Rank symbols by descending number of `buyers`, breaking ties by ascending symbol."""
    sort_key = struct(-count("*"), "symbol").cast(
        "struct<fewer_buyers:long,symbol:string>"
    )
    symbols = purchases.groupBy("symbol").agg(
        count("*").alias("buyers"), sort_key.alias("order"), lit(0).alias("all")
    )
    return with_row_number(symbols, "all", "order", "rank").select(
        "symbol", "buyers", "rank"
    )
