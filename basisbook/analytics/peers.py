"""Approximate nearest-neighbour search for accounts with similar holdings.

Accounts are bucketed by MinHash prefixes of several lengths, as in an LSH forest (Bawa et
al., 2005). Accounts in a bucket share the symbols that produced its hashes, and the one with the
fewest other symbols is likely the most similar to all of them. Each account is compared only with
that representative, which keeps the cost linear regardless of bucket size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    col,
    count,
    explode,
    inline,
    lit,
    min_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from basisbook.functions.frames import latest_per_key, prepare_for_skew_join
from basisbook.sources.scratch import materialize

MIN_SYMBOLS = 3
NUM_TREES = 64

_PREFIX_LENGTHS = (3, 5, 8)


def find_similar_portfolios(
    held_symbols: DataFrame, min_symbols: int = MIN_SYMBOLS, num_trees: int = NUM_TREES
) -> DataFrame:
    """Return the best match found for each account, with their exact Jaccard `similarity`.

    Expects the output of `get_held_symbols`. Increasing `num_trees` improves recall at a
    proportional cost.
    """
    portfolio_sizes = held_symbols.groupBy("account_id").agg(
        count("*").cast("int").alias("symbols")
    )
    eligible_holdings = materialize(
        held_symbols.join(
            prepare_for_skew_join(
                portfolio_sizes.filter(col("symbols") >= min_symbols)
            ),
            "account_id",
        )
    )
    scored_pairs = _with_jaccard_similarity(
        _generate_candidate_pairs(eligible_holdings, num_trees), eligible_holdings
    )
    symmetric_pairs = array(
        struct(
            col("smaller").alias("account_id"), col("larger").alias("peer_account_id")
        ),
        struct(
            col("larger").alias("account_id"), col("smaller").alias("peer_account_id")
        ),
    )
    best_matches = latest_per_key(
        scored_pairs.select(inline(symmetric_pairs), "similarity"),
        ["account_id"],
        ["similarity", "peer_account_id"],
    )
    return (
        eligible_holdings.select("account_id", "symbols")
        .distinct()
        .join(best_matches, "account_id", "left")
    )


def _generate_candidate_pairs(holdings: DataFrame, num_trees: int) -> DataFrame:
    """Return distinct pairs of a bucket's representative (`smaller`) and each other account (`larger`)."""
    hashes = [
        xxhash64("symbol", "tree", lit(index)) for index in range(max(_PREFIX_LENGTHS))
    ]
    prefix_hashes = [
        xxhash64(*map(F.min, hashes[:length])) for length in _PREFIX_LENGTHS
    ]
    # Also hash the full symbol set, so that identical portfolios always share a bucket.
    full_set_hash = when(col("tree") == 0, bit_xor(hashes[0]))
    buckets = (
        holdings.withColumn("tree", explode(sequence(lit(0), lit(num_trees - 1))))
        .groupBy("account_id", "symbols", "tree")
        .agg(array_compact(array(*prefix_hashes, full_set_hash)).alias("buckets"))
        .select("account_id", "symbols", explode("buckets").alias("bucket"))
    )
    smallest_account = min_by(
        "account_id", struct("symbols", xxhash64("account_id", "bucket"))
    )
    representatives = (
        buckets.groupBy("bucket")
        .agg(smallest_account.alias("smaller"), count("*").alias("accounts"))
        .filter(col("accounts") > 1)
    )
    return (
        buckets.join(prepare_for_skew_join(representatives), "bucket")
        .filter(col("account_id") != col("smaller"))
        .select("smaller", col("account_id").alias("larger"))
        .distinct()
    )


def _with_jaccard_similarity(pairs: DataFrame, holdings: DataFrame) -> DataFrame:
    """Compute each pair's Jaccard similarity by looking up the smaller symbol set in the larger."""

    def rename_for_side(side: str) -> DataFrame:
        return holdings.withColumnsRenamed(
            {"account_id": side, "symbols": f"{side}_size"}
        )

    intersection_size = count("*")
    union_size = col("smaller_size") + col("larger_size") - intersection_size
    return (
        pairs.join(rename_for_side("smaller"), "smaller")
        .join(rename_for_side("larger"), ["larger", "symbol"])
        .groupBy("smaller", "larger", "smaller_size", "larger_size")
        .agg((intersection_size / union_size).alias("similarity"))
    )
