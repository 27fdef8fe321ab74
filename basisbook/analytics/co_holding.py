"""Co-occurrence analysis of coins held in the same account.

A pair is reported only if it has at least two holders, and most pairs in a very wide portfolio
(one with many symbols) have only one. Three exact optimizations keep the work close to the
output size:

- symbols with a single holder are pruned first;
- the widest accounts generate pairs only from symbols held by at least two of them, and their
  contribution to the counts comes from a per-symbol bitmask;
- pairs are generated in tiles of bounded size, which are deduplicated and then repartitioned
  across the cluster.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_and,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from basisbook.functions.amounts import to_double, coalesce_zero
from basisbook.functions.frames import (
    lookup_join,
    prepare_for_skew_join,
    force_repartition,
)
from basisbook.sources.scratch import materialize

SYMBOLS_PER_TILE = 256

_MASK_BITS = 64


def compute_co_holding_lift(
    held_symbols: DataFrame, symbols_per_tile: int = SYMBOLS_PER_TILE
) -> DataFrame:
    """Compute the lift of each symbol pair with at least two holders in `get_held_symbols` output."""
    held_symbols = materialize(held_symbols)
    portfolio_sizes = held_symbols.groupBy("account_id").agg(count("*").alias("width"))
    holdings_with_bits = held_symbols.join(
        broadcast(_assign_wide_account_bits(portfolio_sizes, symbols_per_tile)),
        "account_id",
        "left",
    )
    symbol_stats = materialize(
        holdings_with_bits.groupBy("symbol")
        .agg(count("*").alias("holders"), coalesce_zero(bit_or("bit")).alias("mask"))
        .filter(col("holders") > 1)
    )
    is_narrow = col("bit").isNull()
    candidate_holdings = (
        lookup_join(holdings_with_bits, symbol_stats, ["symbol"])
        .filter(is_narrow | (bit_count("mask") > 1))
        .join(prepare_for_skew_join(portfolio_sizes), "account_id")
        .select(
            "account_id",
            "symbol",
            is_narrow.cast("long").alias("weight"),
            ceil(col("width") / symbols_per_tile).alias("parts"),
        )
    )
    pairs = materialize(_sum_pair_weights(candidate_holdings))
    for side, other_side in ("ab", "ba"):
        side_stats = symbol_stats.toDF(
            *[f"{name}_{side}" for name in symbol_stats.columns]
        )
        pairs = lookup_join(
            pairs, side_stats, [f"symbol_{side}"], spread_by=[f"symbol_{other_side}"]
        )

    co_holder_count = col("weight") + bit_count(col("mask_a").bitwiseAND(col("mask_b")))
    account_count = portfolio_sizes.select(count("*")).scalar()
    return pairs.filter(co_holder_count > 1).select(
        "symbol_a",
        "symbol_b",
        co_holder_count.alias("holders_both"),
        "holders_a",
        "holders_b",
        (
            to_double(co_holder_count)
            * account_count
            / col("holders_a")
            / col("holders_b")
        ).alias("lift"),
    )


def _assign_wide_account_bits(
    portfolio_sizes: DataFrame, symbols_per_tile: int
) -> DataFrame:
    """Assign each of the widest accounts a unique `bit`; any beyond the mask size are fully paired."""
    sort_order = [desc("width"), "account_id"]
    widest_accounts = (
        portfolio_sizes.filter(col("width") > symbols_per_tile)
        .orderBy(sort_order)
        .limit(_MASK_BITS)
    )
    bit_index = row_number().over(Window.orderBy(sort_order)) - 1
    bit = call_function("shiftleft", lit(1).cast("long"), bit_index)
    return widest_accounts.select("account_id", bit.alias("bit"))


def _sum_pair_weights(holdings: DataFrame) -> DataFrame:
    """For each symbol pair, sum the `weight` of the accounts that hold both symbols.

    Each account's symbols are hashed into `parts` buckets, and a tile is a pair of buckets.
    """
    bucketed_holdings = holdings.withColumn(
        "part", pmod(xxhash64("symbol"), "parts")
    ).withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
    bucket = col("part")
    other_bucket = col("other")
    tile_key = sort_array(array(bucket, other_bucket))
    tiles = bucketed_holdings.groupBy("account_id", "weight", tile_key).agg(
        sort_array(collect_list(when(bucket <= other_bucket, col("symbol")))).alias(
            "firsts"
        ),
        sort_array(collect_list(when(bucket >= other_bucket, col("symbol")))).alias(
            "seconds"
        ),
        bool_and(bucket == other_bucket).alias("diagonal"),
    )
    distinct_tiles = tiles.groupBy("firsts", "seconds", "diagonal").agg(
        F.sum("weight").alias("weight")
    )
    return (
        force_repartition(distinct_tiles)
        .select(explode("firsts").alias("first"), "seconds", "diagonal", "weight")
        .select("first", explode("seconds").alias("second"), "diagonal", "weight")
        .filter(~col("diagonal") | (col("first") < col("second")))
        .groupBy(
            least("first", "second").alias("symbol_a"),
            greatest("first", "second").alias("symbol_b"),
        )
        .agg(F.sum("weight").alias("weight"))
    )
