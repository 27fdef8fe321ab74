"""Skew-tolerant join and grouping helpers."""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    struct,
    try_element_at,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basisbook.functions import ColumnOrName
from basisbook.session import fits_broadcast, get_shuffle_partitions

MAX_BROADCAST_ROWS = 200_000

_SALT_COLUMN = "_salt"
# Count keys by hash bucket so the result size is bounded regardless of key cardinality.
_BUCKETS_PER_PARTITION = 64
_SIEVE_WORDS = 1 << 18


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row per key by `order_by`, plus any `aggregates` over all rows of that key.

    Implemented as an aggregation, so it is partially aggregated before the shuffle and supports
    streaming DataFrames.
    """
    payload = struct(*[name for name in rows.columns if name not in keys])
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    latest = rows.groupBy(*keys).agg(
        max_by(payload, struct(*order_by)).alias("_latest"), *agg_exprs
    )
    return latest.select(*keys, "_latest.*", *aggregates)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the first `count` rows per key by `order_by`, with a 1-based row number in `place`.

    For limits up to 1,000, Spark applies the limit within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).where(col("place") <= count)


def force_repartition(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the session's shuffle partition count, by `keys` if given.

    Adaptive query execution (AQE) coalesces partitions by size, which removes the parallelism
    needed for expensive downstream work. An explicit partition count prevents this.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = ("account_id",),
    dimension_rows: int | None = None,
    fixed_salts: int | None = None,
) -> DataFrame:
    """Join facts to a much smaller dimension table on potentially skewed keys.

    Supports inner, left, semi and anti joins. The dimension is broadcast only if it passes a size
    check, using the row count `dimension_rows` if given (assumes narrow rows) and Spark's
    statistics otherwise.

    Larger dimensions use a salted join. This first runs a job to count the fact keys, so
    materialize `facts` if it is expensive to compute. Rows with hot keys are distributed across
    tasks by hashing `spread_by`, and only the dimension rows for those keys are replicated. AQE
    further splits any partition that is still large. Set `fixed_salts` to skip the count and
    replicate the entire dimension that many times instead.
    """
    has_row_count = dimension_rows is not None
    can_broadcast = (
        dimension_rows <= MAX_BROADCAST_ROWS
        if has_row_count
        else fits_broadcast(dimension)
    )
    if can_broadcast:
        return facts.join(broadcast(dimension), list(keys), how)
    num_salts = lit(fixed_salts) if fixed_salts else _num_salts(facts, keys)
    salted_facts = facts.withColumn(_SALT_COLUMN, pmod(F.hash(*spread_by), num_salts))
    salted_dimension = dimension.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(
        disable_broadcast(salted_dimension), [*keys, _SALT_COLUMN], how
    ).drop(_SALT_COLUMN)


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side of the join is broadcast.

    Spark estimates size from compressed files and ignores the fan-out of an explode, so it may
    otherwise broadcast data that takes a hundred times the estimated size in memory.
    """
    return rows.hint("merge")


def split_by_bloom_filter(
    rows: DataFrame, other: DataFrame, *cols: ColumnOrName
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches against `other` on `cols`.

    Broadcasts a Bloom filter of `other` (at most 2 MB), so `rows` is not shuffled. False positives
    increase as the filter fills, but there are no false negatives. Column types must match on both
    sides.
    """
    key_hash = xxhash64(*cols)
    word_index = pmod(shiftright(key_hash, 6), lit(_SIEVE_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return joined.where(might_match).select(rows.columns), joined.where(
        ~might_match
    ).select(rows.columns)


def prefiltered_anti_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    sift_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Anti join `rows` to `other`, shuffling only the possible matches from `split_by_bloom_filter`.

    `sift_by` must be functionally dependent on `keys`, with few keys per value. Shuffled rows are
    co-located by `sift_by`, so repeated values compress regardless of the partition count.
    """
    candidates, unmatched = split_by_bloom_filter(rows, other, *sift_by)
    group_hash = xxhash64(*sift_by)
    join_key = struct(*keys)
    other_keys = other.select(*keys).dropna().repartition(group_hash)
    keys_by_group = other_keys.groupBy(group_hash.alias("_group")).agg(
        collect_list(join_key).alias("_keys")
    )
    join_condition = (group_hash == col("_group")) & array_contains("_keys", join_key)
    return union_by_name(
        unmatched,
        candidates.join(disable_broadcast(keys_by_group), join_condition, "left_anti"),
    )


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate that is too large to salt before joining on its grouping key.

    Spark would otherwise reuse the aggregate's partitioning for the join, and AQE can split a
    skewed partition only when both sides come directly from a shuffle.
    """
    return aggregated.hint("rebalance")


def map_sorted_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    func: Callable[[pa.Table, list[range]], dict | list[dict]],
    schema: StructType,
) -> DataFrame:
    """Apply a Python function to sorted groups, for logic that window functions cannot express.

    `func` receives an Arrow table of complete groups and the row range of each, which avoids
    per-group call overhead with millions of small groups. It returns a dict of columns or a list
    of records matching `schema`. Keys must be non-null, and the caller must bound the group size.
    """
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, group_ranges in _align_batches_to_groups(batches, keys):
            result = func(table, group_ranges)
            build_table = (
                pa.Table.from_pydict
                if isinstance(result, dict)
                else pa.Table.from_pylist
            )
            yield from build_table(result, arrow_schema).to_batches()

    sorted_rows = force_repartition(rows, *keys).sortWithinPartitions(*keys, *order_by)
    return sorted_rows.mapInArrow(process_partition, schema)


def _num_salts(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Return the salt count for each row's key, targeting half an average partition per salt."""
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    if facts.isStreaming:
        # Streams cannot be counted, so any key may be hot; sqrt balances parallelism and replication.
        return lit(min(num_partitions, math.ceil(4 * math.sqrt(num_partitions))))
    # Equal keys produce the same hash only if they have the same type on both sides of the join.
    typed_keys = [col(key).try_cast(facts.schema[key].dataType) for key in keys]
    bucket = pmod(F.hash(*typed_keys), lit(num_partitions * _BUCKETS_PER_PARTITION))
    bucket_counts = dict(facts.groupBy(bucket).count().collect())
    rows_per_salt = max(1, sum(bucket_counts.values()) / (2 * num_partitions))
    hot_entries = [
        f"{bucket_id}, {math.ceil(count / rows_per_salt)}"
        for bucket_id, count in bucket_counts.items()
        if count > rows_per_salt
    ]
    if not hot_entries:
        return lit(1)
    return coalesce(
        try_element_at(expr(f"map({', '.join(hot_entries)})"), bucket), lit(1)
    )


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, list[range]]]:
    """Rechunk sorted batches at key boundaries, yielding each table with its groups' row ranges."""
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        key_changes = [
            pc.not_equal(table[key][1:], table[key][:-1]).to_numpy() for key in keys
        ]
        group_starts = [0, *(np.flatnonzero(np.any(key_changes, axis=0)) + 1)]
        if len(group_starts) > 1:
            yield table[: group_starts[-1]], [
                range(*bounds) for bounds in pairwise(group_starts)
            ]
        pending_batches = table[group_starts[-1] :].to_batches()
    if pending_batches:
        table = pa.Table.from_batches(pending_batches)
        yield table, [range(len(table))]
