"""Highest in, first out (HIFO) lot matching.

The lot that a sale consumes depends on all earlier sales, so each holding is matched in one
sequential pass with a heap. A holding too large for one task is first partitioned into unit cost
bands. Lots above any given unit cost act as a single inventory that sales consume first,
regardless of the cheaper lots. The shortfalls of a few such inventories therefore determine how
much of each sale is allocated to each band, after which the bands can be matched independently.
"""

import heapq
from collections.abc import Iterator
from decimal import Decimal, localcontext

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    pandas_udf,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from basisbook.functions.amounts import AMOUNT_TYPE, amount_lit, subtract
from basisbook.functions.frames import (
    top_n_per_key,
    lookup_join,
    map_sorted_groups,
    union_by_name,
)
from basisbook.operators.lots.oldest_first import oldest_first_pieces
from basisbook.operators.lots.stock import (
    HOLDING_KEY,
    shortfall,
    inventory_change,
    with_inventory_levels,
)
from basisbook.operators.timeline import Timeline
from basisbook.session import get_max_group_rows
from basisbook.sources.scratch import materialize, materialize_with_count

_BAND_KEY = (*HOLDING_KEY, "band")
_BANDS_PER_SPLIT = 8
# Number of lots sampled to choose band boundaries. Affects load balancing, never the result.
_BOUNDARY_SAMPLE_SIZE = 256
# Enough digits to distinguish any two distinct quotients of 38-digit numbers.
_DIVISION_PRECISION = 2 * AMOUNT_TYPE.precision + 2


def match_lots_hifo(legs: DataFrame) -> DataFrame:
    """Match legs from `get_lot_legs` by highest unit cost first, breaking ties by oldest lot.

    The output has the same schema as `oldest_first_pieces`.
    """
    max_group_rows = get_max_group_rows(legs.sparkSession)
    legs = legs.withColumn("band", lit(""))
    small_band_dfs, single_lot_dfs = [], []
    while True:
        band_sizes = legs.groupBy(*_BAND_KEY).agg(
            count("*").alias("legs"), count_if("is_lot").alias("lots")
        )
        oversized_bands, oversized_count = materialize_with_count(
            band_sizes.where(col("legs") > max_group_rows).drop("legs")
        )
        if not oversized_count:
            small_band_dfs.append(legs)
            break
        legs_with_counts = lookup_join(
            legs,
            oversized_bands,
            _BAND_KEY,
            "left",
            spread_by=["date"],
            dimension_rows=oversized_count,
        )
        small_band_dfs.append(legs_with_counts.where(col("lots").isNull()).drop("lots"))
        if not oversized_bands.where(col("lots") <= 1).isEmpty():
            single_lot_dfs.append(legs_with_counts.where(col("lots") <= 1).drop("lots"))
        legs = materialize(
            _split_into_bands(legs_with_counts.where(col("lots") > 1).drop("lots"))
        )

    match_dfs = [_match_lots_by_band(union_by_name(*small_band_dfs))]
    if single_lot_dfs:
        # All methods are equivalent for a single lot, and FIFO avoids the sequential pass.
        match_dfs.append(oldest_first_pieces(union_by_name(*single_lot_dfs), _BAND_KEY))
    return union_by_name(*match_dfs).drop("band")


def _match_lots_by_band(legs: DataFrame) -> DataFrame:
    legs = legs.drop("date")
    details = col("details")
    output_template = legs.select(
        *_BAND_KEY, "quantity", details.alias("lot"), details.alias("outflow")
    )
    return map_sorted_groups(
        legs, _BAND_KEY, ["details.date"], _match_band_batch, output_template.schema
    )


def _match_band_batch(legs: pa.Table, bands: list[range]) -> dict:
    """Return a batch's lot matches as columns. Matching uses row indices; Arrow copies details."""
    details = legs["details"]
    columns = [legs["is_lot"], legs["quantity"], pc.struct_field(details, "dollars")]
    values = [column.to_pylist() for column in columns]
    with localcontext(prec=_DIVISION_PRECISION):
        lot_matches = [
            lot_match
            for band in bands
            for lot_match in _consume_lots_hifo(band, *values)
        ]
    quantities, lot_indices, outflow_indices = zip(*lot_matches)
    lot_indices, outflow_indices = pa.array(lot_indices, pa.int64()), pa.array(
        outflow_indices, pa.int64()
    )
    key_columns = {
        name: legs[name].take(pc.coalesce(lot_indices, outflow_indices))
        for name in _BAND_KEY
    }
    detail_columns = {
        "lot": details.take(lot_indices),
        "outflow": details.take(outflow_indices),
    }
    return {**key_columns, "quantity": quantities, **detail_columns}


def _consume_lots_hifo(
    band: range, is_lot: list[bool], remaining: list[Decimal], dollars: list[Decimal]
) -> Iterator[tuple[Decimal, int | None, int | None]]:
    """Yield one band's matches as (quantity, lot index, outflow index). Mutates `remaining`."""
    lot_heap = []
    for leg_idx in band:
        if is_lot[leg_idx]:
            heapq.heappush(lot_heap, (-dollars[leg_idx] / remaining[leg_idx], leg_idx))
            continue
        while remaining[leg_idx] and lot_heap:
            _, lot_idx = lot_heap[0]
            matched_quantity = min(remaining[leg_idx], remaining[lot_idx])
            yield matched_quantity, lot_idx, leg_idx
            remaining[leg_idx] -= matched_quantity
            remaining[lot_idx] -= matched_quantity
            if not remaining[lot_idx]:
                heapq.heappop(lot_heap)
        if remaining[leg_idx]:
            yield remaining[leg_idx], None, leg_idx
    for _, lot_idx in lot_heap:
        yield remaining[lot_idx], lot_idx, None


def _split_into_bands(legs: DataFrame) -> DataFrame:
    """Assign each lot to a sub-band and allocate each sent leg across the sub-bands it consumes."""
    cost_sort_key = pandas_udf(_unit_cost_sort_keys, StringType())(
        "details.dollars", "details.quantity"
    )
    lots = legs.where("is_lot").withColumn("rank", struct(cost_sort_key, "date"))
    ranked_legs = materialize(union_by_name(lots, legs.where(~col("is_lot"))))
    boundaries, band_count = materialize_with_count(
        _compute_band_boundaries(ranked_legs.where("is_lot"))
    )
    banded_legs = lookup_join(
        ranked_legs,
        boundaries,
        _BAND_KEY,
        spread_by=["date"],
        dimension_rows=band_count,
    ).select(
        *legs.columns,
        array_size(F.filter("borders", lambda boundary: boundary < col("rank"))).alias(
            "own_band"
        ),
    )

    is_lot = col("is_lot")
    own_band = col("own_band")
    changes_through_band = {
        f"through_{band}": when(
            ~is_lot | (own_band <= band), inventory_change()
        ).otherwise(amount_lit(0))
        for band in range(_BANDS_PER_SPLIT - 1)
    }
    levels = with_inventory_levels(
        Timeline.of(banded_legs, _BAND_KEY, ["date"]), changes_through_band
    )
    # A sent leg's unfilled quantity before each band. The last band also gets any final shortfall.
    unfilled_quantities = array(
        "quantity", *map(shortfall, changes_through_band), amount_lit(0)
    )
    all_bands = sequence(lit(0), lit(_BANDS_PER_SPLIT - 1))
    exploded_legs = levels.rows.withColumn("wanted", unfilled_quantities).withColumn(
        "part", explode(when(is_lot, array(own_band)).otherwise(all_bands))
    )
    allocated_quantity = subtract(get("wanted", "part"), get("wanted", col("part") + 1))
    return (
        exploded_legs.withColumns(
            {
                "band": concat("band", col("part").cast("string")),
                "quantity": when(is_lot, col("quantity")).otherwise(allocated_quantity),
            }
        )
        .where(col("quantity") > 0)
        .select(*legs.columns)
    )


def _compute_band_boundaries(lots: DataFrame) -> DataFrame:
    """Compute the inclusive upper rank boundaries of each band's sub-bands.

    At least one lot always ranks after the last boundary.
    """
    sample = top_n_per_key(
        lots, _BAND_KEY, [xxhash64("band", "date"), "date"], _BOUNDARY_SAMPLE_SIZE
    )
    ranks = sample.groupBy(*_BAND_KEY).agg(
        sort_array(collect_list("rank")).alias("ranks")
    )
    boundaries = [
        get("ranks", ((array_size("ranks") - 1) * band / _BANDS_PER_SPLIT).cast("int"))
        for band in range(1, _BANDS_PER_SPLIT)
    ]
    return ranks.select(*_BAND_KEY, array(*boundaries).alias("borders"))


def _unit_cost_sort_keys(dollars: pd.Series, quantity: pd.Series) -> pd.Series:
    """Return fixed-width strings that sort by descending unit cost and tie only on equal costs."""
    upper_bound = Decimal(2).scaleb(AMOUNT_TYPE.precision)
    with localcontext(prec=_DIVISION_PRECISION + AMOUNT_TYPE.precision + 1):
        return (upper_bound - dollars / quantity).map(
            f"{{:.{_DIVISION_PRECISION}f}}".format
        )
