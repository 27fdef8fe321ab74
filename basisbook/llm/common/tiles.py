"""Pairwise comparison within groups, tiled to bound task size regardless of group size.

Rows are `stored` (build side), `probing` (probe side), or both. A group with too many of either is
split into a grid of tiles, in which each stored row is paired with each probing row exactly once.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from basisbook.functions.frames import lookup_join
from basisbook.llm.common.arrays import expand_ranges, slice_by_weight
from basisbook.llm.common.frames import checkpoint_with_count
from basisbook.session import get_max_group_rows

TILE_COLUMNS = ["stored_part", "probing_part"]


def assign_tiles(
    df: DataFrame, group_keys: Sequence[str], id_columns: Sequence[str], side: int
) -> DataFrame:
    """Add `TILE_COLUMNS`, limiting each tile to about `side` stored and `side` probing rows.

    Each row is replicated to all its tiles, with `stored` and `probing` set per tile. `id_columns`
    identify a row within its group. `side` is capped at the session's group row limit.
    """
    side = min(side, get_max_group_rows(df.sparkSession))
    grid_sizes_df = df.groupBy(*group_keys).agg(
        greatest(ceil(count_if("stored") / side), lit(1)).alias("across"),
        greatest(ceil(count_if("probing") / side), lit(1)).alias("down"),
    )
    oversized_df, num_oversized = checkpoint_with_count(
        grid_sizes_df.filter(col("across") * col("down") > 1)
    )
    if not num_oversized:
        return df.withColumns(dict.fromkeys(TILE_COLUMNS, lit(0)))

    grid_width, grid_height = (coalesce(name, lit(1)) for name in ("across", "down"))
    stored_part, probing_part = (
        pmod(xxhash64(*id_columns), size) for size in (grid_width, grid_height)
    )
    zero = lit(0).cast("long")
    stored_tiles = transform(
        sequence(zero, grid_height - 1), lambda part: array(stored_part, part)
    )
    probing_tiles = transform(
        sequence(zero, grid_width - 1), lambda part: array(part, probing_part)
    )
    tiles = (
        when(~col("probing"), stored_tiles)
        .when(~col("stored"), probing_tiles)
        .otherwise(
            concat(
                stored_tiles,
                F.filter(probing_tiles, lambda tile: tile[0] != stored_part),
            )
        )
    )
    tile = col("_tile")
    return (
        lookup_join(
            df,
            oversized_df,
            group_keys,
            "left",
            spread_by=id_columns,
            dimension_rows=num_oversized,
        )
        .withColumn("_tile", explode(tiles))
        .withColumn("stored", col("stored") & (tile[0] == stored_part))
        .withColumn("probing", col("probing") & (tile[1] == probing_part))
        .select(
            *df.columns, tile[0].alias(TILE_COLUMNS[0]), tile[1].alias(TILE_COLUMNS[1])
        )
    )


def iter_candidate_pairs(
    table: pa.Table, groups: list[range], batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (probing, stored) row indices in each group, about `batch_size` pairs at a time.

    Two rows that are both stored and probing are paired once, with the later row as the probe.
    """
    is_stored = table["stored"].to_numpy()
    is_probing = table["probing"].to_numpy()
    stored_rows = np.flatnonzero(is_stored)
    probing_rows = np.flatnonzero(is_probing)
    group_offsets = np.array([*(group.start for group in groups), len(table)])
    group_ids = np.searchsorted(group_offsets, probing_rows, "right") - 1
    stored_offsets = np.searchsorted(stored_rows, group_offsets)
    starts = stored_offsets[group_ids]
    counts = np.diff(stored_offsets)[group_ids]
    for batch in slice_by_weight(counts, batch_size):
        probing_indices, stored_indices = expand_ranges(starts[batch], counts[batch])
        left = probing_rows[batch][probing_indices]
        right = stored_rows[stored_indices]
        is_candidate = (left > right) | ~(is_stored[left] & is_probing[right])
        yield left[is_candidate], right[is_candidate]
