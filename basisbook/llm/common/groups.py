"""Cluster near-duplicate pairs into groups using connected components."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from basisbook.analytics.graphs import connected_components
from basisbook.functions.frames import prepare_for_skew_join
from basisbook.llm.common.frames import KEY_COLUMNS, save
from basisbook.session import get_max_group_rows


def union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Run union-find in place, so `roots` maps each vertex to the smallest in its component."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_components(edges_df: DataFrame, num_edges: int) -> DataFrame:
    """Return each `vertex` and its `component`, given edges between columns `one` and `other`.

    Each task first contracts a bounded partition of the edges to star graphs. With one partition
    this is the final result; otherwise it reduces the work left for the distributed iterations.
    """
    num_partitions = max(
        1, math.ceil(num_edges / get_max_group_rows(edges_df.sparkSession))
    )
    partitioned_df = edges_df.select("one", "other").repartition(num_partitions)
    stars_df = save(
        partitioned_df.mapInArrow(_contract_to_stars, "high long, low long")
    )
    if num_partitions > 1:
        stars_df = connected_components(stars_df.filter(col("high") > col("low")))
    return stars_df.toDF("vertex", "component")


def assign_duplicate_groups(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add each row's `group`, its `component_id` (the group's smallest `id`) and a `kept` flag.

    Rows with equal `KEY_COLUMNS` are exact duplicates. `components_df` assigns a `component` to the
    keys that are connected to other keys, and its remaining columns are joined in as well.
    """
    fallback_key = [
        when(col("component").isNull(), col(name)).alias(name) for name in KEY_COLUMNS
    ]
    grouped_df = df.join(components_df, KEY_COLUMNS, "left").withColumn(
        "group", struct("component", *fallback_key)
    )
    group_ids_df = grouped_df.groupBy("group").agg(F.min("id").alias("component_id"))
    labeled_df = grouped_df.join(prepare_for_skew_join(group_ids_df), "group")
    return labeled_df.withColumn("kept", col("id").eqNullSafe(col("component_id")))


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.column_stack([batch["one"], batch["other"]]) for batch in batches]
    if edge_arrays:
        vertices, endpoint_indices = np.unique(
            np.concatenate(edge_arrays), return_inverse=True
        )
        roots = np.arange(len(vertices))
        union_roots(roots, *endpoint_indices.reshape(-1, 2).T)
        yield pa.record_batch({"high": vertices, "low": vertices[roots]})
