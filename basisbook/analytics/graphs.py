"""Iterative graph algorithms. Each iteration is written to shared storage to truncate lineage."""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, when

from basisbook.functions.amounts import total
from basisbook.functions.frames import (
    lookup_join,
    disable_broadcast,
    prepare_for_skew_join,
    union_by_name,
)
from basisbook.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_MAX_UNMERGED_LEVELS = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` with its `component`, identified by its smallest node.

    `edges` has the columns `high` and `low`, with high > low. Large-star and small-star steps
    alternate until every component is a star (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014). The number of iterations grows logarithmically with path length.
    """
    high = col("high")
    low = col("low")
    min_neighbour = col("smallest")

    def get_min_neighbours(df: DataFrame, join_key: str) -> DataFrame:
        return prepare_for_skew_join(
            df.groupBy(high.alias(join_key)).agg(F.min(low).alias("smallest"))
        )

    changed = True
    while changed:
        large_star = edges.join(get_min_neighbours(edges, "low"), "low", "left").select(
            high,
            coalesce(min_neighbour, low).alias("low"),
            min_neighbour.isNotNull().alias("moved"),
        )
        small_star = large_star.join(
            get_min_neighbours(large_star, "high"), "high"
        ).select(
            when(low == min_neighbour, high).otherwise(low).alias("high"),
            min_neighbour.alias("low"),
            (col("moved") | (low != min_neighbour)).alias("moved"),
        )
        distinct_edges = small_star.groupBy(high, low).agg(
            bool_or("moved").alias("moved")
        )
        edges, metrics = materialize_with_metrics(
            distinct_edges, moved=count_if("moved")
        )
        changed = metrics["moved"]
    roots = edges.select(low.alias("node"), low.alias("component")).distinct()
    return union_by_name(
        edges.select(high.alias("node"), low.alias("component")), roots
    )


def find_shortest_paths(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each `node` that can reach one of `targets`, with its `hops` and smallest `next_node`.

    `edges` has the columns `source` and `target`. Runs a breadth-first search backwards from the
    targets, one level per iteration.
    """
    edges = materialize(edges)
    frontier, frontier_size = materialize_with_count(
        targets.select("node", lit(0).alias("hops"))
    )
    levels = [
        frontier.withColumn(
            "next_node", lit(None).cast(edges.schema["target"].dataType)
        )
    ]
    for hops in count(1):
        if not frontier_size:
            break
        frontier_targets = frontier.select(col("node").alias("target"))
        frontier, frontier_size = materialize_with_count(
            lookup_join(
                edges,
                frontier_targets,
                ["target"],
                spread_by=["source"],
                dimension_rows=frontier_size,
            )
            .groupBy(col("source").alias("node"))
            .agg(lit(hops).alias("hops"), F.min("target").alias("next_node"))
            .join(disable_broadcast(union_by_name(*levels)), "node", "left_anti")
        )
        levels.append(frontier)
        if len(levels) > _MAX_UNMERGED_LEVELS:
            levels = [materialize(union_by_name(*levels))]
    return union_by_name(*levels)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Return each `node` with its `weight_out`, `weight_in` and weighted PageRank `score`.

    `edges` has the columns `source`, `target` and `weight`. The random walk teleports to a uniformly
    chosen node with probability 1 - `damping`, and always from a dangling node. Iteration stops once
    every score is guaranteed to be within the relative `tolerance` of its limit.
    """
    edges = materialize(edges)
    endpoints = union_by_name(
        edges.select(col("source").alias("node"), col("weight").alias("weight_out")),
        edges.select(col("target").alias("node"), col("weight").alias("weight_in")),
    )
    degrees = endpoints.groupBy("node").agg(
        *[total(name).alias(name) for name in endpoints.columns[1:]]
    )
    is_dangling = col("weight_out") == 0
    nodes, node_metrics = materialize_with_metrics(
        degrees, nodes=F.count("*"), dead=count_if(is_dangling)
    )
    node_count = node_metrics["nodes"]
    if not node_count:
        return nodes.withColumn("score", lit(0.0))

    edge_transitions = _join_source_nodes(edges, nodes, node_count).select(
        "source", "target", (damping * col("weight") / col("weight_out")).alias("share")
    )
    # A self-loop with a null `share` keeps each node in the result and carries its previous score.
    self_loops = nodes.select("node", "node", is_dangling).toDF(
        "source", "target", "dead"
    )
    transitions = materialize(union_by_name(edge_transitions, self_loops))

    # If an iteration's maximum relative score change is e, all later iterations combined change
    # any score by at most e times this factor.
    error_bound_factor = math.log((1 - damping) / node_count, damping) + 1 / (
        1 - damping
    )
    scores = nodes.select("node", lit(1 / node_count).alias("score"))
    dangling_mass = node_metrics["dead"] / node_count
    max_change = math.inf
    while max_change * error_bound_factor > tolerance:
        teleport_score = (1 - damping + damping * dangling_mass) / node_count
        updated_scores = (
            _join_source_nodes(transitions, scores.select("node", "score"), node_count)
            .groupBy(col("target").alias("node"))
            .agg(
                (teleport_score + total(col("share") * col("score"))).alias("score"),
                F.max(when(col("share").isNull(), col("score"))).alias("previous"),
                F.max("dead").alias("dead"),
            )
        )
        scores, metrics = materialize_with_metrics(
            updated_scores,
            stranded=total(when(col("dead"), col("score"))),
            change=F.max(F.abs(1 - col("previous") / col("score"))),
        )
        dangling_mass = metrics["stranded"]
        max_change = metrics["change"]
    return nodes.join(disable_broadcast(scores.select("node", "score")), "node")


def _join_source_nodes(
    edges: DataFrame, nodes: DataFrame, node_count: int
) -> DataFrame:
    """Join each edge to the attributes of its source node."""
    sources = nodes.withColumnRenamed("node", "source")
    return lookup_join(
        edges, sources, ["source"], spread_by=["target"], dimension_rows=node_count
    )
