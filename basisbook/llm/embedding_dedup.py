"""Group near-duplicate embeddings using approximate search over a proximity graph.

1. Identical vectors are deduplicated into one point, and each label's points are clustered into
   shards. A point near a boundary is replicated to the adjacent shard to co-locate close points.
2. Each shard builds a graph with robust pruning, and the adjacency lists are merged per point.
3. Each point runs a greedy search from the medoids of its shards, widening the beam while it keeps
   finding neighbours in range. Candidates are verified in double precision. Tasks count edges and
   contract them to stars, so a dense group is never materialized as pairs.
4. Recall is measured by comparing a sample against all points by brute force. If it is too low,
   the graph is rebuilt with more overlap and a wider beam.

A shard skewed by a dense group is split into partitions, and its points search all of them.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    lit,
    log,
    monotonically_increasing_id,
    sort_array,
    when,
)
from pyspark.sql.types import StructType

from basisbook.functions.frames import lookup_join, map_sorted_groups
from basisbook.llm import proximity_graph
from basisbook.llm.common.arrays import build_list_array, flatten_lists
from basisbook.llm.common.frames import (
    KEY_COLUMNS,
    ROW_COLUMN,
    make_array_udf,
    pack_columns,
    build_hash_key,
    map_batches,
    sample_by_hash,
    save,
    checkpoint_with_count,
)
from basisbook.llm.common.groups import (
    find_components,
    union_roots,
    assign_duplicate_groups,
)
from basisbook.llm.common.tiles import TILE_COLUMNS, assign_tiles
from basisbook.llm.common.vectors import Vectors, is_valid_vector
from basisbook.llm.proximity_graph import QUERY_BATCH_SIZE, GraphSearch

_SCOPE_KEYS = ["label", "width"]
_SHARD_KEYS = [*_SCOPE_KEYS, "cluster"]

_NUM_CENTROIDS = 8
_KMEANS_ITERATIONS = 8
_CLUSTER_OVERLAP = 3
# Replicate points this close to a boundary, in units of an edge's typical length along one axis.
_MARGIN = 2.0
_BEAM_WIDTH = proximity_graph.MAX_DEGREE
_MAX_ATTEMPTS = 4
# The search expands points within this multiple of the cosine distance threshold.
_REACH = 2.0
# Exceeds the rounding error of a single-precision cosine distance.
_TOLERANCE = 1e-4


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    *,
    min_recall: float = 0.98,
    shard_points: int = 2_048,
    sample_points: int = 4_096,
    audit_points: int = 512,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Return each vector's id, `n_links`, `component_id`, `kept` and the job's `audited_recall`.

    Vectors with the same label and dimension are linked only if their cosine similarity is at least
    `min_cosine`. A component is identified by its smallest id, which is the one kept. Clusters are
    fitted on at most `sample_points` points, but every vector is indexed. Recall is the mean
    fraction of true links found for a sample of `audit_points` points, excluding those with no true
    links. Raises `RuntimeError` if `min_recall` cannot be reached.

    Returns one row per input row, so empty input gives empty output. A vector is never linked if
    its label is null, or if it is null, zero or has a null or non-finite element. Rows with a
    duplicate vector or id stay separate and are linked like any others. Null ids are not used as
    component ids; a group with only null ids has a null `component_id` and is kept. Other columns
    are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError(f"A cosine lies between -1 and 1, unlike {min_cosine}")
    rows = pack_columns(
        embeddings, id=id_column, vector=vector_column, label=label_column
    ).drop(ROW_COLUMN)
    rows = rows.withColumn(
        "is_usable", is_valid_vector("vector") & col("label").isNotNull()
    )
    invalid_row_id = when(~col("is_usable"), col("id"))
    rows = rows.withColumns(
        build_hash_key("is_usable", invalid_row_id, "label", "vector")
    )
    points, num_points = checkpoint_with_count(
        rows.filter("is_usable")
        .groupBy(*KEY_COLUMNS)
        .agg(
            *[first(name).alias(name) for name in ("label", "vector")],
            count("*").alias("n"),
        )
        .withColumns(
            {"width": F.size("vector"), "vertex": monotonically_increasing_id()}
        )
    )
    sample = sample_by_hash(
        points, max(sample_points, audit_points), *KEY_COLUMNS
    ).toArrow()
    ground_truth = _compute_ground_truth_edges(
        points, sample[:audit_points], min_cosine
    )

    for attempt in range(_MAX_ATTEMPTS):
        overlap = _CLUSTER_OVERLAP << attempt
        beam = _BEAM_WIDTH << attempt
        depth = math.ceil(
            math.log(max(1, num_points * overlap / shard_points), _NUM_CENTROIDS)
        )
        clusters = Clusters.fit(Vectors.of(sample["vector"][:sample_points]), depth)
        margin = _MARGIN * 2**attempt * math.sqrt(2 - 2 * min_cosine)
        tiles = _assign_shards(
            points, partial(clusters.nearest, overlap, margin), overlap, shard_points
        )
        matches = _search_shards(tiles, beam, min_cosine)
        degrees = matches.groupBy("vertex").agg(F.sum("links").alias("links"))
        vertex_recall = coalesce("links", lit(0)) / col("true_links")
        audit = ground_truth.join(degrees, "vertex", "left").agg(
            coalesce(avg(vertex_recall), lit(1.0))
        )
        if (recall := audit.first()[0]) >= min_recall:
            break
    else:
        raise RuntimeError(f"The graph found only {recall:.1%} of the audited links")

    star_edges = (
        matches.filter(col("vertex") != col("root")).select("vertex", "root").distinct()
    )
    components = find_components(
        *checkpoint_with_count(star_edges.toDF("one", "other"))
    )
    linked = points.join(degrees, "vertex", "left").join(components, "vertex", "left")
    num_links = col("n") - 1 + coalesce("links", lit(0))
    linked = linked.select(*KEY_COLUMNS, "component", num_links.alias("links"))
    return assign_duplicate_groups(rows.select("id", *KEY_COLUMNS), linked).select(
        col("id").alias(id_column),
        coalesce("links", lit(0)).alias("n_links"),
        "component_id",
        "kept",
        lit(recall).alias("audited_recall"),
    )


@dataclass(frozen=True)
class Clusters:
    """Residual k-means model, where each cluster centroid is the sum of one centroid per level.

    The number of clusters grows exponentially with depth, while each level adds only a few vectors.
    """

    levels: np.ndarray

    @classmethod
    def fit(cls, sample: Vectors, depth: int) -> "Clusters":
        """Fit `depth` levels of k-means, each on the residuals of the previous level."""
        residuals = sample.directions()
        rng = np.random.default_rng(0)
        levels = np.zeros((depth, _NUM_CENTROIDS, residuals.shape[1]))
        for centroids in levels:
            assignments = rng.integers(_NUM_CENTROIDS, size=len(residuals))
            for _ in range(_KMEANS_ITERATIONS):
                for cluster_id in np.unique(assignments):
                    centroids[cluster_id] = residuals[assignments == cluster_id].mean(
                        axis=0
                    )
                assignments = (
                    (centroids**2).sum(axis=1) - 2 * residuals @ centroids.T
                ).argmin(axis=1)
            residuals = residuals - centroids[assignments]
        return cls(levels)

    def nearest(
        self, k: int, margin: float, vectors: pa.Array, depths: pa.Array
    ) -> pa.Array:
        """Return each vector's `k` nearest clusters at its depth, by beam search over the levels.

        A cluster is replaced by the nearest one if the distance to its boundary exceeds
        `margin / sqrt(dim)`, the typical projection of a step of length `margin` onto one axis.
        """
        unit_vectors = Vectors.of(vectors).directions()
        dim = self.levels.shape[2]
        points = np.pad(
            unit_vectors, [(0, 0), (0, max(0, dim - unit_vectors.shape[1]))]
        )[:, :dim]
        depths = depths.to_numpy()
        assignments = [None] * len(points)
        for depth in np.unique(depths):
            rows = np.flatnonzero(depths == depth)
            residuals = points[rows, None]
            cluster_ids = np.zeros((len(rows), 1), np.int64)
            for centroids in self.levels[:depth]:
                costs = (residuals**2).sum(
                    2, keepdims=True
                ) - 2 * residuals @ centroids.T
                costs = (costs + (centroids**2).sum(axis=1)).reshape(len(rows), -1)
                parents, centroid_ids = np.divmod(
                    np.argsort(costs, axis=1)[:, : 2 * k], _NUM_CENTROIDS
                )
                residuals = (
                    np.take_along_axis(residuals, parents[..., None], 1)
                    - centroids[centroid_ids]
                )
                cluster_ids = (
                    np.take_along_axis(cluster_ids, parents, 1) * _NUM_CENTROIDS
                    + centroid_ids
                )
            excess_costs = (residuals**2).sum(axis=2) - (residuals[:, :1] ** 2).sum(
                axis=2
            )
            centroid_distances = np.linalg.norm(residuals - residuals[:, :1], axis=2)
            cluster_ids = np.where(
                excess_costs <= 2 * centroid_distances * margin / math.sqrt(dim),
                cluster_ids,
                cluster_ids[:, :1],
            )
            for row, clusters in zip(rows.tolist(), cluster_ids[:, :k].tolist()):
                assignments[row] = clusters
        return pa.array(assignments, pa.list_(pa.int64()))


def _assign_shards(
    points: DataFrame, assign_clusters: Callable, overlap: int, shard_points: int
) -> DataFrame:
    """Assign each point to the tiles of all its `clusters`, scaling depth to its label's size."""
    size = col("count")
    num_levels = ceil(log(float(_NUM_CENTROIDS), size * overlap / shard_points))
    depth = when(size > shard_points, num_levels).otherwise(0).alias("depth")
    depths, num_scopes = checkpoint_with_count(
        points.groupBy(*_SCOPE_KEYS).count().select(*_SCOPE_KEYS, depth)
    )
    clusters_udf = make_array_udf(assign_clusters, "array<long>")
    assigned = save(
        lookup_join(
            points, depths, _SCOPE_KEYS, spread_by=["vertex"], dimension_rows=num_scopes
        ).select(
            *_SCOPE_KEYS,
            "vertex",
            "n",
            "vector",
            clusters_udf("vector", "depth").alias("clusters"),
        )
    )
    members = assigned.withColumn("cluster", explode(array_distinct("clusters")))
    members = members.withColumns(dict.fromkeys(["stored", "probing"], lit(True)))
    return assign_tiles(members, _SHARD_KEYS, ["vertex"], 2 * shard_points)


def _search_shards(tiles: DataFrame, beam: int, min_cosine: float) -> DataFrame:
    """Return each linked `vertex` per tile, with its degree (`links`) and union-find `root`."""
    partitions = tiles.filter(col("stored") & (col(TILE_COLUMNS[1]) == 0))
    adjacency_lists = map_sorted_groups(
        partitions.select(*_SHARD_KEYS, TILE_COLUMNS[0], "vertex", "vector"),
        [*_SHARD_KEYS, TILE_COLUMNS[0]],
        ["vertex"],
        partial(_build_shard_graphs, beam),
        StructType.fromDDL("vertex long, neighbours array<long>"),
    )
    merged_neighbours = array_distinct(flatten(collect_list("neighbours")))
    graph = save(
        adjacency_lists.groupBy("vertex").agg(
            sort_array(merged_neighbours).alias("neighbours")
        )
    )
    matches = map_sorted_groups(
        tiles.join(graph, "vertex"),
        [*_SHARD_KEYS, *TILE_COLUMNS],
        ["vertex"],
        partial(_search_tiles, beam, min_cosine),
        StructType.fromDDL("vertex long, links long, root long"),
    )
    return save(matches)


def _build_shard_graphs(beam: int, table: pa.Table, parts: list[range]) -> dict:
    adjacency_lists = []
    for partition in (table[rows.start : rows.stop] for rows in parts):
        points = Vectors.of(partition["vector"]).directions().astype(np.float32)
        graph = proximity_graph.build_graph(points, beam)
        rows, slots = np.nonzero(graph < len(partition))
        adjacency_lists.append(
            build_list_array(
                rows, partition["vertex"].to_numpy()[graph[rows, slots]], len(partition)
            )
        )
    return {"vertex": table["vertex"], "neighbours": pa.concat_arrays(adjacency_lists)}


def _search_tiles(
    beam: int, min_cosine: float, table: pa.Table, tiles: list[range]
) -> dict:
    results = [
        _find_tile_edges(beam, min_cosine, table[rows.start : rows.stop])
        for rows in tiles
    ]
    return dict(zip(["vertex", "links", "root"], np.hstack(results)))


def _find_tile_edges(beam: int, min_cosine: float, rows: pa.Table) -> np.ndarray:
    """Search one tile and return its linked vertices with their degrees and roots.

    Each edge is counted once: from its smaller vertex, in the first cluster both endpoints share.
    """
    stored, probing = (np.flatnonzero(rows[role]) for role in ("stored", "probing"))
    if not len(stored):
        return np.zeros((3, 0), np.int64)
    vertices = rows["vertex"].to_numpy()
    row_counts = rows["n"].to_numpy()
    vectors = Vectors.of(rows["vector"])
    unit_vectors = vectors.directions().astype(np.float32)
    clusters = pc.list_flatten(rows["clusters"]).to_numpy().reshape(len(rows), -1)
    earlier_clusters = np.where(clusters < rows["cluster"][0].as_py(), clusters, -1)

    points = unit_vectors[stored]
    graph = _build_induced_subgraph(rows.take(stored))
    medoid = proximity_graph.find_medoid(points)
    max_distance = 1 - min_cosine + _TOLERANCE
    degrees = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for queries in np.split(
        probing, range(QUERY_BATCH_SIZE, len(probing), QUERY_BATCH_SIZE)
    ):
        search = GraphSearch(points, graph, unit_vectors[queries])
        # An indexed query also expands from its own vertex, so it can start with a narrower beam.
        indexed_queries, *self_indices = np.intersect1d(
            queries, stored, return_indices=True
        )
        search.walk(medoid, beam if len(indexed_queries) < len(queries) else beam // 4)
        search.measure(*self_indices)
        search.widen(_REACH * max_distance)
        for query, distances in zip(queries, search.gaps):
            neighbours = stored[np.flatnonzero(distances <= max_distance)]
            if not len(neighbours := neighbours[neighbours > query]):
                continue
            neighbours = neighbours[
                ~(clusters[neighbours][..., None] == earlier_clusters[query]).any(
                    axis=(1, 2)
                )
            ]
            neighbours = neighbours[
                vectors[[query]].cosine_table(vectors[neighbours])[0] >= min_cosine
            ]
            degrees[query] += row_counts[neighbours].sum()
            degrees[neighbours] += row_counts[query]
            union_roots(roots, np.full_like(neighbours, query), neighbours)
    return np.array([vertices, degrees, vertices[roots]])[:, degrees > 0]


def _build_induced_subgraph(rows: pa.Table) -> np.ndarray:
    """Return the undirected subgraph of the merged graph induced by these points."""
    vertices = rows["vertex"].to_numpy()
    size = len(rows)
    sources, neighbours = flatten_lists(rows["neighbours"].combine_chunks())
    targets = np.searchsorted(vertices, neighbours).clip(max=size - 1)
    in_subgraph = vertices[targets] == neighbours.to_numpy()
    sources = sources[in_subgraph]
    targets = targets[in_subgraph]
    edges = np.union1d(sources * size + targets, targets * size + sources)
    return proximity_graph.graph_from_edges(*np.divmod(edges, size), size)


def _compute_ground_truth_edges(
    points: DataFrame, audit_sample: pa.Table, min_cosine: float
) -> DataFrame:
    """Count each sampled `vertex`'s `true_links` by brute force over all points, omitting zeros."""
    vertices = audit_sample["vertex"].to_numpy()
    labels = audit_sample["label"].to_numpy()
    vectors = Vectors.of(audit_sample["vector"])

    def count_links(batch: pa.RecordBatch) -> dict:
        is_link = vectors.cosine_table(Vectors.of(batch["vector"])) >= min_cosine
        is_link &= labels[:, None] == batch["label"].to_numpy(zero_copy_only=False)
        is_link &= vertices[:, None] != batch["vertex"].to_numpy()
        return {"vertex": vertices, "links": is_link @ batch["n"].to_numpy()}

    counts = map_batches(
        points, count_links, StructType.fromDDL("vertex long, links long")
    )
    totals = counts.groupBy("vertex").agg(F.sum("links").alias("true_links"))
    return save(totals.filter(col("true_links") > 0))
