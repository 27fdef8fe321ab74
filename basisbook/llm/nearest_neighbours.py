"""Approximate nearest neighbour search by cosine similarity, using multi-probe p-stable LSH.

Each vector is indexed in one bucket per hash table, and buckets are partitioned into shards. A query
is sent once to each shard that holds a bucket it probes. Candidates in those buckets are ranked by
exact cosine similarity, so each task emits only its top results, which are merged across tables.

Bucket granularity and probe count depend on the data. Both are tuned against the exact neighbours
of a bounded sample of queries, and recall is validated on a held-out sample of the same size.

Hashing cannot separate identical vectors, so they are deduplicated first. This keeps the cost of a
query independent of how many duplicates its neighbours have.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    max_by,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from basisbook.functions.frames import top_n_per_key, map_sorted_groups, union_by_name
from basisbook.llm.common.arrays import (
    build_list_array,
    index_in_run,
    is_run_start,
    flatten_lists,
)
from basisbook.llm.common.frames import (
    ROW_COLUMN,
    pack_columns,
    map_batches,
    sample_by_hash,
    save,
    checkpoint_with_count,
)
from basisbook.llm.common.tiles import TILE_COLUMNS, assign_tiles
from basisbook.llm.common.vectors import Vectors, is_valid_vector
from basisbook.llm.stable_hashing import PStableLSH

_RESULT_SCHEMA = "query_id long, id long, score double"

_ENTRIES_PER_SHARD = 8_192
_ENTRIES_PER_BUCKET = 32
_MAX_PROBES = 128
# LSH slot width, as a multiple of the typical distance to a neighbour.
_SLOT_WIDTH_FACTOR = 3.0
_MIN_DISTANCE = 0.01
_QUERY_BATCH_SIZE = 128


def find_nearest_neighbours(
    queries: DataFrame,
    embeddings: DataFrame,
    k: int = 5,
    *,
    target_recall: float = 0.98,
    min_recall: float = 0.9,
    tables: int = 6,
    sample_queries: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's `k` nearest embeddings as `query_id`, `rank`, id, `score`, `audited_recall`.

    Both inputs need an integer id and a vector. The score is the cosine similarity in double
    precision, ties go to the smaller id, and a query never matches its own id. The index is tuned to
    reach `target_recall` on `sample_queries` queries. Buckets are then widened until recall reaches
    `min_recall` on a held-out sample of the same size. Queries with fewer than `k` candidates fall
    back to a brute-force search.

    The result is empty if either input is empty. Rows are skipped if the id is null, or if the vector
    is null, zero, or has a null or non-finite element. Vectors of different dimensions are not
    compared. Duplicate ids count once, with their best score. Other columns are ignored.
    """
    if k < 1 or not 0 <= min_recall <= target_recall <= 1:
        raise ValueError(
            "k must be positive, and min_recall at most target_recall and 1"
        )
    queries, points = (
        _filter_valid_vectors(df, id_column, vector_column)
        for df in (queries, embeddings)
    )
    points, num_points = checkpoint_with_count(_deduplicate_vectors(points, k))
    sample = sample_by_hash(queries, 2 * sample_queries, "id", "vector").toArrow()
    ground_truth = _find_exact_neighbours(sample, points, k)
    lsh, num_probes = _tune_lsh(
        sample[:sample_queries],
        ground_truth.toArrow(),
        num_points,
        tables,
        target_recall,
    )
    validation_ids = (
        sample["id"][sample_queries:].to_pylist() or sample["id"].to_pylist()
    )
    validation_truth = ground_truth.filter(col("query_id").isin(validation_ids))

    while True:
        search = partial(
            _search_buckets, k, math.ceil(num_points * tables / _ENTRIES_PER_SHARD) or 1
        )
        neighbours = search(
            _with_hash_buckets(queries, lsh, num_probes),
            _with_hash_buckets(points, lsh, 1),
        )
        if (recall := _compute_recall(validation_truth, neighbours, k)) >= min_recall:
            break
        lsh = PStableLSH(tables, lsh.projections, 2 * lsh.width)

    complete_ids = neighbours.filter(col("place") == k).select(
        col("query_id").alias("id")
    )
    incomplete_queries, num_incomplete = checkpoint_with_count(
        queries.join(complete_ids, "id", "left_anti")
    )
    if num_incomplete:
        single_bucket = array(lit(0).cast("long"))
        fallback_inputs = (
            df.withColumn("buckets", single_bucket)
            for df in (incomplete_queries, points)
        )
        neighbours = _top_k_per_query(
            union_by_name(neighbours, _search_buckets(k, 1, *fallback_inputs)), k
        )
    return neighbours.select(
        "query_id",
        col("place").alias("rank"),
        col("id").alias(id_column),
        "score",
        lit(recall).alias("audited_recall"),
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = pack_columns(df, id=col(id_column).cast("long"), vector=vector_column).drop(
        ROW_COLUMN
    )
    return df.filter(col("id").isNotNull() & is_valid_vector("vector"))


def _deduplicate_vectors(points: DataFrame, k: int) -> DataFrame:
    """Keep only the `k + 1` smallest ids of each distinct vector.

    Identical vectors tie and ties go to the smaller id, so only the `k` smallest can be returned.
    One extra is needed because a query excludes its own id.
    """
    return top_n_per_key(points.distinct(), ["vector"], ["id"], k + 1).drop("place")


def _compute_recall(ground_truth: DataFrame, neighbours: DataFrame, k: int) -> float:
    """Return the fraction of true neighbours retrieved, or displaced by `k` results at least as close.

    Such results can come from another vector with the same query id, which a wider search cannot fix.
    """
    results = neighbours.groupBy("query_id").agg(
        collect_list("id").alias("ids"),
        F.min(when(col("place") == k, col("score"))).alias("bar"),
    )
    is_hit = array_contains("ids", col("id")) | (col("bar") >= col("score"))
    recall = coalesce(try_divide(count_if(is_hit), count("*")), lit(1.0))
    return ground_truth.join(results, "query_id", "left").agg(recall).first()[0]


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top `k` distinct ids per query, with their rank in `place`."""
    deduplicated = candidates.groupBy("query_id", "id").agg(
        F.max("score").alias("score")
    )
    return top_n_per_key(deduplicated, ["query_id"], [desc("score"), "id"], k)


def _find_exact_neighbours(sample: pa.Table, points: DataFrame, k: int) -> DataFrame:
    """Find each sampled query's `k` nearest neighbours and their vectors by brute force."""
    query_ids = sample["id"].to_numpy()
    queries = Vectors.of(sample["vector"])

    def search_batch(batch: pa.RecordBatch) -> dict:
        batch = batch.sort_by("id")
        ids = batch["id"].to_numpy()
        vectors = Vectors.of(batch["vector"])
        query_idx, point_idx, scores = _rank_by_cosine(
            k, query_ids, queries, ids, vectors
        )
        candidates = {
            "query_id": query_ids[query_idx],
            "id": ids[point_idx],
            "score": scores,
        }
        return candidates | {"vector": batch["vector"].take(point_idx)}

    candidates = map_batches(
        points,
        search_batch,
        StructType.fromDDL(_RESULT_SCHEMA).add(points.schema["vector"]),
    )
    deduplicated = candidates.groupBy("query_id", "id").agg(
        F.max("score").alias("score"), max_by("vector", "score").alias("vector")
    )
    return save(top_n_per_key(deduplicated, ["query_id"], [desc("score"), "id"], k))


def _tune_lsh(
    sample: pa.Table,
    ground_truth: pa.Table,
    num_points: int,
    num_tables: int,
    target_recall: float,
) -> tuple[PStableLSH, int]:
    """Return the most selective LSH that reaches `target_recall` on the sample, and its probe count."""
    ground_truth = ground_truth.filter(pc.is_in(ground_truth["query_id"], sample["id"]))
    if not len(ground_truth):
        return PStableLSH(num_tables, 1, _SLOT_WIDTH_FACTOR), _MAX_PROBES
    queries = Vectors.of(
        sample["vector"].take(pc.index_in(ground_truth["query_id"], sample["id"]))
    )
    neighbours = Vectors.of(ground_truth["vector"])
    distance = math.sqrt(
        max(0, 2 - 2 * np.quantile(ground_truth["score"], 1 - target_recall))
    )
    width = _SLOT_WIDTH_FACTOR * max(distance, _MIN_DISTANCE)
    for num_projections in range(
        max(1, round(math.log2(num_points / _ENTRIES_PER_BUCKET))), 0, -1
    ):
        lsh = PStableLSH(num_tables, num_projections, width)
        is_hit = (lsh.buckets(queries, _MAX_PROBES) == lsh.buckets(neighbours)).any(
            axis=1
        )
        meets_target = (
            np.logical_or.accumulate(is_hit, axis=1).mean(axis=0) >= target_recall
        )
        if meets_target.any():
            return lsh, int(meets_target.argmax()) + 1
    return lsh, _MAX_PROBES


def _with_hash_buckets(df: DataFrame, lsh: PStableLSH, num_probes: int) -> DataFrame:
    """Add a `buckets` column with each row's first `num_probes` buckets in every hash table."""

    def compute_buckets(vectors: pa.Array) -> pa.Array:
        buckets = lsh.buckets(Vectors.of(vectors), num_probes)
        return build_list_array(
            np.repeat(np.arange(len(buckets)), buckets[0].size),
            buckets.ravel(),
            len(buckets),
        )

    return df.withColumn("buckets", arrow_udf(compute_buckets, "array<long>")("vector"))


def _search_buckets(
    k: int, shards: int, queries: DataFrame, points: DataFrame
) -> DataFrame:
    """Find each query's `k` nearest neighbours among the points that share any of its `buckets`."""

    def explode_by_shard(batch: pa.RecordBatch) -> dict:
        row_idx, buckets = flatten_lists(batch["buckets"])
        shard_ids = buckets.to_numpy() % shards
        order = np.lexsort([shard_ids, row_idx])
        row_idx, shard_ids = row_idx[order], shard_ids[order]
        is_group_start = is_run_start(row_idx, shard_ids)
        bucket_lists = build_list_array(
            np.cumsum(is_group_start) - 1, buckets.take(order), is_group_start.sum()
        )
        passthrough = {
            name: batch[name].take(row_idx[is_group_start])
            for name in ("id", "vector", "stored")
        }
        return passthrough | {
            "buckets": bucket_lists,
            "shard": shard_ids[is_group_start],
        }

    combined = save(
        union_by_name(
            queries.withColumn("stored", lit(False)),
            points.withColumn("stored", lit(True)),
        )
    )
    sharded = map_batches(
        combined, explode_by_shard, combined.withColumn("shard", col("id")).schema
    )
    sharded = sharded.withColumn("probing", ~col("stored"))
    tiles = assign_tiles(sharded, ["shard"], ["id", "vector"], 2 * _ENTRIES_PER_SHARD)
    search = partial(_search_tiles, k)
    schema = StructType.fromDDL(_RESULT_SCHEMA)
    return save(
        _top_k_per_query(
            map_sorted_groups(tiles, ["shard", *TILE_COLUMNS], ["id"], search, schema),
            k,
        )
    )


def _search_tiles(k: int, table: pa.Table, tiles: list[range]) -> dict:
    results = zip(*(_search_tile(k, table[tile.start : tile.stop]) for tile in tiles))
    return dict(zip(["query_id", "id", "score"], map(np.concatenate, results)))


def _search_tile(k: int, tile: pa.Table) -> tuple[np.ndarray, ...]:
    """Rank the candidates in each probed bucket and return each query's top `k` across buckets."""
    ids = tile["id"].to_numpy()
    is_stored = tile["stored"].to_numpy()
    vectors = Vectors.of(tile["vector"])
    row_idx, buckets = flatten_lists(tile["buckets"].combine_chunks())
    order = np.argsort(buckets, kind="stable")
    results = []
    for bucket_rows in np.split(
        row_idx[order], np.flatnonzero(is_run_start(buckets.to_numpy()[order]))
    ):
        query_rows = bucket_rows[~is_stored[bucket_rows]]
        point_rows = bucket_rows[is_stored[bucket_rows]]
        if not results or len(query_rows) and len(point_rows):
            query_idx, point_idx, scores = _rank_by_cosine(
                k,
                ids[query_rows],
                vectors[query_rows],
                ids[point_rows],
                vectors[point_rows],
            )
            results.append(
                (ids[query_rows][query_idx], ids[point_rows][point_idx], scores)
            )
    query_ids, neighbour_ids, scores = map(np.concatenate, zip(*results))
    order = np.lexsort([-scores, neighbour_ids, query_ids])
    order = order[is_run_start(query_ids[order], neighbour_ids[order])]
    order = order[np.lexsort([-scores[order], query_ids[order]])]
    top_k = order[index_in_run(query_ids[order]) < k]
    return query_ids[top_k], neighbour_ids[top_k], scores[top_k]


def _rank_by_cosine(
    k: int, query_ids: np.ndarray, queries: Vectors, ids: np.ndarray, vectors: Vectors
) -> tuple[np.ndarray, ...]:
    """Return (query index, row index, score) for each query's top `k` distinct ids. `ids` must be sorted."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    id_starts = np.flatnonzero(is_run_start(ids))
    for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        scores = queries[batch].cosine_table(vectors)
        scores[query_ids[batch, None] == ids] = -np.inf
        if len(id_starts) < len(ids):
            scores = np.maximum.reduceat(scores, id_starts, axis=1)
        kth_score = np.partition(scores, -min(k, len(id_starts)), axis=1)[
            :, [-min(k, len(id_starts))]
        ]
        query_idx, column_idx = np.nonzero((scores >= kth_score) & np.isfinite(scores))
        order = np.lexsort([-scores[query_idx, column_idx], query_idx])
        top_k = order[index_in_run(query_idx[order]) < k]
        query_idx = query_idx[top_k]
        column_idx = column_idx[top_k]
        results.append(
            (start + query_idx, id_starts[column_idx], scores[query_idx, column_idx])
        )
    return tuple(map(np.concatenate, zip(*results)))
