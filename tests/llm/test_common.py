"""Tests for the shared helpers that mitigate data skew by spreading hot keys across tasks."""

from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql.functions import col, collect_list, lit, when, xxhash64

from basisbook.llm.common import repeats
from basisbook.llm.common.frames import (
    build_hash_key,
    sample_by_hash,
    with_exclusive_prefix_sum,
)
from basisbook.llm.common.groups import find_components
from basisbook.llm.common.tiles import TILE_COLUMNS, assign_tiles
from tests.support import collect_sorted_tuples


def test_finds_duplicate_fingerprints_across_tasks_and_flushes(
    spark, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    monkeypatch.setattr(repeats, "_TASK_RECORDS", 100)
    value = when(col("id") % 3 == 0, -1).otherwise(col("id") % 2_500).alias("value")
    texts = spark.range(3_000, numPartitions=3).select(
        "id", value, lit("").alias("text")
    )
    texts = texts.withColumns(build_hash_key("id"))

    def compute_fingerprints(batch):
        values = batch["value"].to_numpy().astype(np.uint64)
        return np.arange(len(batch)), batch["id"].to_numpy(), [values % 50, values]

    duplicates = repeats.find_duplicate_positions(
        texts, compute_fingerprints, 3_000, parts=2
    )
    rows = collect_sorted_tuples(texts, "id", "value")
    counts = Counter(value for _, value in rows)
    assert collect_sorted_tuples(duplicates, "positions") == [
        ([n],) for n, value in rows if counts[value] > 1
    ]


def test_tiles_have_bounded_size_and_cover_each_pair_once(spark):
    row_id = col("id")
    flags = {"hot": row_id < 190, "stored": row_id % 3 != 0, "probing": row_id % 3 != 1}
    df = spark.range(200).withColumns(flags)
    tiles = assign_tiles(df, ["hot"], ["id"], side=20).groupBy("hot", *TILE_COLUMNS)
    id_lists = [collect_list(when(col(role), row_id)) for role in ("stored", "probing")]
    tile_sides = [row[-2:] for row in collect_sorted_tuples(tiles.agg(*id_lists))]
    assert max(len(side) for sides in tile_sides for side in sides) < 35
    groups = collect_sorted_tuples(df.groupBy("hot").agg(*id_lists))
    expected = [pair for _, *sides in groups for pair in product(*sides)]
    assert sorted(pair for sides in tile_sides for pair in product(*sides)) == sorted(
        expected
    )


def test_finds_connected_components_in_long_chains(spark, any_group_limit):
    edges = spark.range(200).select(
        col("id").alias("one"), (col("id") + 2).alias("other")
    )
    assert collect_sorted_tuples(find_components(edges, 200)) == [
        (n, n % 2) for n in range(202)
    ]


def test_prefix_sum_carries_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(100).withColumn("is_late", col("id") >= 90)
    result = with_exclusive_prefix_sum(df, ["is_late"], "id", col("id"))
    assert collect_sorted_tuples(result, "id", "before") == [
        (n, sum(range(n // 90 * 90, n))) for n in range(100)
    ]


def test_sample_by_hash_selects_rows_with_lowest_hashes(spark):
    df = spark.range(50_000, numPartitions=7)
    expected = df.orderBy(xxhash64("id")).limit(30)
    assert collect_sorted_tuples(sample_by_hash(df, 30, "id")) == collect_sorted_tuples(
        expected
    )
