import random
from collections import defaultdict

import pyarrow as pa
import pytest

from basisbook.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from basisbook.llm.queries import mix_documents
from tests.llm import corpora
from tests.support import collect_dicts, collect_sorted_tuples

COLUMN_TYPES = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}


def create_sized_documents_df(spark, rows):
    """Create a documents DataFrame from (source, token count, quality) tuples."""
    rows_with_ids = [(n, "", *row) for n, row in enumerate(rows)]
    return corpora.create_df(
        spark, rows_with_ids, **COLUMN_TYPES, tokens=pa.int64(), quality=pa.float64()
    )


def create_weights_df(spark, weights):
    return corpora.create_df(
        spark, weights.items(), source=pa.string(), weight=pa.float64()
    )


def group_by_source(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
    return rows_by_source


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "null", "￿", "😀", None]
    documents = corpora.create_df(
        spark, [(1, "", source) for source in sources * 2], **COLUMN_TYPES
    )
    weights = dict(collect_sorted_tuples(assign_cyclic_weights(documents, (5, 2, 1))))
    assert weights == dict(zip(sources, [5, 2, 1, 5, 2, 1, 5]))


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    counts = {"tiny": 2, "small": 10, None: 30, "large": 55, "unwanted": 3}
    documents = create_sized_documents_df(
        spark, [(source, 10, 1.0) for source, n in counts.items() for _ in range(n)]
    )
    weights = create_weights_df(
        spark, {"tiny": 5, "small": 2, None: 2, "large": 1, "absent": 9}
    )
    mixed_df = mix_sources(documents, weights, "tokens", "quality")
    rows_by_source = group_by_source(collect_dicts(mixed_df))
    targets = {source: rows[0]["target"] for source, rows in rows_by_source.items()}
    expected = {
        "tiny": 60,
        "small": 300,
        None: 1280 / 3,
        "large": 640 / 3,
        "unwanted": 0,
    }
    assert targets == pytest.approx(expected)
    copies = {
        source: sorted(row["copies"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    assert copies["tiny"] + copies["small"] + copies["unwanted"] == [3] * 12 + [0] * 3
    assert (copies[None], copies["large"]) == ([1] * 17 + [2] * 13, [0] * 34 + [1] * 21)
    epoch_counts = collect_sorted_tuples(
        explode_copies(mixed_df).groupBy("epoch").count()
    )
    assert epoch_counts == [(1, 63), (2, 25), (3, 12)]


def test_sampling_is_quality_weighted_and_deterministic(spark, configure):
    rng = random.Random(11)
    qualities = [1.0, 4.0, None, 0.0, float("nan")]
    documents = create_sized_documents_df(
        spark, [("s", rng.randint(1, 99), q) for q in qualities * 2_000]
    )

    def mix_and_collect(df):
        weights = create_weights_df(spark, {"s": 1})
        return collect_dicts(
            mix_sources(df, weights, "tokens", "quality", budget=20_000)
        )

    first_run = mix_and_collect(documents)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    second_run = mix_and_collect(documents.repartition(5))
    assert corpora.select_sorted_fields(
        first_run, "doc_id", "copies"
    ) == corpora.select_sorted_fields(second_run, "doc_id", "copies")
    assert abs(sum(row["size"] * row["copies"] for row in first_run) - 20_000) <= 50
    sampled_qualities = [row["quality"] for row in first_run if row["copies"]]
    assert set(sampled_qualities) == {1, 4}
    assert 2.7 < sampled_qualities.count(4) / sampled_qualities.count(1) < 4.7


def test_edge_case_documents(spark):
    rng = random.Random(12)
    edge_cases = [
        (*row, source)
        for row in corpora.generate_edge_case_documents(rng)
        for source in ("a", None)
    ]
    documents = corpora.create_df(
        spark, [*edge_cases, (1, None, "empty")], **COLUMN_TYPES
    )
    actual = collect_dicts(
        mix_documents(corpora.add_conflicting_columns(documents, "size", "target"))
    )
    assert corpora.passed_through(actual) and len(actual) == len(edge_cases) + 1
    assert all(row["size"] == len(corpora.split_words(row["text"])) for row in actual)
    assert {row["copies"] for row in actual if not row["size"]} == {0}
    for documents in group_by_source(actual).values():
        assert documents[0]["source_size"] == sum(row["size"] for row in documents)
        sampled_size = sum(row["size"] * row["copies"] for row in documents)
        assert (
            abs(sampled_size - documents[0]["target"])
            <= max(row["size"] for row in documents) / 2
        )


def test_empty_input(spark):
    assert (
        collect_dicts(mix_documents(corpora.create_df(spark, [], **COLUMN_TYPES))) == []
    )
