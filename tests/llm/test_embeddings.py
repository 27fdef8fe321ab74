import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from basisbook.llm import proximity_graph
from basisbook.llm.embedding_dedup import find_near_duplicate_vectors
from basisbook.llm.nearest_neighbours import find_nearest_neighbours
from basisbook.llm.stable_hashing import build_probe_sequence
from basisbook.session import MAX_GROUP_ROWS_CONF
from tests.llm import corpora
from tests.support import collect_dicts, collect_sorted_tuples

INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
GROUP_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vector_at_angle(degrees, magnitude=1.0):
    return [
        magnitude * math.cos(math.radians(degrees)),
        magnitude * math.sin(math.radians(degrees)),
    ]


def generate_near_duplicate_vectors(count):
    """Generate random vectors plus near-threshold pairs, a dense cluster, a chain and exact duplicates."""
    rng = np.random.default_rng(17)
    base = rng.normal(size=(count, 24))
    pairs = base[:100] + 0.2 * rng.normal(size=(100, 24))
    cluster = base[100] + 0.12 * rng.normal(size=(count // 2, 24))
    chain = base[101] + np.cumsum(0.13 * rng.normal(size=(30, 24)), axis=0)
    return rng.permutation(np.vstack([base, pairs, cluster, chain, *[base[102]] * 20]))


def test_greedy_search_from_medoid_finds_target_without_visiting_most_points():
    points = normalize_vectors(
        np.random.default_rng(18).normal(size=(1_500, 24))
    ).astype(np.float32)
    graph = proximity_graph.build_graph(points, beam=16)
    search = proximity_graph.GraphSearch(points, graph, points[:200])
    search.walk(proximity_graph.find_medoid(points), beam=16)
    assert np.isfinite(search.gaps.diagonal()).mean() > 0.97
    assert np.isfinite(search.gaps).mean() < 0.3


@pytest.mark.parametrize(("shard_points", "least_share"), [(2_048, 1.0), (64, 0.99)])
def test_links_and_components_match_brute_force(spark, shard_points, least_share):
    vectors = generate_near_duplicate_vectors(600)
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    unit_vectors = normalize_vectors(vectors)
    is_link = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    expected_components = corpora.compute_component_ids(
        range(len(vectors)), lambda *pair: is_link[pair]
    )

    embeddings = corpora.create_embeddings_df(
        spark, zip(range(len(vectors)), vectors, labels)
    )
    actual = collect_sorted_tuples(
        find_near_duplicate_vectors(embeddings, shard_points=shard_points)
    )
    _, link_counts, components, _, recall = map(np.array, zip(*actual))
    assert (link_counts <= is_link.sum(axis=1) - 1).all() and (
        components >= expected_components
    ).all()
    assert (link_counts == is_link.sum(axis=1) - 1).mean() >= least_share
    assert (components == expected_components).mean() >= least_share <= recall[0]


def test_dedup_handles_edge_case_vectors(spark):
    rows = [(100 + n, vector, 1) for n, vector in enumerate(INVALID_VECTORS * 2)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    # A cosine similarity of 0.98 corresponds to an angle of 11.48 degrees.
    for row, expected_row in [
        ((1, make_vector_at_angle(0), 1), (1, 2, 1, True)),
        ((2, make_vector_at_angle(11.4, 1e300), 1), (2, 3, 1, False)),
        ((2, make_vector_at_angle(11.4, 1e300), 1), (2, 3, 1, False)),
        ((None, make_vector_at_angle(22.8, 1e-300), 1), (None, 2, 1, False)),
        ((3, make_vector_at_angle(-11.5), 1), (3, 0, 3, True)),
        ((4, make_vector_at_angle(0), 2), (4, 0, 4, True)),
        ((5, make_vector_at_angle(0), None), (5, 0, 5, True)),
        ((6, make_vector_at_angle(0), None), (6, 0, 6, True)),
        ((7, [*make_vector_at_angle(0), 0.0], 1), (7, 0, 7, True)),
    ]:
        rows.append(row)
        expected.append(expected_row)
    embeddings = corpora.add_conflicting_columns(
        corpora.create_embeddings_df(spark, rows), "kept", "vector"
    )
    actual = collect_dicts(find_near_duplicate_vectors(embeddings))
    assert corpora.select_sorted_fields(actual, *GROUP_COLUMNS) == corpora.sort_rows(
        expected
    )


def test_probes_are_unique_and_ordered_by_likelihood():
    probes = build_probe_sequence(3, 100)
    assert len(probes) == len(np.unique(probes, axis=0)) == 27
    assert probes[:3].tolist() == [[0, 0, 0], [1, 0, 0], [0, 1, 0]]


@pytest.mark.parametrize("group_limit", [250_000, 500])
def test_neighbours_match_brute_force(spark, configure, group_limit):
    configure(MAX_GROUP_ROWS_CONF, group_limit)
    vectors = generate_near_duplicate_vectors(2_000)
    cosines = normalize_vectors(vectors) @ normalize_vectors(vectors).T
    np.fill_diagonal(cosines, -2)
    embeddings = corpora.create_embeddings_df(spark, enumerate(vectors))
    neighbours = defaultdict(list)
    result = find_nearest_neighbours(
        embeddings.filter(col("vec_id") % 10 == 0), embeddings, sample_queries=60
    )
    for query_id, rank, vec_id, score, _ in collect_sorted_tuples(result):
        assert score == pytest.approx(cosines[query_id, vec_id], abs=1e-14)
        neighbours[query_id].append((-score, vec_id))
        assert rank == len(neighbours[query_id])
    assert [*neighbours] == [*range(0, len(vectors), 10)]
    assert all(
        len(top_k) == 5 and top_k == sorted(set(top_k)) for top_k in neighbours.values()
    )
    top_k_cutoffs = np.sort(cosines, axis=1)[:, -5] - 1e-14
    assert (
        np.mean(
            [
                -score >= top_k_cutoffs[query_id]
                for query_id in neighbours
                for score, _ in neighbours[query_id]
            ]
        )
        > 0.93
    )


def test_neighbour_search_handles_edge_case_vectors(spark):
    rows = [(100 + n, vector) for n, vector in enumerate(INVALID_VECTORS)]
    rows += [(0, make_vector_at_angle(0))] * 2 + [
        (None, make_vector_at_angle(1)),
        (9, make_vector_at_angle(180)),
        (9, make_vector_at_angle(170)),
    ]
    rows += [
        (3, make_vector_at_angle(60)),
        (2, make_vector_at_angle(60)),
        (2, make_vector_at_angle(60)),
    ]
    rows += [(n, [1.0, 2.0, 3.0]) for n in range(20, 28)]
    embeddings = corpora.add_conflicting_columns(
        corpora.create_embeddings_df(spark, rows), "rank", "score"
    )
    queries = embeddings.filter("vec_id IN (0, 22) OR vec_id >= 100 OR vec_id IS NULL")
    actual = collect_sorted_tuples(
        find_nearest_neighbours(queries, embeddings),
        "query_id",
        "rank",
        "vec_id",
        "score",
    )
    assert [row[2] for row in actual] == [2, 3, 9, 20, 21, 23, 24, 25]
    assert [row[3] for row in actual] == pytest.approx(
        [0.5, 0.5, make_vector_at_angle(170)[0], *[1] * 5]
    )


def test_ties_in_large_duplicate_group_resolve_to_smallest_ids(spark):
    rows = [(n, make_vector_at_angle(0)) for n in range(3_000)] + [
        (3_000, make_vector_at_angle(5)),
        (3_001, make_vector_at_angle(6)),
    ]
    embeddings = corpora.create_embeddings_df(spark, rows)
    queries = embeddings.filter("vec_id IN (2, 2999, 3000)")
    actual = collect_sorted_tuples(
        find_nearest_neighbours(queries, embeddings), "query_id", "rank", "vec_id"
    )
    assert [row[2] for row in actual] == [0, 1, 3, 4, 5] + [0, 1, 2, 3, 4] + [
        3_001,
        0,
        1,
        2,
        3,
    ]


def test_recall_audit_terminates_when_query_id_has_more_vectors_than_sample_size(spark):
    vectors = normalize_vectors(np.random.default_rng(20).normal(size=(260, 8)))
    queries = corpora.create_embeddings_df(
        spark, [(-1, vector) for vector in vectors[200:]]
    )
    embeddings = corpora.create_embeddings_df(spark, enumerate(vectors[:200]))
    actual = collect_sorted_tuples(
        find_nearest_neighbours(queries, embeddings, sample_queries=2), "rank", "vec_id"
    )
    expected_ids = np.argsort(-(vectors[200:] @ vectors[:200].T).max(axis=0))[:5]
    assert actual == [*enumerate(expected_ids.tolist(), 1)]


def test_empty_input(spark):
    empty_df = corpora.create_embeddings_df(spark, [])
    assert collect_dicts(find_near_duplicate_vectors(empty_df)) == []
    assert collect_dicts(find_nearest_neighbours(empty_df, empty_df)) == []
    assert (
        collect_dicts(
            find_nearest_neighbours(
                empty_df, corpora.create_embeddings_df(spark, [(1, [1.0])])
            )
        )
        == []
    )
