import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa

from basisbook.llm import minhash_dedup, shingles
from basisbook.llm.minhash_dedup import (
    Forest,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import corpora
from tests.support import collect_dicts, collect_sorted_tuples

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def deduplicate_brute_force(documents):
    word_lists = [
        corpora.split_words((text or "").translate(LOWER_CASE)) for _, text in documents
    ]
    shingle_sets = [
        {tuple(w[pos : pos + 5]) for pos in range(max(len(w) - 4, bool(w)))}
        for w in word_lists
    ]

    def is_near_duplicate(left, right):
        n_common = len(shingle_sets[left] & shingle_sets[right])
        return n_common and 100 * n_common >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - n_common
        )

    ids = [doc_id for doc_id, _ in documents]
    components = corpora.compute_component_ids(ids, is_near_duplicate)
    return [
        (n, len(shingle_set), component, n == component)
        for n, shingle_set, component in zip(ids, shingle_sets, components)
    ]


def assert_matches_reference(spark, documents):
    documents_df = corpora.add_conflicting_columns(
        corpora.create_documents_df(spark, documents), "kept", "component_id"
    )
    actual = collect_dicts(find_near_duplicate_groups(documents_df))
    columns = ("doc_id", "n_shingles", "component_id", "kept")
    assert corpora.select_sorted_fields(actual, *columns) == corpora.sort_rows(
        deduplicate_brute_force(documents)
    )
    return dict(corpora.select_sorted_fields(actual, "doc_id", "component_id"))


def mutate_words(rng, words, count):
    words = [*words]
    for pos in rng.sample(range(len(words)), count):
        words[pos] = corpora.generate_text(rng, 1)
    return words


def test_edge_case_documents_and_pairs_at_similarity_threshold(spark):
    rng = random.Random(7)
    words_a, words_b = (corpora.generate_words(rng, 104) for _ in range(2))
    texts = [
        " ".join(words) for words in (words_a, words_a[:79], words_b, words_b[:78])
    ]
    texts += ["Just A Few", "just\ta  few\n", "just a few words", "École", "école"]
    components = assert_matches_reference(
        spark, [*enumerate(texts), *corpora.generate_edge_case_documents(rng, 120_000)]
    )
    assert [components[n] for n in range(9)] == [0, 0, 2, 3, 4, 4, 6, 7, 8]


def test_duplicate_clusters_chains_and_shared_passages(spark, any_group_limit):
    rng = random.Random(8)
    original, passage, chain_words = (
        corpora.generate_words(rng, 100) for _ in range(3)
    )
    word_lists = [mutate_words(rng, original, rng.randrange(5)) for _ in range(100)]
    word_lists += [
        passage + corpora.generate_words(rng, rng.randint(12, 40)) for _ in range(40)
    ]
    word_lists += [chain_words := mutate_words(rng, chain_words, 2) for _ in range(40)]
    rng.shuffle(word_lists)
    components = assert_matches_reference(
        spark, [(n, " ".join(words)) for n, words in enumerate(word_lists)]
    )
    assert 20 < len(set(components.values())) < 100


def test_merging_leaves_emits_dominant_group_once_and_preserves_candidate_pairs(spark):
    cluster = [(0, range(start, start + 8), [50, 51 + start % 2]) for start in range(3)]
    chain = [(20, range(20 + 2 * n, 22 + 2 * n), [60 + n]) for n in range(4)]
    leaves = [*cluster, (0, range(10), [50]), *chain, (70, [70], [71, 72])]
    rows, required_pairs = [], set()
    for node, (label, group, probes) in enumerate(leaves):
        members, dominant_group = [*group, *probes], (len(group), label)
        rows += [
            (node, n, True, n in probes, len(members), dominant_group) for n in members
        ]
        required_pairs |= {
            frozenset([probe, n]) for probe in probes for n in members if n != probe
        }
    schema = "node long, vertex long, stored boolean, probing boolean, size long"
    leaves_df = spark.createDataFrame(
        rows, f"{schema}, main struct<count: long, label: long>"
    )

    merged = collect_sorted_tuples(
        minhash_dedup._merge_dominant_group_leaves(leaves_df),
        "node",
        "vertex",
        "stored",
        "probing",
    )
    candidate_pairs = {
        frozenset([left, right])
        for left_node, left, _, is_probing in merged
        for right_node, right, is_stored, _ in merged
        if left_node == right_node and is_probing and is_stored
    }
    vertex_counts = Counter(vertex for _, vertex, _, _ in merged)
    assert required_pairs <= candidate_pairs
    assert [vertex_counts[vertex] for vertex in range(10)] == [1] * 10
    assert frozenset([60, 27]) not in candidate_pairs


def test_pairs_at_threshold_share_an_lsh_node_and_unrelated_pairs_do_not():
    rng = random.Random(9)
    originals = [corpora.generate_words(rng, 44) for _ in range(1_000)]
    texts = pa.array(
        [" ".join(words[:size]) for words in originals for size in (44, 34)]
    )
    forest = Forest.reaching(0.995, 0.75)
    row_indices, nodes = forest.first_nodes(shingles.sketch(5, texts).field("tokens"))
    node_sets = [
        set(doc_nodes)
        for doc_nodes in np.split(nodes, np.flatnonzero(np.diff(row_indices)) + 1)
    ]
    shares_node = [bool(left & right) for left, right in zip(node_sets, node_sets[1:])]
    assert all(shares_node[::2]) and not any(shares_node[1::2])


def test_keeps_exactly_one_row_per_group(spark):
    text = corpora.generate_text(random.Random(10), 60)
    documents = [
        (5, text),
        (3, f"{text} a"),
        (3, f"{text} a"),
        (3, f"{text} b"),
        (None, text),
    ]
    documents += [(7, None), (8, ""), (None, "alone")]
    documents_df = corpora.add_conflicting_columns(
        corpora.create_documents_df(spark, documents)
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert corpora.select_sorted_fields(collect_dicts(deduplicated_df), "doc_id") == [
        (3,),
        (7,),
        (8,),
        (None,),
    ]


def test_empty_input(spark):
    assert assert_matches_reference(spark, []) == {}
