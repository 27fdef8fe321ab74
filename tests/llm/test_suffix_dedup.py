import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from basisbook.llm.common.arrays import counts_to_offsets
from basisbook.llm.suffix_dedup import (
    remove_duplicate_substrings,
    find_duplicate_suffixes,
)
from tests.llm import corpora
from tests.support import collect_dicts


def deduplicate_brute_force(documents, min_length):
    texts = [(text or "").encode() for _, text in documents]
    starts_by_doc = [range(len(text) - min_length + 1) for text in texts]
    substring_counts = Counter(
        text[pos : pos + min_length]
        for text, starts in zip(texts, starts_by_doc)
        for pos in starts
    )
    for (doc_id, _), text, starts in zip(documents, texts, starts_by_doc):
        is_removed = np.zeros(len(text), bool)
        for pos in starts:
            if substring_counts[text[pos : pos + min_length]] > 1:
                is_removed[pos : pos + min_length] = True
        spans = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).reshape(-1, 2)
        spans = [{"start": start, "end": end} for start, end in spans.tolist()]
        kept_bytes = np.frombuffer(text, np.uint8)[~is_removed].tobytes()
        yield doc_id, len(text), int(is_removed.sum()), spans, kept_bytes


def assert_matches_reference(spark, documents, min_length):
    documents_df = corpora.add_conflicting_columns(
        corpora.create_documents_df(spark, documents), "n_bytes", "found"
    )
    actual = collect_dicts(remove_duplicate_substrings(documents_df, min_length))
    assert corpora.passed_through(actual)
    columns = ("doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes")
    assert corpora.select_sorted_fields(actual, *columns) == corpora.sort_rows(
        deduplicate_brute_force(documents, min_length)
    )
    return actual


@given(
    st.lists(
        st.tuples(st.text("a\0", max_size=40), st.integers(1, 2)),
        min_size=1,
        max_size=5,
    ),
    st.integers(1, 20),
)
def test_finds_exactly_the_suffixes_with_a_shared_prefix(chunks, min_length):
    prefix_counts = Counter()
    for text, copies in chunks:
        prefix_counts.update(
            [text[pos : pos + min_length] for pos in range(len(text) - min_length + 1)]
            * copies
        )
    texts, copies = zip(*chunks)
    is_repeated = [
        prefix_counts[text[pos : pos + min_length]] > 1
        for text in texts
        for pos in range(len(text))
    ]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = counts_to_offsets([*map(len, texts)])
    actual = find_duplicate_suffixes(data, offsets, np.array(copies), min_length)
    assert actual.tolist() == np.flatnonzero(is_repeated).tolist()


def test_edge_case_documents_and_matches_at_length_threshold(spark):
    rng = random.Random(3)
    at_threshold, below_threshold, split_text = (
        "".join(rng.choices("abcdef", k=size)) for size in (400, 399, 500)
    )
    texts = [
        f"é{at_threshold}1",
        f"©{at_threshold}2",
        f"3{below_threshold}4",
        f"5{below_threshold}6",
        split_text,
        split_text[:250],
    ]
    texts += [split_text[250:], "z" * 400, "y" * 401, "loop " * 2_000]
    actual = assert_matches_reference(
        spark, [*enumerate(texts), *corpora.generate_edge_case_documents(rng)], 400
    )
    removed_counts = dict(corpora.select_sorted_fields(actual, "doc_id", "n_removed"))
    # Both é and © end in the same UTF-8 byte, which extends the match to 401 bytes.
    assert [removed_counts[n] for n in range(10)] == [
        401,
        401,
        0,
        0,
        0,
        0,
        0,
        0,
        401,
        10_000,
    ]


def test_passage_partially_shared_by_many_documents(spark, any_group_limit):
    rng = random.Random(4)
    passage = "".join(rng.choices("abcdefgh", k=70))

    def generate_noise():
        return "".join(rng.choices("xy", k=rng.randrange(50)))

    texts = [
        generate_noise() + passage[rng.randrange(20) : 50 + n % 20] + generate_noise()
        for n in range(150)
    ]
    assert_matches_reference(spark, [*enumerate(texts)], 48)


@pytest.mark.parametrize("documents", [[], [(1, "abc"), (2, None)]])
def test_input_without_duplicates(spark, documents):
    assert_matches_reference(spark, documents, 1)
