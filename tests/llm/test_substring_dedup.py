import random
from collections import Counter

import pytest

from basisbook.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm import corpora
from tests.support import collect_dicts


def deduplicate_brute_force(documents, window):
    word_lists = [corpora.split_words(text) for _, text in documents]
    starts_by_doc = [range(len(words) - window + 1) for words in word_lists]
    window_counts = Counter(
        tuple(w[pos : pos + window])
        for w, starts in zip(word_lists, starts_by_doc)
        for pos in starts
    )
    for (doc_id, _), words, starts in zip(documents, word_lists, starts_by_doc):
        repeated_starts = [
            pos for pos in starts if window_counts[tuple(words[pos : pos + window])] > 1
        ]
        removed_positions = {
            pos + offset for pos in repeated_starts for offset in range(window)
        }
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), kept_text


def assert_matches_reference(spark, documents, window):
    documents_df = corpora.add_conflicting_columns(
        corpora.create_documents_df(spark, documents), "n_words", "KEPT_TEXT"
    )
    actual = collect_dicts(remove_repeated_passages(documents_df, window))
    assert corpora.passed_through(actual)
    expected = corpora.sort_rows(deduplicate_brute_force(documents, window))
    assert (
        corpora.select_sorted_fields(
            actual, "doc_id", "n_words", "n_removed", "kept_text"
        )
        == expected
    )
    return actual


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_covers_generate_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_detects_window_length_matches_at_every_alignment_and_ignores_shorter_ones(
    spark,
):
    rng, documents = random.Random(1), []
    for alignment in range(21 * 21):
        for length in (35, 34):
            passage = corpora.generate_words(rng, length)
            for prefix_length in divmod(alignment, 21):
                words = corpora.generate_words(rng, prefix_length) + passage
                documents.append((len(documents), " ".join(words)))
    actual = assert_matches_reference(spark, documents, 35)
    assert sum(row["n_removed"] == 35 for row in actual) >= 2 * 21 * 21 - 10


def test_overlapping_excerpts_match_brute_force(spark):
    rng = random.Random(24)
    source_words = corpora.generate_words(rng, 3_000)
    excerpts = [
        source_words[pos : pos + rng.randint(20, 70)]
        for pos in rng.sample(range(3_000), 300)
    ]
    texts = [
        " ".join([corpora.generate_text(rng, n % 30), *words])
        for n, words in enumerate(excerpts)
    ]
    assert_matches_reference(spark, [*enumerate(texts)], 35)


def test_edge_case_documents(spark):
    documents = [
        *corpora.generate_edge_case_documents(random.Random(2), 120_000),
        (1, "la " * 36),
        (2, "x " * 35),
    ]
    spans = {
        row["doc_id"]: row["removed_spans"]
        for row in assert_matches_reference(spark, documents, 35)
    }
    assert (spans[1], spans[2], spans[900]) == ([{"start": 0, "end": 36}], [], [])


@pytest.mark.parametrize("window", [1, 5, 11])
def test_small_vocabulary_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("ab", k=rng.randrange(8 * window))) for _ in range(window)
    ]
    assert_matches_reference(spark, [*enumerate([*texts, "a c"])], window)


def test_empty_input(spark):
    assert assert_matches_reference(spark, [], 35) == []
