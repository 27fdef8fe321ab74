import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basisbook.llm.edit_distance import within_edits
from basisbook.llm.line_dedup import remove_repeated_lines
from tests.llm import corpora
from tests.support import collect_dicts


def is_within_edit_distance(left, right, max_edits):
    """Check edit distance by recursively trying substitution, deletion and insertion at the first mismatch."""
    mismatch = next((n for n, (a, b) in enumerate(zip(left, right)) if a != b), None)
    if mismatch is None:
        return abs(len(left) - len(right)) <= max_edits
    suffix_pairs = (
        (left[mismatch + a :], right[mismatch + b :])
        for a, b in [(1, 1), (1, 0), (0, 1)]
    )
    return max_edits > 0 and any(
        is_within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs
    )


def deduplicate_brute_force(documents, max_edits, min_length):
    seen, results = set(), {}
    for document in sorted(
        set(documents), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed, n_nonblank = (document[1] or "").split("\n"), [], 0
        for line_number, line in enumerate(line.strip(" \t\r\v\f") for line in lines):
            if line:
                candidates = (
                    other for other in seen if min(len(other), len(line)) >= min_length
                )
                if line in seen or any(
                    is_within_edit_distance(line, other, max_edits)
                    for other in candidates
                ):
                    removed.append(line_number)
                seen.add(line)
                n_nonblank += 1
        kept_text = "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        results[document] = (document[0], n_nonblank, len(removed), removed, kept_text)
    return [results[document] for document in documents]


def assert_matches_reference(spark, documents, max_edits=2, min_length=20):
    documents_df = corpora.add_conflicting_columns(
        corpora.create_documents_df(spark, documents), "removed_lines"
    )
    actual = collect_dicts(remove_repeated_lines(documents_df, max_edits, min_length))
    assert corpora.passed_through(actual)
    columns = ("doc_id", "n_lines", "n_removed", "removed_lines", "kept_text")
    expected = deduplicate_brute_force(documents, max_edits, min_length)
    assert corpora.select_sorted_fields(actual, *columns) == corpora.sort_rows(expected)
    return actual


def apply_random_edits(rng, line, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@settings(max_examples=1_500)
@given(st.text("ab", max_size=12), st.text("ab", max_size=12), st.integers(0, 4))
def test_banded_edit_distance_matches_brute_force(left, right, max_edits):
    arrays = (np.frombuffer(text.encode(), np.uint8) for text in (left, right))
    assert within_edits(*arrays, max_edits) == is_within_edit_distance(
        left, right, max_edits
    )


def test_edge_case_documents_and_known_examples(spark):
    rng = random.Random(5)
    long_line = corpora.generate_text(rng, 40_000)
    examples = [
        (
            2,
            "All rights reserved, 2024\n\nYes\nall rights reserved; 2025\r\n\n  Yes \nYet",
        ),
        (1, "All rights reserved, 2023"),
        (3, f"{long_line}\nx{long_line[:-1]}\nxy{long_line[:-1]}z!"),
        (4, "ha" * 30),
    ]
    actual = assert_matches_reference(
        spark, [*examples, *corpora.generate_edge_case_documents(rng)]
    )
    removed = {row["doc_id"]: row["removed_lines"] for row in actual}
    assert [removed[n] for n in (1, 2, 3, 4, 904)] == [[], [0, 5], [1], [], []]


@pytest.mark.parametrize("max_edits", [0, 1, 3])
def test_edits_anywhere_in_a_line(spark, max_edits):
    rng = random.Random(max_edits)
    originals = [corpora.generate_text(rng, rng.randint(1, 6)) for _ in range(120)]
    lines = [apply_random_edits(rng, line, rng.randrange(4)) for line in originals * 3]
    assert_matches_reference(
        spark, [(n, "\n".join(lines[n::40])) for n in range(40)], max_edits, 7
    )


def test_many_lines_sharing_a_template(spark, any_group_limit):
    rng = random.Random(6)
    suffixes = (
        "".join(rng.choices("abc", k=rng.choice([11, 11, 12]))) for _ in range(240)
    )
    actual = assert_matches_reference(
        spark,
        [(n, f"Page: {suffix}") for n, suffix in enumerate(suffixes)],
        min_length=10,
    )
    assert 30 < sum(row["n_removed"] for row in actual) < 210


def test_empty_input(spark):
    assert assert_matches_reference(spark, []) == []
