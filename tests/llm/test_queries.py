import hashlib

import pyarrow.parquet as pq
import pytest

from basisbook.llm import queries, sql
from tests.llm import corpora
from tests.support import assert_same_rows, run_sql_statement, collect_sorted_tuples


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_passages, sql.REPEATED_PASSAGES_SQL),
        (queries.near_duplicate_documents, sql.NEAR_DUPLICATE_DOCUMENTS_SQL),
    ],
    ids=["passages", "documents"],
)
def test_queries_match_reference_sql(spark, data_dir, query, statement):
    sf_dir = data_dir / "sf0.01"
    assert_same_rows(query(spark, str(sf_dir)), run_sql_statement(statement, sf_dir))


def test_round_trip_digests_match_sentencepiece(spark, data_dir, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    sf_dir, expected = data_dir / "sf0.001", []
    for row in pq.read_table(sf_dir / "documents.parquet").to_pylist():
        ids = library.encode(row["text"])
        digests = sha256_hex(",".join(map(str, ids))), sha256_hex(library.decode(ids))
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_tuples(
        queries.piece_round_trip(spark, str(sf_dir))
    ) == sorted(expected)


def test_repeated_string_threshold_counts_bytes_not_words(spark, tmp_path):
    # Synthetic data: two 80-word passages, one of 399 bytes and one of 400.
    short_passage = " ".join(f"a{n:03}" for n in range(80))
    long_passage = " ".join(f"b{n:03}" for n in range(80)) + "."
    texts = [
        f"({short_passage})",
        f"[{short_passage}]",
        f"({long_passage})",
        f"[{long_passage}]",
        "é",
        None,
    ]
    corpora.create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def make_row(doc_id, n_bytes, n_removed, n_spans, kept_text):
        return (
            doc_id,
            n_bytes,
            n_removed,
            n_spans,
            hashlib.sha256(kept_text.encode()).hexdigest(),
        )

    result = queries.repeated_strings(spark, str(tmp_path))
    assert collect_sorted_tuples(
        result, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == [
        make_row(0, 401, 0, 0, texts[0]),
        make_row(1, 401, 0, 0, texts[1]),
        make_row(2, 402, 400, 1, "()"),
        make_row(3, 402, 400, 1, "[]"),
        make_row(4, 2, 0, 0, "é"),
        make_row(5, 0, 0, 0, ""),
    ]
