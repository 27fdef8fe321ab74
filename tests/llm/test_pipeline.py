import random

import pyarrow as pa
import pytest

import corpus_pipeline
from basisbook.llm.common.frames import save
from tests.llm import corpora
from tests.support import collect_dicts

COLUMN_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(documents, labels):
        rows = [
            (
                doc_id,
                text,
                [None, "a", "b"][(doc_id or 0) % 3],
                text and len(text) or None,
            )
            for doc_id, text in documents
        ]
        conflicting_columns = (
            "score",
            "predicted",
            "kept_text",
            "copies",
            "epoch",
            "ids",
            "document",
        )
        documents_df = corpora.add_conflicting_columns(
            corpora.create_df(spark, rows, **COLUMN_TYPES), *conflicting_columns
        )
        documents_df.write.parquet(str(tmp_path / "documents.parquet"))
        labels_df = corpora.create_df(
            spark, labels, doc_id=pa.int64(), quality=pa.int32()
        )
        labels_df.write.parquet(str(tmp_path / "labels.parquet"))
        return str(tmp_path)

    return write


def test_each_stage_processes_previous_stage_output(spark, write_corpus, library):
    rng = random.Random(19)
    texts = [corpora.generate_text(rng, rng.randint(40, 90)) for _ in range(40)]
    footer = "Subscribe to our newsletter today"
    documents = [*enumerate(texts), *[(40 + n, "BUY!! " * (20 + n)) for n in range(20)]]
    documents += [(60, texts[0]), (61, f"{texts[1]} and then")]
    documents += [
        (62 + n, f"{corpora.generate_text(rng, 60)}\n{footer}{'.' * n}")
        for n in range(2)
    ]
    edge_cases = corpora.generate_edge_case_documents(rng)
    labels = [(n, int(n < 40)) for n in range(55)] + [
        (doc_id, 1) for doc_id, _ in edge_cases
    ]
    input_dir = write_corpus(documents + edge_cases, labels)

    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    results = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = save(stage(spark, docs, input_dir))
        results.append(collect_dicts(docs))
    assert all(map(corpora.passed_through, results[:-1]))

    filtered_ids, line_dedup_ids, doc_dedup_ids, mixed_ids, _ = (
        {row["doc_id"] for row in rows} for rows in results
    )
    assert {doc_id for doc_id, _ in documents + edge_cases} - filtered_ids == set(
        range(40, 60)
    )
    assert (filtered_ids - line_dedup_ids, line_dedup_ids - doc_dedup_ids) == (
        {60},
        {61},
    )
    assert [row["doc_id"] for row in results[1] if footer in (row["text"] or "")] == [
        62
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in results[1] if row["text"])
    assert mixed_ids < doc_dedup_ids and len(results[3]) > len(mixed_ids)
    expected = [
        (row["doc_id"], library.encode(row["text"]), True) for row in results[3]
    ]
    assert corpora.select_sorted_fields(
        results[4], "doc_id", "ids", "round_trips"
    ) == corpora.sort_rows(expected)


def test_failed_run_resumes_after_last_completed_stage(
    spark, write_corpus, monkeypatch
):
    input_dir = write_corpus([(n, "text") for n in range(4)], [])
    started_stages = []
    output_dir = f"{input_dir}/output"

    def run_pipeline(**conditions):
        def make_filter_stage(name):
            def stage(spark, docs, sf_dir):
                started_stages.append(name)
                return docs.filter(conditions[name])

            return name, stage

        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [*map(make_filter_stage, conditions)]
        )
        return collect_dicts(
            corpus_pipeline.run_with_checkpoints(spark, input_dir, output_dir)
        )

    with pytest.raises(Exception, match="stopped"):
        run_pipeline(
            first="doc_id > 0", second="assert_true(doc_id < 3, 'stopped') IS NULL"
        )
    for _ in range(2):
        actual = run_pipeline(first="doc_id > 0", second="doc_id < 3")
        assert corpora.select_sorted_fields(actual, "doc_id") == [(1,), (2,)]
    assert started_stages == ["first", "second", "second"]

    other_input_dir = f"{input_dir}/other"
    corpora.create_documents_df(spark, [(9, "text")]).write.parquet(
        f"{other_input_dir}/documents.parquet"
    )
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.run_with_checkpoints(spark, other_input_dir, output_dir)


def test_empty_input(spark, write_corpus):
    assert collect_dicts(corpus_pipeline.run(spark, write_corpus([], []))) == []
