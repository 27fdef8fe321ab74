import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, when

from basisbook.llm import queries
from basisbook.llm.additive_model import AdditiveModel
from basisbook.llm.quality import fit_quality_model, score_quality
from basisbook.llm.text_features import FEATURES, extract_text_features
from tests.llm import corpora
from tests.support import collect_dicts, collect_sorted_tuples


def create_labels_df(spark, rows):
    return corpora.create_df(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def test_text_features_match_known_values_regardless_of_batch():
    text = "Go go go go.\n\nGo go go go.\n#1"
    features = extract_text_features(pa.array([text]))
    batch_features = extract_text_features(pa.array(["go go", None, text, "", "go"]))
    assert (batch_features[2] == features[0]).all() and not batch_features[[1, 3]].any()
    expected = {
        "words": 9,
        "upper_case": 2 / 29,
        "symbols": 1 / 29,
        "distinct_words": 4 / 9,
        "top_word": 4 / 9,
        "repeated_phrases": 2 / 9,
        "finished_lines": 2 / 3,
        "repeated_lines": 1 / 3,
    }
    assert {
        name: features[0, FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)


def test_pairwise_term_learns_xor_interaction():
    features = np.random.default_rng(0).random((6_000, 5))
    labels = (features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)

    def compute_accuracy(model):
        return ((model.score(features[4_000:]) > 0.5) == labels[4_000:]).mean()

    main_effects_model, pairwise_model = (
        AdditiveModel.fit(features[:4_000], labels[:4_000], pairs=n) for n in (0, 1)
    )
    assert (1, 3) in pairwise_model.tables
    assert (
        compute_accuracy(main_effects_model)
        < 0.6
        < 0.95
        < compute_accuracy(pairwise_model)
    )


def test_held_out_predictions_are_accurate_without_label_leakage(spark, data_dir):
    sf_dir = str(data_dir / "sf0.1")
    documents, labels = (
        queries.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    scores = queries.quality_scores(spark, sf_dir)
    is_correct = (col("predicted") == col("quality")).cast("int")
    assert (
        scores.filter("held_out").join(labels, "doc_id").agg(avg(is_correct)).first()[0]
        > 0.94
    )

    flipped_label = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    rerun_scores = queries.score_documents(
        documents.repartition(3), labels.withColumn("quality", flipped_label)
    )
    assert collect_sorted_tuples(
        rerun_scores, "doc_id", "score"
    ) == collect_sorted_tuples(scores, "doc_id", "score")


def test_edge_case_documents_and_labels(spark):
    rng = random.Random(13)
    texts = [
        corpora.generate_text(rng, 60) if n % 2 else "BUY!! " * (20 + n)
        for n in range(80)
    ]
    documents = [*enumerate(texts), *corpora.generate_edge_case_documents(rng, 120_000)]
    documents_df = corpora.add_conflicting_columns(
        corpora.create_documents_df(spark, documents), "score"
    )
    labels = [(n, n % 2) for n in range(60)] * 2
    labels += [(None, 1), (900, None), (901, 7), (904, 0), (904, 1), (5_000, 0)]
    model = fit_quality_model(
        documents_df, create_labels_df(spark, labels), max_examples=50
    )
    actual = collect_dicts(score_quality(documents_df, model))
    assert corpora.passed_through(actual) and len(actual) == len(documents)
    assert all(0 <= row["score"] <= 1 for row in actual)
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in actual)
    predictions = {row["doc_id"]: (row["predicted"], row["score"]) for row in actual}
    assert [predictions[n][0] for n in range(60, 80)] == [0, 1] * 10
    assert predictions[900] == predictions[901]


@pytest.mark.parametrize("documents", [[], [(1, "some text")]])
def test_scores_default_to_half_without_training_examples(spark, documents):
    documents_df = corpora.create_documents_df(spark, documents)
    scored_df = score_quality(
        documents_df, fit_quality_model(documents_df, create_labels_df(spark, []))
    )
    assert collect_sorted_tuples(scored_df, "score", "predicted") == [(0.5, 1)] * len(
        documents
    )
