"""Score document quality with an additive model over full-text features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from basisbook.functions.frames import lookup_join
from basisbook.llm.additive_model import AdditiveModel
from basisbook.llm.common.arrays import build_list_array, build_struct_array
from basisbook.llm.common.frames import (
    pack_columns,
    pack_documents,
    sample_by_hash,
    save,
    checkpoint_with_count,
    make_text_udf,
    unpack_columns,
)
from basisbook.llm.text_features import FEATURES, extract_text_features


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> AdditiveModel:
    """Train a binary quality classifier on up to `max_examples` documents, sampled by id hash.

    Features are extracted on the executors, so no text is collected to the driver. Labels are ignored
    if they are not 0 or 1, conflict with each other, or have a null or unknown id. Duplicate labels
    count once. With no training examples, the model scores every text 0.5.
    """
    label = col(label_column).try_cast("double")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(col(id_column).alias("id"))
        .agg(avg(label).alias("label"))
        .filter(col("label").isin(0, 1))
    )
    texts = pack_documents(documents, id_column, text_column)
    matched_labels = save(valid_labels.join(texts.select("id").distinct(), "id"))
    sampled_labels, num_sampled = checkpoint_with_count(
        sample_by_hash(matched_labels, max_examples, "id")
    )
    labelled = lookup_join(
        texts,
        sampled_labels,
        ["id"],
        spread_by=["key_high"],
        dimension_rows=num_sampled,
    )
    features_udf = make_text_udf(_extract_feature_lists, "array<double>")
    training_data = save(
        labelled.select("key_high", "label", features_udf("text").alias("x"))
    )
    examples = training_data.orderBy("key_high").limit(max_examples).toArrow()
    features = (
        examples["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    )
    return AdditiveModel.fit(features, examples["label"].to_numpy())


def score_quality(
    documents: DataFrame,
    model: AdditiveModel,
    threshold: float = 0.3,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add a quality `score` in [0, 1] and a `predicted` label: 1 if `score >= threshold`, else 0.

    The score depends only on the text, so duplicates score the same and no shuffle is needed. All
    rows are preserved, and empty input yields empty output. Null text is scored as an empty string,
    and text is never truncated. Other columns pass through, unless an output column of the same name
    overwrites them.
    """

    def predict(texts: pa.Array) -> pa.StructArray:
        scores = model.score(extract_text_features(texts))
        return build_struct_array(
            score=scores, predicted=(scores >= threshold).astype(np.int32)
        )

    predict_udf = make_text_udf(predict, "score double, predicted int")
    return unpack_columns(
        pack_columns(documents, text=col(text_column).cast("string")),
        predict_udf("text"),
    )


def _extract_feature_lists(texts: pa.Array) -> pa.ListArray:
    row_idx = np.repeat(np.arange(len(texts)), len(FEATURES))
    return build_list_array(row_idx, extract_text_features(texts).ravel(), len(texts))
