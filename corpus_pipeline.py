"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents.

Each stage is a function of (spark, documents, corpus folder). Its output is written as Parquet and
read back for the next stage. Every stage except the last preserves its input columns.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from basisbook.llm import queries
from basisbook.llm.line_dedup import remove_repeated_lines
from basisbook.llm.minhash_dedup import drop_near_duplicates
from basisbook.llm.mixing import explode_copies
from basisbook.llm.sentence_pieces import decode_pieces, encode_pieces
from basisbook.sources.files import Folder
from basisbook.sources.scratch import new_scratch_location, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Without labels, all are kept."""
    scored = queries.score_documents(
        _pack_document_struct(docs), queries.read_table(spark, sf_dir, "labels")
    )
    return scored.filter(col("predicted") == 1).select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that lose every line.

    Documents with no lines removed pass through unchanged, even if their text is null or empty.
    """
    deduplicated = remove_repeated_lines(_pack_document_struct(docs))
    is_unchanged = col("n_removed") == 0
    updated_doc = col("document").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField("n_chars", length("kept_text"))
    retained_docs = deduplicated.filter(
        is_unchanged | (col("n_removed") < col("n_lines"))
    )
    document = when(is_unchanged, col("document")).otherwise(updated_doc)
    return retained_docs.select(document.alias("document")).select("document.*")


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, with up to three copies each. Blank ones are dropped."""
    return explode_copies(
        queries.mix_documents(_pack_document_struct(docs, "source"))
    ).select("document.*")


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning `doc_id`, `source`, `ids`, `n_tokens` and a round-trip flag."""
    model = queries.load_piece_model()
    tokenized = decode_pieces(
        encode_pieces(docs.select("doc_id", "source", "text"), model), model
    )
    return tokenized.select(
        "doc_id",
        "source",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", keep_one_near_duplicate),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input yields an empty result."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        location = new_scratch_location(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(location)
        docs = spark.read.parquet(location)
    return STAGES[-1][1](spark, docs, sf_dir)


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like `run`, but checkpoint each stage in `output` and skip completed stages.

    Each stage attempt writes to its own folder. The `<stage>.done` marker points to the successful
    attempt, so partial output is never read. Raises `ValueError` if `output` is for another corpus.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    checkpoints = Folder(spark, output)
    corpus_uri = Folder(spark, sf_dir).uri
    if not checkpoints.exists("corpus"):
        checkpoints.publish_text("corpus", corpus_uri)
    if (recorded_uri := checkpoints.read_text("corpus")) != corpus_uri:
        raise ValueError(
            f"{output} holds the stages of {recorded_uri}, not of {corpus_uri}"
        )
    for name, stage in STAGES:
        marker = f"{name}.done"
        if not checkpoints.exists(marker):
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(
                    checkpoints.locate(attempt_dir)
                )
            checkpoints.publish_text(marker, attempt_dir)
        docs = spark.read.parquet(checkpoints.locate(checkpoints.read_text(marker)))
    return docs


def _pack_document_struct(docs: DataFrame, *more: str) -> DataFrame:
    """Select operator inputs, nesting the full row in `document` to avoid column collisions."""
    return docs.select("doc_id", "text", *more, struct("*").alias("document"))
