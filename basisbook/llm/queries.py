"""Run the corpus operators with production settings on a directory of `<table>.parquet` files."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, lit, sha2, size

from basisbook.llm.common.words import word_count
from basisbook.llm.embedding_dedup import find_near_duplicate_vectors
from basisbook.llm.line_dedup import remove_repeated_lines
from basisbook.llm.minhash_dedup import find_near_duplicate_groups
from basisbook.llm.mixing import assign_cyclic_weights, mix_sources, prose_ratio
from basisbook.llm.nearest_neighbours import find_nearest_neighbours
from basisbook.llm.piece_model import PieceModel
from basisbook.llm.quality import fit_quality_model, score_quality
from basisbook.llm.sentence_pieces import decode_pieces, encode_pieces
from basisbook.llm.substring_dedup import remove_repeated_passages
from basisbook.llm.suffix_dedup import remove_duplicate_substrings

SOURCE_WEIGHTS = (5, 2, 1)
PIECE_MODEL_FILENAME = "piece_bpe_32k.model"
NUM_FOLDS = 5
QUERY_ID_MODULUS = 50


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{location}/{name}.parquet")


def load_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load the production SentencePiece model from `model_dir`, defaulting to `$TOKENIZER_DIR`."""
    return PieceModel.load(
        Path(model_dir or os.environ["TOKENIZER_DIR"]) / PIECE_MODEL_FILENAME
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split, which is excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(False))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score document quality with a model trained on the labels outside the holdout split."""
    return score_quality(
        documents, fit_quality_model(documents, labels.filter(~is_held_out()))
    )


def mix_documents(documents: DataFrame) -> DataFrame:
    """Compute each document's `copies` in a mix whose budget is the total corpus word count."""
    weights = assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    return mix_sources(documents, weights, word_count("text"), prose_ratio("text"))


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Remove duplicate 35-word passages and summarise the result per document."""
    cleaned = remove_repeated_passages(_read_texts(spark, location))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256_column("kept_text", "kept")
    )


def repeated_strings(spark: SparkSession, location: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and summarise the result per document."""
    cleaned = remove_duplicate_substrings(_read_texts(spark, location))
    num_spans = size("removed_spans").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        num_spans,
        _sha256_column("kept_bytes", "kept"),
    )


def repeated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Remove each document's lines that are within edit distance 2 of an earlier line."""
    return remove_repeated_lines(_read_texts(spark, location)).drop("text")


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return find_near_duplicate_groups(_read_texts(spark, location))


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = score_documents(
        _read_texts(spark, location), read_table(spark, location, "labels")
    )
    return documents.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return how many words each document contributes to a mix with cyclic source weights 5, 2, 1."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    mix = mix_documents(
        read_table(spark, location, "documents").select("doc_id", "text", "source")
    )
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def piece_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    model = load_piece_model()
    decoded = decode_pieces(encode_pieces(_read_texts(spark, location), model), model)
    return decoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256_column(array_join(col("ids").cast("array<string>"), ","), "ids"),
        _sha256_column("decoded", "decoded"),
    )


def near_duplicate_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Link and group embeddings that share a label and have a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(read_table(spark, location, "embeddings"))


def similar_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, location, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(col("vec_id") % QUERY_ID_MODULUS == 0), embeddings
    )


def _read_texts(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "documents").select("doc_id", "text")


def _sha256_column(column: Column | str, prefix: str) -> Column:
    return sha2(column, 256).alias(f"{prefix}_sha256")
