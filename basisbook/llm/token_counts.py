"""Count tokens per document in flat, unindexed token files.

Each file is a sequence of fixed-width token IDs, with an end-of-document ID after each document.
Tasks read fixed-size blocks, regardless of document boundaries, and find the separators with a
vectorised comparison. A prefix scan over small per-block summaries then gives each block the number
of preceding documents and the position of the previous separator, which may be many blocks back.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    posexplode,
    sequence,
    size,
    when,
)

from basisbook.llm.common.frames import make_array_udf, save, checkpoint_with_metric
from basisbook.session import get_shuffle_partitions
from basisbook.sources.files import resolve_arrow_path

_BLOCKS_PER_TASK = 16


def list_token_files(
    spark: SparkSession, location: str, pattern: str = "*.bin"
) -> DataFrame:
    """List the `path` and `length` in bytes of matching files in a directory, without reading them."""
    files = spark.read.format("binaryFile").load(str(location), pathGlobFilter=pattern)
    return files.select("path", "length")


def count_document_tokens(
    files: DataFrame,
    separator: int,
    token_type: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return each document's `path`, `ordinal`, `start`, `n_tokens` and `is_complete`.

    `files` has a `path` and a `length` in bytes, and `token_type` is a NumPy dtype. `ordinal` is
    zero-based and `start` is a token offset. Separators are not counted, so two consecutive ones
    delimit an empty document. Tokens after a file's last separator form an incomplete document,
    and trailing bytes that do not make up a full token are ignored.

    Documents may be of any length. Empty input, empty files and files with a null path or length
    produce no rows. Files are deduplicated by path. Other columns are ignored.
    """
    if block_tokens < 1:
        raise ValueError(f"A block needs at least one token, not {block_tokens}")
    token_count = floor(F.max("length") / np.dtype(token_type).itemsize).alias("tokens")
    file_sizes = (
        files.dropna(subset="path")
        .groupBy("path")
        .agg(token_count)
        .filter(col("tokens") > 0)
    )
    file_sizes, total_tokens = checkpoint_with_metric(file_sizes, F.sum("tokens"))
    num_partitions = max(
        get_shuffle_partitions(files.sparkSession),
        total_tokens // block_tokens // _BLOCKS_PER_TASK,
    )

    block = col("block")
    block_starts = sequence(lit(0).cast("long"), col("tokens") - 1, lit(block_tokens))
    blocks = file_sizes.withColumn("block", explode(block_starts)).repartition(
        num_partitions, "path", "block"
    )
    find_separators_udf = make_array_udf(
        partial(_find_separators, separator, token_type), "array<long>"
    )
    separators = find_separators_udf(
        "path", block, least(block + block_tokens, "tokens")
    )
    scanned_blocks = save(blocks.withColumn("separators", separators))

    preceding_window = (
        Window.partitionBy("path")
        .orderBy(block)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_summaries = scanned_blocks.select(
        "path",
        block,
        size("separators").alias("count"),
        array_max("separators").alias("last"),
    )
    prefix_summaries = block_summaries.select(
        "path",
        block,
        coalesce(F.sum("count").over(preceding_window), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last").over(preceding_window), lit(-1)).alias(
            "separator_before"
        ),
    )

    # EOF terminates one final document, which is kept only if it is non-empty.
    is_last_block = block + block_tokens >= col("tokens")
    ends = when(is_last_block, array_append("separators", col("tokens")))
    ends = coalesce(ends, "separators")
    previous_ends = F.slice(
        array_prepend("separators", col("separator_before")), 1, size(ends)
    )
    bounds = arrays_zip(previous_ends.alias("previous"), ends.alias("end"))
    start = col("bounds.previous") + 1
    end = col("bounds.end")
    return (
        scanned_blocks.join(prefix_summaries, ["path", "block"])
        .select(
            "path",
            "tokens",
            "documents_before",
            posexplode(bounds).alias("turn", "bounds"),
        )
        .select(
            "path",
            (col("documents_before") + col("turn")).alias("ordinal"),
            start.alias("start"),
            (end - start).alias("n_tokens"),
            (end < col("tokens")).alias("is_complete"),
        )
        .filter(col("is_complete") | (col("n_tokens") > 0))
    )


def _find_separators(
    separator: int, token_type: str, paths: pa.Array, starts: pa.Array, ends: pa.Array
) -> pa.Array:
    bytes_per_token = np.dtype(token_type).itemsize
    positions = []
    for uri, start, end in zip(paths.to_pylist(), starts.to_pylist(), ends.to_pylist()):
        filesystem, path = resolve_arrow_path(uri)
        with filesystem.open_input_file(path) as file:
            content = file.read_at(
                (end - start) * bytes_per_token, start * bytes_per_token
            )
        tokens = np.frombuffer(content, token_type, count=end - start)
        positions.append(start + np.flatnonzero(tokens == separator))
    return pa.array(positions, pa.list_(pa.int64()))
