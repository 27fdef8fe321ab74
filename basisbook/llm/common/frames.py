"""DataFrame helpers for corpus operators: column packing, Arrow UDFs and checkpointing."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basisbook.functions import ColumnOrName, as_column
from basisbook.llm.common.arrays import slice_by_weight
from basisbook.sources.scratch import materialize_with_metrics

ROW_COLUMN = "row"
KEY_COLUMNS = ["key_high", "key_low"]

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Small enough that arrays using eight bytes per byte of text still fit in the CPU cache.
_SLICE_BYTES = 1 << 19


def pack_columns(df: DataFrame, **working_columns: ColumnOrName) -> DataFrame:
    """Pack the input columns into a `ROW_COLUMN` struct to avoid clashes with `working_columns`."""
    _limit_arrow_batch_size(df.sparkSession)
    aliased_columns = [
        as_column(value).alias(name) for name, value in working_columns.items()
    ]
    return df.select(struct("*").alias(ROW_COLUMN), *aliased_columns)


def pack_documents(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Apply `pack_columns`, adding `id`, `text` (empty if null) and their hash in `KEY_COLUMNS`.

    Results are joined back on that hash key, so ids may be null or duplicated.
    """
    text = coalesce(col(text_column).cast("string"), lit(""))
    return pack_columns(documents, id=id_column, text=text).withColumns(
        build_hash_key("id", "text")
    )


def unpack_columns(packed_df: DataFrame, results: Column) -> DataFrame:
    """Restore the input columns and add the fields of `results`, replacing same-named columns."""
    temp_column = "_" * (1 + max(map(len, packed_df.schema[ROW_COLUMN].dataType.names)))
    unpacked_df = packed_df.select(ROW_COLUMN, results.alias(temp_column)).select(
        f"{ROW_COLUMN}.*", temp_column
    )
    result_names = unpacked_df.schema[temp_column].dataType.names
    return (
        unpacked_df.drop(*result_names)
        .select("*", f"{temp_column}.*")
        .drop(temp_column)
    )


def build_hash_key(*columns: ColumnOrName) -> dict[str, Column]:
    """Build `KEY_COLUMNS`: a 96-bit hash, which makes collisions unlikely in a trillion rows."""
    return dict(zip(KEY_COLUMNS, (xxhash64(*columns), F.hash(*columns))))


def slice_text_batch(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of about `_SLICE_BYTES`, keeping each text whole."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), _SLICE_BYTES
    )


def make_array_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to each batch of its input columns."""

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    return arrow_udf(apply_to_batch, return_type)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to batch slices sized by the first (text) column."""

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        slices = (
            [column[rows] for column in columns]
            for rows in slice_text_batch(columns[0])
        )
        return pa.concat_arrays([func(*arguments) for arguments in slices])

    return arrow_udf(apply_to_slices, return_type)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: StructType
) -> DataFrame:
    """Transform each Arrow batch with `func`, which returns a dict of columns matching `schema`."""
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(func(batch), arrow_schema) for batch in batches
        )

    return df.mapInArrow(map_partition, schema)


def checkpoint_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Checkpoint `df` to shared storage and return it with the aggregate `metric` (0 if null).

    The checkpoint survives executor loss, so upstream shuffle files are cleaned up immediately. A
    job then only needs enough disk for its largest step, rather than for all steps combined.
    """
    conf = df.sparkSession.conf
    previous_cleanup = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        checkpointed_df, metrics = materialize_with_metrics(df, measure=metric)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup)
    return checkpointed_df, metrics["measure"] or 0


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `df` and return it with its row count. See `checkpoint_with_metric`."""
    return checkpoint_with_metric(df, count("*"))


def save(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and return only the DataFrame. See `checkpoint_with_metric`."""
    return checkpoint_with_count(df)[0]


def sample_by_hash(df: DataFrame, size: int, *id_columns: str) -> DataFrame:
    """Return the `size` rows with the lowest hash of `id_columns`, ordered by that hash.

    Prefilters to about twice that many rows, or each partition would send `size` rows to one task.
    """
    row_hash = xxhash64(*id_columns)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.where(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(size)


def with_exclusive_prefix_sum(
    df: DataFrame, keys: Sequence[str], order_by: str, value: Column
) -> DataFrame:
    """Add `before`, the sum of `value` over the preceding rows with the same key.

    To handle skewed keys, rows are range-partitioned evenly and each partition is offset by the
    totals of earlier ones. Keys must not be null, and `order_by` must be unique within a key.
    """
    partitioned_df = save(
        df.repartitionByRange(*keys, order_by).withColumn("range", spark_partition_id())
    )
    running_total = F.sum("total").over(Window.partitionBy(*keys).orderBy("range"))
    offsets_df = (
        partitioned_df.groupBy(*keys, "range")
        .agg(F.sum(value).alias("total"))
        .select(*keys, "range", (running_total - col("total")).alias("before"))
    )
    local_prefix_sum = (
        F.sum(value).over(Window.partitionBy(*keys, "range").orderBy(order_by)) - value
    )
    joined_df = partitioned_df.join(offsets_df, [*keys, "range"])
    return joined_df.withColumn("before", col("before") + local_prefix_sum).drop(
        "range"
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB, unless the session already configures a limit."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "2m")
