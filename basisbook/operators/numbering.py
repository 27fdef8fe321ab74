"""Skew-tolerant row numbering within groups of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id

from basisbook.sources.scratch import materialize


def with_row_number(
    df: DataFrame, key: str, order_by: str, output_column: str
) -> DataFrame:
    """Add `output_column` with the 1-based row number within each key, ordered by `order_by`.

    Rows are range-partitioned evenly, so a skewed key spans several tasks. The range boundaries
    are sampled, so the result is materialized to give both of its uses the same partitioning.
    """
    partitioned = materialize(
        df.repartitionByRange(key, order_by).withColumn("_range", spark_partition_id())
    )
    cumulative_count = F.sum("count").over(Window.partitionBy(key).orderBy("_range"))
    offsets = (
        partitioned.groupBy(key, "_range")
        .count()
        .select(key, "_range", (cumulative_count - col("count")).alias("_offset"))
    )
    local_row_number = row_number().over(
        Window.partitionBy(key, "_range").orderBy(order_by)
    )
    return (
        partitioned.join(offsets, [key, "_range"])
        .withColumn(output_column, col("_offset") + local_row_number)
        .drop("_range", "_offset")
    )
