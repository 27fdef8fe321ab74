"""Scratch storage for intermediate results that must survive executor failures."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from basisbook.sources.files import Folder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the cluster's shared scratch directory.

    It is deleted when the enclosing `scratch_scope` exits, or at application exit if there is none.
    """
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch data on exit so long-running applications don't accumulate it."""
    with Folder(spark, _get_application_folder(spark)).temporary("scope") as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared scratch directory and read it back.

    This truncates its lineage and gives Spark accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    location = new_scratch_location(spark, "rows")
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and return it with aggregate metrics observed during the write."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count."""
    materialized, metrics = materialize_with_metrics(rows, rows_written=count("*"))
    return materialized, metrics["rows_written"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    parent_dir = checkpoint_dir or _get_local_temp_dir(sc.master)
    cache_key = (sc.applicationId, parent_dir)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = Folder(spark, parent_dir).make_temporary(
            "basisbook"
        )
    return _application_folders[cache_key]


def _get_local_temp_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
