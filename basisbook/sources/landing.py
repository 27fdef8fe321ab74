"""Read and write landing directories with one `<response_id>.json` file per response.

Files may be nested at any depth; subdirectories are listed in parallel.
"""

from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count_if, lit, regexp_extract
from pyspark.sql.types import ArrayType

from basisbook.functions.frames import force_repartition, union_by_name
from basisbook.functions.json import with_parsed_json
from basisbook.sources.feeds import BAD_PAYLOAD, HTTP_OK
from basisbook.sources.files import Folder, resolve_arrow_path
from basisbook.sources.scratch import materialize_with_metrics
from basisbook.sources.tables import COIN_LIST

_FILE_NAME_PATTERN = r"(?:\A|/)(-?\d+)\.json\z"
# Spark's file readers ignore names with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")


def land_payloads(responses: DataFrame, location: str, num_subdirs: int = 32) -> None:
    """Write the raw payload of each successful response to its own file.

    Executors write the files, sharded by response ID across `num_subdirs` subdirectories. Task
    retries are idempotent: they write the same bytes to the same paths.
    """
    uri = Folder(responses.sparkSession, location).uri

    def write_partition(rows: Iterable[Row]) -> None:
        filesystem, root_dir = resolve_arrow_path(uri)
        ensure_dir = cache(filesystem.create_dir)
        for response_id, payload in rows:
            ensure_dir(subdir := f"{root_dir}/{response_id % num_subdirs}")
            with filesystem.open_output_stream(
                f"{subdir}/{response_id}.json"
            ) as stream:
                stream.write(payload.encode())

    filesystem, root_dir = resolve_arrow_path(uri)
    filesystem.create_dir(root_dir)
    successful_responses = responses.filter(
        (col("http_status") == HTTP_OK) & col("payload").isNotNull()
    )
    successful_responses.select("response_id", "payload").foreachPartition(
        write_partition
    )


def parse_catalog_files(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per non-empty file, with its `response_id` and parsed `body`.

    The body is null unless the file is a well-formed JSON array.
    """
    files = spark.read.text(
        str(location), wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    payloads = files.select(_extract_response_id("_metadata.file_name"), "value")
    return with_parsed_json(
        payloads, "body", col("value"), ArrayType(COIN_LIST.schema)
    ).drop("value")


def find_corrupt_files(parsed: DataFrame, location: str) -> DataFrame:
    """Return the `response_id` and `failure` of each file `parse_catalog_files` could not parse.

    Spark skips empty files on read, so executors find those by listing the directories.
    """
    empty_files = _find_empty_files(parsed.sparkSession, location).select(
        _extract_response_id("path")
    )
    malformed_files = parsed.filter(col("body").isNull()).select("response_id")
    return (
        malformed_files.union(empty_files)
        .dropna()
        .withColumn("failure", lit(BAD_PAYLOAD))
    )


def _find_empty_files(spark: SparkSession, location: str) -> DataFrame:
    """Return the `path` of every empty file, listing breadth-first with one pass per level."""
    uri = Folder(spark, location).uri

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, _ = resolve_arrow_path(uri)
        for directory in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            entries = [
                {"path": entry.path, "is_folder": not entry.is_file}
                for entry in filesystem.get_file_info(fs.FileSelector(directory))
                if not entry.size and not entry.base_name.startswith(_HIDDEN_PREFIXES)
            ]
            if entries:
                yield pa.RecordBatch.from_pylist(entries)

    pending_dirs = spark.range(1, numPartitions=1).select(
        lit(resolve_arrow_path(uri)[1]).alias("path")
    )
    empty_files_by_level = []
    while True:
        listing = pending_dirs.mapInArrow(
            list_directories, "path string, is_folder boolean"
        )
        listing, metrics = materialize_with_metrics(
            listing, folders=count_if("is_folder")
        )
        empty_files_by_level.append(listing.filter(~col("is_folder")))
        if not metrics["folders"]:
            return union_by_name(*empty_files_by_level)
        pending_dirs = force_repartition(listing.filter("is_folder"), "path")


def _extract_response_id(path_column: str) -> Column:
    return (
        regexp_extract(path_column, _FILE_NAME_PATTERN, 1)
        .try_cast("long")
        .alias("response_id")
    )
