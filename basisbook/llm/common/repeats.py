"""Detect duplicate fingerprints across a large corpus.

A corpus has too many fingerprints per document to shuffle as individual rows. They are packed into
binary records instead, with one row per task and bucket. Records are shuffled by fingerprint, then
the duplicates are shuffled back by key. Each task flags its local duplicates map-side and sends
only one representative to each fingerprint's bucket. This limits skew: even a fingerprint shared
by a third of the corpus adds only one record to that bucket per million that a task reads.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basisbook.functions.frames import force_repartition
from basisbook.llm.common.arrays import (
    build_binary_array,
    build_list_array,
    is_run_start,
)
from basisbook.llm.common.frames import KEY_COLUMNS, slice_text_batch
from basisbook.session import get_shuffle_partitions

# For each fingerprint in a batch: its row index, its position in that row, and its 64-bit parts.
Fingerprints = tuple[np.ndarray, np.ndarray, Sequence[np.ndarray]]
_BatchIterator = Iterator[pa.RecordBatch]

_PACKED_SCHEMA = "bucket long, records binary"
_POSITIONS_SCHEMA = "key_high long, key_low int, positions array<int>"

_RECORDS_PER_BUCKET = 400_000
_TASK_RECORDS = 1_000_000
_BUCKETS_PER_PARTITION = 4

# Record layout in 64-bit fields: `_HIGH` holds the key's high part; `_PLACE` packs its low part,
# the position and a duplicate flag bit; the fingerprint parts start at `_PRINT`.
_HIGH, _PLACE, _PRINT = range(3)


def find_duplicate_positions(
    texts_df: DataFrame,
    fingerprint_func: Callable[[pa.RecordBatch], Fingerprints],
    estimated_count: int,
    *,
    parts: int = 1,
    across_keys: bool = False,
) -> DataFrame:
    """Return the `positions` of duplicate fingerprints for each key that has any.

    `texts_df` must contain `KEY_COLUMNS`, `text` and any other columns `fingerprint_func` reads. A
    fingerprint is a duplicate if it occurs at any other position or row; with `across_keys`, only
    rows with a different key count. `estimated_count`, the approximate number of fingerprints,
    sizes the buckets and does not affect the result.
    """
    num_partitions = get_shuffle_partitions(texts_df.sparkSession)
    num_key_buckets = max(num_partitions, estimated_count // _RECORDS_PER_BUCKET)
    num_buckets = max(num_partitions * _BUCKETS_PER_PARTITION, num_key_buckets)

    def bucket_fingerprints(batches: _BatchIterator) -> _BatchIterator:
        slices = (
            batch[rows] for batch in batches for rows in slice_text_batch(batch["text"])
        )
        for records in _rebatch_records(
            _build_records(texts, fingerprint_func(texts)) for texts in slices
        ):
            records, is_representative = _flag_duplicates(records, across_keys)
            yield _pack_buckets(
                records,
                np.where(is_representative, *records.T[[_PRINT, _HIGH]]) % num_buckets,
            )

    def bucket_duplicates_by_key(batches: _BatchIterator) -> _BatchIterator:
        flagged = (
            _flag_duplicates(bucket, across_keys)[0]
            for bucket in _unpack_buckets(batches, parts)
        )
        for duplicates in _rebatch_records(
            records[records[:, _PLACE] & 1 == 1, :_PRINT] for records in flagged
        ):
            yield _pack_buckets(duplicates, duplicates[:, _HIGH] % num_key_buckets)

    def collect_positions(batches: _BatchIterator) -> _BatchIterator:
        return map(_group_positions_by_key, _unpack_buckets(batches, 0))

    def shuffle_by_bucket(packed_df: DataFrame) -> DataFrame:
        return force_repartition(packed_df, "bucket").sortWithinPartitions("bucket")

    # Sort for determinism, so a retried task sends every record to the same bucket as before.
    bucketed_df = texts_df.sortWithinPartitions(*KEY_COLUMNS).mapInArrow(
        bucket_fingerprints, _PACKED_SCHEMA
    )
    duplicates_df = shuffle_by_bucket(bucketed_df).mapInArrow(
        bucket_duplicates_by_key, _PACKED_SCHEMA
    )
    return shuffle_by_bucket(duplicates_df).mapInArrow(
        collect_positions, _POSITIONS_SCHEMA
    )


def _build_records(texts: pa.RecordBatch, fingerprints: Fingerprints) -> np.ndarray:
    row_indices, positions, hash_parts = fingerprints
    key_high, key_low = (
        texts[name].to_numpy().astype(np.uint64)[row_indices] for name in KEY_COLUMNS
    )
    return np.column_stack(
        [key_high, key_low << 32 | positions.astype(np.uint64) << 1, *hash_parts]
    )


def _rebatch_records(chunks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate chunks into batches of about `_TASK_RECORDS` records."""
    buffer, count = [], 0
    for records in chunks:
        buffer.append(records)
        count += len(records)
        if count >= _TASK_RECORDS:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def _pack_buckets(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(buckets)
    buckets = buckets[order].astype(np.int64)
    starts = np.flatnonzero(is_run_start(buckets))
    offsets = np.append(starts, len(buckets)) * records[0].nbytes
    packed = build_binary_array(records.take(order, axis=0), offsets)
    return pa.record_batch({"bucket": buckets[starts], "records": packed})


def _unpack_buckets(batches: _BatchIterator, parts: int) -> Iterator[np.ndarray]:
    """Yield one array of records per bucket. The input rows must be sorted by bucket."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for _, bucket_rows in groupby(rows, itemgetter(0)):
        packed = b"".join(records for _, records in bucket_rows)
        yield np.frombuffer(packed, np.uint64).reshape(-1, _PRINT + parts)


def _flag_duplicates(
    records: np.ndarray, across_keys: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct records with duplicate flags set, and a mask of the first per fingerprint."""
    records = records.take(np.argsort(records[:, _PRINT]), axis=0)
    is_start = is_run_start(records[:, _PRINT])
    tie_indices = np.flatnonzero(~(is_start & np.roll(is_start, -1)))
    key_high, packed_position, *hash_parts = records[tie_indices].T
    records[tie_indices] = records[
        tie_indices[np.lexsort([packed_position, key_high, *reversed(hash_parts)])]
    ]

    is_first = is_run_start(*records[:, _PRINT:].T)
    is_new_key = is_run_start(records[:, _HIGH], records[:, _PLACE] >> 32)
    is_repeat = ~is_first & is_new_key if across_keys else ~is_first
    is_duplicate = is_repeat | (records[:, _PLACE] & 1 == 1)
    fingerprint_ids = np.cumsum(is_first)
    records[:, _PLACE] |= (np.bincount(fingerprint_ids, is_duplicate) > 0)[
        fingerprint_ids
    ]
    is_distinct = is_first | is_new_key | is_run_start(records[:, _PLACE])
    return records.compress(is_distinct, axis=0), is_first[is_distinct]


def _group_positions_by_key(records: np.ndarray) -> pa.RecordBatch:
    records = records[np.lexsort([records[:, _PLACE], records[:, _HIGH]])]
    key_high, packed_position = records[is_run_start(*records.T)].T
    key_high = key_high.astype(np.int64)
    key_low = (packed_position >> 32).astype(np.int32)
    is_new_key = is_run_start(key_high, key_low)
    positions = (packed_position.astype(np.uint32) >> 1).astype(np.int32)
    position_lists = build_list_array(
        np.cumsum(is_new_key) - 1, positions, is_new_key.sum()
    )
    return pa.record_batch(
        [key_high[is_new_key], key_low[is_new_key], position_lists],
        [*KEY_COLUMNS, "positions"],
    )
