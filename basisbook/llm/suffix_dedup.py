"""Remove long duplicate byte substrings using suffix sorting.

Two suffixes share their first `length` bytes if they are still in the same bucket of a suffix
array sorted to that depth. The array is built by bucket-pointer refinement (Schürmann and Stoye,
"An incomplex algorithm for fast suffix array construction", 2007), in independent shards:

1. Each suffix is sharded by its *anchor* (minimizer), the q-gram with the lowest hash in its first
   `length` bytes. Identical substrings have identical anchors, and adjacent suffixes usually share
   one, so a whole run of suffixes is shuffled as a single text *segment* (the `piece` column).
2. A unique anchor needs no refinement, so its segment is never shuffled. Identical segments are
   sent once, with their count. Skewed shards are split by longer q-grams until each fits in a task.
3. Each task refines the buckets of its segments, and the runs of suffixes that remain duplicates
   are joined back to the documents.
"""

import math
from collections import defaultdict
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    explode,
    greatest,
    lit,
    md5,
    octet_length,
    sequence,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from basisbook.functions.frames import lookup_join, map_sorted_groups, union_by_name
from basisbook.llm.common.arrays import (
    GOLDEN_GAMMA,
    to_bytes_and_offsets,
    build_binary_array,
    expand_ranges,
    build_list_array,
    counts_to_offsets,
    is_run_start,
    slice_by_weight,
    build_struct_array,
    flatten_lists,
)
from basisbook.llm.common.frames import (
    KEY_COLUMNS,
    pack_documents,
    map_batches,
    save,
    checkpoint_with_count,
    make_text_udf,
    unpack_columns,
)
from basisbook.llm.common.repeats import Fingerprints, find_duplicate_positions
from basisbook.llm.common.spans import SPANS_TYPE, Spans
from basisbook.session import get_max_group_rows

_RESULT_SCHEMA = (
    f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary"
)
# `lead` is the anchor's offset in the segment, and `starts` are the segment's offsets in the document.
_SEGMENT_SCHEMA = (
    "key_high long, key_low int, shard long, piece binary, lead int, starts array<int>"
)

_MAX_SEGMENTS_PER_SHARD = 2_000
_SPLIT_FACTOR = 4
_SCAN_BATCH_BYTES = 1 << 15
_SORT_BATCH_BYTES = 1 << 16


def remove_duplicate_substrings(
    documents: DataFrame,
    length: int = 400,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `length` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones within a document. Duplicates are
    detected on the original input and never span documents. Adds `n_bytes`, `n_removed`,
    `removed_spans` (byte offsets, end exclusive) and `kept_bytes`, which is binary because a span
    boundary may split a multi-byte character.

    All rows are preserved, and empty input returns no rows. Null text is treated as empty. Texts
    are never truncated. IDs may be null or non-unique; repeated rows count as duplicates of each
    other. Other columns pass through unless an added column of the same name replaces them.
    """
    if length < 1:
        raise ValueError(f"A string needs at least one byte, not {length}")
    packed = pack_documents(documents, id_column, text_column)
    texts = packed.filter(octet_length("text") >= length).select(*KEY_COLUMNS, "text")
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    anchors = save(
        find_duplicate_positions(
            texts, partial(_fingerprint_anchors, length), 3 * total_bytes // length
        )
    )
    segments = map_batches(
        texts.join(anchors, KEY_COLUMNS),
        partial(_extract_segments, length),
        StructType.fromDDL(_SEGMENT_SCHEMA),
    )
    segments = _split_skewed_shards(segments, length)

    segment_counts = segments.groupBy("shard", "digest", "piece").agg(
        F.sum(F.size("starts")).alias("n")
    )
    schema = StructType.fromDDL(f"digest binary, spans {SPANS_TYPE}")
    duplicate_spans = map_sorted_groups(
        segment_counts, ["shard"], [], partial(_find_duplicate_spans, length), schema
    )
    spans_by_document = (
        segments.join(duplicate_spans, "digest")
        .groupBy(*KEY_COLUMNS)
        .agg(collect_set(struct("starts", "spans")).alias("found"))
    )
    remove_udf = make_text_udf(_remove_spans, _RESULT_SCHEMA)
    return unpack_columns(
        packed.join(save(spans_by_document), KEY_COLUMNS, "left"),
        remove_udf("text", "found"),
    )


def find_duplicate_suffixes(
    data: np.ndarray, offsets: np.ndarray, segment_counts: np.ndarray, length: int
) -> np.ndarray:
    """Return the positions of segment suffixes in `data` whose first `length` bytes are not unique.

    Suffixes are first bucketed by their leading q-gram, and each holds a pointer to its bucket.
    Buckets are refined by prefix doubling: each pass sorts on the pointers of the suffixes at a
    fixed offset, and the next pass reuses the updated pointers to double the depth. A suffix is
    dropped (pointer 0) once it is unique or reaches the end of its segment. A suffix is never
    unique if its segment occurs more than once according to `segment_counts`.
    """
    sizes = np.diff(offsets)
    remaining_bytes = (np.repeat(offsets[1:], sizes) - np.arange(len(data))).astype(
        np.int32
    )
    in_duplicate_segment = np.repeat(segment_counts > 1, sizes)
    depth = min(length, 8)
    suffixes = np.flatnonzero(remaining_bytes >= depth)
    sort_keys = _encode_qgrams(data, depth)[suffixes]
    while True:
        order = np.argsort(sort_keys)
        suffixes = suffixes[order]
        is_bucket_start = is_run_start(sort_keys[order])
        is_unique = (
            is_bucket_start
            & np.roll(is_bucket_start, -1)
            & ~in_duplicate_segment[suffixes]
        )
        pointers = np.zeros(len(data), np.uint32)
        pointers[suffixes] = np.cumsum(is_bucket_start, dtype=np.uint32) * ~is_unique
        if depth == length:
            return np.flatnonzero(pointers)
        offset = min(depth, length - depth)
        depth += offset
        current = pointers[:-offset]
        shifted = pointers[offset:]
        suffixes = np.flatnonzero(
            (current > 0) & (shifted > 0) & (remaining_bytes[:-offset] >= depth)
        )
        sort_keys = current[suffixes].astype(np.uint64) << 32 | shifted[suffixes]


class _AnchorRuns(NamedTuple):
    """Runs of adjacent suffixes that share an anchor, as byte offsets into the batch."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def _qgram_size(length: int) -> int:
    return max(1, length // 4)


def _encode_qgrams(data: np.ndarray, size: int) -> np.ndarray:
    """Encode the `size` bytes (at most eight) at each position as an integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,)) & np.uint64(
        (1 << 8 * size) - 1
    )


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> _AnchorRuns:
    qgram_size = _qgram_size(length)
    num_qgrams = length - qgram_size + 1
    anchors = np.zeros(len(data), np.int32)
    for block_start in range(0, len(data) - length + 1, _SCAN_BATCH_BYTES):
        block = data[block_start : block_start + _SCAN_BATCH_BYTES + length - 1]
        hashes = (
            _encode_qgrams(block, min(qgram_size, 8))[: len(block) - qgram_size + 1]
            * GOLDEN_GAMMA
        )
        minimizers = hashes >> 32 << 32 | np.arange(
            block_start, block_start + len(hashes), dtype=np.uint64
        )
        window_size = 1
        while window_size < num_qgrams:
            step = min(window_size, num_qgrams - window_size)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            window_size = window_size + step
        anchors[block_start : block_start + len(minimizers)] = minimizers.astype(
            np.int32
        )

    stops = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.union1d(
        np.flatnonzero(is_run_start(anchors)), np.concatenate([offsets, stops])
    )
    starts, ends = boundaries[:-1], boundaries[1:]
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts < stops[rows]
    return _AnchorRuns(
        rows[in_bounds], starts[in_bounds], ends[in_bounds], anchors[starts[in_bounds]]
    )


def _hash_qgrams(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    text = data.tobytes()
    qgram_size = _qgram_size(length)
    hashes = (
        xxhash.xxh3_64_intdigest(text[start : start + qgram_size])
        for start in starts.tolist()
    )
    return np.fromiter(hashes, np.uint64, len(starts))


def _fingerprint_anchors(length: int, batch: pa.RecordBatch) -> Fingerprints:
    data, offsets = to_bytes_and_offsets(batch["text"])
    runs = _find_anchor_runs(data, offsets, length)
    return (
        runs.rows,
        runs.anchors - offsets[runs.rows],
        [_hash_qgrams(data, runs.anchors, length)],
    )


def _extract_segments(length: int, batch: pa.RecordBatch) -> dict:
    """Extract each document's distinct segments around the anchors at `positions`."""
    data, offsets = to_bytes_and_offsets(batch["text"])
    runs = _find_anchor_runs(data, offsets, length)
    rows, positions = flatten_lists(batch["positions"])
    is_duplicate = np.isin(runs.anchors, offsets[rows] + positions.to_numpy())
    runs = _AnchorRuns(*(column[is_duplicate] for column in runs))
    shards = _hash_qgrams(data, runs.anchors, length).astype(np.int64)

    text = data.tobytes()
    doc_offsets = offsets.tolist()
    starts = defaultdict(list)
    for row, start, end, anchor, shard in zip(
        *(column.tolist() for column in (*runs, shards))
    ):
        segment = text[start : end + length - 1]
        starts[row, shard, segment, anchor - start].append(start - doc_offsets[row])
    rows, shards, segments, anchor_offsets = zip(*starts) if starts else [[]] * 4
    keys = {name: batch[name].take(pa.array(rows, pa.int64())) for name in KEY_COLUMNS}
    return keys | {
        "shard": shards,
        "piece": segments,
        "lead": anchor_offsets,
        "starts": [*starts.values()],
    }


def _split_skewed_shards(segments: DataFrame, length: int) -> DataFrame:
    """Add a `digest` to each segment and split shards until none exceeds the distinct segment limit."""
    max_segments = min(
        _MAX_SEGMENTS_PER_SHARD, get_max_group_rows(segments.sparkSession)
    )
    band_width = length - _qgram_size(length) + 1
    unskewed_parts = []
    while True:
        segments = save(segments.withColumn("digest", unhex(md5("piece"))))
        shard_sizes = segments.groupBy("shard").agg(
            count_distinct("digest").alias("pieces")
        )
        skewed, num_skewed = checkpoint_with_count(
            shard_sizes.filter(col("pieces") > max_segments).select("shard")
        )
        if not num_skewed or band_width == 1:
            return union_by_name(*unskewed_parts, segments)
        join_skewed = partial(
            lookup_join,
            segments,
            skewed,
            ["shard"],
            spread_by=KEY_COLUMNS,
            dimension_rows=num_skewed,
        )
        unskewed_parts.append(join_skewed("left_anti"))
        band_width = math.ceil(band_width / _SPLIT_FACTOR)
        segments = _split_into_bands(join_skewed("left_semi"), length, band_width)


def _split_into_bands(segments: DataFrame, length: int, band_width: int) -> DataFrame:
    """Split segments into bands of `band_width` suffixes by their distance from the anchor.

    All substrings in a band share a core, `band_width - 1` bytes shorter than they are, which
    determines their new shard key. The key depends only on a substring's bytes, so identical
    substrings stay in the same shard. At width 1 the core is the whole substring, and each shard
    has a single distinct segment.
    """
    anchor_offset = col("lead")
    band = col("band")
    slice_start = col("skipped")
    min_anchor_offset = anchor_offset - (F.length("piece") - length)
    bands = sequence(
        min_anchor_offset - min_anchor_offset % band_width,
        anchor_offset,
        lit(band_width),
    )
    slice_length = (
        anchor_offset - slice_start - greatest(band, min_anchor_offset) + length
    )
    core = substring("piece", anchor_offset - band + 1, length - band_width + 1)
    return (
        segments.withColumn("band", explode(bands))
        .withColumn(
            "skipped", greatest(anchor_offset - (band + band_width - 1), lit(0))
        )
        .select(
            *KEY_COLUMNS,
            xxhash64("shard", band, core).alias("shard"),
            substring("piece", slice_start + 1, slice_length).alias("piece"),
            (anchor_offset - slice_start).alias("lead"),
            transform("starts", lambda start: start + slice_start).alias("starts"),
        )
    )


def _find_duplicate_spans(length: int, table: pa.Table, shards: list[range]) -> dict:
    """Return the duplicate spans of each segment, omitting segments with none.

    Shards have no substrings in common, so small shards are sorted together in batches that fit in
    the CPU cache.
    """
    data, offsets = to_bytes_and_offsets(table["piece"].combine_chunks())
    segment_counts = table["n"].to_numpy()
    duplicate_starts = []
    shard_bounds = np.array([*(rows.start for rows in shards), len(table)])
    for shard_slice in slice_by_weight(
        np.diff(offsets[shard_bounds]), _SORT_BATCH_BYTES
    ):
        start_row = shard_bounds[shard_slice.start]
        end_row = shard_bounds[shard_slice.stop]
        base_offset = offsets[start_row]
        batch_offsets = offsets[start_row : end_row + 1]
        segments = (
            data[base_offset : batch_offsets[-1]],
            batch_offsets - base_offset,
            segment_counts[start_row:end_row],
        )
        duplicate_starts.append(
            base_offset + find_duplicate_suffixes(*segments, length)
        )
    starts = np.concatenate(duplicate_starts)
    spans = Spans.covering(offsets, starts, starts + length)
    rows = np.unique(spans.rows)
    return {"digest": table["digest"].take(rows), "spans": spans.by_text().take(rows)}


def _remove_spans(texts: pa.Array, found: pa.ListArray) -> pa.StructArray:
    data, offsets = to_bytes_and_offsets(texts)
    rows, segments = flatten_lists(found)
    segment_idx, occurrence_starts = flatten_lists(segments.field("starts"))
    span_segment_idx, segment_spans = flatten_lists(segments.field("spans"))
    span_offsets = build_list_array(
        span_segment_idx, segment_spans, len(segments)
    ).offsets.to_numpy()
    occurrence_idx, span_idx = expand_ranges(
        span_offsets[segment_idx], np.diff(span_offsets)[segment_idx]
    )
    base_offsets = (offsets[rows[segment_idx]] + occurrence_starts.to_numpy())[
        occurrence_idx
    ]
    starts, ends = (
        base_offsets + segment_spans.field(name).to_numpy()[span_idx]
        for name in ("start", "end")
    )

    spans = Spans.covering(offsets, starts, ends)
    sizes = np.diff(offsets)
    return build_struct_array(
        n_bytes=sizes,
        n_removed=spans.lengths(),
        removed_spans=spans.by_text(),
        kept_bytes=build_binary_array(
            data[spans.outside()], counts_to_offsets(sizes - spans.lengths())
        ),
    )
