"""Remove lines that duplicate an earlier line, exactly or within a small edit distance.

Near duplicates are found with a segment-partition join (Li et al., "Pass-Join", 2011). Each line is
split into `max_edits + 1` segments, so any matching line contains at least one of them unchanged.
Segments are indexed by line length and segment number. Each line probes the index for every length
it could match, using only the substrings that could equal a segment. Candidate pairs are verified
with a banded bit-parallel edit distance.

Identical lines are deduplicated first. A hot segment shared by many distinct lines, such as
template text, is removed from those lines, and the remainders are joined recursively.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    first,
    lit,
    ltrim,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
)

from basisbook.functions.frames import lookup_join, map_sorted_groups, union_by_name
from basisbook.llm.common.arrays import (
    GOLDEN_GAMMA,
    to_bytes_and_offsets,
    hash_ranges,
    mix64,
    counts_to_offsets,
    flatten_lists,
)
from basisbook.llm.common.frames import (
    KEY_COLUMNS,
    pack_documents,
    build_hash_key,
    map_batches,
    save,
    checkpoint_with_count,
    unpack_columns,
)
from basisbook.llm.common.repeats import Fingerprints, find_duplicate_positions
from basisbook.llm.common.tiles import TILE_COLUMNS, iter_candidate_pairs, assign_tiles
from basisbook.llm.common.words import WHITE_SPACE
from basisbook.llm.edit_distance import within_edits
from basisbook.session import get_max_group_rows

_LINES_PER_TILE = 2_048
# Up to this many tiles per side, comparing a segment's lines is cheaper than another join.
_MAX_TILES_PER_SIDE = 8
_PAIR_BATCH_SIZE = 1 << 18


def remove_repeated_lines(
    documents: DataFrame,
    max_edits: int = 2,
    min_length: int = 20,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove each line that is within `max_edits` character edits of any earlier line.

    Lines are ordered by document id and line number, and compared against the original input.
    Leading and trailing whitespace is ignored, and blank lines are always kept. A few edits can
    completely change the meaning of a short line, so lines under `min_length` characters must match
    exactly. Adds `n_lines` (non-blank lines), `n_removed`, `removed_lines` (zero-based line
    numbers) and `kept_text`.

    All rows are preserved, and empty input gives empty output. Null text is treated as empty. Texts
    and lines are never truncated. Null ids sort last. Different texts with the same id are ordered
    by hash, and duplicate rows count as one document and get the same result. Other columns pass
    through, unless an added column of the same name overwrites them.
    """
    if not 0 <= 2 * max_edits < min_length:
        raise ValueError(
            "min_length must exceed twice max_edits, which must not be negative"
        )
    packed = pack_documents(documents, id_column, text_column)
    lines = _explode_lines(packed)
    retained = _select_retained_occurrences(lines, max_edits, min_length)
    removals = (
        lines.join(retained, KEY_COLUMNS)
        .filter(~col("place").eqNullSafe(col("keeper")))
        .groupBy(*[col("place")[name].alias(name) for name in KEY_COLUMNS])
        .agg(sort_array(collect_set("place.number")).alias("removed_lines"))
    )
    annotated = packed.join(save(removals), KEY_COLUMNS, "left").withColumns(
        {
            "lines": split("text", "\n"),
            "removed_lines": coalesce("removed_lines", array()),
        }
    )
    kept_indices = array_except(sequence(lit(0), size("lines") - 1), "removed_lines")
    kept_lines = transform(kept_indices, lambda index: col("lines")[index])
    results = struct(
        size(F.filter("lines", _is_non_blank)).cast("long").alias("n_lines"),
        size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
        array_join(kept_lines, "\n").alias("kept_text"),
    )
    return unpack_columns(annotated, results)


def _is_non_blank(line: Column) -> Column:
    return ltrim(line, lit(WHITE_SPACE)) != ""


def _explode_lines(packed: DataFrame) -> DataFrame:
    """Return each non-blank line's position (`place`), trimmed `text` and hash (`KEY_COLUMNS`)."""
    exploded = packed.select(
        "id", *KEY_COLUMNS, posexplode(split("text", "\n")).alias("number", "line")
    )
    position = struct(col("id").isNull().alias("is_last"), "id", *KEY_COLUMNS, "number")
    return (
        exploded.filter(_is_non_blank(col("line")))
        .select(position.alias("place"), trim("line", lit(WHITE_SPACE)).alias("text"))
        .withColumns(build_hash_key("text"))
    )


def _select_retained_occurrences(
    lines: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return the occurrence to keep for each candidate duplicate line, or null to drop them all."""
    distinct_lines = lines.groupBy(*KEY_COLUMNS).agg(
        F.min("place").alias("place"),
        count("*").alias("copies"),
        first("text").alias("text"),
    )
    root_scope = lit(0).cast("long").alias("scope")
    long_lines = lines.filter(F.length("text") >= min_length).select(
        *KEY_COLUMNS, "text", root_scope
    )
    has_shared_segment = col("positions").isNotNull()
    candidates = save(
        distinct_lines.join(
            _find_shared_segments(long_lines, max_edits), KEY_COLUMNS, "left"
        )
        .filter(has_shared_segment | (col("copies") > 1))
        .withColumn("text", when(has_shared_segment, col("text")))
    )
    entries = candidates.filter(has_shared_segment).select(
        "place", col("text").alias("line"), "text", root_scope, "positions"
    )
    near_duplicates = _find_near_duplicate_lines(entries, max_edits).withColumn(
        "is_echo", lit(True)
    )
    retained_position = when(col("is_echo").isNull(), col("place"))
    return save(
        candidates.join(near_duplicates, "place", "left").select(
            *KEY_COLUMNS, retained_position.alias("keeper")
        )
    )


def _find_shared_segments(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return, for each text, the indices of its probes that match a probe of another text."""
    num_fingerprints = entries.count() * len(_build_probe_plan(max_edits))
    fingerprint = partial(_compute_fingerprints, max_edits)
    return save(
        find_duplicate_positions(
            entries, fingerprint, num_fingerprints, across_keys=True
        )
    )


def _find_near_duplicate_lines(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return the `place` of every line within `max_edits` edits of an earlier line.

    An entry's `text` is the remainder of its `line` after removing the segments encoded in `scope`.
    """
    tile_size = min(_LINES_PER_TILE, get_max_group_rows(entries.sparkSession))
    posting_schema = entries.select(
        "place",
        "line",
        *[
            lit(0).cast("long").alias(name)
            for name in ("signature", "segment", "start", "end")
        ],
        col("text").alias("rest"),
        lit(True).alias("stored"),
    ).schema
    text = coalesce("rest", "line")
    prefix = F.left(text, col("start").cast("int"))
    suffix = substr(text, col("end") + 1)

    unskewed_postings = []
    while True:
        postings = save(
            map_batches(entries, partial(_build_postings, max_edits), posting_schema)
        )
        segment_stats = postings.groupBy("segment").agg(
            count("*").alias("lines"),
            bool_or("stored").alias("is_indexed"),
            F.min(F.length(text) - col("end") + col("start")).alias("shortest"),
        )
        can_split = col("is_indexed") & (col("shortest") > 2 * max_edits)
        hot_segments = segment_stats.filter(
            (col("lines") > tile_size * _MAX_TILES_PER_SIDE) & can_split
        )
        hot_segments, num_hot_segments = checkpoint_with_count(
            hot_segments.select("segment")
        )
        if not num_hot_segments:
            break
        join = partial(
            lookup_join, postings, hot_segments, ["segment"], spread_by=["place"]
        )
        unskewed_postings.append(join("left_anti", dimension_rows=num_hot_segments))
        remainders = join("left_semi", dimension_rows=num_hot_segments).select(
            "place",
            "line",
            concat(prefix, suffix).alias("text"),
            col("segment").alias("scope"),
        )
        remainders = save(
            remainders.distinct().withColumns(build_hash_key("line", "text", "scope"))
        )
        entries = remainders.join(
            _find_shared_segments(remainders.drop("place", "line"), max_edits),
            KEY_COLUMNS,
        )

    postings = union_by_name(*unskewed_postings, postings).drop("start", "end", "rest")
    tiles = assign_tiles(
        postings.withColumn("probing", lit(True)), ["segment"], ["place"], tile_size
    )
    verify = partial(_verify_candidates, max_edits)
    schema = tiles.select("place").schema
    return map_sorted_groups(
        tiles, ["segment", *TILE_COLUMNS], ["place"], verify, schema
    ).distinct()


def _build_probe_plan(max_edits: int) -> np.ndarray:
    """Return the (length difference, segment number, shift) of each probe for a line.

    The length difference is how much shorter the indexed line is. Every match has an unchanged
    segment with no more edits than segments on either side of it, which bounds its shift in both
    directions. A probe with zero length difference and zero shift is the line's own index entry.
    """
    return np.array(
        [
            (length_diff, segment, shift)
            for length_diff in range(max_edits + 1)
            for segment in range(max_edits + 1)
            for shift in range(-segment, segment + 1)
            if abs(shift - length_diff) <= max_edits - segment
        ]
    )


class _Probes(NamedTuple):
    """Substring ranges and their lookup keys in the segment index."""

    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    is_own: np.ndarray


def _build_probes(
    max_edits: int, batch: pa.RecordBatch, rows: np.ndarray, probe_indices: np.ndarray
) -> _Probes:
    code_points, offsets = _to_code_points(batch["text"])
    length_diff, segment, shift = _build_probe_plan(max_edits)[probe_indices].T
    num_segments = max_edits + 1
    length = np.diff(offsets)[rows] - length_diff
    starts = segment * length // num_segments + shift
    ends = (segment + 1) * length // num_segments + shift
    content_hash = hash_ranges(
        code_points, offsets[rows] + starts, offsets[rows] + ends
    )
    index_hash = mix64(
        batch["scope"].to_numpy()[rows] + length * num_segments + segment
    )
    return _Probes(
        starts, ends, content_hash ^ index_hash, (length_diff == 0) & (shift == 0)
    )


def _compute_fingerprints(max_edits: int, batch: pa.RecordBatch) -> Fingerprints:
    num_probes = len(_build_probe_plan(max_edits))
    rows, probe_indices = np.divmod(np.arange(len(batch) * num_probes), num_probes)
    return (
        rows,
        probe_indices,
        [_build_probes(max_edits, batch, rows, probe_indices).keys],
    )


def _build_postings(max_edits: int, batch: pa.RecordBatch) -> dict:
    """Build one posting per probe in `positions`. `rest` is null if the text is the whole line."""
    rows, probe_indices = flatten_lists(batch["positions"])
    probes = _build_probes(max_edits, batch, rows, probe_indices.to_numpy())
    return {
        "place": batch["place"].take(rows),
        "line": batch["line"].take(rows),
        "signature": _compute_signatures(batch["line"])[rows].astype(np.int64),
        "segment": probes.keys.astype(np.int64),
        "start": probes.starts,
        "end": probes.ends,
        "rest": pc.if_else(
            pc.equal(batch["text"], batch["line"]), None, batch["text"]
        ).take(rows),
        "stored": probes.is_own,
    }


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offset of each text."""
    utf32_bytes = to_bytes_and_offsets(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32), counts_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def _compute_signatures(lines: pa.Array) -> np.ndarray:
    """Compute 64-bit line signatures. Each bigram flips one bit, so an edit flips at most four."""
    code_points, offsets = _to_code_points(lines)
    previous = np.roll(code_points, 1)
    previous[offsets[:-1]] = 0
    bit_indices = (previous << 11 ^ code_points) * GOLDEN_GAMMA >> 58
    return np.bitwise_xor.reduceat(np.uint64(1) << bit_indices, offsets[:-1])


def _verify_candidates(max_edits: int, table: pa.Table, tiles: list[range]) -> dict:
    """Find lines that match an earlier line in their tile, skipping those already matched."""
    encoded = table["line"].combine_chunks().dictionary_encode()
    line_ids = encoded.indices.to_numpy()
    signatures = table["signature"].to_numpy().astype(np.uint64)
    code_points, offsets = _to_code_points(encoded.dictionary)
    is_duplicate = np.zeros(len(encoded.dictionary), bool)

    def get_code_points(line: int) -> np.ndarray:
        return code_points[offsets[line] : offsets[line + 1]]

    for left, right in iter_candidate_pairs(table, tiles, _PAIR_BATCH_SIZE):
        is_candidate = (
            np.bitwise_count(signatures[left] ^ signatures[right]) <= 4 * max_edits
        )
        earlier, later = line_ids[
            np.sort([left[is_candidate], right[is_candidate]], axis=0)
        ]
        needs_check = (earlier != later) & ~is_duplicate[later]
        for earlier_id, later_id in zip(
            earlier[needs_check].tolist(), later[needs_check].tolist()
        ):
            if not is_duplicate[later_id]:
                is_duplicate[later_id] = within_edits(
                    get_code_points(earlier_id), get_code_points(later_id), max_edits
                )
    return {"place": table["place"].filter(is_duplicate[line_ids])}
