"""Remove duplicate passages using difference-cover sampling.

A difference cover is a set of residues whose differences produce every residue modulo a period.
For any two identical windows in the corpus, there is an offset smaller than the period at which
both positions are in the cover. It is therefore enough to hash the *anchors*: the shorter word
n-grams that start at cover positions (5 of every 21 for a 35-word window). Each duplicate anchor
is expanded to all full windows that contain it, and those are compared by 128-bit fingerprints.
No stage generates candidate pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, size

from basisbook.llm.common.arrays import (
    expand_ranges,
    hash_ranges,
    build_list_array,
    build_struct_array,
    flatten_lists,
)
from basisbook.llm.common.frames import (
    KEY_COLUMNS,
    pack_documents,
    save,
    checkpoint_with_metric,
    make_text_udf,
    unpack_columns,
)
from basisbook.llm.common.repeats import Fingerprints, find_duplicate_positions
from basisbook.llm.common.spans import SPANS_TYPE, Spans
from basisbook.llm.common.words import Words

# Perfect difference covers, keyed by period. Each uses the minimum number of residues.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_RESULT_SCHEMA = (
    f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string"
)
_TYPICAL_WORD_BYTES = 5


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 35,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once.

    All occurrences are removed, including repeats within one document. Duplicates are detected on
    the original input. Adds `n_words`, `n_removed`, `removed_spans` (word offsets, end exclusive)
    and `kept_text`, the remaining words joined by single spaces.

    All rows are preserved, and empty input returns no rows. Null or empty text has no words. Texts
    are never truncated. IDs may be null or non-unique; repeated rows count as duplicates of each
    other. Other columns pass through unless an added column of the same name replaces them.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}")
    # Anchors span at least a third of the window to keep chance matches rare.
    period = max(
        period for period in DIFFERENCE_COVERS if period <= max(1, 2 * window // 3)
    )
    anchor_spacing = period / len(DIFFERENCE_COVERS[period])

    packed = pack_documents(documents, id_column, text_column)
    texts = packed.select(*KEY_COLUMNS, "text")
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    duplicate_anchors = find_duplicate_positions(
        texts,
        partial(_fingerprint_anchors, window, period),
        int(total_bytes / _TYPICAL_WORD_BYTES / anchor_spacing),
    )
    candidates, num_anchors = checkpoint_with_metric(
        texts.join(save(duplicate_anchors), KEY_COLUMNS), F.sum(size("positions"))
    )
    duplicate_windows = find_duplicate_positions(
        candidates,
        partial(_fingerprint_windows, window, period),
        int(num_anchors * anchor_spacing),
        parts=2,
    )
    remove_udf = make_text_udf(
        partial(_remove_repeated_windows, window), _RESULT_SCHEMA
    )
    return unpack_columns(
        packed.join(save(duplicate_windows), KEY_COLUMNS, "left"),
        remove_udf("text", "positions"),
    )


def _fingerprint_anchors(
    window: int, period: int, batch: pa.RecordBatch
) -> Fingerprints:
    words = Words.of(batch["text"])
    anchor_length = window - period + 1
    rows, positions = expand_ranges(
        0, np.where(words.counts >= window, words.counts - anchor_length + 1, 0)
    )
    in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])[positions % period]
    rows = rows[in_cover]
    positions = positions[in_cover]
    starts = words.offsets[rows] + positions
    return (
        rows,
        positions,
        [hash_ranges(words.hashes(), starts, starts + anchor_length)],
    )


def _fingerprint_windows(
    window: int, period: int, batch: pa.RecordBatch
) -> Fingerprints:
    """Fingerprint every window that contains one of the anchors at `positions`."""
    words = Words.of(batch["text"])
    rows, anchors = flatten_lists(batch["positions"])
    doc_offsets = words.offsets[rows]
    anchors = anchors.to_numpy()
    first_starts = doc_offsets + np.maximum(anchors - period + 1, 0)
    last_starts = doc_offsets + np.minimum(anchors, words.counts[rows] - window)
    starts = Spans.covering(words.offsets, first_starts, last_starts + 1).inside()
    rows = words.rows[starts]
    fingerprints = [
        hash_ranges(words.hashes(seed), starts, starts + window) for seed in (1, 2)
    ]
    return rows, starts - words.offsets[rows], fingerprints


def _remove_repeated_windows(
    window: int, texts: pa.Array, repeated: pa.ListArray
) -> pa.StructArray:
    words = Words.of(texts)
    rows, positions = flatten_lists(repeated)
    starts = words.offsets[rows] + positions.to_numpy()
    spans = Spans.covering(words.offsets, starts, starts + window)
    retained = spans.outside()
    retained_words = build_list_array(
        words.rows[retained], words.vocabulary.take(words.codes[retained]), len(texts)
    )
    return build_struct_array(
        n_words=words.counts,
        n_removed=spans.lengths(),
        removed_spans=spans.by_text(),
        kept_text=pc.binary_join(retained_words, " "),
    )
