"""Language-agnostic document features that separate prose from spam, menus, tables and repetition."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basisbook.llm.common.arrays import (
    to_bytes_and_offsets,
    hash_ranges,
    is_run_start,
    flatten_lists,
)
from basisbook.llm.common.words import WHITE_SPACE, Words

# Each class yields one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": WHITE_SPACE.encode(),
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(128, 256)),
}
_SHORT_WORD_LENGTH = 3
_LONG_WORD_LENGTH = 15
_NGRAM_SIZE = 3

FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "words",
    "mean_word_length",
    "short_words",
    "long_words",
    "distinct_words",
    "top_word",
    "repeated_phrases",
    "mean_line_length",
    "finished_lines",
    "repeated_lines",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text. Most are ratios; all are 0 for null or empty text."""
    features = (
        _extract_byte_features(texts)
        | _extract_word_features(texts)
        | _extract_line_features(texts)
    )
    return np.column_stack([features[name] for name in FEATURES])


def _extract_byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_bytes_and_offsets(texts)
    sizes = np.diff(offsets)
    bin_indices = np.repeat(np.arange(len(texts)) * 256, sizes) + data
    counts = np.bincount(bin_indices, minlength=len(texts) * 256).reshape(-1, 256)
    frequencies = _safe_ratio(counts, sizes[:, None])
    entropy = -(frequencies * np.log2(np.where(counts > 0, frequencies, 1))).sum(axis=1)
    class_counts = {
        name: counts[:, [*members]].sum(axis=1)
        for name, members in _BYTE_CLASSES.items()
    }
    return {"byte_entropy": entropy} | {
        name: _safe_ratio(count, sizes) for name, count in class_counts.items()
    }


def _extract_word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    distinct_words, mode_counts = _count_distinct_and_mode(
        words.rows, words.codes, len(texts)
    )
    starts = np.arange(len(words.codes))
    ends = np.minimum(starts + _NGRAM_SIZE, words.offsets[1:][words.rows])
    distinct_ngrams, _ = _count_distinct_and_mode(
        words.rows, hash_ranges(words.hashes(), starts, ends), len(texts)
    )
    return {
        "words": words.counts,
        "mean_word_length": _mean_per_row(words.rows, lengths, words.counts),
        "short_words": _mean_per_row(
            words.rows, lengths <= _SHORT_WORD_LENGTH, words.counts
        ),
        "long_words": _mean_per_row(
            words.rows, lengths >= _LONG_WORD_LENGTH, words.counts
        ),
        "distinct_words": _safe_ratio(distinct_words, words.counts),
        "top_word": _safe_ratio(mode_counts, words.counts),
        "repeated_phrases": _safe_ratio(words.counts - distinct_ngrams, words.counts),
    }


def _extract_line_features(texts: pa.Array) -> dict[str, np.ndarray]:
    rows, lines = flatten_lists(pc.split_pattern(texts, "\n"))
    lines = pc.ascii_trim_whitespace(lines)
    is_nonempty = pc.binary_length(lines).to_numpy() > 0
    rows = rows[is_nonempty]
    lines = lines.filter(is_nonempty)
    data, offsets = to_bytes_and_offsets(lines)
    counts = np.bincount(rows, minlength=len(texts))
    distinct_lines, _ = _count_distinct_and_mode(
        rows, lines.dictionary_encode().indices.to_numpy(), len(texts)
    )
    return {
        "mean_line_length": _mean_per_row(rows, np.diff(offsets), counts),
        "finished_lines": _mean_per_row(
            rows, np.isin(data[offsets[1:] - 1], [*b'.!?"']), counts
        ),
        "repeated_lines": _safe_ratio(counts - distinct_lines, counts),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _mean_per_row(
    rows: np.ndarray, values: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    return _safe_ratio(np.bincount(rows, values, len(counts)), counts)


def _count_distinct_and_mode(
    rows: np.ndarray, items: np.ndarray, row_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct count and mode frequency, comparing items by their low 40 bits."""
    packed_keys = np.sort(rows << 40 | items.astype(np.int64) & (1 << 40) - 1)
    starts = np.flatnonzero(is_run_start(packed_keys))
    run_rows = packed_keys[starts] >> 40
    mode_counts = np.zeros(row_count, np.int64)
    np.maximum.at(mode_counts, run_rows, np.diff(starts, append=len(packed_keys)))
    return np.bincount(run_rows, minlength=row_count), mode_counts
