"""SentencePiece BPE encoding and decoding that matches the library's token ids exactly.

BPE merges never need to be replayed on the full text. A sequence of pieces is a text's encoding if
and only if every adjacent pair is *compatible*: its concatenation encodes to those same two pieces.
A prefix's encoding is therefore determined by its last piece, and only one piece ending there is
compatible with the last piece before it. An Aho-Corasick automaton finds the pieces ending at each
position, a dynamic programming table stores the compatible one per prefix, and backtracking recovers
the ids. This runs in linear time, even on text with no spaces.
"""

import math
from array import array
from collections.abc import Callable, Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct

from basisbook.llm.common.arrays import (
    to_bytes_and_offsets,
    build_binary_array,
    build_list_array,
    is_run_start,
    flatten_lists,
)
from basisbook.llm.common.frames import pack_columns, unpack_columns
from basisbook.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARKER,
    UNKNOWN,
    PieceModel,
)

_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHE_KEY_LENGTH = 64
_NO_MERGE_SCORE = -math.inf

# One step in a piece's BPE merge sequence: (next merge score, first symbol, last symbol).
_Stage = tuple[float, str, str]


def encode_pieces(
    documents: DataFrame,
    model: PieceModel,
    *,
    text_column: str = "text",
    output_column: str = "ids",
) -> DataFrame:
    """Add the token ids of each full text, without BOS or EOS tokens. Does not shuffle.

    All rows are preserved, including duplicates, and empty input yields empty output. Null or empty
    text yields no ids. Invalid UTF-8 bytes are read as replacement characters. Other columns pass
    through, but an existing `output_column` is overwritten.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Encoder(model).encode, batches)

    text = make_valid_utf8(coalesce(col(text_column).cast("string"), lit("")))
    ids = arrow_udf(encode, "array<int>")("text")
    return unpack_columns(
        pack_columns(documents, text=text), struct(ids.alias(output_column))
    )


def decode_pieces(
    documents: DataFrame,
    model: PieceModel,
    *,
    ids_column: str = "ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Add the decoded text of each token id array, regardless of length. Does not shuffle.

    All rows are preserved, including duplicates, and empty input yields empty output. A null or empty
    array decodes to an empty string. Null or out-of-vocabulary ids decode to the unknown piece, and
    each invalid UTF-8 byte to a replacement character. Other columns pass through, but an existing
    `output_column` is overwritten.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Decoder(model).decode, batches)

    text = arrow_udf(decode, "string")("ids")
    return unpack_columns(
        pack_columns(documents, ids=ids_column), struct(text.alias(output_column))
    )


class Encoder:
    """Per-task BPE encoder with an Aho-Corasick automaton and caches for words and piece pairs."""

    def __init__(self, model: PieceModel):
        self._prefix = " " * model.adds_space
        self._scores: dict[str, float] = {}
        self._ids = _BoundedCache(self._packed_ids)
        self._byte_ids: dict[int, int] = {}
        self._piece_ids: dict[str, int] = {}
        self._automaton = ahocorasick.Automaton()
        for piece_id, (piece, kind) in enumerate(zip(model.pieces, model.kinds)):
            if kind == BYTE:
                self._byte_ids[model.surface(piece_id)[0]] = piece_id
            elif kind == NORMAL:
                self._scores[piece], self._piece_ids[piece] = (
                    model.scores[piece_id],
                    piece_id,
                )
                self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._stages = _BoundedCache(self._merge_stages)
        self._compatible = _BoundedCache(self._are_compatible)
        self._words = _BoundedCache(self._encode_word)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts to token ids. Pieces never span words, so each distinct word is encoded once."""
        unescaped = pc.replace_substring(texts.cast(pa.string()), SPACE_MARKER, " ")
        prefixes = pc.if_else(pc.equal(unescaped, ""), "", self._prefix)
        data, offsets = to_bytes_and_offsets(
            pc.binary_join_element_wise(prefixes, unescaped, "")
        )
        is_space = np.append(data == ord(" "), True)
        is_word_boundary = is_space & is_run_start(is_space)
        is_word_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_word_boundary)

        words = (
            build_binary_array(data, word_offsets).view(pa.string()).dictionary_encode()
        )
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = pa.array(
            [*map(self._words.__getitem__, distinct_words)], pa.binary()
        )
        ids, id_offsets = to_bytes_and_offsets(packed_ids.take(words.indices))
        id_offsets = id_offsets[np.searchsorted(word_offsets, offsets)] // 4
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids.view(np.int32))

    def _encode_word(self, word: str) -> bytes:
        """Return the word's token ids, packed as 32-bit integers."""
        # If no piece ends a prefix, keep its last character and encode it with byte fallback.
        last_pieces = ["", *word]
        compatible = self._compatible
        matched_end = -1
        for end, piece in self._automaton.iter(word):
            if (
                end != matched_end
                and compatible[last_pieces[end + 1 - len(piece)], piece]
            ):
                last_pieces[end + 1], matched_end = piece, end
        reversed_ids, end = [], len(word)
        while end:
            reversed_ids.append(self._ids[last_pieces[end]])
            end -= len(last_pieces[end])
        return b"".join(reversed(reversed_ids))

    def _packed_ids(self, piece: str) -> bytes:
        """Return a piece's packed id, or the byte fallback ids of an out-of-vocabulary character."""
        if piece in self._piece_ids:
            return array("i", [self._piece_ids[piece]]).tobytes()
        return array("i", [self._byte_ids[byte] for byte in piece.encode()]).tobytes()

    def _merge_stages(self, piece: str) -> list[_Stage]:
        """Return the BPE merge sequence for a piece's text: highest score first, leftmost on ties."""
        symbols, stages = [*piece], []
        while True:
            scores = [
                self._scores.get(left + right, _NO_MERGE_SCORE)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=_NO_MERGE_SCORE)
            stages.append((best_score, symbols[0], symbols[-1]))
            if best_score == _NO_MERGE_SCORE:
                return stages
            merge_idx = scores.index(best_score)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]

    def _are_compatible(self, pair: tuple[str, str]) -> bool:
        """Return whether both pieces are fully merged with no merge applying across their boundary."""
        left, right = pair
        if self._stages[right][-1][1] != right:
            return False
        if not left:
            return True
        left_stages = iter(self._stages[left])
        right_stages = iter(self._stages[right])
        (left_score, _, left_symbol), (right_score, right_symbol, _) = next(
            left_stages
        ), next(right_stages)
        while True:
            boundary_score = self._scores.get(
                left_symbol + right_symbol, _NO_MERGE_SCORE
            )
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_score, right_symbol, _ = next(right_stages)
            elif left_score > _NO_MERGE_SCORE:
                left_score, _, left_symbol = next(left_stages)
            else:
                return True


class Decoder:
    """Per-task decoder with a lookup table of each id's bytes, at the start of a text and elsewhere."""

    def __init__(self, model: PieceModel):
        self._kinds = np.array(model.kinds)
        self._unknown = model.kinds.index(UNKNOWN)
        surfaces = [model.surface(piece_id) for piece_id in range(len(model.pieces))]
        initial_surfaces = [
            (
                surface.removeprefix(b" ")
                if model.adds_space and kind == NORMAL
                else surface
            )
            for surface, kind in zip(surfaces, model.kinds)
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        row_idx, ids = flatten_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        vocab_size = len(self._kinds)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        is_control = (self._kinds == CONTROL)[ids]
        non_control_idx = np.flatnonzero(~is_control)
        ids[non_control_idx[is_run_start(row_idx[non_control_idx])]] += vocab_size
        # Split at control tokens so that bytes on either side are not decoded as one character.
        is_segment_start = is_run_start(row_idx) | is_control
        segments = build_list_array(
            np.cumsum(is_segment_start) - 1,
            self._surfaces.take(ids),
            is_segment_start.sum(),
        )
        texts = pa.array(
            map(_decode_utf8, pc.binary_join(segments, b"").to_pylist()), pa.string()
        )
        return pc.binary_join(
            build_list_array(row_idx[is_segment_start], texts, len(id_lists)), ""
        )


class _BoundedCache(dict):
    """Memoisation cache that stores only short keys and is cleared when full."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        result = self._compute(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = result
        return result


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        surrogate_replacements = dict.fromkeys(range(0xDC80, 0xDD00), "�")
        return content.decode(errors="surrogateescape").translate(
            surrogate_replacements
        )
