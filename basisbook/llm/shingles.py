"""Word shingle sets, and the MinHash and parity sketches used to filter pairs before verification."""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from basisbook.llm.common.arrays import (
    build_binary_array,
    expand_ranges,
    hash_ranges,
    mix64,
    counts_to_offsets,
    is_run_start,
    build_struct_array,
)
from basisbook.llm.common.words import Words

NUM_MINHASH_TOKENS = 128
NUM_PARITY_WORDS = 64
SKETCH_SCHEMA = (
    "key_high long, key_low int, n_shingles long, tokens binary, parity binary"
)

_HASH_MULTIPLIERS = (mix64(np.arange(NUM_MINHASH_TOKENS)) | 1).astype(np.uint32)[
    :, None
]
_SHINGLE_BATCH_SIZE = 1_024
# Fraction of pairs exactly at the threshold that may be missed because too few tokens match.
_FALSE_NEGATIVE_RATE = 1e-5


def build_shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `length` words as sorted 64-bit hashes.

    ASCII letters are lowercased first. A text with fewer than `length` words yields one shingle,
    and a text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - length + 1, words.counts > 0)
    rows, starts = expand_ranges(words.offsets[:-1], counts)
    hashes = hash_ranges(
        words.hashes(), starts, starts + np.minimum(words.counts, length)[rows]
    )
    sorted_hashes = (
        np.sort(hashes[start:end])
        for start, end in pairwise(counts_to_offsets(counts).tolist())
    )
    return [shingles[is_run_start(shingles)] for shingles in sorted_hashes]


def sketch(length: int, texts: pa.Array) -> pa.StructArray:
    """Build a `SKETCH_SCHEMA` struct per text: shingle set hash, size, MinHash tokens and parity.

    The probability that two sets match on a token equals their Jaccard similarity. Each shingle
    flips one parity bit, so the Hamming distance between two parities is a lower bound on the size
    of the sets' symmetric difference.
    """
    shingle_sets = build_shingle_sets(texts, length)
    keys = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64
    ).reshape(-1, 2)
    tokens = np.full(
        (len(shingle_sets), NUM_MINHASH_TOKENS), np.iinfo(np.uint32).max, np.uint32
    )
    flip_counts = np.zeros((len(shingle_sets), NUM_PARITY_WORDS * 64), np.uint8)
    for row, shingles in enumerate(shingle_sets):
        hashes32 = shingles.astype(np.uint32)
        flip_counts[row] = np.bincount(
            hashes32 % flip_counts.shape[1], minlength=flip_counts.shape[1]
        )
        for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
            permuted_hashes = (
                _HASH_MULTIPLIERS * hashes32[start : start + _SHINGLE_BATCH_SIZE]
            )
            np.minimum(tokens[row], permuted_hashes.min(axis=1), out=tokens[row])
    return build_struct_array(
        key_high=keys[:, 0],
        key_low=keys[:, 1].astype(np.int32),
        n_shingles=np.array([len(shingles) for shingles in shingle_sets], np.int64),
        tokens=_matrix_to_binary(tokens.astype(np.uint16)),
        parity=_matrix_to_binary(np.packbits(flip_counts & 1, axis=1)),
    )


def are_similar(
    length: int, similarity: float, ones: pa.Array, others: pa.Array
) -> pa.Array:
    """Return whether each text pair's full shingle sets have Jaccard similarity >= `similarity`."""
    encoded = pa.concat_arrays([ones, others]).dictionary_encode()
    shingle_sets = build_shingle_sets(encoded.dictionary, length)

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return (
            overlap > 0 and overlap / (len(left) + len(right) - overlap) >= similarity
        )

    pairs = encoded.indices.to_numpy().reshape(2, -1).T
    return pa.array(
        [is_similar(shingle_sets[left], shingle_sets[right]) for left, right in pairs],
        pa.bool_(),
    )


def token_match_probabilities(similarity: float) -> np.ndarray:
    """Return the binomial probabilities of 0 to `NUM_MINHASH_TOKENS` matches at this similarity."""
    match_counts = np.arange(NUM_MINHASH_TOKENS + 1)
    coefficients = np.array(
        [float(math.comb(NUM_MINHASH_TOKENS, count)) for count in match_counts]
    )
    return (
        coefficients
        * similarity**match_counts
        * (1 - similarity) ** (NUM_MINHASH_TOKENS - match_counts)
    )


def min_matching_tokens(similarity: float) -> int:
    """Return the token match threshold that stays within `_FALSE_NEGATIVE_RATE` at this similarity."""
    return int(
        np.searchsorted(
            np.cumsum(token_match_probabilities(similarity)), _FALSE_NEGATIVE_RATE
        )
    )


def _matrix_to_binary(matrix: np.ndarray) -> pa.BinaryArray:
    return build_binary_array(matrix, np.arange(len(matrix) + 1) * matrix[0].nbytes)
