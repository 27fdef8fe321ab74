"""Word tokenization on ASCII whitespace."""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from basisbook.functions import ColumnOrName
from basisbook.llm.common.arrays import flatten_lists

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\v\f\r"


def word_count(text: ColumnOrName) -> Column:
    """Count the words in `text`, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, dictionary-encoded as `codes` into `vocabulary`.

    `rows` holds each word's text index, and `offsets` marks where each text's words start.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split the texts into words. Nulls are treated as empty."""
        row_indices, words = flatten_lists(
            pc.ascii_split_whitespace(texts.cast(pa.string()))
        )
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        encoded = words.dictionary_encode()
        row_indices = row_indices[is_nonempty]
        offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[is_nonempty],
            row_indices,
            offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        vocabulary_bytes = self.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = map(xxhash.xxh3_64_intdigest, vocabulary_bytes, repeat(seed))
        return np.fromiter(hashes, np.uint64, len(vocabulary_bytes))[self.codes]
