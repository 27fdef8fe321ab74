import random

import numpy as np
import pyarrow as pa
import pytest

from basisbook.llm.token_counts import count_document_tokens, list_token_files
from tests.llm import corpora
from tests.support import collect_sorted_tuples

SEPARATOR = 0x0102


def split_documents_sequentially(path, tokens):
    start = ordinal = 0
    for pos, token in enumerate(tokens):
        if token == SEPARATOR:
            yield path, ordinal, start, pos - start, True
            start, ordinal = pos + 1, ordinal + 1
    if start < len(tokens):
        yield path, ordinal, start, len(tokens) - start, False


@pytest.mark.parametrize(
    ("token_type", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 10_000)]
)
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, token_type, block_tokens
):
    rng = random.Random(14)
    # A misaligned read would mistake the bytes of the first two tokens for the separator.
    tokens_by_file = {
        "mixed up": rng.choices([0x0200, 0x0001, 5, SEPARATOR], k=300),
        "long": [*[9] * 500, SEPARATOR, SEPARATOR, *[9] * 100, SEPARATOR],
        "cut off": [SEPARATOR, 1, 2],
        "no separator": [1] * 20,
        "empty": [],
    }
    expected = []
    for name, tokens in tokens_by_file.items():
        trailing_byte = b"\x01" * (name == "cut off")
        (tmp_path / f"{name}.bin").write_bytes(
            np.array(tokens, token_type).tobytes() + trailing_byte
        )
        expected += split_documents_sequentially(f"file:{tmp_path}/{name}.bin", tokens)
    (tmp_path / "notes.txt").write_text("not tokens")
    files = list_token_files(spark, tmp_path)
    counts = count_document_tokens(files, SEPARATOR, token_type, block_tokens)
    assert collect_sorted_tuples(counts) == sorted(expected)


def test_ignores_duplicate_and_null_listing_entries(spark, tmp_path):
    path = str(tmp_path / "a.bin")
    np.array([4, 4, SEPARATOR], "<u2").tofile(path)
    listing = [(path, 6), (path, 6), (None, 6), ("missing", None)]
    files = corpora.create_df(spark, listing, path=pa.string(), length=pa.int64())
    files = corpora.add_conflicting_columns(files, "block", "tokens")
    assert collect_sorted_tuples(count_document_tokens(files, SEPARATOR)) == [
        (path, 0, 0, 2, True)
    ]


def test_empty_directory(spark, tmp_path):
    assert (
        collect_sorted_tuples(
            count_document_tokens(list_token_files(spark, tmp_path), SEPARATOR)
        )
        == []
    )
