import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basisbook.llm.piece_model import PieceModel
from basisbook.llm.sentence_pieces import Decoder, Encoder, decode_pieces, encode_pieces
from tests.llm import corpora
from tests.support import collect_dicts, collect_sorted_tuples

EDGE_CASE_TEXT = st.text(" ▁\n\t=-_.aeinrst01é猫𝔘<>/") | st.text(" a") | st.text()


@pytest.fixture(scope="module")
def model(piece_model_file):
    return PieceModel.load(piece_model_file)


@pytest.fixture(scope="module")
def encoder(model):
    return Encoder(model)


@pytest.fixture(scope="module")
def decoder(model):
    return Decoder(model)


@settings(max_examples=300, deadline=None)
@given(st.lists(EDGE_CASE_TEXT, max_size=6))
def test_encode_matches_sentencepiece_on_arbitrary_text(encoder, library, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == library.encode(
        texts
    )


def test_encode_matches_sentencepiece_on_repeated_characters_and_random_pieces(
    encoder, model, library
):
    rng = random.Random(15)
    texts = [
        f"a{char * length}b" for char in " =-*." for length in range(70)
    ] + model.pieces
    texts += ["".join(rng.choices(model.pieces, k=4)) for _ in range(20_000)]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 3) | st.integers(0, 270) | st.integers(0, 31_999)))
)
def test_decode_matches_sentencepiece_on_arbitrary_ids(decoder, library, id_lists):
    decoded = decoder.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [library.decode(ids) for ids in id_lists]


def test_edge_case_documents(spark, model, library):
    rng = random.Random(16)
    documents = [
        *corpora.generate_edge_case_documents(rng),
        (1, corpora.generate_text(rng, 9_000).replace(" ", "")),
    ]
    documents_df = corpora.add_conflicting_columns(
        corpora.create_documents_df(spark, documents), "ids", "decoded"
    )
    actual = collect_dicts(decode_pieces(encode_pieces(documents_df, model), model))
    assert corpora.passed_through(actual)
    expected = [(n, library.encode(text or ""), text or "") for n, text in documents]
    assert corpora.select_sorted_fields(
        actual, "doc_id", "ids", "decoded"
    ) == corpora.sort_rows(expected)


def test_null_ids_out_of_vocabulary_ids_and_invalid_utf8(spark, model, library):
    invalid_ids_df = corpora.create_df(
        spark, [(None,), ([None, -1, 32_000],)], ids=pa.list_(pa.int64())
    )
    assert collect_sorted_tuples(decode_pieces(invalid_ids_df, model), "decoded") == [
        ("",),
        (library.decode([0, 0, 0]),),
    ]
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text")
    assert collect_sorted_tuples(encode_pieces(invalid_utf8_df, model), "ids") == [
        (library.encode("a�"),)
    ]


def test_rejects_non_bpe_model(piece_model_file, tmp_path):
    # Append a trainer spec message that sets the model type to unigram.
    (tmp_path / "other.model").write_bytes(
        piece_model_file.read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="not of the merge type"):
        PieceModel.load(tmp_path / "other.model")


def test_empty_input(spark, model):
    encoded_df = encode_pieces(corpora.create_documents_df(spark, []), model)
    assert collect_dicts(decode_pieces(encoded_df, model)) == []
