import os
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from basisbook.llm.queries import PIECE_MODEL_FILENAME


@pytest.fixture(scope="session")
def piece_model_file() -> Path:
    """The path to the production SentencePiece model."""
    return Path(os.environ["TOKENIZER_DIR"]) / PIECE_MODEL_FILENAME


@pytest.fixture(scope="session")
def library(piece_model_file) -> SentencePieceProcessor:
    """The reference SentencePiece tokenizer, loaded with the production model."""
    return SentencePieceProcessor(model_file=str(piece_model_file))
