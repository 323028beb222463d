"""Tokenizer fixtures for the corpus tests."""

import pytest

from pricelens.llm.pieces import PieceModel
from pricelens.llm.queries import BYTE_BPE_FILE, PIECE_MODEL_FILE, tokenizer_path
from pricelens.llm.token_counts import BytePairVocabulary


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return PieceModel.load(tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="session")
def byte_pairs() -> BytePairVocabulary:
    return BytePairVocabulary.load(tokenizer_path(BYTE_BPE_FILE))
