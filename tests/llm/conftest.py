"""Shared fixtures. ``TOKENIZER_DIR`` points to the folder containing the vocabulary files."""

import pytest

from orderstrata.llm.bpe import Vocabulary
from orderstrata.llm.queries import tokenizer_file


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(tokenizer_file("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="session")
def corpus(data_root) -> str:
    """Return the path to a corpus of 1,000 documents."""
    return str(data_root / "sf0.01")
