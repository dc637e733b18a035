"""Shared tokenizer fixture for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from campusmart.llm.tokenizing import get_tokenizer_path


@pytest.fixture(scope="session")
def token_ids():
    """Return a function that encodes a full text by calling the default tokenizer directly."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
