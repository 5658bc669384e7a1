import os

import pytest
from tokenizers import Tokenizer

from milepost.llm.bpe import Vocabulary


def _load_tokenizers(name: str) -> tuple[Vocabulary, Tokenizer]:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder of tokenizer files.", pytrace=False
        )
    path = os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")
    return Vocabulary(path), Tokenizer.from_file(path)


@pytest.fixture(scope="session")
def byte_bpe():
    """Return a whitespace-preserving vocabulary and its reference ``tokenizers`` tokenizer."""
    return _load_tokenizers("byte_bpe_50k")


@pytest.fixture(scope="session")
def word_bpe():
    """Return a lowercasing vocabulary with end-of-word markers and its reference tokenizer."""
    return _load_tokenizers("word_bpe_49k")
