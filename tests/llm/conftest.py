import os

import pytest

from hazegrid.llm import queries


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the vocabularies.")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def byte_vocabulary(tokenizer_dir) -> str:
    return queries.byte_bpe_file(tokenizer_dir)


@pytest.fixture(scope="session")
def word_vocabulary(tokenizer_dir) -> str:
    return queries.word_bpe_file(tokenizer_dir)
