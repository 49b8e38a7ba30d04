import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.pretokens import TokenizerFile


@pytest.fixture(scope="session", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request) -> TokenizerFile:
    """Load each BPE tokenizer: one with end-of-word markers and a normaliser, one byte-level."""
    return TokenizerFile.read(Path(os.environ["TOKENIZER_DIR"], request.param))


@pytest.fixture(scope="session")
def library(tokenizer) -> Tokenizer:
    """Load the same tokenizer with the ``tokenizers`` library as a reference implementation."""
    return Tokenizer.from_str(tokenizer.content)
