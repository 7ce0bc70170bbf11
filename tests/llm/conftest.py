import os

import pytest
from tokenizers import Tokenizer

from flightmill.llm import corpus


@pytest.fixture(scope="session")
def vocabulary():
    return corpus.vocabulary()


@pytest.fixture(scope="session")
def tokenizer():
    """Load the reference tokenizer from the ``tokenizers`` library to compute expected results."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], corpus.TOKENIZER_FILE)
    )
