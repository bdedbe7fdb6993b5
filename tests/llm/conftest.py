import pytest
from tokenizers import Tokenizer

from adledger.llm.queries import WORD_VOCABULARY_FILE
from adledger.llm.subwords import Vocabulary, vocabulary_path


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary(spark, vocabulary_path(WORD_VOCABULARY_FILE))


@pytest.fixture(scope="session")
def plain_ids():
    """A function that returns a text's reference token ids from the tokenizers library."""
    tokenizer = Tokenizer.from_file(str(vocabulary_path(WORD_VOCABULARY_FILE)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
