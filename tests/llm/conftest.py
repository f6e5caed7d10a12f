import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from spendloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from spendloom.llm.tokenization import resolve_tokenizer_path


@pytest.fixture(scope="session")
def byte_library():
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def word_library():
    return Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="session")
def sample_documents(tables):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{tables}/documents.parquet").to_pylist()
    }
