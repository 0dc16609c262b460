import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillhouse.llm.pieces import PieceTokenizer
from tillhouse.llm.queries import PIECE_TOKENIZER, WORD_TOKENIZER
from tillhouse.llm.tokenizing import JsonTokenizer, tokenizer_path


@pytest.fixture(scope="session")
def word_tokenizer():
    return JsonTokenizer.from_file(tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="session")
def piece_tokenizer():
    return PieceTokenizer.from_file(tokenizer_path(PIECE_TOKENIZER))


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a full text to token IDs using the tokenizers library directly."""
    tokenizer = Tokenizer.from_file(str(tokenizer_path(WORD_TOKENIZER)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def piece_library():
    return SentencePieceProcessor(model_file=str(tokenizer_path(PIECE_TOKENIZER)))


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}
