from collections.abc import Callable

import pytest
from tiktoken import Encoding

from ebbwatch.llm.tokenizer import SPLIT_PATTERN, Tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture(scope="session")
def expected_ids(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Return a tiktoken reference encoder that maps a full text to its token IDs."""
    ranks = {token: rank for rank, token in enumerate(tokenizer.tokens)}
    encoding = Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary
