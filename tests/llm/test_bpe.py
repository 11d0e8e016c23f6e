import random
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.errors import ConfigurationError
from ebbwatch.llm.bpe import ChunkingSettings, decode, encode
from ebbwatch.llm.tokenizer import Tokenizer
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents_df, in_order, make_df
from tests.support import collect_sorted_rows

# Hard cases for resuming the regex mid-text: contractions, whitespace runs and character class changes.
FRAGMENTS = [
    *"'s \né😀\u00a0\x1c\u0558\U00011de0",
    "ll",
    "'re",
    "   ",
    "\r\n",
    "42",
    "!?",
]


@settings(max_examples=300, deadline=None)
@given(st.text() | st.text("ab -=", max_size=300))
def test_bpe_merges_match_tiktoken(tokenizer, expected_ids, text):
    assert tokenizer.encode_pieces([tokenizer.split(text)])[0].tolist() == expected_ids(
        text
    )


def test_character_classes_match_tiktoken(tokenizer, expected_ids):
    # An apostrophe starts a contraction after a letter or digit, but is grouped with any other symbol.
    code_points = [*range(0xD800), *range(0xE000, 0x40000), sys.maxunicode]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)

    assert tokenizer.encode_pieces([tokenizer.split(text)])[0].tolist() == expected_ids(
        text
    )


@pytest.mark.parametrize(
    "chunk_chars, overlap_chars", [(1, 0), (9, 8), (16, 6), (40, 12)]
)
def test_chunked_encoding_matches_full_text_encoding(
    spark, tokenizer, expected_ids, chunk_chars, overlap_chars
):
    rng = random.Random(chunk_chars)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(90))) for _ in range(80)]
    rows = list(enumerate([*texts, "x" * 300 + " y", " " * 200 + "z", "'ll" * 70]))

    encoded_df = encode(
        make_documents_df(spark, rows),
        tokenizer,
        ChunkingSettings(chunk_chars, overlap_chars, 80),
    )

    assert collect_sorted_rows(encoded_df) == [
        (doc_id, expected_ids(text)) for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    "chunking", [ChunkingSettings(), ChunkingSettings(300, 32, spread_bytes=-1)]
)
def test_edge_case_rows_round_trip(spark, tokenizer, expected_ids, chunking):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "<|endoftext|>"), (2, "ab" * 5000)]

    encoded_df = encode(make_documents_df(spark, rows), tokenizer, chunking)

    assert collect_sorted_rows(
        encoded_df.select("*", decode("ids", tokenizer))
    ) == in_order(
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    )


def test_decode_returns_raw_bytes_or_null(spark, tokenizer):
    lead_byte_id = tokenizer.tokens.index(b"\xc3")
    rows = enumerate(
        [[lead_byte_id], [], None, [-1], [len(tokenizer.tokens)], [0, None]]
    )

    decoded_df = make_df(spark, "no int, ids array<int>", rows).select(
        "no", decode("ids", tokenizer)
    )

    assert [value for _, value in collect_sorted_rows(decoded_df)] == [
        b"\xc3",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert collect_sorted_rows(encode(make_documents_df(spark, []), tokenizer)) == []


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ConfigurationError):
        Tokenizer({b"a": 0})
