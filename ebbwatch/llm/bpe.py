"""Byte-level BPE encoding over overlapping chunks, and decoding.

Each text is split into overlapping chunks, which are pre-tokenised in parallel. A chunk that starts
inside a pre-token initially has incorrect boundaries. The pattern has no lookbehind, however, so
from the first boundary shared with the previous chunk, its pre-tokens match those of the full text.
Chunks are merged at these boundaries, and then each pre-token is encoded.

Only long texts justify a shuffle. Short texts go through the same steps within their partition.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.errors import ConfigurationError
from ebbwatch.llm.batches import (
    broadcast_with_code,
    select_columns,
    to_list_array,
    map_blocks,
    lengths_to_offsets,
)
from ebbwatch.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    to_doc_id,
    select_keyed_texts,
)
from ebbwatch.llm.tokenizer import Tokenizer

# A boundary this close to the end of a chunk may be an artifact of truncation.
_LOOKAHEAD_CHARS = 4

_CHUNK_KEY_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, start long"
_ENCODED_SCHEMA = "doc_no long, ids array<int>"


@dataclass(frozen=True)
class ChunkingSettings:
    """Settings for chunks of ``chars`` characters that overlap by ``overlap`` characters.

    Chunks of texts larger than ``spread_bytes`` are repartitioned across tasks. These settings do
    not affect the resulting token ids.
    """

    chars: int = 4096
    overlap: int = 64
    spread_bytes: int = 2**16

    def __post_init__(self):
        if not 0 <= self.overlap < self.chars:
            raise ConfigurationError("Chunks must be longer than their overlap")

    def cut(self, text: str) -> Iterator[tuple[int, str]]:
        """Yield ``(start, chunk)`` pairs. An empty text yields one empty chunk."""
        for start in range(
            0, max(len(text) - self.overlap, 1), self.chars - self.overlap
        ):
            yield start, text[start : start + self.chars]


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    chunking: ChunkingSettings = ChunkingSettings(),
) -> DataFrame:
    """Return the ``doc_id`` and token ``ids`` of every row, including duplicates.

    Null or empty texts produce no ids. Special token strings are encoded as ordinary text.
    """
    tokenizer_bc = broadcast_with_code(docs.sparkSession, tokenizer)
    texts = select_keyed_texts(docs)
    is_long = F.octet_length("text") > chunking.spread_bytes
    encoded_short = _encode_without_shuffle(
        texts.filter(~is_long), tokenizer_bc, chunking
    )
    encoded_long = _encode_distributed(texts.filter(is_long), tokenizer_bc, chunking)
    return encoded_short.union(encoded_long).select(to_doc_id().alias("doc_id"), "ids")


def decode(ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode an array of token ids to bytes, or null if it is null or contains an unknown id.

    The result is binary because a slice of a text's ids may end inside a multi-byte character.
    """
    vocab = pa.array(tokenizer.tokens, pa.binary())

    @F.arrow_udf("binary")
    def concatenate(id_arrays: pa.Array) -> pa.Array:
        flat_ids = id_arrays.values
        in_vocab = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(vocab)))
        tokens = vocab.take(pc.if_else(in_vocab, flat_ids, None))
        token_lists = pa.ListArray.from_arrays(
            id_arrays.offsets, tokens, mask=id_arrays.is_null()
        )
        return pc.binary_join(token_lists, b"")

    return concatenate(ids)


def _encode_without_shuffle(
    texts: DataFrame, tokenizer_bc: Broadcast, chunking: ChunkingSettings
) -> DataFrame:
    def pretokenise(text: str) -> list[str]:
        chunks = (
            (start, tokenizer_bc.value.split(chunk))
            for start, chunk in chunking.cut(text)
        )
        return list(chain.from_iterable(_merge_chunks(chunks, tokenizer_bc.value)))

    def encode_block(block: pa.RecordBatch) -> dict:
        ids = tokenizer_bc.value.encode_pieces(
            map(pretokenise, block["text"].to_pylist())
        )
        return {"doc_no": block["doc_no"], "ids": to_list_array(ids)}

    return map_blocks(texts, encode_block, _ENCODED_SCHEMA)


def _encode_distributed(
    texts: DataFrame, tokenizer_bc: Broadcast, chunking: ChunkingSettings
) -> DataFrame:
    def chunk_texts(block: pa.RecordBatch) -> dict:
        chunks_by_row = enumerate(map(chunking.cut, block["text"].to_pylist()))
        indices, starts, chunks = zip(
            *((i, *chunk) for i, row_chunks in chunks_by_row for chunk in row_chunks)
        )
        return {
            **select_columns(block, DOCUMENT_KEY, indices),
            "start": starts,
            "text": chunks,
        }

    def pretokenise(block: pa.RecordBatch) -> dict:
        pieces = list(map(tokenizer_bc.value.split, block["text"].to_pylist()))
        return {**select_columns(block, [*DOCUMENT_KEY, "start"]), "pieces": pieces}

    def merge_and_encode(chunks: pa.Table) -> pa.Table:
        # Duplicate input rows produce duplicate chunks, so deduplicate by start offset.
        starts, indices = np.unique(chunks["start"].to_numpy(), return_index=True)
        sorted_chunks = zip(starts, (chunks["pieces"][i].as_py() for i in indices))
        merged = _merge_chunks(sorted_chunks, tokenizer_bc.value)
        ids = np.concatenate(
            [tokenizer_bc.value.encode_pieces([pieces])[0] for pieces in merged]
        )
        n_copies = len(chunks) // len(indices)
        return pa.table(
            {
                "doc_no": chunks["doc_no"][:n_copies],
                "ids": to_list_array([ids] * n_copies),
            }
        )

    chunks = map_blocks(
        texts, chunk_texts, f"{_CHUNK_KEY_SCHEMA}, text string"
    ).repartition("doc_no", "start")
    pretokenised = map_blocks(
        chunks, pretokenise, f"{_CHUNK_KEY_SCHEMA}, pieces array<string>"
    )
    return pretokenised.groupBy(DOCUMENT_KEY).applyInArrow(
        merge_and_encode, _ENCODED_SCHEMA
    )


def _merge_chunks(
    chunks: Iterator[tuple[int, list[str]]], tokenizer: Tokenizer
) -> Iterator[list[str]]:
    """Merge ``(start, pre-tokens)`` pairs, yielding the full text's pre-tokens chunk by chunk."""
    start, pieces = next(chunks)
    for next_start, next_pieces in chunks:
        boundaries = start + lengths_to_offsets(list(map(len, pieces)))
        next_boundaries = next_start + lengths_to_offsets(list(map(len, next_pieces)))
        safe_boundaries = boundaries[
            boundaries <= max(start, boundaries[-1] - _LOOKAHEAD_CHARS)
        ]
        common, indices, next_indices = np.intersect1d(
            safe_boundaries, next_boundaries, True, return_indices=True
        )
        merge_idx = indices[0] if len(common) else len(safe_boundaries) - 1
        yield pieces[:merge_idx]
        start = boundaries[merge_idx]
        if len(common):
            pieces = next_pieces[next_indices[0] :]
        else:
            # A pre-token extends past the overlap, so re-split from the last safe boundary.
            suffix = "".join(next_pieces)[boundaries[-1] - next_start :]
            pieces = tokenizer.split("".join(pieces[merge_idx:]) + suffix)
    yield pieces
