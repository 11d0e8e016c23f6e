"""64-bit hashing of the words and word n-grams in a block of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbwatch.llm.batches import enumerate_runs, flatten_text_bytes, lengths_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """Flattened word hashes for a batch of texts, with ``offsets`` marking the text boundaries."""

    hashes: np.ndarray
    offsets: np.ndarray

    def of_text(self, text_index: int) -> np.ndarray:
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets, self.hashes)


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts on spaces and the given ASCII separators, and hash each word."""
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(b" " + separators)] = False
    # Padding terminates each text's last word and lets words be read eight bytes at a time.
    padding = pa.scalar(" " * 8, texts.type)
    empty_separator = pa.scalar("", texts.type)
    data, text_offsets = flatten_text_bytes(
        pc.binary_join_element_wise(texts, padding, empty_separator)
    )
    boundaries = np.flatnonzero(np.diff(is_word_byte.take(data), prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = _hash_word_chunks(chunks[starts], lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    word_indices, chunk_indices = enumerate_runs((lengths[long_word_indices] - 1) // 8)
    word_indices = long_word_indices[word_indices]
    chunk_offsets = 8 * chunk_indices + 8
    tail_hashes = _hash_word_chunks(
        chunks[starts[word_indices] + chunk_offsets],
        lengths[word_indices] - chunk_offsets,
    )
    np.add.at(hashes, word_indices, tail_hashes)
    return Words(
        _mix_bits(hashes).view(np.int64), np.searchsorted(starts, text_offsets)
    )


def ngrams(words: Words, n: int) -> Words:
    """Hash each word n-gram, in order. A text with 1 to ``n - 1`` words yields a single n-gram."""
    word_counts = np.diff(words.offsets)
    padded = np.insert(
        words.hashes.view(np.uint64), np.repeat(words.offsets[1:], n - 1), 0
    )
    hashes = np.zeros(len(padded) - n + 1, np.uint64)
    for shift in range(n):
        hashes *= _GAMMA
        hashes += padded[shift : shift + len(hashes)]
    ngram_counts = np.maximum(word_counts - n + 1, np.minimum(word_counts, 1))
    text_indices, positions = enumerate_runs(ngram_counts)
    text_starts = words.offsets[:-1] + (n - 1) * np.arange(len(word_counts))
    return Words(
        _mix_bits(hashes[text_starts[text_indices] + positions]).view(np.int64),
        lengths_to_offsets(ngram_counts),
    )


def _hash_word_chunks(chunks: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
    """Hash each chunk of up to eight bytes together with its distance from the end of the word."""
    excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
    return _mix_bits(
        _mix_bits(chunks << excess_bits) + remaining_bytes.view(np.uint64) * _GAMMA
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)
