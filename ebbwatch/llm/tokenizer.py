"""A byte-level BPE vocabulary, and the steps that a task takes with it on one text."""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Iterable, Mapping
from heapq import heapify, heappop, heappush
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import regex
import tiktoken

from ebbwatch.errors import ConfigurationError, ModelTooLargeError
from ebbwatch.llm.batches import lengths_to_offsets

# The pre-token pattern that goes with the default rank file.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# A tokenizer is sent to every executor, and remembers the ids of recent pieces there.
MAX_VOCABULARY_BYTES = 16 * 2**20
_MAX_CACHE_BYTES = 3 * 2**20
_SHORT_PIECE_BYTES = 24
_UNICODE_NONCHARACTER = "\U0010ffff"


class Tokenizer:
    """Tokens ranked from 0 in merge order, where a token's rank is its id.

    A pre-token that is no token starts as single bytes, and the leftmost lowest-ranked pair of
    neighbours is joined for as long as there is one.

    The matches of ``pattern`` must cover any text without gaps and must not look behind. Its
    character classes mean what they mean to tiktoken, whose Unicode version may be an older one.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if sum(map(len, ranks)) > MAX_VOCABULARY_BYTES:
            raise ModelTooLargeError(
                f"A vocabulary may hold {MAX_VOCABULARY_BYTES} bytes"
            )
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ConfigurationError(
                "A byte-level vocabulary needs a token for every byte"
            )
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ConfigurationError("Ranks must run from 0 without gaps")
        self.tokens = sorted(ranks, key=ranks.get)
        self._pattern = regex.compile(pattern)
        self._stand_ins = dict.fromkeys(
            _find_newly_assigned_characters(), _UNICODE_NONCHARACTER
        )
        self._ranks = dict(ranks)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pair_ids = {-1: -1} | {
            ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self._pairs, self._pair_ids = np.array(sorted(pair_ids.items())).T.copy()
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Read lines of a base64 token and its rank; by default from the folder TOKENIZER_DIR."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        lines = map(bytes.split, file.read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def split(self, text: str) -> list[str]:
        """The pre-tokens of a text. No token reaches from one into the next."""
        if text.isascii() or self._stand_ins.keys().isdisjoint(text):
            return self._pattern.findall(text, concurrent=False)
        pieces = self._pattern.findall("".join(map(self._stand_ins.get, text, text)))
        return [
            text[start:end]
            for start, end in pairwise(accumulate(map(len, pieces), initial=0))
        ]

    def encode_pieces(self, texts: Iterable[list[str]]) -> list[np.ndarray]:
        """The ids of several texts, each given as its pre-tokens."""
        texts, known = list(texts), self._known
        unseen = {
            piece: piece.encode() for piece in set().union(*texts).difference(known)
        }
        short = {
            piece: raw
            for piece, raw in unseen.items()
            if len(raw) <= _SHORT_PIECE_BYTES and raw not in self._ranks
        }
        known.update(zip(short, self._merge_side_by_side(list(short.values()))))
        for piece in unseen.keys() - short.keys():
            known[piece] = np.int32(
                _byte_pair_encode(unseen[piece], self._ranks)
            ).tobytes()
        ids = [
            np.frombuffer(b"".join(map(known.__getitem__, text)), np.int32)
            for text in texts
        ]

        self._known_bytes += sum(map(len, unseen.values()))
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        return ids

    def _merge_side_by_side(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of many pieces. Each round joins the best pair of every piece."""
        gap = len(self.tokens)
        ids = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ids = np.insert(ids, lengths_to_offsets(list(map(len, pieces))), gap)
        ranks = self._joined(ids, np.roll(ids, -1))
        while True:
            gaps = np.flatnonzero(ids == gap)
            best = np.minimum.reduceat(ranks * len(ids) + np.arange(len(ids)), gaps)
            at = best[best < gap * len(ids)] % len(ids)
            if not len(at):
                packed = ids.astype(np.int32).tobytes()
                return [
                    packed[left + 4 : right]
                    for left, right in pairwise((4 * gaps).tolist())
                ]
            ids[at], ids[at + 1] = ranks[at], -1
            ranks[at - 1] = self._joined(ids[at - 1], ids[at])
            ranks[at] = self._joined(ids[at], ids[at + 2])
            remaining = np.flatnonzero(ids >= 0)
            ids, ranks = ids[remaining], ranks[remaining]

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id of the token that each pair of tokens spells, or one past the last id."""
        pairs = left << 32 | right
        at = self._pairs.searchsorted(pairs, "right") - 1
        return np.where(self._pairs[at] == pairs, self._pair_ids[at], len(self.tokens))


def _find_newly_assigned_characters() -> set[str]:
    """The letters, marks and digits that ``regex`` knows, and tiktoken takes for unassigned."""
    word_character = r"[\p{L}\p{M}\p{N}]"
    known = regex.findall(word_character, "".join(map(chr, range(sys.maxunicode + 1))))
    ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "", pat_str=word_character, mergeable_ranks=ranks, special_tokens={}
    )
    # What the pattern does not match is left out of the encoding.
    return set(known).difference(probe.decode(probe.encode_ordinary("".join(known))))


def _byte_pair_encode(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """The ids of one piece. A heap of pairs keeps the time near linear, however long it is."""
    rank_of, size = ranks.get, len(piece)
    if piece in ranks:
        return [ranks[piece]]
    # The parts form a linked list by their first byte. A part that was absorbed ends at ``size``,
    # so every pair that begins with it is found to be out of date.
    ends = [*range(1, size + 1), None]
    previous = list(range(-1, size))
    pairs = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := rank_of(piece[start : start + 2])) is not None
    ]
    heapify(pairs)
    while pairs:
        _, start, end = heappop(pairs)
        middle = ends[start]
        if ends[middle] != end:
            continue
        ends[start], ends[middle], previous[end] = end, size, start
        if start and (rank := rank_of(piece[previous[start] : end])) is not None:
            heappush(pairs, (rank, previous[start], end))
        if end < size and (rank := rank_of(piece[start : ends[end]])) is not None:
            heappush(pairs, (rank, start, ends[end]))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : ends[start]]])
        start = ends[start]
    return ids
