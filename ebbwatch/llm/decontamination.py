"""Detect benchmark items in training documents, including edited or reworded copies.

Each item's word n-grams are its *seeds*. They act as join keys to find passages that share at least
two seeds with the item, which are then scored by word-level Smith-Waterman alignment. Case,
punctuation and whitespace are ignored. Neither table is broadcast, only a Bloom filter of the
items' n-grams.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.llm.batches import select_columns, map_blocks
from ebbwatch.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    filter_by_verdicts,
    to_doc_id,
    select_keyed_texts,
    materialise,
)
from ebbwatch.llm.words import Words, ngrams, split_words
from ebbwatch.operators.bloom import BloomFilter

# Alignment score per matching word, and penalty per substitution, insertion or deletion.
MATCH_SCORE = 2
EDIT_COST = 1

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pM\pN]"
_WORD_PATTERN = re.compile(f"[^{re.escape(_SEPARATORS.decode())}]+")
_START_BITS = 32


@dataclass(frozen=True)
class DecontaminationSettings:
    """Seed length and alignment score thresholds for leak detection.

    Every n-gram of ``seed_words`` words in an item is a seed. Seeds are not filtered by corpus
    frequency, because leaks themselves make an item's n-grams frequent.

    A passage is a leak if it scores as high as an exact match of ``min_share`` of the item's words,
    with a minimum of ``min_words`` (or the whole item, if shorter). Around non-template seeds, a
    score equivalent to ``excerpt_words`` words is enough for any item. A template is text that is
    shared by more than ``template_items`` items and makes up less than ``min_share`` of the item,
    such as a common instruction but not a long reading passage.
    """

    seed_words: int = 3
    template_items: int = 8
    min_share: float = 0.5
    min_words: int = 8
    excerpt_words: int = 13

    def needed_score(self, item_length: int, excerpt: bool = True) -> float:
        word_cap = self.excerpt_words if excerpt else item_length
        required_words = max(
            self.min_words, min(self.min_share * item_length, word_cap)
        )
        return MATCH_SCORE * min(required_words, item_length)


class Alignment(NamedTuple):
    score: int
    start: int
    end: int


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return one row per document and leaked item of ``benchmark`` (``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id``, the ``similarity`` of the best passage (its score
    relative to a verbatim copy), that passage's ``start`` and exclusive ``end`` character offsets,
    and the document key. Ties go to the earliest passage. Duplicate rows count once. Items that
    are null or shorter than a seed never match.
    """
    texts = select_keyed_texts(docs)
    items = materialise(_tokenize_benchmark(benchmark, settings), "items")
    item_ngrams = items.select("item", F.posexplode("grams").alias("at", "gram"))
    hits = materialise(
        _find_ngram_hits(texts, BloomFilter(item_ngrams, "gram"), settings), "gram-hits"
    )
    seeds = materialise(_build_seeds(item_ngrams, settings), "seeds")
    candidates = materialise(_find_candidates(hits, seeds, items), "suspects")

    def align_batch(batch: pa.RecordBatch) -> dict:
        leaks = list(_align_block(batch, settings))
        row_indices, *values = zip(*leaks) if leaks else [()] * 5
        leak_columns = dict(zip(("item_no", "similarity", "start", "end"), values))
        return {**select_columns(batch, DOCUMENT_KEY, row_indices), **leak_columns}

    candidate_texts = texts.filter(
        BloomFilter(candidates, "doc_no").might_contain(F.col("doc_no"))
    )
    schema = (
        f"{DOCUMENT_KEY_SCHEMA}, item_no long, similarity double, start long, end long"
    )
    leaks = map_blocks(
        candidate_texts.join(candidates, DOCUMENT_KEY), align_batch, schema
    ).distinct()
    id_columns = to_doc_id().alias("doc_id"), to_doc_id("item_no").alias("item_id")
    return leaks.select(*id_columns, "similarity", "start", "end", *DOCUMENT_KEY)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return a contamination flag and the closest leaked item for every input row.

    The columns are ``doc_id``, ``contaminated``, ``n_items`` (the number of leaked items), and the
    closest item's ``item_id`` and ``similarity`` (null and 0 for a clean row). Ties go to the
    smallest id. Null and empty texts are clean, as are all texts if the benchmark is empty.
    """
    closest_item = F.min_by("item_id", F.struct(-F.col("similarity"), "item_id"))
    leaks_by_doc = find_leaks(docs, benchmark, settings).groupBy(DOCUMENT_KEY)
    summary = leaks_by_doc.agg(
        F.count("*").alias("n_items"),
        closest_item.alias("item_id"),
        F.max("similarity").alias("best"),
    )
    return (
        select_keyed_texts(docs)
        .join(summary, DOCUMENT_KEY, "left")
        .select(
            to_doc_id().alias("doc_id"),
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "item_id",
            F.coalesce("best", F.lit(0.0)).alias("similarity"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Drop rows that leak any benchmark item, preserving all columns."""
    leaks = find_leaks(docs, benchmark, settings)
    return filter_by_verdicts(docs, leaks.withColumn("kept", F.lit(False)))


def smith_waterman(item_words: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment of two word sequences, with its word span in ``passage``.

    Each cell packs its score into the high bits and its start into the low bits, so taking a
    maximum also propagates the start. A cumulative maximum resolves all gaps in a row at once.
    """
    match_score = MATCH_SCORE << _START_BITS
    edit_cost = EDIT_COST << _START_BITS
    row = initial_row = np.arange(len(passage) + 1)
    gap_costs = initial_row * edit_cost
    best = initial_row.copy()
    for word in item_words:
        cells = np.maximum(initial_row, row - edit_cost)
        np.maximum(
            cells[1:],
            row[:-1] + np.where(passage == word, match_score, -edit_cost),
            out=cells[1:],
        )
        row = np.maximum.accumulate(cells + gap_costs) - gap_costs
        np.maximum(best, row, out=best)
    end = int((best >> _START_BITS).argmax())
    return Alignment(*divmod(int(best[end]), 1 << _START_BITS), end)


def _tokenize_benchmark(
    benchmark: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        words = _tokenize(batch["text"])
        hashes = {
            "words": words.to_arrow(),
            "grams": ngrams(words, settings.seed_words).to_arrow(),
        }
        return {**select_columns(batch, DOCUMENT_KEY), **hashes}

    texts = select_keyed_texts(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    ).distinct()
    schema = f"{DOCUMENT_KEY_SCHEMA}, words array<long>, grams array<long>"
    items = map_blocks(texts, tokenize_batch, schema).filter(
        F.size("words") >= settings.seed_words
    )
    return items.select(F.struct(*DOCUMENT_KEY).alias("item"), "words", "grams")


def _find_ngram_hits(
    texts: DataFrame, ngram_filter: BloomFilter, settings: DecontaminationSettings
) -> DataFrame:
    """Return the corpus n-grams that pass the benchmark's Bloom filter, with their positions."""

    def extract_ngrams(batch: pa.RecordBatch) -> dict:
        batch_ngrams = ngrams(_tokenize(batch["text"]), settings.seed_words)
        return {**select_columns(batch, DOCUMENT_KEY), "grams": batch_ngrams.to_arrow()}

    doc_ngrams = map_blocks(
        texts, extract_ngrams, f"{DOCUMENT_KEY_SCHEMA}, grams array<long>"
    )
    occurrences = doc_ngrams.select(
        *DOCUMENT_KEY, F.posexplode("grams").alias("place", "gram")
    )
    return occurrences.filter(ngram_filter.might_contain(F.col("gram")))


def _build_seeds(
    item_ngrams: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Build the seed table, with one row per item and distinct n-gram.

    N-grams that occur in the same items with the same template flags share a ``family``.
    """
    item_counts = item_ngrams.groupBy("gram").agg(
        F.count_distinct("item").alias("in_items")
    )
    ngrams_with_counts = item_ngrams.join(item_counts, "gram")
    word_positions = F.sequence("at", F.col("at") + (settings.seed_words - 1))
    counts_desc = F.sort_array(F.collect_list("in_items"), asc=False)
    # The highest item count reached by at least ``min_share`` of an item's words.
    body_item_count = F.get(
        counts_desc, (F.ceil(settings.min_share * F.count("*")) - 1).cast("int")
    )
    body_counts = (
        ngrams_with_counts.select(
            "item", "in_items", F.explode(word_positions).alias("word_no")
        )
        .groupBy("item", "word_no")
        .agg(F.max("in_items").alias("in_items"))
        .groupBy("item")
        .agg(body_item_count.alias("body_items"))
    )
    is_template = F.col("in_items") > F.greatest(
        "body_items", F.lit(settings.template_items)
    )
    family_hash = F.bit_xor(F.xxhash64("item", "is_template")).over(
        Window.partitionBy("gram")
    )
    return (
        ngrams_with_counts.join(body_counts, "item")
        .select("item", "gram", is_template.alias("is_template"))
        .distinct()
        .withColumn("is_only_seed", F.count("*").over(Window.partitionBy("item")) == 1)
        .withColumn("family", family_hash)
    )


def _find_candidates(hits: DataFrame, seeds: DataFrame, items: DataFrame) -> DataFrame:
    """Return each document's candidate items: those with seed hits at most one item length apart.

    ``places`` holds the positions of all such hits, and ``own_places`` excludes template seeds.
    Hits are aggregated by family first, so a shared passage joins to each of its items as one row.
    """

    def drop_isolated_hits(column: str) -> Column:
        def has_neighbour(position, index):
            min_gap = F.least(
                position - F.get(column, index - 1), F.get(column, index + 1) - position
            )
            return F.col("is_only_seed") | (min_gap <= F.size("words"))

        return F.filter(column, has_neighbour)

    def merge_positions(positions: Column) -> Column:
        return F.sort_array(F.flatten(F.collect_list(positions)))

    non_template_hits = F.when(~F.col("is_template"), F.col("places"))
    return (
        hits.join(seeds.select("gram", "family").distinct(), "gram")
        .groupBy(*DOCUMENT_KEY, "family")
        .agg(F.collect_set("place").alias("places"))
        .join(seeds.drop("gram").distinct(), "family")
        .groupBy(*DOCUMENT_KEY, "item", "is_only_seed")
        .agg(
            merge_positions(F.col("places")).alias("places"),
            merge_positions(non_template_hits).alias("own_places"),
        )
        .filter(F.col("is_only_seed") | (F.size("places") > 1))
        .join(items, "item")
        .withColumns(
            {name: drop_isolated_hits(name) for name in ("places", "own_places")}
        )
        .filter(F.size("places") > 0)
        .withColumn("item_no", F.col("item.doc_no"))
        .groupBy(DOCUMENT_KEY)
        .agg(
            F.collect_list(F.struct("item_no", "words", "places", "own_places")).alias(
                "items"
            )
        )
    )


def _align_block(
    batch: pa.RecordBatch, settings: DecontaminationSettings
) -> Iterator[tuple]:
    texts = _normalise(batch["text"])
    words = split_words(texts, _SEPARATORS)
    for row_index, items in enumerate(batch["items"].to_pylist()):
        spans = None
        for item in items:
            best = _find_leaked_passage(item, words.of_text(row_index), settings)
            if best:
                spans = (
                    _word_spans(texts[row_index].as_py()) if spans is None else spans
                )
                similarity = best.score / (MATCH_SCORE * len(item["words"]))
                yield row_index, item["item_no"], similarity, spans[
                    best.start, 0
                ], spans[best.end - 1, 1]


def _word_spans(text: str) -> np.ndarray:
    """Return the start and end character offsets of each word."""
    return np.fromiter(
        (word.span() for word in _WORD_PATTERN.finditer(text)), np.dtype((np.int64, 2))
    )


def _find_leaked_passage(
    item: dict, doc_words: np.ndarray, settings: DecontaminationSettings
) -> Alignment | None:
    """Return the best-scoring passage that leaks the item, or None.

    Template seeds alone do not qualify for the excerpt threshold.
    """
    item_words = np.array(item["words"])
    excerpt_threshold = settings.needed_score(len(item_words))
    if item["own_places"] != item["places"]:
        item_threshold = settings.needed_score(len(item_words), excerpt=False)
        if best := _find_best_alignment(
            item_words, doc_words, item["places"], item_threshold
        ):
            return best
    return _find_best_alignment(
        item_words, doc_words, item["own_places"], excerpt_threshold
    )


def _find_best_alignment(
    item_words: np.ndarray,
    doc_words: np.ndarray,
    positions: list[int],
    min_score: float,
) -> Alignment | None:
    """Return the best alignment around any cluster of seed hits, or None if below ``min_score``.

    Each cluster is extended on both sides by the maximum alignment span. A passage is skipped if
    its word overlap with the item, which bounds the score, is too small to reach ``min_score``.
    """
    if not positions:
        return None
    max_span = len(item_words) * (MATCH_SCORE + EDIT_COST) // EDIT_COST
    best = Alignment(0, 0, 0)
    for cluster in np.split(
        positions, np.flatnonzero(np.diff(positions) > 2 * max_span) + 1
    ):
        offset = max(int(cluster[0]) - max_span, 0)
        passage = doc_words[offset : cluster[-1] + max_span]
        if MATCH_SCORE * np.isin(item_words, passage, kind="sort").sum() < min_score:
            continue
        score, start, end = smith_waterman(item_words, passage)
        if score > best.score:
            best = Alignment(score, offset + start, offset + end)
    return best if best.score >= min_score else None


def _tokenize(texts: pa.Array) -> Words:
    return split_words(_normalise(texts), _SEPARATORS)


def _normalise(texts: pa.Array) -> pa.Array:
    """Lowercase and replace non-ASCII separators with spaces, preserving character offsets."""
    return pc.utf8_lower(
        pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR_PATTERN, " ")
    )
