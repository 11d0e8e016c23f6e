"""Deduplication of long substrings using suffix arrays and longest previous factors.

A corpus-wide suffix array is many times larger than the corpus, and almost all of its entries have
no duplicate. Suffixes are therefore partitioned into *buckets* by anchor (see ``suffix_arrays``).
All occurrences of a window fall in the same bucket, so only candidate matches are ever sorted:

1. Split texts into segments and hash them. Filter out anchors that occur only once.
2. Deduplicate identical segments, keeping the first. The others are duplicates in full.
3. Fetch the bytes for buckets that still have multiple distinct segments. Tasks build their suffix
   arrays and use each suffix's longest previous factor to check if its window occurred earlier.
4. Split skewed buckets that are too large for one task (e.g. from a line in every third document)
   into shorter segments with longer anchors, and repeat from step 2.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.errors import ConfigurationError
from ebbwatch.llm.batches import (
    BLOCK_BYTES,
    select_columns,
    flatten_text_bytes,
    map_blocks,
)
from ebbwatch.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    to_doc_id,
    select_keyed_texts,
    materialise,
)
from ebbwatch.llm.suffix_arrays import split_into_segments, find_duplicate_runs
from ebbwatch.operators.bloom import BloomFilter
from ebbwatch.session import get_shuffle_partitions, union_all

_POSITION_KEY = [*DOCUMENT_KEY, "start"]
_SEGMENT_KEY = ["bucket", "content", "anchor", "length"]
# Bounds on the average number of segments per sort group.
_MIN_SEGMENTS_PER_SORT = 2**9
_MAX_SEGMENTS_PER_SORT = 2**14
_PIECES_PER_SEGMENT = 6


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Settings for substring deduplication.

    ``min_length`` is the minimum duplicate length in bytes, and ``keep_first`` retains the first
    occurrence. ``max_bucket`` is the maximum number of segments with the same anchor that are
    sorted together; it affects only performance.
    """

    min_length: int = 200
    keep_first: bool = True
    max_bucket: int = 2**14

    def __post_init__(self):
        if self.min_length < 1 or self.max_bucket < 1:
            raise ConfigurationError(
                "The repeat length and the bucket size must be positive"
            )

    @property
    def anchor_length(self) -> int:
        """About a third of the window length: selective, but still shared by many windows."""
        return 1 << max((self.min_length // 3).bit_length() - 1, 0)


def remove_duplicate_substrings(
    docs: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte is removed if it lies in a window that also occurs earlier (ordered by id, then offset),
    or anywhere else if ``keep_first`` is false. Occurrences are matched against the original input.
    They may overlap or be in the same document, but never cross document boundaries. Spans are
    maximal, end-exclusive UTF-8 byte ranges. They may split a character, so ``kept`` is binary.

    Null and empty texts produce no spans and no bytes. Duplicate rows get identical results: they
    count as duplicates of each other, but none is considered earlier than another.
    """
    texts = select_keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    segments = materialise(_build_segments(texts, settings), "segments")
    candidate_buckets = materialise(
        _find_candidate_buckets(segments), "recurring-anchors"
    )
    segments = segments.filter(
        BloomFilter(candidate_buckets, "bucket").might_contain(F.col("bucket"))
    )

    def load_content(candidates: DataFrame) -> DataFrame:
        segment = F.substring("text", (F.col("start") + 1).cast("int"), F.col("length"))
        return (
            candidates.join(texts, DOCUMENT_KEY)
            .withColumn("content", segment)
            .drop("text")
        )

    shift_count = settings.min_length - settings.anchor_length + 1
    duplicate_spans = union_all(
        _find_duplicate_spans(segments, load_content, shift_count, settings)
    )
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    spans = materialise(
        duplicate_spans.groupBy(DOCUMENT_KEY).agg(sorted_spans.alias("spans")), "spans"
    )
    deduplicated = map_blocks(
        texts.join(spans, DOCUMENT_KEY, "left"),
        _remove_spans,
        "doc_no long, n_bytes long, spans array<struct<start long, end long>>, kept binary",
    )
    return deduplicated.select(to_doc_id().alias("doc_id"), "n_bytes", "spans", "kept")


def _build_segments(texts: DataFrame, settings: SubstringDedupSettings) -> DataFrame:
    """Return each segment's offsets, length, anchor hash (``bucket``) and ``content`` hash."""

    def extract_segments(block: pa.RecordBatch) -> dict:
        data, offsets = flatten_text_bytes(block["text"])
        row_indices, starts, ends, anchors = split_into_segments(
            data, offsets, settings.min_length, settings.anchor_length
        )
        return {
            **select_columns(block, DOCUMENT_KEY, row_indices),
            "start": block["skipped"].to_numpy()[row_indices]
            + starts
            - offsets[row_indices],
            "bucket": _hash_slices(data, anchors, anchors + settings.anchor_length),
            "content": _hash_slices(data, starts, ends),
            "anchor": anchors - starts,
            "length": ends - starts,
        }

    last_window_start = F.length("text") - settings.min_length
    chunk = F.substring(
        "text", F.col("skipped") + 1, BLOCK_BYTES + settings.min_length - 1
    )
    chunks = (
        texts.filter(last_window_start >= 0)
        .withColumn(
            "skipped",
            F.explode(F.sequence(F.lit(0), last_window_start, F.lit(BLOCK_BYTES))),
        )
        .withColumn("text", chunk)
    )
    schema = f"{DOCUMENT_KEY_SCHEMA}, start long, bucket long, content long, anchor int, length int"
    return map_blocks(chunks, extract_segments, schema)


def _find_duplicate_spans(
    segments: DataFrame,
    load_content: Callable[[DataFrame], DataFrame],
    shift_count: int,
    settings: SubstringDedupSettings,
) -> Iterator[DataFrame]:
    """Yield DataFrames of spans that together cover the duplicate windows in ``segments``.

    ``load_content`` replaces ``content`` with the segment's bytes. Each window starts fewer than
    ``shift_count`` bytes before its anchor.
    """
    position = F.struct(*_POSITION_KEY)
    segment_stats = segments.groupBy(_SEGMENT_KEY).agg(
        F.min(position).alias("first"), F.count("*").alias("copies")
    )
    distinct = materialise(segment_stats, "distinct-segments")
    duplicates = segments.join(distinct.filter(F.col("copies") > 1), _SEGMENT_KEY)
    if settings.keep_first:
        duplicates = duplicates.filter(position != F.col("first"))
    yield duplicates.select(
        *_POSITION_KEY, (F.col("start") + F.col("length")).alias("end")
    )

    buckets = materialise(_find_candidate_buckets(distinct), "buckets")
    segment_count, largest_bucket_size = buckets.agg(
        F.sum("count"), F.max("count")
    ).first()
    if not segment_count:
        return
    candidates = load_content(
        distinct.join(buckets, "bucket").select("first.*", *_SEGMENT_KEY, "count")
    )
    if largest_bucket_size > settings.max_bucket and shift_count > 1:
        candidates = materialise(candidates, "rival-segments")
        is_within_limit = F.col("count") <= settings.max_bucket
        next_shift_count = math.ceil(shift_count / _PIECES_PER_SEGMENT)
        subsegments = _subdivide_segments(
            candidates.filter(~is_within_limit), next_shift_count, settings.min_length
        )
        yield from _find_duplicate_spans(
            subsegments, lambda df: df, next_shift_count, settings
        )
        candidates = candidates.filter(is_within_limit)
    yield _match_suffixes(candidates, segment_count, settings)


def _find_candidate_buckets(segments: DataFrame) -> DataFrame:
    return segments.groupBy("bucket").count().filter(F.col("count") > 1)


def _match_suffixes(
    segments: DataFrame, segment_count: int, settings: SubstringDedupSettings
) -> DataFrame:
    """Sort suffixes within groups of whole buckets and return the spans of duplicate windows."""

    def find_group_duplicates(group: pa.Table) -> pa.Table:
        group = group.sort_by([(name, "ascending") for name in _POSITION_KEY])
        data, offsets = flatten_text_bytes(group["content"].combine_chunks())
        row_indices, starts, ends = find_duplicate_runs(
            data,
            offsets,
            group["anchor"].to_numpy(),
            settings.min_length,
            settings.keep_first,
        )
        segment_starts = group["start"].to_numpy()[row_indices]
        spans = {"start": segment_starts + starts, "end": segment_starts + ends}
        return pa.table({**select_columns(group, DOCUMENT_KEY, row_indices), **spans})

    parallelism = min(
        get_shuffle_partitions(segments.sparkSession),
        segment_count // _MIN_SEGMENTS_PER_SORT,
    )
    group_count = max(parallelism, math.ceil(segment_count / _MAX_SEGMENTS_PER_SORT))
    group_id = F.pmod("bucket", F.lit(group_count)).alias("sort_no")
    grouped = segments.select(group_id, *_POSITION_KEY, "content", "anchor").groupBy(
        "sort_no"
    )
    return grouped.applyInArrow(
        find_group_duplicates, f"{DOCUMENT_KEY_SCHEMA}, start long, end long"
    )


def _subdivide_segments(
    segments: DataFrame, shift_count: int, min_length: int
) -> DataFrame:
    """Split segments into subsegments of up to ``shift_count`` windows, counted from the anchor.

    The bytes shared by those windows form the subsegment's anchor. Once subsegments are a single
    window long, each bucket contains only exact duplicates.
    """
    last_window_start = F.col("length") - min_length
    first_index = F.floor((F.col("anchor") - last_window_start) / shift_count).cast(
        "int"
    )
    last_index = F.floor(F.col("anchor") / shift_count).cast("int")
    anchor = F.col("anchor") - F.col("piece_no") * shift_count
    offset = F.greatest(anchor - shift_count + 1, F.lit(0))
    length = F.least(anchor, last_window_start) - offset + min_length
    anchor_bytes = F.substring("content", anchor + 1, min_length - shift_count + 1)
    return segments.withColumn(
        "piece_no", F.explode(F.sequence(first_index, last_index))
    ).select(
        *DOCUMENT_KEY,
        (F.col("start") + offset).alias("start"),
        F.xxhash64("bucket", "piece_no", anchor_bytes).alias("bucket"),
        F.substring("content", offset + 1, length).alias("content"),
        (anchor - offset).alias("anchor"),
        length.alias("length"),
    )


def _remove_spans(block: pa.RecordBatch) -> dict:
    texts = block["text"].to_pylist()
    merged_spans = []
    cleaned_texts = []
    for text, spans in zip(texts, block["spans"]):
        if not spans.is_valid:
            merged_spans.append([])
            cleaned_texts.append(text)
            continue
        starts, ends = (field.to_numpy() for field in spans.values.flatten())
        ends = np.maximum.accumulate(ends)
        follows_gap = starts[1:] > ends[:-1]
        starts = starts[np.append(True, follows_gap)].tolist()
        ends = ends[np.append(follows_gap, True)].tolist()
        merged_spans.append(list(zip(starts, ends)))
        cleaned_texts.append(
            b"".join(text[slice(*gap)] for gap in zip([0, *ends], [*starts, None]))
        )
    sizes = list(map(len, texts))
    return {
        "doc_no": block["doc_no"],
        "n_bytes": sizes,
        "spans": merged_spans,
        "kept": cleaned_texts,
    }


def _hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    slices = map(data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, slices)), np.int64)
