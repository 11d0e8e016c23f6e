"""Exact Jaccard similarity self-join on word shingle sets, using grouped prefix filtering.

When shingles are globally ordered by ascending frequency, two similar sets must share some of their
leading shingles, their *prefixes*. The join follows Bouros, Ge and Mamoulis (2012):

1. Deduplicate identical sets into one member, and group members by prefix and size.
2. Generate candidate group pairs that pass the prefix and length filters.
3. Expand the candidate pairs to their members and verify them against the full sets.

Thousands of near-duplicates yield millions of pairs, so pairs are never materialised as rows. Each
group is assigned to the *cell* of its most frequent prefix shingle, which co-locates
near-duplicates. Spark finds the cells that may contain a candidate pair, splits large cells into
*blocks* of bounded size, and sends each block pair to a task. The task runs steps 2 and 3 as matrix
operations and returns only link counts and a spanning forest. Shingles are compared by 64-bit hash.

Two sets are linked if their *margins* sum to at least zero, and each set's margin has bounds that
are independent of the other set. The upper bound comes from the shingles unique to the set. In a
large cell, the lower bound comes from its overlap with the *core*, the shingles present in most
members. Members with similar bounds are bucketed into a *ring*. Near-duplicates can then be linked,
and pages that only share a template pruned, at the ring level. Only ring pairs whose bounds are
inconclusive are verified block by block.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.errors import ConfigurationError
from ebbwatch.llm.batches import block_slices, select_columns, to_list_array, map_blocks
from ebbwatch.llm.components import connected_components
from ebbwatch.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    filter_by_verdicts,
    to_doc_id,
    select_keyed_texts,
    materialise,
)
from ebbwatch.llm.words import ngrams, split_words
from ebbwatch.operators.bloom import BloomFilter

_WHITE_SPACE = b" \t\n\v\f\r"
_COUNTERS_PER_ROW = 2**12
# Unrelated texts occasionally share a shingle. Extending prefixes by 1/N of the set size raises the
# required overlap by the same amount (Wang, Li and Feng, 2012), which prunes these chance matches.
_PREFIX_EXTENSION = 20
# Per-member overhead, in shingles, used when sizing blocks. Bounds the number of members per block.
_MEMBER_WEIGHT = 256
_MATRIX_COLUMNS = 4096
# Minimum blocks for splitting a cell into rings. Below this, ring pairs would outnumber block pairs.
_RINGED_BLOCKS = 3
# Margin bounds are bucketed in steps on either side of zero. With n steps a cell has at most about
# 2n^2 rings, so n is chosen to leave four blocks per ring.
_BLOCKS_PER_SQUARED_STEP = 8
_MOST_STEPS = 32
_CELL = "struct<count long, shingle long>"


@dataclass(frozen=True)
class JaccardJoinSettings:
    """Settings for linking sets of ``shingle_words``-word shingles at ``min_percent`` similarity.

    The other two settings only affect performance. ``counters`` is the number of hash buckets used
    to estimate shingle frequencies for ordering, and ``block_shingles`` is the target block size.
    """

    shingle_words: int = 5
    min_percent: int = 80
    counters: int = 2**22
    block_shingles: int = 2**18

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ConfigurationError(
                "Shingles need a word, and links a similarity of 1 to 100%"
            )
        if self.counters < 1 or self.counters % _COUNTERS_PER_ROW:
            raise ConfigurationError(
                f"The counters must be a multiple of {_COUNTERS_PER_ROW}"
            )

    def prefix(self, ordered_shingles: np.ndarray) -> np.ndarray:
        """Return the leading shingles: as many as a linked set may be missing, plus an extension."""
        size = len(ordered_shingles)
        return ordered_shingles[
            : size * (100 - self.min_percent) // 100 + 1 + size // _PREFIX_EXTENSION
        ]

    def prefixes_agree(self, prefix_overlap, size):
        """Return whether the prefix overlap passes the prefix filter for a set of this size."""
        return prefix_overlap * 100 * _PREFIX_EXTENSION > size * self.min_percent

    def is_enough(self, overlap, size, other_size):
        """Return whether the overlap meets the Jaccard threshold. Accepts arrays or columns."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)

    def margin(self, overlap, size):
        """Return one set's share of a pair's slack over the threshold. Accepts numbers or columns."""
        return (100 + self.min_percent) * overlap - 2 * self.min_percent * size

    def least_margin(self, shingles: np.ndarray, core: np.ndarray) -> int:
        """Return a lower bound on a set's margin.

        Two sets share at least the core, minus the shingles that either one is missing.
        """
        num_missing = len(core) - len(
            np.intersect1d(shingles, core, assume_unique=True)
        )
        return self.margin(len(core) - 2 * num_missing, len(shingles))


def cluster_near_duplicates(
    docs: DataFrame, join: JaccardJoinSettings = JaccardJoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``n_links`` and ``is_first`` per row.

    Text is split on ASCII whitespace, with A to Z lower-cased. A text shorter than one shingle is
    treated as a single shingle; null texts and texts without words are never linked.
    ``n_links`` is the number of other rows linked to the row, including exact duplicates.
    ``component_id`` is the smallest id in the connected component; ``is_first`` flags that document.
    """
    texts = select_keyed_texts(docs)
    frequencies = docs.sparkSession.sparkContext.broadcast(
        _estimate_shingle_frequencies(texts, join)
    )
    profiles = materialise(
        _build_shingle_profiles(texts, join, frequencies), "prefixes"
    )
    doc_key = F.struct(*DOCUMENT_KEY)
    members = materialise(
        profiles.filter(F.col("size") > 0)
        .groupBy("digest", "group", "size")
        .agg(F.min(doc_key).alias("node"), F.count("*").alias("copies")),
        "members",
    )
    postings = materialise(_find_shared_postings(profiles, join), "postings")
    group_cells, neighbours = _merge_cells(postings, join)
    cell_members = materialise(
        _assign_cells(members, group_cells, join), "housed-members"
    )
    ring_members = _assign_rings(texts, cell_members, join, frequencies)
    ring_pairs = materialise(
        _find_candidate_ring_pairs(ring_members, neighbours, join), "meetings"
    )
    is_guaranteed = F.col("is_sure")
    candidates = ring_members.join(ring_pairs.filter(~is_guaranteed), "ring")
    candidates = materialise(
        candidates.select("node.*", "copies", "ring", _block_no(), "other"), "visits"
    )
    verified = _verify(_with_shingle_sets(texts, candidates, join, frequencies), join)
    forest = materialise(
        verified.union(
            _build_guaranteed_links(ring_members, ring_pairs.filter(is_guaranteed))
        ),
        "forest",
    )

    link_counts = forest.groupBy("node").agg(F.sum("links").alias("links"))
    node_components = link_counts.join(connected_components(forest), "node")
    member_components = members.join(node_components, "node", "left").select(
        "digest",
        F.coalesce("component", "node").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    linked = materialise(member_components.filter(F.col("n_links") > 0), "linked")
    component = F.coalesce("component", doc_key)
    return profiles.join(linked, "digest", "left").select(
        to_doc_id().alias("doc_id"),
        F.col("size").alias("n_shingles"),
        to_doc_id(component["doc_no"]).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (component == doc_key).alias("is_first"),
        *DOCUMENT_KEY,
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoinSettings = JaccardJoinSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns."""
    linked = cluster_near_duplicates(docs, join).filter(F.col("n_links") > 0)
    return filter_by_verdicts(docs, linked.withColumnRenamed("is_first", "kept"))


def _estimate_shingle_frequencies(
    texts: DataFrame, join: JaccardJoinSettings
) -> np.ndarray:
    """Estimate the document frequency of each shingle hash bucket, log-scaled to one byte."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(join.counters, np.float32)
        for batch in batches:
            for block in block_slices(batch["text"]):
                shingles = np.concatenate(_shingle_sets(batch["text"][block], join))
                np.add.at(counts, shingles % join.counters, np.float32(1))
        rows = counts.reshape(-1, _COUNTERS_PER_ROW)
        if len(nonzero_rows := np.flatnonzero(rows.any(axis=1))):
            yield pa.record_batch(
                {
                    "row_no": nonzero_rows,
                    "counts": [rows[row_no].tobytes() for row_no in nonzero_rows],
                }
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row_no, counts in zip(batch["row_no"].to_pylist(), batch["counts"]):
                sums[row_no] = sums.get(row_no, 0) + np.frombuffer(
                    counts.as_buffer(), np.float32
                )
        if sums:
            packed = [row.tobytes() for row in sums.values()]
            yield pa.record_batch({"row_no": list(sums), "counts": packed})

    schema = "row_no long, counts binary"
    partial_counts = texts.select("text").mapInArrow(count_partition, schema)
    totals = np.zeros(
        (join.counters // _COUNTERS_PER_ROW, _COUNTERS_PER_ROW), np.float32
    )
    for row_no, counts in (
        partial_counts.repartition("row_no").mapInArrow(merge_counts, schema).collect()
    ):
        totals[row_no] = np.frombuffer(counts, np.float32)
    # The median estimates the noise from rare shingles colliding in the same bucket.
    excess = np.maximum(totals.ravel() - np.median(totals), 0)
    return np.ceil(4 * np.log2(1 + excess)).astype(np.uint8)


def _build_shingle_profiles(
    texts: DataFrame, join: JaccardJoinSettings, frequencies: Broadcast
) -> DataFrame:
    """Compute the ``size``, ``digest``, ``prefix`` and ``group`` of each document's shingle set."""

    def profile_block(block: pa.RecordBatch) -> dict:
        shingle_sets = _frequency_ordered_shingles(
            block["text"], join, frequencies.value
        )
        return {
            **select_columns(block, DOCUMENT_KEY),
            "size": list(map(len, shingle_sets)),
            "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
            "prefix": to_list_array(list(map(join.prefix, shingle_sets))),
        }

    schema = f"{DOCUMENT_KEY_SCHEMA}, size long, digest binary, prefix array<long>"
    return map_blocks(texts, profile_block, schema).withColumn(
        "group", F.xxhash64("size", "prefix")
    )


def _find_shared_postings(profiles: DataFrame, join: JaccardJoinSettings) -> DataFrame:
    """Return one row per group and prefix shingle shared with another group, with the group's cell.

    ``rest`` is the maximum overlap with a group whose first shared shingle is this one, and
    ``is_single`` flags groups with one member. Groups with too few shared shingles to pass the
    prefix filter are dropped.
    """
    is_single = F.min(F.xxhash64("digest")) == F.max(F.xxhash64("digest"))
    groups = profiles.groupBy("group", "size", "prefix").agg(
        is_single.alias("is_single")
    )
    postings = groups.select("*", F.posexplode("prefix").alias("place", "shingle"))
    shared_shingles = postings.groupBy("shingle").count().filter(F.col("count") > 1)
    group_window = Window.partitionBy("group")
    return (
        postings.join(materialise(shared_shingles, "shared-shingles"), "shingle")
        .withColumn("cell", F.max(F.struct("count", "shingle")).over(group_window))
        .withColumn("shared", F.count("*").over(group_window))
        .filter(join.prefixes_agree(F.col("shared"), F.col("size")))
        .withColumn("rest", F.col("size") - F.col("place"))
        .select("shingle", "group", "size", "is_single", "rest", "cell")
    )


def _find_neighbouring_cells(
    postings: DataFrame, join: JaccardJoinSettings
) -> DataFrame:
    """Return the (``cell``, ``other``) pairs whose groups may pass the prefix and position filters."""
    bounds = postings.groupBy("shingle", "cell").agg(F.min("size"), F.max("rest"))
    left = bounds.toDF("shingle", "cell", "size", "rest")
    right = bounds.toDF("shingle", "other", "other_size", "other_rest")
    passes_position_filter = join.is_enough(
        F.least("rest", "other_rest"), F.col("size"), F.col("other_size")
    )
    passes_prefix_filter = join.prefixes_agree(
        F.count("*"), F.min(F.greatest("size", "other_size"))
    )
    return (
        left.join(right, "shingle")
        .filter(F.col("cell") != F.col("other"))
        .groupBy("cell", "other")
        .agg(
            (F.bool_or(passes_position_filter) & passes_prefix_filter).alias("may_link")
        )
        .filter("may_link")
        .drop("may_link")
    )


def _merge_cells(
    postings: DataFrame, join: JaccardJoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Merge cells into their highest-keyed neighbour; return group cells and neighbouring cell pairs.

    Chains of near-duplicates fragment into many small cells. Without merging, the large cells would
    be replicated for each of them.
    """
    neighbours = materialise(
        _find_neighbouring_cells(postings, join), "neighbouring-cells"
    )
    merge_targets = neighbours.groupBy("cell").agg(
        F.greatest("cell", F.max("other")).alias("host")
    )
    merge_targets = materialise(merge_targets, "host-cells")
    max_overlap = F.max(F.when(F.col("is_single"), F.col("rest"))).alias("most_overlap")
    group_cells = (
        postings.groupBy("group", "cell")
        .agg(max_overlap)
        .join(merge_targets, "cell", "left")
    )
    merged_neighbours = neighbours.join(merge_targets, "cell").join(
        merge_targets.toDF("other", "other_host"), "other"
    )
    cell_pairs = merged_neighbours.filter(F.col("host") != F.col("other_host")).select(
        "host", "other_host"
    )
    cell = F.coalesce("host", "cell").alias("cell")
    return (
        group_cells.select("group", cell, "most_overlap"),
        cell_pairs.toDF("cell", "other").distinct(),
    )


def _assign_cells(
    members: DataFrame, group_cells: DataFrame, join: JaccardJoinSettings
) -> DataFrame:
    """Add ``cell`` and ``most_margin`` to each member. An unassigned group gets its own cell."""
    fallback_cell = F.struct(
        F.lit(1).cast("long").alias("count"), F.col("group").alias("shingle")
    )
    return members.join(group_cells, "group", "left").select(
        *members.columns,
        F.coalesce("cell", fallback_cell).alias("cell"),
        join.margin(F.coalesce("most_overlap", "size"), F.col("size")).alias(
            "most_margin"
        ),
    )


def _block_count(join: JaccardJoinSettings) -> Column:
    """Return an aggregate expression for the number of ``blocks`` to split the members into."""
    num_blocks = F.ceil(F.sum(F.col("size") + _MEMBER_WEIGHT) / join.block_shingles)
    return F.least(num_blocks, F.count("*")).alias("blocks")


def _block_no() -> Column:
    return F.pmod(F.xxhash64("digest"), F.col("blocks")).alias("block_no")


def _assign_rings(
    texts: DataFrame,
    cell_members: DataFrame,
    join: JaccardJoinSettings,
    frequencies: Broadcast,
) -> DataFrame:
    """Add ``ring`` and ``least_margin`` to each member.

    A small cell forms a single ring with a null ``least_margin``. A cell's core is the shingles
    present in most members of its first block. The choice of core does not affect the links found.
    """

    def find_core(members: pa.Table) -> pa.Table:
        shingle_sets = _unpack_shingles(members["shingles"])
        shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
        core = shingles[2 * counts > len(shingle_sets)].tobytes()
        return pa.table(
            {**select_columns(members, ["cell", "blocks"], [0]), "core": [core]}
        )

    @F.arrow_udf("long")
    def least_margin(shingle_sets: pa.Array, cores: pa.Array) -> pa.Array:
        return pa.array(
            map(
                join.least_margin,
                _unpack_shingles(shingle_sets),
                _unpack_shingles(cores),
            ),
            pa.int64(),
        )

    large_cells = (
        cell_members.groupBy("cell")
        .agg(_block_count(join))
        .filter(F.col("blocks") >= _RINGED_BLOCKS)
    )
    large_cells = materialise(large_cells, "large-cells")
    if large_cells.isEmpty():
        null_margin = F.lit(None).cast("long")
        return cell_members.withColumns(
            {"ring": F.struct("cell"), "least_margin": null_margin}
        )

    large_cell_members = cell_members.join(large_cells, "cell").select(
        "node.*", "cell", "blocks", _block_no()
    )
    member_shingles = materialise(
        _with_shingle_sets(texts, large_cell_members, join, frequencies), "crowded-sets"
    )
    first_blocks = member_shingles.filter(F.col("block_no") == 0).groupBy("cell")
    cores = first_blocks.applyInArrow(
        find_core, f"cell {_CELL}, blocks long, core binary"
    )
    block_nos = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block_no")
    margins = member_shingles.join(
        cores.select("cell", block_nos, "core"), ["cell", "block_no"]
    ).select(
        F.struct(*DOCUMENT_KEY).alias("node"),
        least_margin("shingles", "core").alias("least_margin"),
        (F.length("core") / np.int64().itemsize).alias("core_size"),
        F.floor(F.sqrt(F.col("blocks") / _BLOCKS_PER_SQUARED_STEP)).alias("steps"),
    )
    return cell_members.join(
        materialise(margins, "margins"), "node", "left"
    ).withColumn("ring", _ring_key(join))


def _ring_key(join: JaccardJoinSettings) -> Column:
    """Build a key from a member's cell and margin bounds, bucketed relative to the core's margin."""
    scale = join.margin(F.col("core_size"), F.col("core_size")) + 1

    def bucket_margin(margin_col: str, steps: Column) -> Column:
        clamped = F.greatest(
            F.least(F.floor(F.col(margin_col) * steps / scale), steps - 1), -steps
        )
        return F.when(scale.isNull(), 0).otherwise(clamped).alias(f"{margin_col}_grade")

    steps = F.least("steps", F.lit(_MOST_STEPS))
    lower_bucket = bucket_margin("least_margin", F.greatest(steps, F.lit(2)))
    return F.struct("cell", lower_bucket, bucket_margin("most_margin", steps))


def _find_candidate_ring_pairs(
    ring_members: DataFrame, neighbours: DataFrame, join: JaccardJoinSettings
) -> DataFrame:
    """Return the (``ring``, ``other``) pairs in the same or neighbouring cells that may have a link.

    ``is_sure`` flags pairs where every member of one ring is linked to every member of the other.
    """

    def meets_threshold(margin_col: str) -> Column:
        return (F.col(margin_col) + F.col("other")[margin_col] >= 0).eqNullSafe(True)

    rings = ring_members.groupBy("ring").agg(
        _block_count(join),
        F.count("*").alias("members"),
        F.sum("copies").alias("rows"),
        F.min("node").alias("first"),
        F.min("least_margin").alias("least_margin"),
        F.max("most_margin").alias("most_margin"),
    )
    rings = materialise(rings, "rings")
    other_rings = rings.select(
        F.col("ring.cell").alias("other_cell"), F.struct("*").alias("other")
    )
    self_join_rings = rings.filter(
        (F.col("members") > 1) | F.col("least_margin").isNotNull()
    )
    cell_pairs = neighbours.union(
        self_join_rings.select("ring.cell", "ring.cell")
    ).toDF("cell", "other_cell")
    is_guaranteed = (F.col("cell") == F.col("other_cell")) & meets_threshold(
        "least_margin"
    )
    return (
        cell_pairs.distinct()
        .join(rings.select("ring.cell", "*"), "cell")
        .join(other_rings, "other_cell")
        .filter(meets_threshold("most_margin"))
        .select("ring", "blocks", "first", "other", is_guaranteed.alias("is_sure"))
    )


def _build_guaranteed_links(
    ring_members: DataFrame, ring_pairs: DataFrame
) -> DataFrame:
    """Build the equivalent of :func:`_verify` output for fully linked rings, one row per member.

    Each member gets an edge to the first node of one such ring, and the first nodes of each ring
    pair are connected to each other.
    """
    partners = ring_pairs.groupBy("ring").agg(
        F.min("other.first").alias("partner"),
        F.sum("other.rows").alias("rows"),
        F.bool_or(F.col("ring") == F.col("other.ring")).alias("counts_itself"),
    )
    link_count = F.col("rows") - F.when(
        F.col("counts_itself"), F.col("copies")
    ).otherwise(0)
    member_edges = ring_members.join(partners, "ring").select(
        "node", "partner", link_count
    )
    return member_edges.union(ring_pairs.select("first", "other.first", F.lit(0)))


def _with_shingle_sets(
    texts: DataFrame, rows: DataFrame, join: JaccardJoinSettings, frequencies: Broadcast
) -> DataFrame:
    """Join each document's packed, frequency-ordered ``shingles`` to ``rows`` on the document key."""

    def pack_shingles(block: pa.RecordBatch) -> dict:
        shingle_sets = _frequency_ordered_shingles(
            block["text"], join, frequencies.value
        )
        return {
            **select_columns(block, DOCUMENT_KEY),
            "shingles": [shingles.tobytes() for shingles in shingle_sets],
        }

    filtered_texts = texts.filter(
        BloomFilter(rows, "doc_no").might_contain(F.col("doc_no"))
    )
    doc_shingles = map_blocks(
        filtered_texts, pack_shingles, f"{DOCUMENT_KEY_SCHEMA}, shingles binary"
    )
    return doc_shingles.dropDuplicates(DOCUMENT_KEY).join(rows, DOCUMENT_KEY)


def _unpack_shingles(packed: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(shingles.as_buffer(), np.int64) for shingles in packed]


def _verify(visits: DataFrame, join: JaccardJoinSettings) -> DataFrame:
    """Verify each block pair, returning every linked ``node``, its root ``other`` and ``links`` count."""

    def verify_block_pair(members: pa.Table) -> pa.Table:
        shingle_sets = _unpack_shingles(members["shingles"])
        sides = (
            np.flatnonzero(members[side].to_numpy()) for side in ("is_left", "is_right")
        )
        left, right = _find_links(shingle_sets, *sides, join)
        copies = members["copies"].to_numpy()
        link_counts = np.zeros(len(shingle_sets), np.int64)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = members["node"].take(
            _find_component_roots(len(shingle_sets), left, right)
        )
        return pa.table(
            {"node": members["node"], "other": roots, "links": link_counts}
        ).filter(link_counts > 0)

    other_block = F.struct("other.ring", "block_no")
    node_type = f"struct<{DOCUMENT_KEY_SCHEMA}>"
    return (
        visits.withColumn("block", F.struct("ring", "block_no"))
        .withColumn(
            "block_no", F.explode(F.sequence(F.lit(0), F.col("other.blocks") - 1))
        )
        .select(
            F.least("block", other_block).alias("left_block"),
            F.greatest("block", other_block).alias("right_block"),
            (F.col("block") <= other_block).alias("is_left"),
            (F.col("block") >= other_block).alias("is_right"),
            F.struct(*DOCUMENT_KEY).alias("node"),
            "copies",
            "shingles",
        )
        .groupBy("left_block", "right_block")
        .applyInArrow(
            verify_block_pair, f"node {node_type}, other {node_type}, links long"
        )
    )


def _shingle_sets(texts: pa.Array, join: JaccardJoinSettings) -> list[np.ndarray]:
    shingles = ngrams(
        split_words(pc.ascii_lower(texts), _WHITE_SPACE), join.shingle_words
    )
    shingle_sets = []
    for text_no in range(len(texts)):
        sorted_hashes = np.sort(shingles.of_text(text_no))
        is_duplicate = sorted_hashes[1:] == sorted_hashes[:-1]
        shingle_sets.append(
            np.delete(sorted_hashes, is_duplicate.nonzero()[0])
            if is_duplicate.any()
            else sorted_hashes
        )
    return shingle_sets


def _frequency_ordered_shingles(
    texts: pa.Array, join: JaccardJoinSettings, frequencies: np.ndarray
) -> list[np.ndarray]:
    return [
        shingles[frequencies[shingles % join.counters].argsort(kind="stable")]
        for shingles in _shingle_sets(texts, join)
    ]


def _find_links(
    shingle_sets: Sequence[np.ndarray],
    left: np.ndarray,
    right: np.ndarray,
    join: JaccardJoinSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of linked member pairs across two blocks, which may be the same block."""
    if not len(left) or not len(right):
        return left[:0], right[:0]
    sizes = np.array([len(shingles) for shingles in shingle_sets])

    def group_by_size_and_prefix(
        side: np.ndarray,
    ) -> tuple[np.ndarray, list[np.ndarray], list[int]]:
        group_index: dict[tuple[int, bytes], int] = {}
        keys = (
            (sizes[member], join.prefix(shingle_sets[member]).tobytes())
            for member in side
        )
        group_nos = [group_index.setdefault(key, len(group_index)) for key in keys]
        prefixes = [np.frombuffer(prefix, np.int64) for _, prefix in group_index]
        return np.array([size for size, _ in group_index]), prefixes, group_nos

    left_sizes, left_prefixes, left_groups = group_by_size_and_prefix(left)
    right_sizes, right_prefixes, right_groups = group_by_size_and_prefix(right)
    min_sizes = np.minimum.outer(left_sizes, right_sizes)
    group_pairs = join.is_enough(min_sizes, left_sizes[:, None], right_sizes)
    group_pairs &= join.prefixes_agree(
        _intersection_sizes(left_prefixes, right_prefixes), min_sizes
    )

    candidates = group_pairs[np.ix_(left_groups, right_groups)]
    if left[0] == right[0]:
        candidates = np.triu(candidates, 1)
    if not candidates.any():
        return left[:0], right[:0]
    rows = candidates.any(axis=1)
    columns = candidates.any(axis=0)
    left, right, candidates = (
        left[rows],
        right[columns],
        candidates[np.ix_(rows, columns)],
    )
    overlaps = _intersection_sizes(
        [shingle_sets[member] for member in left],
        [shingle_sets[member] for member in right],
    )
    is_link = candidates & join.is_enough(overlaps, sizes[left, None], sizes[right])
    rows, columns = np.nonzero(is_link)
    return left[rows], right[columns]


def _intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of the shared shingles."""
    shingle_sets = [*left, *right]
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    distinct, codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    on_side = np.zeros((2, len(distinct)), bool)
    on_side[(set_indices >= len(left)).astype(int), codes] = True
    is_shared = on_side.all(axis=0)
    columns = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[codes]

    overlaps = np.zeros((len(left), len(right)), np.int64)
    width = is_shared.sum()
    for start in range(0, width, _MATRIX_COLUMNS):
        incidence = np.zeros(
            (len(shingle_sets), min(_MATRIX_COLUMNS, width - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        incidence[set_indices[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return overlaps


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component, given edge endpoints."""
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
