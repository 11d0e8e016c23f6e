"""Exact deduplication against a persistent index of text digests. Runs entirely in the JVM.

The index is a Parquet table bucketed and sorted by digest. Each batch is reduced to its distinct
digests and sort-merge anti-joined to the index, so neither the index nor any text is shuffled.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbwatch.llm.documents import (
    DOCUMENT_KEY,
    filter_by_verdicts,
    to_doc_id,
    select_keyed_texts,
    materialise,
)
from ebbwatch.session import get_shuffle_partitions
from ebbwatch.sources.folders import Folder

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<!\x20))"
_BUCKET_COUNT_FILE = "_bucket_count"


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 of ``text``, collapsing each ASCII whitespace run to one space."""
    return F.unhex(
        F.sha2(F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "), 256)
    )


class DigestIndex:
    """Persistent mapping from the digest of every text seen so far to its canonical document id.

    If no index exists at ``path``, one is created with ``buckets`` buckets (by default, one per
    shuffle partition). An existing index keeps its bucket count. Concurrent writers are not
    supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        folder = Folder(spark, path)
        if not (folder / _BUCKET_COUNT_FILE).exists():
            folder.write_text(
                _BUCKET_COUNT_FILE, str(buckets or get_shuffle_partitions(spark))
            )
        self.spark = spark
        self.buckets = int(folder.read_text(_BUCKET_COUNT_FILE))
        # Register a table because Spark only reads bucketing metadata from the catalog.
        self._table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keep_no long) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{escaped_path}'"
        )

    def entries(self) -> DataFrame:
        self.spark.catalog.refreshTable(self._table)
        return self.spark.table(self._table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, co-partitioned with the index."""
        bucketed = digests.repartition(self.buckets, "digest")
        return bucketed.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Append a batch's new digests to the index and flag which rows to keep.

        Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size`` (the number of rows
        in this batch with the same digest), ``kept``, ``digest`` and the document key.

        A text from an earlier batch retains its canonical document. Otherwise the smallest id is
        canonical, and exactly one row is kept on a tie. Null and empty texts are treated as equal.
        The operation is idempotent: re-adding a batch, even after a failure, appends no duplicates
        and returns the same result.
        """
        digests = (
            select_keyed_texts(docs)
            .withColumn("digest", text_digest(F.col("text")))
            .drop("text")
        )
        tie_window = Window.partitionBy("digest", "doc_no").orderBy("text_hash")
        doc_digests = materialise(
            digests.withColumn("wins_tie", F.row_number().over(tie_window) == 1),
            "digests",
        )

        # Materialise the groups, or Catalyst joins first and sends all duplicates to one task.
        aggregations = F.min("doc_no").alias("keep_no"), F.count("*").alias(
            "group_size"
        )
        groups = materialise(
            doc_digests.groupBy("digest").agg(*aggregations), "digest-groups"
        )
        self.unseen(groups.drop("group_size")).write.insertInto(self._table)

        # Materialise the canonical ids as a plain join input so Spark can split a skewed digest.
        group_sizes = groups.drop("keep_no").repartition(self.buckets, "digest")
        canonical_ids = materialise(
            group_sizes.join(self.entries().hint("merge"), "digest"), "keepers"
        )
        return doc_digests.join(canonical_ids, "digest").select(
            to_doc_id().alias("doc_id"),
            to_doc_id("keep_no").alias("keep_id"),
            "group_size",
            (F.col("wins_tie") & (F.col("doc_no") == F.col("keep_no"))).alias("kept"),
            "digest",
            *DOCUMENT_KEY,
        )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add ``docs`` to the index and return the deduplicated rows, preserving all columns."""
    duplicates = index.add(docs).filter((F.col("group_size") > 1) | ~F.col("kept"))
    aggregations = F.max("kept").alias("kept"), F.min("kept").alias("is_untouched")
    verdicts = (
        duplicates.groupBy(DOCUMENT_KEY)
        .agg(*aggregations)
        .filter(~F.col("is_untouched"))
    )
    return filter_by_verdicts(docs, verdicts, prefilter=False)
