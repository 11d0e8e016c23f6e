"""Helpers for document keys, materialising intermediate tables, and keep/drop filtering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.operators.bloom import BloomFilter
from ebbwatch.session import new_workspace_path

# Non-null composite key that identifies and orders documents even if ids are missing or reused.
DOCUMENT_KEY = ["doc_no", "text_hash"]
DOCUMENT_KEY_SCHEMA = "doc_no long, text_hash int"

_NULL_ID_SENTINEL = 2**63 - 1
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` and ``text``, replacing null text with an empty string."""
    return docs.select(*_document_key(), text_or_empty().alias("text"))


def to_doc_id(doc_no: Column | str = "doc_no") -> Column:
    """Convert a ``doc_no`` back to its document id, mapping the sentinel to null."""
    return F.nullif(doc_no, F.lit(_NULL_ID_SENTINEL))


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared workspace, where it survives executor loss, and read it back.

    The upstream shuffle files are never read again, so Spark is told to clean them up immediately.
    A job's peak disk usage is then that of its largest step rather than the sum of all steps.
    """
    spark = df.sparkSession
    path = new_workspace_path(spark, name)
    cleanup_was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "false"
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.parquet(path)
    finally:
        if cleanup_was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")
    return spark.read.schema(df.schema).parquet(path)


def filter_by_verdicts(
    docs: DataFrame, verdicts: DataFrame, prefilter: bool = True
) -> DataFrame:
    """Filter ``docs`` by ``verdicts`` (``DOCUMENT_KEY``, ``kept``), preserving all columns.

    Documents without a verdict pass through unchanged. The rest are retained only if at least one
    of their verdicts is ``kept``, and are deduplicated by key, with duplicates combined map-side.
    With ``prefilter``, a Bloom filter lets most documents without a verdict bypass the joins.
    """
    verdicts = materialise(
        verdicts.groupBy(DOCUMENT_KEY).agg(F.max("kept").alias("kept")), "verdicts"
    )
    # Materialise separately so Spark can broadcast a small table instead of shuffling text.
    kept_keys = materialise(verdicts.filter("kept"), "kept-documents")

    def apply_verdicts(df: DataFrame) -> DataFrame:
        keyed_docs = df.select(*_document_key(), F.struct("*").alias("document"))
        unmatched_docs = keyed_docs.join(verdicts, DOCUMENT_KEY, "left_anti")
        kept_docs = keyed_docs.join(kept_keys, DOCUMENT_KEY, "left_semi")
        return unmatched_docs.union(kept_docs.dropDuplicates(DOCUMENT_KEY)).select(
            "document.*"
        )

    if not prefilter:
        return apply_verdicts(docs)
    may_have_verdict = BloomFilter(verdicts, "doc_no").might_contain(_document_key()[0])
    return docs.filter(~may_have_verdict).union(
        apply_verdicts(docs.filter(may_have_verdict))
    )


def _document_key() -> tuple[Column, Column]:
    doc_no = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    return doc_no.alias("doc_no"), F.hash(text_or_empty()).alias("text_hash")
