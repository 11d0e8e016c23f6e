"""Predefined queries that run each corpus operator on a directory of Parquet tables.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages``. Each query processes
a full table and summarises large outputs as counts and hashes that are easy to compare across runs.
Queries that can be expressed in SQL are accompanied by an equivalent DuckDB statement.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm.bpe import decode, encode
from ebbwatch.llm.decontamination import flag_contaminated
from ebbwatch.llm.exact_dedup import DigestIndex
from ebbwatch.llm.jaccard import cluster_near_duplicates
from ebbwatch.llm.language import fit_language_model, identify_language
from ebbwatch.llm.pii import find_pii, fit_detector
from ebbwatch.llm.pii_candidates import KINDS
from ebbwatch.llm.pii_examples import generate_synthetic_examples
from ebbwatch.llm.quality import fit_quality_model, score_quality
from ebbwatch.llm.substring_dedup import (
    SubstringDedupSettings,
    remove_duplicate_substrings,
)
from ebbwatch.llm.tokenizer import Tokenizer
from ebbwatch.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from ebbwatch.schemas import STRING, build_schema
from ebbwatch.session import new_workspace_path, create_dataframe

# The (host, path, verdict) rules applied by ``url_verdicts``.
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split. Null ids are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, then hash the token ids and the decoded bytes."""
    tokenizer = Tokenizer.load()
    return encode(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(decode("ids", tokenizer), 256).alias("decoded_sha256"),
    )


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item and report the closest match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


NEAR_COPY_COMPONENTS_SQL = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, least(len(words), 1)) + 1),
        lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM words),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS overlap
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * overlap >= 80 * (a.n_shingles + b.n_shingles - overlap)),
reachable (doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reachable.doc_id, links.other_id
    FROM reachable JOIN links ON links.doc_id = reachable.other_id)
SELECT doc_id, n_shingles,
    (SELECT min(other_id) FROM reachable WHERE reachable.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    clustered = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clustered.select("doc_id", "n_shingles", "component_id", "n_links")


EXACT_COPIES_SQL = r"""
WITH digests AS (
    SELECT doc_id,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = min(doc_id) OVER equal AS kept, text_sha256
FROM digests WINDOW equal AS (PARTITION BY text_sha256)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all documents to a new digest index and report the one kept per duplicate group."""
    index = DigestIndex(spark, new_workspace_path(spark, "digest-index"))
    return index.add(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def predict_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the training split's labels and score every document."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(docs, fit_quality_model(docs, labels.filter(~is_held_out())))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language classifier on the training split and predict every document's language."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_language(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def deduplicate_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of each duplicated 200-byte substring, including the first."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"),
        SubstringDedupSettings(keep_first=False),
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def detect_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, count and hash the base spans, and list all spans."""

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def format_spans(spans: Column) -> Column:
        by_kind = F.concat(*(filter_by_kind(spans, kind) for kind in KINDS))
        parts = F.transform(
            by_kind, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    detector = fit_detector(generate_synthetic_examples(spark))
    base_spans = F.filter("spans", lambda span: span["is_base"])
    return find_pii(read_table(spark, data_dir, "documents"), detector).select(
        "doc_id",
        *(
            F.size(filter_by_kind(base_spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in KINDS
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


URL_VERDICTS_SQL = f"""
WITH rules (rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
located AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM located LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the longest matching rule in ``URL_RULES`` to each page, allowing unmatched pages."""
    rules = create_dataframe(
        spark, URL_RULES, build_schema(host=STRING, path=STRING, verdict=STRING)
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)
