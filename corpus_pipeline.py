"""From raw documents to token ids: filter by quality, deduplicate, decontaminate and encode.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages but the last only filter rows, preserving their columns and values. Null texts are treated as
empty and null ids sort last. Duplicate rows get the same result from the quality filter, and either
deduplication stage collapses them to one row. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm.bpe import decode, encode
from ebbwatch.llm.decontamination import drop_contaminated
from ebbwatch.llm.documents import materialise
from ebbwatch.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from ebbwatch.llm.jaccard import drop_near_duplicates
from ebbwatch.llm.quality import drop_low_quality, fit_quality_model
from ebbwatch.llm.queries import is_held_out, read_table
from ebbwatch.llm.tokenizer import Tokenizer
from ebbwatch.session import build_session, new_workspace_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``labels``. No-op without labels."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_low_quality(docs, fit_quality_model(docs, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id."""
    return drop_exact_duplicates(
        docs, DigestIndex(spark, new_workspace_path(spark, "digest-index"))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per cluster. Texts without words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a ``benchmark`` item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count and the SHA-256 digest of the decoded ids."""
    tokenizer = Tokenizer.load()
    # Materialise first: encoding and decoding in one task would each need a Python worker, and
    # idle workers stay alive.
    return materialise(encode(docs, tokenizer), "token-ids").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2(decode("ids", tokenizer), 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
