"""Helpers for building small test corpora. All text in these tests is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.session import create_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc_no text_hash digest kept score spans size label count key document".split()
)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with extra columns that expose column name collisions in operators."""
    df = create_dataframe(spark, rows, StructType.fromDDL(schema)).coalesce(3)
    extra_columns = {
        name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_columns)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows)


def make_random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def replace_words(
    text: str, positions: Iterable[int], replacement: str = "changed"
) -> str:
    words = text.split()
    for position in positions:
        words[position] = replacement
    return " ".join(words)


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted nulls first to match ``collect_sorted_rows``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


# Null and empty texts, a null id, a duplicate row, an id with two texts, and a very long text.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (None, make_random_text(9004, 60)),
    (9005, make_random_text(9005, 60)),
    (9005, make_random_text(9005, 60)),
    (9006, make_random_text(9006, 60)),
    (9006, make_random_text(9007, 60)),
    (9008, make_random_text(9008, 45_000)),
    (-9009, "\x00 𝒳 ﬁ\u00a0İ 漢字 😀"),
]
