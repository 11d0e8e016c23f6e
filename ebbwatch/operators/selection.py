"""Per-user deduplication and deterministic sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def get_latest_per_user(df: DataFrame) -> DataFrame:
    """Return the row with the highest ``run_id`` for each user.

    Overlapping runs share users, so without deduplication a user could leak between the training
    and test sets. Each task keeps only its latest row per user before the shuffle.
    """
    recency_rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("run_id"))
    )
    return (
        df.withColumn("recency", recency_rank)
        .filter(F.col("recency") == 1)
        .drop("recency")
    )


def sample_deterministically(
    df: DataFrame, sample_size: int = 100, seed: int = 42
) -> DataFrame:
    """Sample the rows with the smallest content hashes, independent of row order and file layout."""
    return df.orderBy(F.xxhash64(F.lit(seed), *df.columns), *df.columns).limit(
        sample_size
    )
