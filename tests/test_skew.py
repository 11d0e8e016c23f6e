"""Tests for detecting heavy users and distributing their rows across tasks."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.operators import bloom
from ebbwatch.operators.skew import (
    HEAVY_USER_MIN_ROWS,
    UserLookup,
    find_heavy_users,
    apply_per_user,
)
from tests.support import get_physical_plan, settings_of

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Yield skewed events: a third are identical, and a tenth of the rest have a null user_id."""
    row_id = F.col("id")
    is_heavy = row_id % 3 == 0
    user_id = F.when(is_heavy, "heavy").when(
        row_id % 10 > 0, (row_id % 1000).cast("string")
    )
    with settings_of(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.range(NUM_ROWS, numPartitions=48).select(
            user_id.alias("user_id"),
            F.when(is_heavy, 0).otherwise(row_id).alias("event_time"),
        )


def count_rows_per_task(df: DataFrame) -> list[int]:
    partition_ids = df.select(F.spark_partition_id().alias("task"), "*").toArrow()[
        "task"
    ]
    return [entry["counts"] for entry in partition_ids.value_counts().to_pylist()]


def test_heavy_user_must_meet_share_and_row_count_thresholds(spark, skewed):
    assert find_heavy_users(skewed) == {}
    with settings_of(spark, {HEAVY_USER_MIN_ROWS: "10"}):
        assert find_heavy_users(skewed) == {"heavy": pytest.approx(1 / 3)}


@pytest.mark.usefixtures("as_if_huge")
def test_annotate_keeps_heavy_user_distributed_across_partitions(skewed):
    annotated_df = apply_per_user(
        skewed, lambda df, users: users.annotate(df, size=F.count("*"))
    )

    assert max(count_rows_per_task(annotated_df)) < NUM_ROWS / 6
    assert annotated_df.count() == skewed.dropna().count()
    assert annotated_df.filter("user_id = 'heavy'").first().size == NUM_ROWS / 3


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_large_lookup_salts_heavy_user_without_dropping_rows(skewed, how):
    joined_df = UserLookup(skewed.select("user_id").distinct()).join(skewed, how)

    assert "Broadcast" not in get_physical_plan(joined_df)
    assert max(count_rows_per_task(joined_df)) < NUM_ROWS / 4
    assert joined_df.exceptAll(skewed).isEmpty()
    assert joined_df.count() == skewed.dropna().count()


def test_small_lookup_uses_broadcast_join(skewed):
    lookup = UserLookup(
        skewed.select("user_id").dropna().distinct(), last=F.max("user_id")
    )

    assert (lookup.row_count, lookup.metrics["last"]) == (901, "heavy")
    assert "BroadcastHashJoin" in get_physical_plan(lookup.join(skewed))


@pytest.mark.usefixtures("as_if_huge")
def test_large_lookup_filters_most_unmatched_rows_before_shuffle(skewed):
    cohort_df = skewed.filter(F.col("user_id").endswith("7"))
    lookup = UserLookup.of_users_in(cohort_df)
    cohort_row_count = cohort_df.count()

    joined_df = lookup.join(skewed, "left_semi")

    assert (
        cohort_row_count
        == joined_df.count()
        <= lookup.narrow(skewed).count()
        < 1.15 * cohort_row_count
    )
    pre_shuffle_plan = re.split(r"\n\(\d+\) Exchange", get_physical_plan(joined_df))[0]
    assert "xxhash64" in pre_shuffle_plan and "salt" not in get_physical_plan(joined_df)


@pytest.mark.parametrize("keys", [0, 1, 5000])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, keys
):
    def count_matches(num_values: int) -> int:
        might_contain = bloom.BloomFilter(spark.range(keys), "id").might_contain
        return (
            spark.range(num_values)
            .filter(might_contain(F.col("id").cast("int")))
            .count()
        )

    assert keys <= count_matches(keys + 10_000) < keys + 150
    monkeypatch.setattr(bloom, "MAX_WORDS", 2)
    assert count_matches(keys) == keys
