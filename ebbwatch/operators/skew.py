"""Data skew handling for per-user operations.

Placeholder ids and bots can account for a third of the events in a lake. These hot keys, or *heavy*
users, are detected by a count that reads only the id column. Their rows are neither shuffled to a
single task nor dropped: a different physical plan produces the same results as for other users.
"""

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ebbwatch.functions.scores import total
from ebbwatch.operators.bloom import BloomFilter
from ebbwatch.operators.ordering import (
    RunningAggregate,
    running_in_ranges,
    running_in_task,
)
from ebbwatch.session import checkpoint_with_metrics, get_shuffle_partitions, union_all

# Spark session config keys and their defaults.
HEAVY_USER_MIN_ROWS = "spark.ebbwatch.heavyUserMinRows"
_DEFAULT_HEAVY_USER_MIN_ROWS = 100_000
BROADCAST_MAX_BYTES = "spark.ebbwatch.broadcastMaxBytes"
_DEFAULT_BROADCAST_MAX_BYTES = 64 * 2**20

# Estimated size of a broadcast row excluding its id: a few fixed-width columns and the hash entry.
_ROW_OVERHEAD_BYTES = 96


def get_heavy_user_threshold(spark: SparkSession, total_rows: int = 0) -> int:
    """Return the minimum row count for a heavy user in a table of ``total_rows`` rows."""
    min_rows = int(
        spark.conf.get(HEAVY_USER_MIN_ROWS, str(_DEFAULT_HEAVY_USER_MIN_ROWS))
    )
    return max(min_rows, total_rows // (2 * get_shuffle_partitions(spark)) + 1)


def find_heavy_users(events: DataFrame) -> dict[str, float]:
    """Return a mapping from each heavy user's id to their share of all rows.

    A heavy user fills over half of an average shuffle partition, so the result has at most twice as
    many entries as there are shuffle partitions, regardless of input size.
    """
    spark = events.sparkSession
    observation = Observation()
    top_users = (
        events.groupBy("user_id")
        .count()
        .observe(observation, F.sum("count").alias("rows"))
        .filter(
            F.col("user_id").isNotNull()
            & (F.col("count") >= get_heavy_user_threshold(spark))
        )
        .orderBy(F.desc("count"))
        .take(2 * get_shuffle_partitions(spark))
    )
    if not top_users:
        return {}
    total_rows = observation.get["rows"]
    threshold = get_heavy_user_threshold(spark, total_rows)
    return {
        user_id: row_count / total_rows
        for user_id, row_count in top_users
        if row_count >= threshold
    }


@dataclass(frozen=True)
class OrdinaryUserStrategy:
    """Strategy for users whose rows fit in one task. Downstream steps reuse a single shuffle by user."""

    keys: Sequence[str]

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition rows for a chain of aggregations whose grouping keys all include the user."""
        return rows.repartition(*self.keys)

    def annotate(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add per-user aggregates to each row."""
        user_window = Window.partitionBy(*self.keys)
        return rows.withColumns(
            {name: expr.over(user_window) for name, expr in aggregates.items()}
        )

    def join(self, rows: DataFrame, users: DataFrame) -> DataFrame:
        """Inner-join a table that has one row per user."""
        return rows.join(users, list(self.keys))

    def running(
        self, rows: DataFrame, order: Sequence[str], **measures: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates over each user's rows in the given order."""
        return running_in_task(rows, self.keys, order, **measures)


@dataclass(frozen=True)
class HeavyUserStrategy:
    """Counterpart of :class:`OrdinaryUserStrategy` for users whose rows must stay distributed.

    Each aggregation combines rows map-side before shuffling on its own finer-grained key. Per-user
    values are joined back with a broadcast whose size is bounded by the number of heavy users.
    """

    keys: Sequence[str]
    user_ids: Sequence[str]

    def gather(self, rows: DataFrame) -> DataFrame:
        return rows

    def annotate(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        return self.join(rows, rows.groupBy(*self.keys).agg(*agg_exprs))

    def join(self, rows: DataFrame, users: DataFrame) -> DataFrame:
        heavy_users = users.filter(F.col("user_id").isin(*self.user_ids))
        return rows.join(F.broadcast(heavy_users), list(self.keys))

    def running(
        self, rows: DataFrame, order: Sequence[str], **measures: RunningAggregate
    ) -> DataFrame:
        return running_in_ranges(rows, self.keys, order, **measures)


UserStrategy = OrdinaryUserStrategy | HeavyUserStrategy


def apply_per_user(
    events: DataFrame,
    transform: Callable[[DataFrame, UserStrategy], DataFrame],
    keys: Sequence[str] = ("user_id",),
    heavy_user_ids: Collection[str] | None = None,
) -> DataFrame:
    """Apply ``transform`` separately to ordinary and heavy users' events, and union the results.

    The transform must treat users independently. ``keys`` may include columns besides ``user_id``
    to process each user once per combination of their values. Rows with a null ``user_id`` are
    dropped. If ``heavy_user_ids`` is omitted, heavy users are detected with a pass over the ids.
    """
    heavy_user_ids = sorted(
        find_heavy_users(events) if heavy_user_ids is None else heavy_user_ids
    )
    if not heavy_user_ids:
        return transform(
            events.filter(F.col("user_id").isNotNull()), OrdinaryUserStrategy(keys)
        )
    is_heavy = F.col("user_id").isin(heavy_user_ids)
    return union_all(
        [
            transform(events.filter(~is_heavy), OrdinaryUserStrategy(keys)),
            transform(events.filter(is_heavy), HeavyUserStrategy(keys, heavy_user_ids)),
        ]
    )


class UserLookup:
    """A lookup table of user ids and a few fixed-width columns, for joining to events.

    The table is checkpointed and its size is estimated in the same pass. A small table is
    broadcast. Otherwise a Bloom filter drops other users' events before the join's shuffle, and
    heavy users' events are salted across multiple tasks.

    ``metrics`` are additional aggregates to compute over the table in the same pass.
    """

    def __init__(self, users: DataFrame, **metrics: Column):
        estimated_bytes = total(F.octet_length("user_id") + _ROW_OVERHEAD_BYTES)
        self.users, self.metrics = checkpoint_with_metrics(
            users, rows=F.count("*"), bytes=estimated_bytes, **metrics
        )
        self.row_count = self.metrics["rows"]
        broadcast_threshold = users.sparkSession.conf.get(
            BROADCAST_MAX_BYTES, str(_DEFAULT_BROADCAST_MAX_BYTES)
        )
        self._is_small = self.metrics["bytes"] <= int(broadcast_threshold)

    @classmethod
    def of_users_in(cls, rows: DataFrame) -> Self:
        """Build a lookup from the distinct non-null user ids in ``rows``."""
        return cls(rows.select("user_id").dropna().distinct())

    def joinable(self) -> DataFrame:
        """Return the table, with a broadcast hint if it is small enough."""
        return F.broadcast(self.users) if self._is_small else self.users

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Filter rows to the lookup's users without a shuffle. Bloom filter false positives may remain."""
        if self._is_small:
            return rows.join(
                F.broadcast(self.users.select("user_id")), "user_id", "left_semi"
            )
        user_id = F.col("user_id")
        return rows.filter(
            user_id.isNotNull() & self._bloom_filter.might_contain(user_id)
        )

    @cached_property
    def _bloom_filter(self) -> BloomFilter:
        return BloomFilter(self.users, "user_id", self.row_count)

    def join(self, events: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``events`` to the table on ``user_id``; ``how`` is "inner" or "left_semi"."""
        if self._is_small:
            return events.join(F.broadcast(self.users), "user_id", how)

        events = self.narrow(events)
        heavy_user_shares = find_heavy_users(events)
        if not heavy_user_shares:
            return events.join(self.users, "user_id", how)

        num_salts = _salt_count(
            heavy_user_shares, get_shuffle_partitions(events.sparkSession)
        )
        # Hashing the input partition id spreads even duplicate rows, and is stable across task retries.
        salt = F.pmod(F.hash("event_time", F.spark_partition_id()), num_salts)
        salted_users = self.users.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return (
            events.withColumn("salt", salt)
            .join(salted_users, ["user_id", "salt"], how)
            .drop("salt")
        )


def _salt_count(heavy_user_shares: dict[str, float], num_partitions: int) -> Column:
    """Return the salt bucket count per user, capping heavy users' buckets at a quarter of an average partition."""
    salt_counts = F.map_from_arrays(
        F.lit(list(heavy_user_shares)),
        F.lit(
            [
                math.ceil(4 * num_partitions * share)
                for share in heavy_user_shares.values()
            ]
        ),
    )
    user_id = F.col("user_id")
    return F.when(
        user_id.isin(list(heavy_user_shares)), salt_counts[user_id]
    ).otherwise(1)
