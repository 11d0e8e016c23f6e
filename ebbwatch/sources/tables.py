"""Versioned tables, stored as a numbered sequence of ordinary Spark writes.

Each version is either a full snapshot or an appended delta, so the cost of a write is proportional
to the size of the change. Readers scan the latest snapshot and all later deltas, or the compacted
versions that supersede them. Concurrent writers are not supported.
"""

import math
import re
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.operators.bloom import BloomFilter
from ebbwatch.operators.skew import UserLookup
from ebbwatch.schemas import STRING, build_schema
from ebbwatch.session import create_dataframe
from ebbwatch.sources.folders import Folder, writer_without_success_marker
from ebbwatch.sources.sizing import tune_partitions_for_input

# The random suffix gives each retry of an interrupted write its own directory.
_VERSION_PATTERN = re.compile(
    r"version=(\d+)_(whole|added|since\d+)_([0-9A-Za-z-]*)_[0-9a-f]+", re.ASCII
)

# Maximum number of version directories opened when reading a compacted table.
MAX_LIVE_VERSIONS = 12

# Writer options for tables that grow with event volume.
COMPRESSION_OPTIONS = {"compression": "zstd"}

_LATE_FRACTION = 0.1
_BUNDLE_ROWS = 50_000


class Version(NamedTuple):
    """A version covering commits ``first`` to ``number``, with a custom label such as a date."""

    first: int
    number: int
    label: str
    path: str


def version_number() -> Column:
    """Extract the version number from a row of :meth:`VersionedTable.scan`."""
    return F.split_part("version", F.lit("_"), F.lit(1)).cast("bigint")


def version_label() -> Column:
    """Extract the version label from a row of :meth:`VersionedTable.scan`."""
    return F.split_part("version", F.lit("_"), F.lit(3))


def count_rows_by_partition(df: DataFrame, partition_col: str) -> Counter:
    """Return the row count for each value of the partition column."""
    return Counter(dict(df.groupBy(partition_col).count().collect()))


def repartition_for_write(
    df: DataFrame, partition_col: str, row_counts: Counter, cluster_hash: Column
) -> DataFrame:
    """Repartition so each task holds few table partitions, and a bounded ``bundle`` of each.

    Rows with the same ``cluster_hash`` share a bundle, so similar rows compress well. Aggregating
    by partition, bundle and additional keys needs no further shuffle, nor does writing the result.
    """
    bundle_counts = {
        value: math.ceil(n / _BUNDLE_ROWS)
        for value, n in row_counts.items()
        if n > _BUNDLE_ROWS
    }
    num_bundles = F.lit(1)
    if bundle_counts:
        bundle_count_map = F.map_from_arrays(
            F.lit(list(bundle_counts)), F.lit(list(bundle_counts.values()))
        )
        num_bundles = F.coalesce(bundle_count_map[F.col(partition_col)], num_bundles)
    return df.withColumn("bundle", F.pmod(cluster_hash, num_bundles)).repartition(
        partition_col, "bundle"
    )


class VersionedTable:
    """A table that commits each append or overwrite atomically as a new version.

    Writes with an explicit version number, such as a streaming batch ID, are idempotent: a write
    at or below the latest committed number is a no-op, and ``before`` lets a retry read the same
    table state as the original attempt.

    When an append finds ``compact_every`` live versions, it first compacts the newest ones into a
    single version that keeps only the latest label. An older version is included only once they
    span as many commits as it does, so most of the table is rarely rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        compact_every: int | None = MAX_LIVE_VERSIONS,
    ):
        self.spark = spark
        self.root = Folder(spark, path)
        self.schema = schema
        self.partition_by = partition_by
        self.file_format = file_format
        self.options = options or {}
        self.compact_every = compact_every

    def versions(self, before: int | None = None) -> list[Version]:
        """Return the committed versions that make up the table, newest first."""
        return list(self._live_versions(before))

    def next_number(self) -> int:
        """Return the next available version number."""
        return next((version.number + 1 for version in self._live_versions()), 0)

    def has_reached(self, version_num: int) -> bool:
        """Return whether this version or a later one has been committed."""
        return version_num < self.next_number()

    def scan(self, before: int | None = None) -> DataFrame:
        """Return the rows of all live versions, including the ``version`` column."""
        return self._scan(self.versions(before))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given version."""
        return self._rows_of(self.versions(before))

    def read_beside(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Read only the partitions whose values occur in ``df``, pruning all others.

        The table must be partitioned by a single non-null column.
        """
        (partition_col,) = self.partition_by
        versions = self.versions(before)
        partitions = df.select(partition_col).distinct().collect() if versions else []
        return self._rows_of(versions).filter(
            F.col(partition_col).isin([row[0] for row in partitions])
        )

    def written_in(self, version_num: int) -> DataFrame:
        """Return the rows written in the given version."""
        matching = (
            version for version in self._listed() if version.number == version_num
        )
        committed = sorted(
            filter(self._is_finished, matching), key=lambda version: version.first
        )
        return self._scan(committed[-1:]).select(*self.schema.names)

    def append(
        self, df: DataFrame, version_num: int | None = None, label: str = ""
    ) -> None:
        """Append rows atomically."""
        if (version_num := self._unwritten(version_num)) is not None:
            self._compact()
            self._write(df, "added", version_num, label)

    def append_unseen(
        self,
        df: DataFrame,
        key: Sequence[str],
        version_num: int,
        cluster_hash: Column | None = None,
    ) -> None:
        """Deduplicate ``df`` by ``key`` and append the rows whose key is not yet in the table.

        Duplicates are merged by taking the minimum of each non-key column. The table must be
        partitioned by a single column derived from the key. Only partitions present in ``df`` are
        read, regardless of how much history is stored.

        One shuffle deduplicates within ``df`` and against the table, and lays out the files. See
        :func:`repartition_for_write` for ``cluster_hash``, which must also be derived from the key.
        """
        if self.has_reached(version_num):
            return
        (partition_col,) = self.partition_by
        value_cols = [
            name for name in self.schema.names if name not in (partition_col, *key)
        ]
        combined_df = df.select(
            partition_col, *key, *value_cols, F.lit(True).alias("is_unseen")
        )
        row_counts = count_rows_by_partition(df, partition_col)
        if versions := self.versions():
            # Size for the stored data: even a small batch may be compared with entire partitions.
            tune_partitions_for_input(
                df.sparkSession, [version.path for version in versions]
            )
            existing_df, existing_counts = self._possible_repeats(df, key, row_counts)
            existing_df = existing_df.select(
                partition_col, *key, F.lit(False).alias("is_unseen")
            )
            combined_df = combined_df.unionByName(existing_df, allowMissingColumns=True)
            row_counts = row_counts + existing_counts
        new_df = (
            repartition_for_write(
                combined_df,
                partition_col,
                row_counts,
                F.xxhash64(*key) if cluster_hash is None else cluster_hash,
            )
            .groupBy(partition_col, "bundle", *key)
            .agg(*(F.min(name).alias(name) for name in [*value_cols, "is_unseen"]))
            .filter("is_unseen")
        )
        self.append(new_df, version_num)

    def replace(
        self, df: DataFrame, version_num: int | None = None, label: str = ""
    ) -> None:
        """Overwrite the table with ``df``. Readers see the previous state until the commit."""
        if (version_num := self._unwritten(version_num)) is not None:
            self._write(df, "whole", version_num, label)

    def _possible_repeats(
        self, df: DataFrame, key: Sequence[str], row_counts: Counter
    ) -> tuple[DataFrame, Counter]:
        """Return stored rows that may match a key in ``df``, and row counts of unfiltered partitions.

        A few late rows can touch most historical partitions, so partitions that receive only a
        small share of the incoming rows are prefiltered with a Bloom filter of those rows' keys.
        """
        (partition_col,) = self.partition_by
        existing_df = self.read().filter(F.col(partition_col).isin(list(row_counts)))
        partitions_by_size = sorted(row_counts, key=row_counts.get)
        max_late_rows = _LATE_FRACTION * row_counts.total()
        running_totals = [
            n
            for n in accumulate(map(row_counts.get, partitions_by_size))
            if n <= max_late_rows
        ]
        is_unfiltered = F.col(partition_col).isin(
            partitions_by_size[len(running_totals) :]
        )
        unfiltered_counts = count_rows_by_partition(
            existing_df.filter(is_unfiltered), partition_col
        )
        if not running_totals:
            return existing_df, unfiltered_counts
        key_hash = F.xxhash64(*key)
        bloom_filter = BloomFilter(
            df.filter(~is_unfiltered).select(key_hash.alias("key")),
            "key",
            running_totals[-1],
        )
        # explode() stops Catalyst from recomputing the hash for every bit the Bloom filter tests.
        hashed_df = existing_df.withColumn("digest", F.explode(F.array(key_hash)))
        return (
            hashed_df.filter(
                is_unfiltered | bloom_filter.might_contain(F.col("digest"))
            ),
            unfiltered_counts,
        )

    def _unwritten(self, version_num: int | None) -> int | None:
        """Return the version number to write, or None if the table has already reached it."""
        next_num = self.next_number()
        if version_num is None:
            return next_num
        return version_num if version_num >= next_num else None

    def _listed(self) -> Iterator[Version]:
        """Yield all versions, committed or not, newest first; compactions precede their inputs."""
        for match in filter(
            None, map(_VERSION_PATTERN.fullmatch, reversed(self.root.names()))
        ):
            version_num, kind, label = match.groups()
            first_num = {"whole": "0", "added": version_num}.get(
                kind, kind.removeprefix("since")
            )
            yield Version(
                int(first_num), int(version_num), label, (self.root / match[0]).path
            )

    def _live_versions(self, before: int | None = None) -> Iterator[Version]:
        """Yield live versions, skipping superseded ones without a file system call."""
        for version in self._listed():
            if (before is None or version.number < before) and self._is_finished(
                version
            ):
                before = version.first
                yield version

    def _is_finished(self, version: Version) -> bool:
        return Folder(self.spark, version.path).is_finished()

    def _compact(self) -> None:
        if self.compact_every is None or len(live_versions := self.versions()) < max(
            self.compact_every, 2
        ):
            return
        latest = live_versions[0]
        to_compact = live_versions[:2]
        for older in live_versions[2:]:
            if older.number - older.first > latest.number - to_compact[-1].first:
                break
            to_compact.append(older)
        compacted_df = self._rows_of(to_compact).hint("rebalance", *self.partition_by)
        self._write(
            compacted_df, f"since{to_compact[-1].first}", latest.number, latest.label
        )

    def _rows_of(self, versions: Sequence[Version]) -> DataFrame:
        return self._scan(versions).select(*self.schema.names)

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        schema = build_schema(self.schema, version=STRING)
        if not versions:
            return create_dataframe(self.spark, [], schema)
        reader = self.spark.read.format(self.file_format).schema(schema)
        reader = reader.options(basePath=self.root.path, **self.options)
        return reader.load([version.path for version in versions])

    def _write(self, df: DataFrame, kind: str, version_num: int, label: str) -> None:
        folder_name = (
            f"version={version_num:010d}_{kind}_{label}_{uuid.uuid4().hex[:8]}"
        )
        if not _VERSION_PATTERN.fullmatch(folder_name):
            raise ValueError(
                f"A label may hold only letters, digits and hyphens: {label!r}"
            )
        folder = self.root / folder_name
        writer = writer_without_success_marker(df.select(*self.schema.names)).format(
            self.file_format
        )
        writer.options(**self.options).partitionBy(*self.partition_by).save(folder.path)
        folder.mark_finished()


class KeyedTable(VersionedTable):
    """A versioned table with one row per key, taken from the latest version containing that key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        compact_every: int = MAX_LIVE_VERSIONS,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(
            spark, path, schema, partition_by=partition_by, compact_every=compact_every
        )
        self.key = list(key)

    def read_for(self, users: UserLookup) -> DataFrame:
        """Read the latest rows for ``users``, filtering before the shuffle. May include other users."""
        return self._newest(users.narrow(self.scan()))

    def upsert(
        self, df: DataFrame, version_num: int | None = None, label: str = ""
    ) -> None:
        """Insert or replace rows by key. Keys must be unique within ``df``."""
        self.append(df, version_num, label)

    def _rows_of(self, versions: Sequence[Version]) -> DataFrame:
        if len(versions) > 1:
            return self._newest(self._scan(versions))
        return super()._rows_of(versions)

    def _newest(self, df: DataFrame) -> DataFrame:
        recency_window = Window.partitionBy(*self.key).orderBy(version_number().desc())
        ranked_df = df.withColumn("recency", F.row_number().over(recency_window))
        return ranked_df.filter(F.col("recency") == 1).select(*self.schema.names)
