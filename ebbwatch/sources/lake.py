"""The event lake: Parquet files partitioned by arrival date (``d=YYYY-MM-DD``)."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from ebbwatch.errors import ConfigurationError, NotFoundError, UnreadableDataError
from ebbwatch.functions.times import dates_between, to_utc_time
from ebbwatch.operators.cleaning import conform_events
from ebbwatch.schemas import (
    BOOLEAN,
    LAKE_EVENTS_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    require_columns,
    build_schema,
)
from ebbwatch.session import create_dataframe, union_all
from ebbwatch.sources.folders import Folder
from ebbwatch.sources.parquet_files import ParquetFiles
from ebbwatch.sources.sizing import tune_partitions_for_input

log = logging.getLogger(__name__)

# Spark config for lake schema overrides as DDL, e.g. "event_time timestamp_ntz, paying boolean".
LAKE_COLUMNS_KEY = "spark.ebbwatch.lakeColumns"

_PARTITION_PATTERN = re.compile(r"d=(\d{4}-\d{2}-\d{2})", re.ASCII)


def get_lake_schema(spark: SparkSession) -> StructType:
    """Return the lake schema with any type overrides or extra columns from the Spark config."""
    overrides_ddl = spark.conf.get(LAKE_COLUMNS_KEY, None)
    return (
        build_schema(LAKE_EVENTS_SCHEMA, StructType.fromDDL(overrides_ddl))
        if overrides_ddl
        else LAKE_EVENTS_SCHEMA
    )


@dataclass(frozen=True)
class LakeScanErrors:
    """Missing partitions and unreadable files skipped by a tolerant scan of a date range."""

    missing_dates: tuple[date, ...] = ()
    unreadable_files: tuple[str, ...] = ()


class EventLake:
    """Reads date ranges from a lake, or from an unpartitioned Parquet table with a ``d`` column."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, path)
        self.schema = get_lake_schema(spark)

    def scan(
        self,
        first: date | None = None,
        last: date | None = None,
        columns: Sequence[str] | None = None,
        tolerant: bool = False,
    ) -> DataFrame:
        """Read events that arrived from ``first`` to ``last`` inclusive. Both bounds are optional.

        Partitions outside the range are pruned before file listing. Missing partitions and files
        without a ``.parquet`` extension are skipped. Column types may vary between the files of a
        partition. A corrupt file fails the scan unless ``tolerant`` is set, in which case it is
        logged and skipped entirely.
        """
        if tolerant:
            return self.scan_around_faults(first, last, columns)[0]
        files = self._files(first, last)
        if files is None:
            return self._as_declared([], first, last, columns)
        if read_schema := (
            files.common_layout() if files.is_partitioned else self.schema
        ):
            return self._as_declared([files.read(read_schema)], first, last, columns)
        valid_dfs, corrupt_files = files.read_intact()
        if corrupt_files:
            raise UnreadableDataError(
                f"These lake files are damaged: {', '.join(corrupt_files)}"
            )
        return self._as_declared(valid_dfs, first, last, columns)

    def scan_around_faults(
        self,
        first: date | None,
        last: date | None,
        columns: Sequence[str] | None = None,
    ) -> tuple[DataFrame, LakeScanErrors]:
        """Read the valid files in a date range and report missing partitions and corrupt files.

        Detecting corruption takes one pass over the files. Unpartitioned tables never report
        missing dates.
        """
        files = self._files(first, last)
        missing_dates = ()
        valid_dfs, corrupt_files = files.read_intact() if files else ([], [])
        if partitions := self._partitions():
            expected_dates = dates_between(
                first or min(partitions), last or max(partitions)
            )
            missing_dates = tuple(
                day for day in expected_dates if day not in partitions
            )
        for day in missing_dates:
            log.warning("The lake has no partition for %s", day)
        for path in corrupt_files:
            log.warning("The lake file %s cannot be read", path)
        return self._as_declared(valid_dfs, first, last, columns), LakeScanErrors(
            missing_dates, tuple(corrupt_files)
        )

    def find_faults(self, first: date, last: date) -> LakeScanErrors:
        """Return the dates with no partition and the files that cannot be fully read."""
        return self.scan_around_faults(first, last)[1]

    def _files(self, first: date | None, last: date | None) -> ParquetFiles | None:
        partitions = self._partitions()
        paths = (
            _filter_partition_paths(partitions, first, last)
            if partitions
            else [self.root.path]
        )
        tune_partitions_for_input(self.spark, paths)
        if not partitions:
            return ParquetFiles(self.spark, paths, self.schema)
        return (
            ParquetFiles(self.spark, paths, self.schema, self.root.path)
            if paths
            else None
        )

    def _as_declared(
        self,
        dfs: Sequence[DataFrame],
        first: date | None,
        last: date | None,
        columns: Sequence[str] | None,
    ) -> DataFrame:
        columns = columns or self.schema.names
        require_columns(self.schema.names, columns, "the lake")
        events = union_all(
            _cast_to_schema(df, self.schema)
            for df in dfs or [create_dataframe(self.spark, [], self.schema)]
        )
        if first:
            events = events.filter(F.col("d") >= F.lit(first))
        if last:
            events = events.filter(F.col("d") <= F.lit(last))
        return events.select(*columns)

    def _partitions(self) -> dict[date, str]:
        if not self.root.exists():
            raise NotFoundError(f"No event lake at {self.root.path}")
        matches = filter(None, map(_PARTITION_PATTERN.fullmatch, self.root.names()))
        return {
            date.fromisoformat(match[1]): (self.root / match[0]).path
            for match in matches
        }


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to ``schema``, normalizing timestamps to UTC regardless of session time zone."""
    casts = {}
    for field in df.schema:
        column = F.col(field.name)
        target_type = schema[field.name].dataType
        if field.dataType == target_type:
            continue
        if target_type == TIMESTAMP_NTZ or field.dataType == TimestampType():
            column = to_utc_time(column, field.dataType)
        elif target_type == BOOLEAN:
            column = F.lower(column.cast(STRING)) == "true"
        casts[field.name] = column.try_cast(target_type)
    return df.withColumns(casts)


def _filter_partition_paths(
    partitions: dict[date, str], first: date | None, last: date | None
) -> list[str]:
    return [
        path
        for day, path in partitions.items()
        if (first or date.min) <= day <= (last or date.max)
    ]


def append_to_lake(events: DataFrame, path: str) -> None:
    """Append events to their date partitions. Rebalancing splits skewed dates across tasks."""
    events.hint("rebalance", "d").write.mode("append").partitionBy("d").parquet(path)


def read_deliveries(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read and union Parquet deliveries, conforming their columns, column order and types."""
    if not paths:
        raise ConfigurationError("No deliveries were named")
    return union_all(conform_events(spark.read.parquet(path)) for path in paths)
