"""Jobs that build feature runs from snapshots and maintain per-user feature tables."""

import logging
from dataclasses import dataclass
from datetime import date
from typing import Literal, get_args

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ebbwatch.errors import ConfigurationError
from ebbwatch.functions.scores import total
from ebbwatch.operators.features import compute_first_week_features
from ebbwatch.plans.feature_table import FeatureTable
from ebbwatch.schemas import (
    EVENT_COLUMNS,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    TRAINING_FEATURES_SCHEMA,
    require_columns,
    build_schema,
)
from ebbwatch.sources.lake import EventLake, get_lake_schema
from ebbwatch.sources.runs import Run, RunFolders, open_runs
from ebbwatch.sources.sizing import tune_partitions_for_input
from ebbwatch.sources.tables import VersionedTable

log = logging.getLogger(__name__)

Mode = Literal["training", "scoring"]

_MERGED_SCHEMA = build_schema(
    build_schema(user_id=STRING, run_id=STRING, runs=ArrayType(STRING)),
    TRAINING_FEATURES_SCHEMA,
)


@dataclass(frozen=True)
class FeatureRun:
    """A written feature run (one row per user) and its event counts before and after cleaning."""

    run: Run
    events_read: int
    clean_events: int


def build_features(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    mode: Mode = "scoring",
    snapshot_id: str | None = None,
    with_categories: bool = False,
) -> FeatureRun:
    """Build features from a snapshot (the latest by default), adding labels in training mode.

    ``with_categories`` adds the country and device type of each user's earliest clean event.
    """
    if mode not in get_args(Mode):
        raise ConfigurationError(
            f"The mode must be one of {get_args(Mode)}, not {mode!r}"
        )
    snapshots = open_runs(spark, input_path)
    tune_partitions_for_input(spark, [snapshots.path_of(snapshot_id)])
    events = snapshots.read(
        build_schema(get_lake_schema(spark), event_time=TIMESTAMP_NTZ), snapshot_id
    )
    require_columns(
        snapshots.stored_columns(snapshot_id), EVENT_COLUMNS, "the snapshot"
    )

    observation = Observation()
    features = compute_first_week_features(
        events,
        labelled=mode == "training",
        counted=True,
        with_categories=with_categories,
    )
    features = features.observe(observation, total("clean_events").alias("events"))
    run = RunFolders(spark, output_path).write(
        features.drop("install_time", "clean_events")
    )
    result = FeatureRun(run, events.count(), observation.get["events"])
    log.info(
        "Read %d events, kept %d after cleaning, and wrote %d users to %s",
        result.events_read,
        result.clean_events,
        run.row_count,
        run.path,
    )
    return result


def merge_runs(spark: SparkSession, features_path: str, output_path: str) -> DataFrame:
    """Upsert all training runs into a table of each user's latest features and label.

    Each row tracks the runs its user appeared in, so merging is idempotent and order-independent,
    and users are retained after their source runs are deleted. Readers see the previous table
    version until the new one is fully written.
    """
    table = VersionedTable(spark, output_path, _MERGED_SCHEMA)
    incoming = open_runs(spark, features_path).read_all(TRAINING_FEATURES_SCHEMA)
    combined = table.read().unionByName(incoming.withColumn("runs", F.array("run_id")))
    merged = combined.groupBy("user_id").agg(
        F.max_by(F.struct(*incoming.columns), F.coalesce("run_id", F.lit(""))).alias(
            "newest"
        ),
        F.array_distinct(F.flatten(F.collect_list("runs"))).alias("runs"),
    )
    table.replace(merged.select("newest.*", "runs"))
    with_run_counts = table.read().withColumn("runs", F.size("runs").cast(LONG))
    return with_run_counts.withColumnRenamed("runs", "run_count")


def update_feature_table(
    spark: SparkSession,
    lake_path: str,
    table_path: str,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Merge a date range of lake partitions into the first-week feature table."""
    table = FeatureTable(spark, table_path)
    table.merge(EventLake(spark, lake_path).scan(first_date, last_date))
    return table.read()
