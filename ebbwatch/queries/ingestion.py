"""Queries that snapshot and sample raw events."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.plans.ingestion import (
    Snapshot,
    snapshot_scoring_events,
    snapshot_training_events,
    write_event_sample,
)
from ebbwatch.queries.common_sql import PARSED_CTES, build_statement
from ebbwatch.queries.dataset import RUN_DATE, Dataset
from ebbwatch.queries.registry import UPDATED_REGISTRY_CTES
from ebbwatch.schemas import HORIZON_EVENTS_SCHEMA, SNAPSHOT_EVENTS_SCHEMA
from ebbwatch.session import new_workspace_path
from ebbwatch.sources.lake import EventLake


def build_training_snapshot(
    data: Dataset, output_path: str, merge_repeats: bool = False
) -> Snapshot:
    """Run the training ingestion on a dataset."""
    paths = data.lake_path, data.export_registry(), output_path
    return snapshot_training_events(
        data.spark, *paths, RUN_DATE, merge_repeats=merge_repeats
    )


def build_scoring_snapshot(data: Dataset, output_path: str) -> Snapshot:
    """Run the daily scoring ingestion on a dataset."""
    paths = data.lake_path, data.export_registry(), output_path
    return snapshot_scoring_events(data.spark, *paths, RUN_DATE)


def ingest_training_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw events from days 0 to 90 for users who installed 91 to 121 days ago."""
    snapshot = build_training_snapshot(
        Dataset(spark, data_dir), new_workspace_path(spark, "training-events")
    )
    return spark.read.schema(HORIZON_EVENTS_SCHEMA).parquet(snapshot.run.path)


TRAINING_SNAPSHOT_CTES = f"""
{PARSED_CTES},
cohort AS (
    SELECT * FROM install_registry
    WHERE DATE '2025-06-30' - estimated_install_time::DATE BETWEEN 91 AND 121
),
snapshot_rows AS (
    SELECT parsed.* EXCLUDE (d), estimated_install_time,
        date_diff('microsecond', estimated_install_time, event_time) // 86400000000
            AS days_after_install
    FROM parsed JOIN cohort USING (user_id)
    WHERE d >= (SELECT min(estimated_install_time)::DATE FROM cohort)
        AND d <= (SELECT max(estimated_install_time)::DATE + 90 FROM cohort)
        AND event_time >= estimated_install_time
        AND event_time < estimated_install_time + INTERVAL 91 DAY
)
"""
INGEST_TRAINING_EVENTS_SQL = build_statement(
    TRAINING_SNAPSHOT_CTES, "SELECT * FROM snapshot_rows"
)


def ingest_scoring_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the registry, then ingest recent raw events for users who installed eight days ago."""
    snapshot = build_scoring_snapshot(
        Dataset(spark, data_dir), new_workspace_path(spark, "scoring-events")
    )
    return spark.read.schema(SNAPSHOT_EVENTS_SCHEMA).parquet(snapshot.run.path)


SCORING_SNAPSHOT_CTES = f"""
{UPDATED_REGISTRY_CTES},
snapshot_rows AS (
    SELECT * EXCLUDE (d) FROM lookback WHERE user_id IN (
        SELECT user_id FROM topped_up WHERE estimated_install_time::DATE = DATE '2025-06-30' - 8)
)
"""
INGEST_SCORING_EVENTS_SQL = build_statement(
    SCORING_SNAPSHOT_CTES, "SELECT * FROM snapshot_rows"
)


def sample_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic sample of 100 raw events to Parquet and read it back."""
    sample_path = new_workspace_path(spark, "sample")
    write_event_sample(spark, Dataset(spark, data_dir).lake_path, sample_path)
    return EventLake(spark, sample_path).scan()
