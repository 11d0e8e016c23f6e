"""Jobs that copy a cohort's raw events from the lake into a snapshot."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import SparkSession

from ebbwatch.errors import EmptyInputError
from ebbwatch.operators.cohorts import (
    select_cohort_events,
    horizon_events,
    horizons,
    merged_horizons,
    scan_bounds,
    select_scoring_cohort,
    select_training_cohort,
)
from ebbwatch.operators.selection import sample_deterministically
from ebbwatch.operators.skew import UserLookup
from ebbwatch.plans.registry import register_new_users
from ebbwatch.rules import LOOKBACK_DAYS, SCORING_COHORT_AGE_DAYS
from ebbwatch.schemas import EVENT_COLUMNS, require_columns
from ebbwatch.sources.folders import Folder
from ebbwatch.sources.lake import EventLake, LakeScanErrors
from ebbwatch.sources.registry import InstallRegistry
from ebbwatch.sources.runs import Run, RunFolders

log = logging.getLogger(__name__)

_REQUIRED_COLUMNS = ("user_id", "event_time")


@dataclass(frozen=True)
class Snapshot:
    """A written snapshot, its cohort size, and any partitions or files the scan skipped."""

    run: Run
    cohort_users: int
    faults: LakeScanErrors = LakeScanErrors()


def snapshot_training_events(
    spark: SparkSession,
    lake_path: str,
    registry_path: str,
    output_path: str,
    run_date: date,
    columns: Sequence[str] = EVENT_COLUMNS,
    merge_repeats: bool = False,
) -> Snapshot:
    """Snapshot events from days 0 to 90 for users who installed 91 to 121 days before ``run_date``.

    The scan runs from the cohort's first install date to 90 days after its last. Four months of
    partitions are rarely error-free, so missing dates and unreadable files are reported and skipped.

    By default, an event is written once per matching registry row. With ``merge_repeats`` it is
    written only once, which yields the same features without fan-out from duplicate registry rows.
    """
    require_columns(columns, _REQUIRED_COLUMNS, "the column list")
    entries = select_training_cohort(
        InstallRegistry(spark, registry_path).read(), run_date
    )
    user_horizons = merged_horizons(entries) if merge_repeats else horizons(entries)
    cohort = UserLookup(user_horizons, **scan_bounds())
    if not cohort.row_count:
        raise EmptyInputError(f"The training cohort of {run_date} is empty")

    first_date = cohort.metrics["first"]
    last_date = cohort.metrics["last"]
    events, scan_errors = EventLake(spark, lake_path).scan_around_faults(
        first_date, last_date, columns
    )
    run = RunFolders(spark, output_path).write(
        horizon_events(events, cohort),
        if_empty=f"The scan from {first_date} to {last_date} found no events of the training cohort",
    )
    cohort_size = cohort.users.select("user_id").distinct().count()
    log.info(
        "Wrote %d events of a cohort of %d users to %s",
        run.row_count,
        cohort_size,
        run.path,
    )
    return Snapshot(run, cohort_size, scan_errors)


def snapshot_scoring_events(
    spark: SparkSession,
    lake_path: str,
    registry_path: str,
    output_path: str,
    run_date: date,
    columns: Sequence[str] = EVENT_COLUMNS,
    lookback_days: int = LOOKBACK_DAYS,
    cohort_age: int = SCORING_COHORT_AGE_DAYS,
) -> Snapshot:
    """Register new users, then snapshot the scoring cohort's recent events.

    An unreadable file fails the job: skipping it would permanently record incorrect install times.
    """
    require_columns(columns, _REQUIRED_COLUMNS, "the column list")
    first_date = run_date - timedelta(days=lookback_days)
    events = EventLake(spark, lake_path).scan(first_date, columns=columns)
    if events.isEmpty():
        raise EmptyInputError(f"The scan from {first_date} found no events")

    register_new_users(events, registry_path, run_date)
    registry = InstallRegistry(spark, registry_path).read()
    cohort = UserLookup(select_scoring_cohort(registry, run_date, cohort_age))
    if not cohort.row_count:
        raise EmptyInputError(f"The scoring cohort of {run_date} is empty")

    run = RunFolders(spark, output_path).write(select_cohort_events(events, cohort))
    log.info(
        "Wrote %d events of %d cohort users to %s",
        run.row_count,
        cohort.row_count,
        run.path,
    )
    return Snapshot(run, cohort.row_count)


def check_lake(
    spark: SparkSession, lake_path: str, first_date: date, last_date: date
) -> LakeScanErrors:
    """Report the lake's missing partitions and unreadable files within a date range."""
    return EventLake(spark, lake_path).find_faults(first_date, last_date)


def write_event_sample(
    spark: SparkSession, lake_path: str, output_path: str, size: int = 100
) -> None:
    """Write a small, deterministic sample of raw events as Parquet. The output path must be new."""
    Folder(spark, output_path).require_new()
    sample_deterministically(EventLake(spark, lake_path).scan(), size).write.parquet(
        output_path
    )
