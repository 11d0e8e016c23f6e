"""Jobs that build and incrementally update the install registry."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ebbwatch.errors import UnreadableDataError
from ebbwatch.functions.times import dates_between
from ebbwatch.operators.installs import (
    estimate_installs,
    first_covering_run_date,
    find_new_registrations,
)
from ebbwatch.rules import LOOKBACK_DAYS
from ebbwatch.session import checkpoint_with_metrics
from ebbwatch.sources.lake import EventLake
from ebbwatch.sources.registry import InstallRegistry

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RegistryBuildResult:
    """Counts of events read and users found by a registry build."""

    event_count: int
    user_count: int


def build_registry(
    spark: SparkSession, lake_path: str, registry_path: str
) -> RegistryBuildResult:
    """Build the install registry from the full event history."""
    events = EventLake(spark, lake_path).scan(columns=["user_id", "event_time"])
    observation = Observation()
    entries = estimate_installs(events).observe(
        observation, F.count("*").alias("users")
    )
    InstallRegistry(spark, registry_path).replace(entries)
    # The row count comes from Parquet footers, so this does not scan the event data.
    result = RegistryBuildResult(events.count(), observation.get["users"])
    log.info("Read %d events and found %d users", result.event_count, result.user_count)
    return result


def copy_registry(spark: SparkSession, source_path: str, registry_path: str) -> None:
    """Overwrite a registry with the contents of a CSV file or another registry.

    If any source timestamp cannot be parsed, the import fails and the registry is left unchanged.
    """
    entries = InstallRegistry(spark, source_path).read()
    try:
        # IDs may contain newlines, so CSVs are not splittable and file count sets read parallelism.
        InstallRegistry(spark, registry_path).replace(entries.hint("rebalance"))
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise UnreadableDataError(
            error.getMessageParameters()["errorMessage"]
        ) from error


def top_up_registry(
    spark: SparkSession,
    lake_path: str,
    registry_path: str,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> int:
    """Register new users from all partitions since the start of the lookback window.

    Existing entries never change, so the update is idempotent. Returns the number of users added.
    """
    events = EventLake(spark, lake_path).scan(
        first=run_date - timedelta(days=lookback_days)
    )
    return register_new_users(events, registry_path, run_date)


def register_new_users(events: DataFrame, registry_path: str, run_date: date) -> int:
    """Add unregistered users from ``events`` to the registry and return the number added."""
    registry = InstallRegistry(events.sparkSession, registry_path)
    return _append_by_date(
        registry, find_new_registrations(events, registry.read(), F.lit(run_date))
    )


def catch_up_registry(
    spark: SparkSession,
    lake_path: str,
    registry_path: str,
    first_date: date,
    last_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> int:
    """Backfill missed daily registry updates, each using only the partitions available on its date.

    The lake is scanned once for all dates, and the registry is written one date at a time.
    Completed dates are skipped, so an interrupted backfill is safe to rerun. Returns the number of
    users added.
    """
    registry = InstallRegistry(spark, registry_path)
    pending_dates = sorted(
        set(dates_between(first_date, last_date)) - registry.top_up_dates()
    )
    if not pending_dates:
        return 0
    lake = EventLake(spark, lake_path)
    events = lake.scan(
        pending_dates[0] - timedelta(days=lookback_days), pending_dates[-1]
    )
    first_seen_on = first_covering_run_date(pending_dates, lookback_days)
    return _append_by_date(
        registry, find_new_registrations(events, registry.read(), first_seen_on)
    )


def _append_by_date(registry: InstallRegistry, registrations: DataFrame) -> int:
    entries, metrics = checkpoint_with_metrics(
        registrations, users=F.count("*"), dates=F.collect_set("added_on")
    )
    for run_date in sorted(metrics["dates"]):
        registry.add(entries.filter(F.col("added_on") == run_date), run_date)
    log.info("Registered %d new users", metrics["users"])
    return metrics["users"]
