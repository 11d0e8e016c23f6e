"""Estimate install registry entries from raw events.

The app emits no install event, so a user's install time is estimated as their earliest parseable
event time. Events are not cleaned first, because any activity is evidence of an install.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.operators.cleaning import parse_event_time


def estimate_installs(events: DataFrame) -> DataFrame:
    """Return one registry row per user, with a null install time if no event time can be parsed."""
    return (
        parse_event_time(events.filter(F.col("user_id").isNotNull()))
        .groupBy("user_id")
        .agg(F.min("event_time").alias("estimated_install_time"))
    )


def find_new_registrations(
    events: DataFrame, registry: DataFrame, first_seen_on: Column
) -> DataFrame:
    """Return the registry rows added by one or more insert-only incremental loads, with ``added_on``.

    ``first_seen_on`` is the date of the first load that reads an event. A user is inserted by the
    first load they appear in, with their earliest event time in that load. Late-arriving events
    never update an entry, so any number of loads can be computed in one pass over the events.
    """
    loaded_events = events.withColumn("added_on", first_seen_on).dropna(
        subset=["user_id", "added_on"]
    )
    estimates_by_load = (
        parse_event_time(loaded_events)
        .groupBy("user_id", "added_on")
        .agg(F.min("event_time").alias("estimated_install_time"))
    )
    first_estimates = estimates_by_load.groupBy("user_id").agg(
        F.min_by("estimated_install_time", "added_on").alias("estimated_install_time"),
        F.min("added_on").alias("added_on"),
    )
    return first_estimates.join(
        registry.select("user_id").distinct(), "user_id", "left_anti"
    )


def first_covering_run_date(run_dates: Sequence[date], lookback_days: int) -> Column:
    """Return the first run date whose lookback window includes partition ``d``, or null."""
    first_run_by_partition = {
        run_date - timedelta(days=days_back): run_date
        for run_date in sorted(run_dates, reverse=True)
        for days_back in range(lookback_days + 1)
    }
    return F.map_from_arrays(
        F.lit(list(first_run_by_partition)),
        F.lit(list(first_run_by_partition.values())),
    )[F.col("d")]


def get_registered_installs(registry: DataFrame) -> DataFrame:
    """Return each user's earliest registered ``install_time``, omitting users without one."""
    return (
        registry.filter(F.col("estimated_install_time").isNotNull())
        .groupBy("user_id")
        .agg(F.min("estimated_install_time").alias("install_time"))
    )
