"""Compute install times and churn labels."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.times import date_of, is_in_day_range
from ebbwatch.operators.cleaning import filter_valid_events
from ebbwatch.rules import DEFAULT_RULES, DayRange
from ebbwatch.schemas import CATEGORY_COLUMNS


def period_of(timestamp: Column, period_days: int) -> Column:
    """Return the index of the fixed-length calendar period that contains the timestamp."""
    return F.floor(F.unix_date(date_of(timestamp)) / period_days)


def build_user_timelines(events: DataFrame, period_days: int) -> DataFrame:
    """Return one row per user with ``install_time``, ``first_event`` and a ``landmarks`` array.

    ``landmarks`` holds the user's first and last event time in each calendar period. A window at
    least one period long cannot fall strictly between those two times, so it contains an event if
    and only if it contains a landmark. Activity in windows relative to the install time can thus be
    checked without joining or shuffling the events. The array size is bounded by the number of
    periods, even for heavy users.

    ``first_event`` holds the earliest event's categories; ties are broken by the smallest values.
    """
    period_bounds = (
        filter_valid_events(events)
        .groupBy("user_id", period_of(F.col("event_time"), period_days).alias("period"))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.min(F.struct("event_time", *CATEGORY_COLUMNS)).alias("first_event"),
        )
    )
    return period_bounds.groupBy("user_id").agg(
        F.min("first_time").alias("install_time"),
        F.min("first_event").alias("first_event"),
        F.flatten(F.collect_list(F.array("first_time", "last_time"))).alias(
            "landmarks"
        ),
    )


def is_active_on(days: DayRange) -> Column:
    """Check whether a timeline has an event within ``days``, which must span at least one period."""
    return F.exists(
        "landmarks",
        lambda event_time: is_in_day_range(F.col("install_time"), event_time, days),
    )


def is_settled(
    run_date: date, label_days: DayRange = DEFAULT_RULES.label_days
) -> Column:
    """Check whether the label window has closed by the run date, so the label is usable for training."""
    return F.datediff(F.lit(run_date), date_of("install_time")) > label_days.last


def compute_churn_labels(
    events: DataFrame, run_date: date, label_days: DayRange = DEFAULT_RULES.label_days
) -> DataFrame:
    """Set ``churn`` to 1 for users inactive in the label window, and flag whether the label is final."""
    return build_user_timelines(events, label_days.length).select(
        "user_id",
        "install_time",
        (~is_active_on(label_days)).cast("int").alias("churn"),
        is_settled(run_date, label_days).alias("is_settled"),
    )


def is_return(label_days: DayRange) -> Column:
    """Check whether an event is in the label window, ruling out churn. Requires ``install_time``."""
    return is_in_day_range(F.col("install_time"), F.col("event_time"), label_days)
