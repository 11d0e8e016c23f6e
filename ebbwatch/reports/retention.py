"""Retention and churn reports from raw events. Churn rates only count users with a final label."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.scores import total
from ebbwatch.functions.times import date_of, day_number, start_of_week
from ebbwatch.operators.cleaning import filter_valid_events
from ebbwatch.operators.features import is_observed
from ebbwatch.operators.labels import (
    compute_churn_labels,
    is_active_on,
    is_settled,
    build_user_timelines,
)
from ebbwatch.operators.skew import UserLookup
from ebbwatch.rules import (
    DEFAULT_RULES,
    NOTIFICATION_ALLOWED,
    NOTIFICATION_OPENED,
    NOTIFICATION_RECEIVED,
    DayRange,
)
from ebbwatch.schemas import CATEGORY_COLUMNS, INT, STRING, build_schema
from ebbwatch.session import create_dataframe

_LABEL_DAYS = DEFAULT_RULES.label_days
_OVERALL_SEGMENT = "all"

ALTERNATIVE_WINDOWS = tuple(
    DayRange(first, last) for first in (8, 14, 30, 45) for last in (60, 90)
)


def compute_retention_curves(
    events: DataFrame, last_day: int = _LABEL_DAYS.last
) -> DataFrame:
    """Compute the fraction of each install-date cohort that is active on each day since install."""
    install_time = F.col("install_time")
    day_no = F.col("day_no")
    active_days = F.transform(
        "landmarks", lambda event_time: day_number(install_time, event_time).cast("int")
    )
    # Every user is active on day 0, so the maximum daily count equals the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("install_date"))
    return (
        build_user_timelines(events, period_days=1)
        .withColumn("day_no", F.explode(F.array_distinct(active_days)))
        .filter(day_no <= last_day)
        .groupBy(date_of(install_time).alias("install_date"), day_no)
        .agg(F.count("*").alias("active_users"))
        .select(
            "install_date", day_no, cohort_users.alias("cohort_users"), "active_users"
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def compute_churn_by_segment(events: DataFrame, run_date: date) -> DataFrame:
    """Compute churn overall, by country and by device type, segmenting on a user's first event."""

    def build_segment(dimension: str, value: Column) -> Column:
        return F.struct(F.lit(dimension).alias("dimension"), value.alias("segment"))

    segments = F.array(
        *(build_segment(name, F.col("first_event")[name]) for name in CATEGORY_COLUMNS),
        build_segment(_OVERALL_SEGMENT, F.lit(_OVERALL_SEGMENT)),
    )
    timelines = build_user_timelines(events, _LABEL_DAYS.length).filter(
        is_settled(run_date)
    )
    segment_labels = timelines.withColumn(
        "churn", (~is_active_on(_LABEL_DAYS)).cast("int")
    ).select(F.inline(segments), "churn")
    # The null label is not counted, but guarantees an overall row even if there are no users.
    placeholder = create_dataframe(
        events.sparkSession,
        [(_OVERALL_SEGMENT, _OVERALL_SEGMENT, None)],
        build_schema(dimension=STRING, segment=STRING, churn=INT),
    )
    return (
        segment_labels.union(placeholder)
        .groupBy("dimension", "segment")
        .agg(
            F.count("churn").alias("user_count"),
            total("churn").alias("churned_users"),
            F.avg("churn").alias("churn_rate"),
        )
    )


def compute_churn_lift_by_event_type(events: DataFrame, run_date: date) -> DataFrame:
    """Compare churn rates of users with and without each event type in their first week."""
    labels = (
        compute_churn_labels(events, run_date).filter("is_settled").drop("is_settled")
    )
    user_lookup = UserLookup(labels, churned=total("churn"))
    total_users = F.lit(user_lookup.row_count)
    total_churned = F.lit(user_lookup.metrics["churned"])

    first_week_events = filter_valid_events(user_lookup.join(events)).filter(
        is_observed()
    )
    counts = (
        first_week_events.select("user_id", "event_type", "churn")
        .distinct()
        .groupBy("event_type")
        .agg(F.count("*").alias("user_count"), F.sum("churn").alias("churned_users"))
    )
    user_count = F.col("user_count")
    churned = F.col("churned_users")
    return counts.withColumns(
        {
            "churn_rate_with": churned / user_count,
            "churn_rate_without": F.try_divide(
                total_churned - churned, total_users - user_count
            ),
            "lift": F.try_divide(
                churned / user_count, F.try_divide(total_churned, total_users)
            ),
        }
    )


def compute_notification_funnel(events: DataFrame) -> DataFrame:
    """Compute the first-week notification funnel (allow, then receive, then open) by install week."""
    event_time = F.col("event_time")
    event_type = F.col("event_type")
    user_lookup = UserLookup(
        filter_valid_events(events)
        .groupBy("user_id")
        .agg(
            F.min(event_time).alias("install_time"),
            F.min(F.when(event_type == NOTIFICATION_ALLOWED, event_time)).alias(
                "allowed_time"
            ),
        )
    )
    notification_events = events.filter(
        event_type.isin(
            NOTIFICATION_ALLOWED, NOTIFICATION_RECEIVED, NOTIFICATION_OPENED
        )
    )
    funnel_steps = (
        filter_valid_events(user_lookup.join(notification_events))
        .filter(is_observed() & (event_time >= F.col("allowed_time")))
        .groupBy("user_id", "install_time")
        .agg(
            F.min(F.when(event_type == NOTIFICATION_RECEIVED, event_time)).alias(
                "first_received"
            ),
            F.max(F.when(event_type == NOTIFICATION_OPENED, event_time)).alias(
                "last_opened"
            ),
        )
    )
    install_week = start_of_week("install_time").alias("install_week")
    install_counts = user_lookup.users.groupBy(install_week).agg(
        F.count("*").alias("installed_users")
    )
    funnel_counts = funnel_steps.groupBy(install_week).agg(
        F.count("*").alias("allowed_users"),
        F.count("first_received").alias("received_users"),
        F.count_if(F.col("last_opened") >= F.col("first_received")).alias(
            "opened_users"
        ),
    )
    return install_counts.join(funnel_counts, "install_week", "left").fillna(0)


def compare_label_windows(
    events: DataFrame, run_date: date, windows: Sequence[DayRange] = ALTERNATIVE_WINDOWS
) -> DataFrame:
    """Compute the churn rate and number of changed labels for each alternative label window."""
    min_window_days = min(window.length for window in (*windows, _LABEL_DAYS))
    timelines = build_user_timelines(events, min_window_days).filter(
        is_settled(run_date)
    )
    activity = timelines.select(
        is_active_on(_LABEL_DAYS).alias("usually"),
        F.array(*map(is_active_on, windows)).alias("alternatively"),
    )

    def summarise_window(window: DayRange, is_active: Column) -> Column:
        return F.struct(
            F.lit(window.first).alias("first_day"),
            F.lit(window.last).alias("last_day"),
            F.count("*").alias("user_count"),
            F.count_if(~is_active).alias("churned_users"),
            F.try_divide(F.count_if(~is_active), F.count("*")).alias("churn_rate"),
            F.count_if(is_active != F.col("usually")).alias("changed_users"),
        )

    summaries = (
        summarise_window(window, F.get("alternatively", i))
        for i, window in enumerate(windows)
    )
    return activity.agg(F.array(*summaries).alias("outcomes")).select(
        F.inline("outcomes")
    )
