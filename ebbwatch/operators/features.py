"""Compute the 21 features that describe a user's first week.

====================================  ==============================================================
total_events_7d                       Event count
distinct_event_types_7d               Distinct event types
total_sessions_7d                     Distinct session ids
active_days_7d                        Calendar dates with an event; 192 hours can span nine dates
avg_events_per_session_7d             Events per session
events_per_active_day                 Events per active date
paying_user                           Share of events marked paying
time_to_first_session_min             Minutes from install to the *second* session; 0 without one
time_between_sessions_avg_min         Mean minutes between consecutive session starts
core_event_interaction_count_7d       Events of a core type
session_duration_mean_min             Mean session length; a single-event session lasts 0 minutes
session_duration_max_min              Maximum session length
session_duration_total_min            Sum of session lengths; overlaps count twice
notifications_enabled                 1 if the user allowed notifications
early_monetization                    1 if any event is marked paying
distinct_events_per_session           Mean number of distinct event types in a session
days_with_notifications               Calendar dates with a notification event
max_gap_days                          Maximum calendar days between consecutive session starts
event_density                         The same as events_per_active_day; stored models use both
core_event_ratio                      Share of events of a core type
monetization_latency                  time_to_first_session_min for paying users, else -1
====================================  ==============================================================
"""

from collections.abc import Sequence
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.scores import ratio_or_zero, total, sum_if
from ebbwatch.functions.times import (
    MICROS_PER_MINUTE,
    date_of,
    micros_between,
    minutes_between,
    is_on_or_before_day,
)
from ebbwatch.operators.cleaning import filter_valid_events
from ebbwatch.operators.labels import is_return
from ebbwatch.operators.skew import (
    UserLookup,
    UserStrategy,
    get_heavy_user_threshold,
    apply_per_user,
)
from ebbwatch.rules import DEFAULT_RULES, FeatureRules
from ebbwatch.schemas import CATEGORY_COLUMNS, EVENT_COLUMNS, FEATURES_SCHEMA


class _Grain(Enum):
    """Intermediate aggregation grains used to compute a user's features."""

    SESSION = auto()
    TYPE = auto()
    SESSION_AND_TYPE = auto()
    DATE = auto()
    AFTER_FIRST_WEEK = auto()


def compute_first_week_features(
    events: DataFrame,
    *,
    labelled: bool = False,
    counted: bool = False,
    with_categories: bool = False,
    installs: DataFrame | None = None,
    only: Column | None = None,
    partition_by: Sequence[str] = (),
    rules: FeatureRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean raw events and return one row per user with ``install_time`` and the 21 features.

    A column-pruned first pass computes each user's install time and row count. Ordinary users'
    events are then shuffled once for deduplication, labels and features. If the install times can
    be broadcast, only the required days are shuffled. Heavy users, if any, need a third pass.

    :param labelled: also return ``churn``; ``events`` must extend through the last label day.
    :param counted: also return the ``clean_events`` count, including events after the first week.
    :param with_categories: also return the ``country`` and ``device_type`` of the earliest event;
        ties are broken by the smallest values.
    :param installs: one ``install_time`` per user, overriding the time of their first clean event.
        Events before it are still included, and users without one are dropped.
    :param only: a filter on ``install_time``, applied before features are computed.
    :param partition_by: columns that split ``events`` into independently processed groups.
    """
    keys = [*partition_by, "user_id"]
    label_columns = ["churn"] if labelled else []
    count_columns = ["clean_events"] if counted else []
    category_columns = (
        [f"first_event.{name}" for name in CATEGORY_COLUMNS] if with_categories else []
    )

    first_start = F.min("event_time").alias("first_start")
    user_stats = (
        filter_valid_events(events)
        .groupBy(*keys)
        .agg(first_start, F.count("*").alias("row_count"))
    )
    if installs is None:
        user_stats = user_stats.withColumn("install_time", F.col("first_start"))
    else:
        user_stats = user_stats.join(installs.select(*keys, "install_time"), keys)
    selected_users = user_stats if only is None else user_stats.filter(only)
    install_lookup = UserLookup(
        selected_users, events=total("row_count"), busiest=F.max("row_count")
    )

    def compute_totals(raw_events: DataFrame, strategy: UserStrategy) -> DataFrame:
        user_columns = [*keys, "install_time", "first_start"]
        valid_events = filter_valid_events(raw_events).select(
            *partition_by, *EVENT_COLUMNS
        )
        valid_events = strategy.join(
            valid_events, install_lookup.joinable().select(*user_columns)
        )
        if not counted:
            valid_events = valid_events.filter(
                is_observed(rules) | (is_return(rules.label_days) & F.lit(labelled))
            )
        return _aggregate_user_totals(
            _aggregate_by_grain(
                strategy.gather(valid_events).distinct(), user_columns, rules
            ),
            user_columns,
            rules,
        )

    totals = apply_per_user(
        events, compute_totals, keys, _find_heavy_users_from_counts(install_lookup)
    ).filter(F.col("events") > 0)
    return totals.select(
        *keys,
        "install_time",
        *_feature_columns(),
        *category_columns,
        *label_columns,
        *count_columns,
    )


def is_observed(rules: FeatureRules = DEFAULT_RULES) -> Column:
    """Check whether an event precedes the end of the first week. Requires ``install_time``."""
    return is_on_or_before_day(
        F.col("install_time"), F.col("event_time"), rules.last_observed_day
    )


def _find_heavy_users_from_counts(install_lookup: UserLookup) -> set[str]:
    """Find heavy users from first-pass counts without a shuffle. No job runs if there are none."""
    threshold = get_heavy_user_threshold(
        install_lookup.users.sparkSession, install_lookup.metrics["events"]
    )
    if (install_lookup.metrics["busiest"] or 0) < threshold:
        return set()
    heavy_users = install_lookup.users.filter(F.col("row_count") >= threshold).select(
        "user_id"
    )
    return {user_id for (user_id,) in heavy_users.collect()}


def _aggregate_by_grain(
    clean_events: DataFrame, user_columns: Sequence[str], rules: FeatureRules
) -> DataFrame:
    """Aggregate each user's first week by session, event type, (session, event type) and date.

    Counting the resulting rows gives exact distinct counts without holding a user's values in
    memory. Grouping sets or multiple ``count_distinct`` calls would also work but add a shuffle,
    whereas ``explode`` preserves the partitioning by user.
    """

    def build_group_key(name: str, *key_grains: _Grain) -> Column:
        return F.when(_has_grain(*key_grains), F.col(name)).alias(name)

    after_first_week = _Grain.AFTER_FIRST_WEEK
    first_week_grains = F.lit(
        [grain.value for grain in _Grain if grain is not after_first_week]
    )
    grains = F.when(is_observed(rules), first_week_grains).otherwise(
        F.lit([after_first_week.value])
    )
    return (
        clean_events.withColumn("event_date", date_of("event_time"))
        .withColumn(
            "is_notification", F.col("event_type").isin(*rules.notification_events)
        )
        .withColumn("is_return", is_return(rules.label_days))
        .withColumn("facet", F.explode(grains))
        .groupBy(
            *user_columns,
            "facet",
            build_group_key("session_id", _Grain.SESSION, _Grain.SESSION_AND_TYPE),
            build_group_key("event_type", _Grain.TYPE, _Grain.SESSION_AND_TYPE),
            build_group_key("event_date", _Grain.DATE),
        )
        .agg(
            F.count("*").alias("events"),
            F.count_if("paying").alias("paying_events"),
            F.min("event_time").alias("start"),
            F.max("event_time").alias("end"),
            F.max("is_notification").alias("has_notification"),
            F.max("is_return").alias("has_return"),
            F.min(F.struct("event_time", *CATEGORY_COLUMNS)).alias("first_event"),
        )
    )


def _has_grain(*grains: _Grain) -> Column:
    return F.col("facet").isin([grain.value for grain in grains])


def _aggregate_user_totals(
    grain_stats: DataFrame, user_columns: Sequence[str], rules: FeatureRules
) -> DataFrame:
    """Roll grains up to one row per user. The aggregates are order-independent, so they merge across tasks."""
    event_type = F.col("event_type")
    start = F.col("start")
    is_session = _has_grain(_Grain.SESSION)
    is_type = _has_grain(_Grain.TYPE)
    is_date = _has_grain(_Grain.DATE)
    session_start = F.when(is_session, start)
    duration_micros = F.when(
        is_session, micros_between(start, F.col("end")).cast("double")
    )
    return grain_stats.groupBy(*user_columns).agg(
        sum_if(_has_grain(_Grain.SESSION, _Grain.AFTER_FIRST_WEEK), "events").alias(
            "clean_events"
        ),
        (~F.max("has_return")).cast("int").alias("churn"),
        F.min("first_event").alias("first_event"),
        sum_if(is_session, "events").alias("events"),
        sum_if(is_session, "paying_events").alias("paying_events"),
        sum_if(is_type & event_type.isin(*rules.core_events), "events").alias(
            "core_events"
        ),
        F.count_if(is_session).alias("sessions"),
        F.count_if(is_type).alias("types"),
        F.count_if(_has_grain(_Grain.SESSION_AND_TYPE)).alias("session_types"),
        F.max(event_type == rules.opt_in_event).alias("has_opted_in"),
        F.count_if(is_date).alias("dates"),
        F.count_if(is_date & F.col("has_notification")).alias("notification_dates"),
        F.count_if(session_start == F.col("first_start")).alias("install_sessions"),
        F.min(F.when(session_start > F.col("first_start"), start)).alias("next_start"),
        F.max(session_start).alias("last_start"),
        F.sum(duration_micros).alias("total_micros"),
        F.max(duration_micros).alias("longest_micros"),
        # The set size is bounded by the number of calendar dates, not the number of sessions.
        F.sort_array(F.collect_set(F.unix_date(date_of(session_start)))).alias(
            "start_dates"
        ),
    )


def _feature_columns() -> list[Column]:
    event_count = F.col("events")
    session_count = F.col("sessions")
    active_days = F.col("dates")
    first_start = F.col("first_start")
    has_paid = F.col("paying_events") > 0

    # Sessions tied for the earliest start count separately, so the second can start with the first.
    second_start = F.when(F.col("install_sessions") > 1, first_start).otherwise(
        F.col("next_start")
    )
    minutes_to_second_session = F.coalesce(
        minutes_between(F.col("install_time"), second_start), F.lit(0.0)
    )
    # Gaps between consecutive starts add up to the span from the first start to the last.
    mean_gap = ratio_or_zero(
        minutes_between(first_start, F.col("last_start")), session_count - 1
    )
    date_gaps = F.transform(
        "start_dates", lambda day, index: day - F.get("start_dates", index - 1)
    )
    total_minutes = F.col("total_micros") / MICROS_PER_MINUTE

    feature_exprs = {
        "total_events_7d": event_count,
        "distinct_event_types_7d": F.col("types"),
        "total_sessions_7d": session_count,
        "active_days_7d": active_days,
        "avg_events_per_session_7d": event_count / session_count,
        "events_per_active_day": event_count / active_days,
        "paying_user": F.col("paying_events") / event_count,
        "time_to_first_session_min": minutes_to_second_session,
        "time_between_sessions_avg_min": mean_gap,
        "core_event_interaction_count_7d": F.col("core_events"),
        "session_duration_mean_min": total_minutes / session_count,
        "session_duration_max_min": F.col("longest_micros") / MICROS_PER_MINUTE,
        "session_duration_total_min": total_minutes,
        "notifications_enabled": F.col("has_opted_in"),
        "early_monetization": has_paid,
        "distinct_events_per_session": F.col("session_types") / session_count,
        "days_with_notifications": F.col("notification_dates"),
        "max_gap_days": F.coalesce(F.array_max(date_gaps), F.lit(0)),
        "event_density": event_count / active_days,
        "core_event_ratio": F.col("core_events") / event_count,
        "monetization_latency": F.when(has_paid, minutes_to_second_session).otherwise(
            -1.0
        ),
    }
    return [
        feature_exprs[field.name].cast(field.dataType).alias(field.name)
        for field in FEATURES_SCHEMA
    ]
