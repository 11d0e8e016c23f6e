"""Aggregate events into sessions by user and session id, with no inactivity timeout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.times import date_of, minutes_between
from ebbwatch.operators.cleaning import filter_valid_events
from ebbwatch.operators.ordering import running_max, running_min, row_count
from ebbwatch.operators.skew import UserStrategy, apply_per_user
from ebbwatch.schemas import EVENT_COLUMNS

SESSION_KEY = ("user_id", "session_id")


def to_event_spans(clean_events: DataFrame) -> DataFrame:
    """Convert clean events to single-event spans that :func:`span_merge_aggregates` can merge."""
    return clean_events.select(
        *SESSION_KEY,
        "event_type",
        F.col("event_time").alias("session_start"),
        F.col("event_time").alias("session_end"),
        F.lit(1).cast("bigint").alias("event_count"),
    )


def span_merge_aggregates() -> list[Column]:
    """Return aggregate expressions that merge spans. The spans must not share any events."""
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("event_count").alias("event_count"),
    ]


def aggregate_spans_by_type(spans: DataFrame) -> DataFrame:
    """Merge spans into one row per session and event type."""
    return spans.groupBy(*SESSION_KEY, "event_type").agg(*span_merge_aggregates())


def aggregate_spans_by_session(spans_by_type: DataFrame) -> DataFrame:
    """Roll up the output of :func:`aggregate_spans_by_type` to one row per session."""
    sessions = spans_by_type.groupBy(*SESSION_KEY).agg(
        *span_merge_aggregates(),
        F.count("*").alias("distinct_event_types"),
        F.min(F.struct("session_start", "event_type")).alias("opening"),
    )
    return sessions.select(
        *SESSION_KEY,
        "session_start",
        "session_end",
        minutes_between(F.col("session_start"), F.col("session_end")).alias(
            "duration_min"
        ),
        "event_count",
        "distinct_event_types",
        F.col("opening.event_type").alias("first_event_type"),
    )


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Clean raw events and return each session's time span, event and type counts, and first event type.

    If several events tie for the earliest time, the smallest event type is reported.
    """

    def aggregate_sessions(raw_events: DataFrame, strategy: UserStrategy) -> DataFrame:
        clean_events = strategy.gather(
            filter_valid_events(raw_events).select(*EVENT_COLUMNS)
        ).distinct()
        return aggregate_spans_by_session(
            aggregate_spans_by_type(to_event_spans(clean_events))
        )

    return apply_per_user(events, aggregate_sessions)


def sequence_sessions(events: DataFrame) -> DataFrame:
    """Number each user's sessions by start time, then id, and compute the gap since the previous start.

    All sessions tied for the earliest start are install sessions. Session 2 is always the first
    return, even if it is also an install session.
    """

    def compute_running_aggregates(
        raw_events: DataFrame, strategy: UserStrategy
    ) -> DataFrame:
        session_starts = (
            filter_valid_events(raw_events)
            .groupBy(*SESSION_KEY)
            .agg(F.min("event_time").alias("session_start"))
        )
        return strategy.running(
            session_starts,
            ["session_start", "session_id"],
            sessions=row_count(),
            earliest=running_min("session_start"),
            latest=running_max("session_start"),
        )

    start = F.col("session_start")
    previous_start = F.col("latest_before")
    return apply_per_user(events, compute_running_aggregates).select(
        *SESSION_KEY,
        (F.col("sessions_before") + 1).alias("session_no"),
        start,
        (start == F.col("earliest_overall")).alias("is_install_session"),
        (F.col("sessions_before") == 1).alias("is_first_return"),
        previous_start.alias("previous_start"),
        minutes_between(previous_start, start).alias("gap_min"),
        F.datediff(date_of(start), date_of(previous_start)).alias("gap_days"),
    )
