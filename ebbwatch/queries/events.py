"""Queries for event cleaning, session aggregation and event lake data quality."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import cleaning
from ebbwatch.operators.sessions import sequence_sessions, summarise_sessions
from ebbwatch.plans.artifacts import save_user_sketches
from ebbwatch.queries.common_sql import (
    CLEAN_CTES,
    IS_VALID,
    NORMALISED_COLUMNS,
    PARSED_CTES,
    build_statement,
)
from ebbwatch.queries.dataset import Dataset
from ebbwatch.reports.activity import estimate_rolling_active_users
from ebbwatch.reports.quality import (
    count_cleaning_stages,
    measure_shortfall,
    profile_partitions,
)
from ebbwatch.session import new_workspace_path


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid events, normalised and deduplicated."""
    return cleaning.clean_events(Dataset(spark, data_dir).events())


CLEAN_EVENTS_SQL = build_statement(CLEAN_CTES, "SELECT * FROM clean")


def cleaning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and users at each cleaning stage, from raw events to the first-week filter."""
    return count_cleaning_stages(Dataset(spark, data_dir).events())


CLEANING_STAGE_COUNTS_SQL = build_statement(
    CLEAN_CTES,
    f"""
    complete AS (
        SELECT {NORMALISED_COLUMNS} FROM parsed
        WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND event_type IS NOT NULL
            AND session_id IS NOT NULL
    ),
    deduplicated AS (SELECT DISTINCT * FROM complete)
    """,
    """
    SELECT 1 AS stage_no, 'raw' AS stage, count(*) AS row_count,
        count(DISTINCT user_id) AS user_count FROM app_events
    UNION ALL SELECT 2, 'complete', count(*), count(DISTINCT user_id) FROM complete
    UNION ALL SELECT 3, 'distinct', count(*), count(DISTINCT user_id) FROM deduplicated
    UNION ALL SELECT 4, 'in_session', count(*), count(DISTINCT user_id) FROM deduplicated
        WHERE session_id <> -1
    UNION ALL SELECT 5, 'valid_time', count(*), count(DISTINCT user_id) FROM clean
    UNION ALL SELECT 6, 'first_week', count(*), count(DISTINCT user_id) FROM week
    """,
)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's duration, event count, distinct type count and first event type."""
    return summarise_sessions(Dataset(spark, data_dir).events())


SESSIONS_CTES = f"""
{CLEAN_CTES},
sessions AS (
    SELECT user_id, session_id, min(event_time) AS session_start, max(event_time) AS session_end,
        date_diff('microsecond', session_start, session_end) / 6e7 AS duration_min,
        count(*) AS event_count, count(DISTINCT event_type) AS distinct_event_types,
        first(event_type ORDER BY event_time, event_type) AS first_event_type
    FROM clean GROUP BY user_id, session_id
)
"""
SESSION_SUMMARY_SQL = build_statement(SESSIONS_CTES, "SELECT * FROM sessions")


def session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's sessions and compute the gap since the previous session's start."""
    return sequence_sessions(Dataset(spark, data_dir).events())


SESSION_GAPS_SQL = build_statement(
    SESSIONS_CTES,
    """
    numbered AS (
        SELECT *, row_number() OVER in_order AS session_no,
            first(session_start) OVER in_order AS first_start,
            lag(session_start) OVER in_order AS previous_start
        FROM sessions WINDOW in_order AS (PARTITION BY user_id ORDER BY session_start, session_id)
    )
    """,
    """
    SELECT user_id, session_id, session_no, session_start,
        session_start = first_start AS is_install_session, session_no = 2 AS is_first_return,
        previous_start, date_diff('microsecond', previous_start, session_start) / 6e7 AS gap_min,
        (session_start::DATE - previous_start::DATE)::INT AS gap_days
    FROM numbered
    """,
)


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile daily partitions for missing dates and invalid, late-arriving or duplicate rows."""
    return profile_partitions(Dataset(spark, data_dir).events())


PARTITION_HEALTH_SQL = build_statement(
    PARSED_CTES,
    """
    calendar AS (
        SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM app_events
    ),
    checked AS (
        SELECT *, 1 AS one,
            event_time BETWEEN TIMESTAMP '2018-01-01' AND TIMESTAMP '2030-12-31' AS in_range
        FROM parsed
    ),
    different AS (SELECT d, count(*) AS n FROM (SELECT DISTINCT * FROM app_events) GROUP BY d)
    """,
    """
    SELECT d, count(one) AS row_count,
        count(one) FILTER (user_id IS NULL) AS no_user_rows,
        count(one) FILTER (event_type IS NULL) AS no_type_rows,
        count(one) FILTER (coalesce(session_id, -1) = -1) AS no_session_rows,
        count(one) FILTER (event_time IS NULL) AS unreadable_time_rows,
        count(one) FILTER (NOT in_range) AS out_of_range_rows,
        count(one) FILTER (in_range AND event_time::DATE < d) AS late_rows,
        count(one) - coalesce(max(n), 0) AS repeated_rows
    FROM calendar LEFT JOIN checked USING (d) LEFT JOIN different USING (d)
    GROUP BY d
    """,
)


def scoring_window_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of each cohort's first-week events still missing at scoring time."""
    return measure_shortfall(Dataset(spark, data_dir).events())


SCORING_WINDOW_SHORTFALL_SQL = build_statement(
    PARSED_CTES,
    f"""
    arrivals AS (
        SELECT {NORMALISED_COLUMNS}, min(d) AS first_d FROM parsed WHERE {IS_VALID} GROUP BY ALL
    ),
    anchored AS (
        SELECT *, min(event_time) OVER (PARTITION BY user_id) AS install_time FROM arrivals
    )
    """,
    """
    SELECT install_time::DATE AS install_date, count(DISTINCT user_id) AS user_count,
        count(*) AS event_count,
        count(*) FILTER (first_d >= install_time::DATE + 8) AS missed_events,
        count(DISTINCT user_id) FILTER (first_d >= install_time::DATE + 8) AS affected_users,
        missed_events / event_count AS missed_share
    FROM anchored WHERE event_time < install_time + INTERVAL 192 HOUR GROUP BY install_date
    """,
)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users from stored daily sketches."""
    lake_path = Dataset(spark, data_dir).lake_path
    return estimate_rolling_active_users(
        save_user_sketches(spark, lake_path, new_workspace_path(spark, "sketches"))
    )
