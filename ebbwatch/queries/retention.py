"""Queries for churn labels and retention reports."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import labels
from ebbwatch.queries.common_sql import CLEAN_CTES, LABEL_CTES, build_statement
from ebbwatch.queries.dataset import RUN_DATE, Dataset
from ebbwatch.reports.retention import (
    compute_churn_by_segment,
    compute_churn_lift_by_event_type,
    compare_label_windows,
    compute_notification_funnel,
    compute_retention_curves,
)


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's churn label and flag whether their label window has closed."""
    return labels.compute_churn_labels(Dataset(spark, data_dir).events(), RUN_DATE)


CHURN_LABELS_SQL = build_statement(CLEAN_CTES, LABEL_CTES, "SELECT * FROM labelled")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for each install-date cohort over days 0 to 90."""
    return compute_retention_curves(Dataset(spark, data_dir).events())


COHORT_RETENTION_SQL = build_statement(
    CLEAN_CTES,
    """
    cohorts AS (
        SELECT install_time::DATE AS install_date, count(DISTINCT user_id) AS cohort_users
        FROM timed GROUP BY install_date
    )
    """,
    """
    SELECT install_date, day_no::INT AS day_no, cohort_users,
        count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
    FROM timed JOIN cohorts ON install_date = install_time::DATE
    WHERE day_no <= 90 GROUP BY install_date, day_no, cohort_users
    """,
)


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rates by country and by device type at install time."""
    return compute_churn_by_segment(Dataset(spark, data_dir).events(), RUN_DATE)


CHURN_RATE_BY_SEGMENT_SQL = build_statement(
    CLEAN_CTES,
    LABEL_CTES,
    """
    users AS (
        SELECT * FROM clean JOIN labelled USING (user_id) WHERE is_settled
        QUALIFY row_number() OVER (
            PARTITION BY user_id ORDER BY event_time, country, device_type) = 1
    )
    """,
    """
    SELECT 'all' AS dimension, 'all' AS segment, count(*) AS user_count,
        count(*) FILTER (churn = 1) AS churned_users, avg(churn) AS churn_rate FROM users
    UNION ALL
    SELECT 'country', country, count(*), count(*) FILTER (churn = 1), avg(churn)
    FROM users GROUP BY country
    UNION ALL
    SELECT 'device_type', device_type, count(*), count(*) FILTER (churn = 1), avg(churn)
    FROM users GROUP BY device_type
    """,
)


def event_type_churn_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn lift for each first-week event type, relative to the overall churn rate."""
    return compute_churn_lift_by_event_type(Dataset(spark, data_dir).events(), RUN_DATE)


EVENT_TYPE_CHURN_LIFT_SQL = build_statement(
    CLEAN_CTES,
    LABEL_CTES,
    """
    users AS (
        SELECT user_id, churn, count(*) OVER () AS everyone,
            (sum(churn) OVER ())::BIGINT AS all_churned
        FROM labelled WHERE is_settled
    )
    """,
    """
    SELECT event_type, count(*) AS user_count, count(*) FILTER (churn = 1) AS churned_users,
        churned_users / user_count AS churn_rate_with,
        (all_churned - churned_users) / nullif(everyone - user_count, 0) AS churn_rate_without,
        churn_rate_with / nullif(all_churned / everyone, 0) AS lift
    FROM (SELECT DISTINCT user_id, event_type FROM week) JOIN users USING (user_id)
    GROUP BY event_type, everyone, all_churned
    """,
)


def notification_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the notification funnel (installed, allowed, received, opened) per weekly cohort."""
    return compute_notification_funnel(Dataset(spark, data_dir).events())


NOTIFICATION_FUNNEL_SQL = build_statement(
    CLEAN_CTES,
    """
    allowed AS (SELECT * FROM week WHERE event_type = 'notification_permission_allowed'),
    received AS (
        SELECT week.* FROM week SEMI JOIN allowed
            ON week.user_id = allowed.user_id AND week.event_time >= allowed.event_time
        WHERE event_type = 'notification_received'
    ),
    opened AS (
        SELECT week.* FROM week SEMI JOIN received
            ON week.user_id = received.user_id AND week.event_time >= received.event_time
        WHERE event_type = 'notification_opened'
    )
    """,
    """
    SELECT date_trunc('week', install_time)::DATE AS install_week, count(*) AS installed_users,
        count(*) FILTER (user_id IN (SELECT user_id FROM allowed)) AS allowed_users,
        count(*) FILTER (user_id IN (SELECT user_id FROM received)) AS received_users,
        count(*) FILTER (user_id IN (SELECT user_id FROM opened)) AS opened_users
    FROM (SELECT DISTINCT user_id, install_time FROM week) GROUP BY install_week
    """,
)


def label_window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn rates and counts of changed labels across alternative label windows."""
    return compare_label_windows(Dataset(spark, data_dir).events(), RUN_DATE)


LABEL_WINDOW_SENSITIVITY_SQL = build_statement(
    CLEAN_CTES,
    LABEL_CTES,
    """
    label_windows AS (
        SELECT first_day, unnest([60, 90]) AS last_day
        FROM (SELECT unnest([8, 14, 30, 45]) AS first_day)
    ),
    relabelled AS (
        SELECT first_day, last_day, user_id, churn,
            (NOT bool_or(day_no BETWEEN first_day AND last_day))::INT AS new_churn
        FROM label_windows LEFT JOIN (timed JOIN labelled USING (user_id)) ON is_settled
        GROUP BY first_day, last_day, user_id, churn
    )
    """,
    """
    SELECT first_day, last_day, count(user_id) AS user_count,
        count(*) FILTER (new_churn = 1) AS churned_users, avg(new_churn) AS churn_rate,
        count(*) FILTER (new_churn <> churn) AS changed_users
    FROM relabelled GROUP BY first_day, last_day
    """,
)
