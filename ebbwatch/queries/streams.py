"""Queries that replay historical data through the streaming jobs and return their output tables."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.queries.common_sql import (
    CLEAN_CTES,
    IS_VALID,
    LABEL_CTES,
    NORMALISED_COLUMNS,
    PARSED_CTES,
    build_feature_ctes,
    latest_user_rows_cte,
    scoring_ctes,
    build_statement,
)
from ebbwatch.queries.dataset import Dataset
from ebbwatch.queries.events import SESSIONS_CTES
from ebbwatch.session import new_workspace_path
from ebbwatch.streaming.events import CleanEventStream, HorizonEventStream
from ebbwatch.streaming.installs import CohortSizeStream, RegistryStream
from ebbwatch.streaming.job import replay_by_date, replay_runs, replay_unordered
from ebbwatch.streaming.labels import LabelStream
from ebbwatch.streaming.scores import FeatureRunScoreStream, FirstWeekScoreStream
from ebbwatch.streaming.sessions import SessionStream


def stream_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated clean events at most 20 days late, with their first arrival date."""
    job = CleanEventStream(spark, new_workspace_path(spark, "clean-events"))
    return replay_by_date(job, Dataset(spark, data_dir).events())


STREAM_CLEAN_EVENTS_SQL = build_statement(
    PARSED_CTES,
    f"""
    SELECT {NORMALISED_COLUMNS}, min(d) AS first_d FROM parsed
    WHERE d <= event_time::DATE + 20 AND {IS_VALID} GROUP BY ALL
    """,
)


def stream_install_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's registry record as of the date their first events arrived."""
    job = RegistryStream(spark, new_workspace_path(spark, "registry"))
    return replay_by_date(job, Dataset(spark, data_dir).events())


STREAM_INSTALL_REGISTRY_SQL = build_statement(
    PARSED_CTES,
    """
    SELECT user_id, min(event_time) AS estimated_install_time, d AS added_on
    FROM parsed WHERE user_id IS NOT NULL GROUP BY user_id, d
    QUALIFY d = min(d) OVER (PARTITION BY user_id)
    """,
)


def stream_horizon_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered users' raw events for days 0 to 90 from the cohort-partitioned output."""
    dataset = Dataset(spark, data_dir)
    job = HorizonEventStream(
        spark, new_workspace_path(spark, "horizon"), dataset.registry()
    )
    return replay_by_date(job, dataset.events())


STREAM_HORIZON_EVENTS_SQL = build_statement(
    PARSED_CTES,
    """
    installs AS (
        SELECT user_id, min(estimated_install_time) AS installed
        FROM install_registry GROUP BY user_id
    )
    """,
    """
    SELECT parsed.* EXCLUDE (d), installed AS estimated_install_time,
        date_diff('microsecond', installed, event_time) // 86400000000 AS days_after_install
    FROM parsed JOIN installs USING (user_id)
    WHERE event_time >= installed AND event_time < installed + INTERVAL 91 DAY
    """,
)


def stream_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's time span and event count, handling late and duplicate events."""
    job = SessionStream(spark, new_workspace_path(spark, "sessions"))
    return replay_by_date(job, Dataset(spark, data_dir).events())


STREAM_SESSION_SUMMARY_SQL = build_statement(
    SESSIONS_CTES, "SELECT * EXCLUDE (first_event_type) FROM sessions"
)


def stream_cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users in each 31-day sliding window of install dates and on its last day."""
    job = CohortSizeStream(spark, new_workspace_path(spark, "cohort-sizes"))
    return replay_unordered(job, Dataset(spark, data_dir).registry())


STREAM_COHORT_SIZES_SQL = build_statement(
    """
    memberships AS (
        SELECT user_id, estimated_install_time::DATE AS installed,
            estimated_install_time::DATE + unnest(range(31))::INT AS window_end
        FROM install_registry WHERE estimated_install_time IS NOT NULL
    )
    """,
    """
    SELECT window_end - 30 AS window_start, window_end, count(DISTINCT user_id) AS window_users,
        count(DISTINCT user_id) FILTER (installed = window_end) AS last_day_users
    FROM memberships GROUP BY window_end
    """,
)


def stream_first_week_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first-week features and churn score, updated from the event stream."""
    dataset = Dataset(spark, data_dir)
    job = FirstWeekScoreStream(
        spark, new_workspace_path(spark, "first-week"), dataset.models.load()
    )
    return replay_by_date(job, dataset.events())


STREAM_FIRST_WEEK_SCORES_SQL = build_statement(
    CLEAN_CTES,
    build_feature_ctes(),
    scoring_ctes("features"),
    "SELECT * EXCLUDE (model_id, log_odds) FROM scores",
)


def stream_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each user as retained, churned or pending."""
    job = LabelStream(spark, new_workspace_path(spark, "labels"))
    return replay_by_date(job, Dataset(spark, data_dir).events())


STREAM_CHURN_LABELS_SQL = build_statement(
    CLEAN_CTES,
    LABEL_CTES,
    """
    SELECT user_id, install_time,
        CASE
            WHEN churn = 0 THEN 'retained'
            WHEN install_time::DATE + 91 <= (SELECT max(d) FROM app_events) THEN 'churned'
            ELSE 'pending'
        END AS status
    FROM labelled
    """,
)


def stream_feature_run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's prediction from their latest feature run, regardless of arrival order."""
    dataset = Dataset(spark, data_dir)
    job = FeatureRunScoreStream(
        spark, new_workspace_path(spark, "run-scores"), dataset.models.load()
    )
    return replay_runs(job, dataset.scoring_runs())


STREAM_FEATURE_RUN_SCORES_SQL = build_statement(
    latest_user_rows_cte("scoring_features"),
    scoring_ctes(),
    "SELECT user_id, run_id, churn_probability, churn_label FROM scores",
)
