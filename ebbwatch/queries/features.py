"""Queries for first-week features: cohort builds, full-lake builds and incremental updates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators.features import compute_first_week_features
from ebbwatch.operators.installs import get_registered_installs
from ebbwatch.operators.labels import is_settled
from ebbwatch.plans.features import build_features, merge_runs, update_feature_table
from ebbwatch.queries.common_sql import (
    CLEAN_CTES,
    FEATURE_LIST,
    IS_VALID,
    LABEL_CTES,
    NORMALISED_COLUMNS,
    build_cleaning_ctes,
    build_feature_ctes,
    build_statement,
)
from ebbwatch.queries.dataset import RUN_DATE, Dataset
from ebbwatch.queries.ingestion import (
    SCORING_SNAPSHOT_CTES,
    TRAINING_SNAPSHOT_CTES,
    build_scoring_snapshot,
    build_training_snapshot,
)
from ebbwatch.schemas import (
    CATEGORY_COLUMNS,
    SCORING_FEATURES_SCHEMA,
    TRAINING_FEATURES_SCHEMA,
)
from ebbwatch.session import new_workspace_path

ACTIVITY_COLUMNS = (
    "total_events_7d",
    "distinct_event_types_7d",
    "total_sessions_7d",
    "active_days_7d",
    "avg_events_per_session_7d",
    "events_per_active_day",
    "distinct_events_per_session",
    "event_density",
)
SESSION_TIMING_COLUMNS = (
    "time_to_first_session_min",
    "time_between_sessions_avg_min",
    "session_duration_mean_min",
    "session_duration_max_min",
    "session_duration_total_min",
    "max_gap_days",
)
ENGAGEMENT_COLUMNS = (
    "paying_user",
    "core_event_interaction_count_7d",
    "notifications_enabled",
    "early_monetization",
    "days_with_notifications",
    "core_event_ratio",
    "monetization_latency",
)


def _lake_features_sql(columns: tuple[str, ...]) -> str:
    return build_statement(
        CLEAN_CTES,
        build_feature_ctes(),
        f"SELECT user_id, {', '.join(columns)} FROM features",
    )


def labelled_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-week features and the churn label for every user in the lake."""
    features = compute_first_week_features(
        Dataset(spark, data_dir).events(), labelled=True
    )
    return features.withColumn("is_settled", is_settled(RUN_DATE))


LABELLED_USER_FEATURES_SQL = build_statement(
    CLEAN_CTES,
    LABEL_CTES,
    build_feature_ctes(),
    "SELECT * FROM features JOIN labelled USING (user_id, install_time)",
)


def build_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled features for the training cohort from its event snapshot."""
    workspace = new_workspace_path(spark, "training")
    build_training_snapshot(
        Dataset(spark, data_dir), f"{workspace}/events", merge_repeats=True
    )
    result = build_features(
        spark, f"{workspace}/events", f"{workspace}/features", "training"
    )
    return (
        spark.read.schema(TRAINING_FEATURES_SCHEMA)
        .parquet(result.run.path)
        .drop(*CATEGORY_COLUMNS)
    )


BUILD_TRAINING_FEATURES_SQL = build_statement(
    TRAINING_SNAPSHOT_CTES,
    build_cleaning_ctes("snapshot_rows"),
    LABEL_CTES,
    build_feature_ctes(),
    f"SELECT user_id, {FEATURE_LIST}, churn FROM features JOIN labelled USING (user_id)",
)


def build_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for the scoring cohort from its event snapshot."""
    workspace = new_workspace_path(spark, "scoring")
    build_scoring_snapshot(Dataset(spark, data_dir), f"{workspace}/events")
    result = build_features(
        spark, f"{workspace}/events", f"{workspace}/features", "scoring"
    )
    return (
        spark.read.schema(SCORING_FEATURES_SCHEMA)
        .parquet(result.run.path)
        .drop(*CATEGORY_COLUMNS)
    )


SCORING_COHORT_FEATURES_CTES = f"{SCORING_SNAPSHOT_CTES}, {build_cleaning_ctes('snapshot_rows')}, {build_feature_ctes()}"
BUILD_SCORING_FEATURES_SQL = build_statement(
    SCORING_COHORT_FEATURES_CTES, f"SELECT user_id, {FEATURE_LIST} FROM features"
)


def activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's first-week activity counts and rates."""
    return compute_first_week_features(Dataset(spark, data_dir).events()).select(
        "user_id", *ACTIVITY_COLUMNS
    )


ACTIVITY_FEATURES_SQL = _lake_features_sql(ACTIVITY_COLUMNS)


def session_timing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's first-week session timing: time to first return, gaps and durations."""
    return compute_first_week_features(Dataset(spark, data_dir).events()).select(
        "user_id", *SESSION_TIMING_COLUMNS
    )


SESSION_TIMING_FEATURES_SQL = _lake_features_sql(SESSION_TIMING_COLUMNS)


def engagement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's first-week core event, notification and monetisation features."""
    return compute_first_week_features(Dataset(spark, data_dir).events()).select(
        "user_id", *ENGAGEMENT_COLUMNS
    )


ENGAGEMENT_FEATURES_SQL = _lake_features_sql(ENGAGEMENT_COLUMNS)


def registry_anchored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features relative to registry install times instead of first clean events."""
    data = Dataset(spark, data_dir)
    return compute_first_week_features(
        data.events(), installs=get_registered_installs(data.registry())
    )


REGISTRY_ANCHORED_FEATURES_SQL = build_statement(
    CLEAN_CTES,
    """
    installs AS (
        SELECT user_id, min(estimated_install_time) AS install_time
        FROM install_registry GROUP BY user_id
    ),
    counted AS (
        SELECT * FROM clean JOIN installs USING (user_id)
        WHERE event_time < install_time + INTERVAL 192 HOUR
    )
    """,
    build_feature_ctes("counted"),
    "SELECT * FROM features",
)


def upsert_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature table from partitions before 10 June, then upsert from the remaining ones."""
    lake_path = Dataset(spark, data_dir).lake_path
    table_path = new_workspace_path(spark, "features")
    update_feature_table(spark, lake_path, table_path, last_date=date(2025, 6, 9))
    return update_feature_table(
        spark, lake_path, table_path, first_date=date(2025, 6, 10)
    )


UPSERT_USER_FEATURES_SQL = build_statement(
    CLEAN_CTES,
    build_feature_ctes(),
    f"""
    early AS (
        SELECT *, min(event_time) OVER (PARTITION BY user_id) AS old_install
        FROM (
            SELECT DISTINCT {NORMALISED_COLUMNS} FROM parsed
            WHERE d < DATE '2025-06-10' AND {IS_VALID}
        )
    ),
    stored_users AS (
        SELECT user_id, old_install, count(*) AS old_events FROM early
        WHERE event_time < old_install + INTERVAL 192 HOUR GROUP BY user_id, old_install
    )
    """,
    """
    SELECT features.*,
        CASE
            WHEN old_install IS NULL THEN 'inserted'
            WHEN old_install <> install_time OR old_events <> total_events_7d THEN 'updated'
            ELSE 'unchanged'
        END AS change_kind
    FROM features LEFT JOIN stored_users USING (user_id)
    """,
)


def merge_feature_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all training runs into one stored table, keeping the latest row per user."""
    features_path = Dataset(spark, data_dir).training_path
    return merge_runs(
        spark, features_path, new_workspace_path(spark, "merged-features")
    )


MERGE_FEATURE_RUNS_SQL = f"""
    SELECT user_id, run_id, count(*) OVER (PARTITION BY user_id) AS run_count, {FEATURE_LIST},
        country, device_type, churn
    FROM training_features QUALIFY run_id = max(run_id) OVER (PARTITION BY user_id)
"""
