"""Queries that build, store, incrementally update and audit the install registry."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.operators.cohorts import plan_cohorts
from ebbwatch.plans.registry import build_registry, catch_up_registry, top_up_registry
from ebbwatch.queries.common_sql import PARSED_CTES, build_statement
from ebbwatch.queries.dataset import RUN_DATE, Dataset
from ebbwatch.reports.quality import reconcile_registry
from ebbwatch.session import new_workspace_path
from ebbwatch.sources.registry import InstallRegistry


def build_install_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's earliest parseable event time in the lake to CSV and read it back."""
    registry_path = new_workspace_path(spark, "registry")
    build_registry(spark, Dataset(spark, data_dir).lake_path, registry_path)
    return InstallRegistry(spark, registry_path).read()


BUILD_INSTALL_REGISTRY_SQL = build_statement(
    PARSED_CTES,
    """
    SELECT user_id, min(event_time) AS estimated_install_time
    FROM parsed WHERE user_id IS NOT NULL GROUP BY user_id
    """,
)


def registry_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the registry to CSV and read it back, preserving user IDs and timestamps."""
    return InstallRegistry(spark, Dataset(spark, data_dir).export_registry()).read()


REGISTRY_CSV_ROUND_TRIP_SQL = (
    "SELECT user_id, estimated_install_time FROM install_registry"
)


def update_install_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry after the run date's incremental update, with new users flagged."""
    data = Dataset(spark, data_dir)
    registry_path = data.export_registry()
    top_up_registry(spark, data.lake_path, registry_path, RUN_DATE)
    entries = InstallRegistry(spark, registry_path).read_with_dates()
    return entries.withColumn("is_new", F.col("added_on").isNotNull()).drop("added_on")


UPDATED_REGISTRY_CTES = f"""
{PARSED_CTES},
lookback AS (SELECT * FROM parsed WHERE d >= DATE '2025-06-30' - 20),
topped_up AS (
    SELECT user_id, estimated_install_time, false AS is_new FROM install_registry
    UNION ALL
    SELECT user_id, min(event_time), true
    FROM lookback ANTI JOIN install_registry USING (user_id)
    WHERE user_id IS NOT NULL GROUP BY user_id
)
"""
UPDATE_INSTALL_REGISTRY_SQL = build_statement(
    UPDATED_REGISTRY_CTES, "SELECT * FROM topped_up"
)


def registry_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill nine daily updates through the run date and return new users with the date added."""
    data = Dataset(spark, data_dir)
    registry_path = data.export_registry()
    catch_up_registry(spark, data.lake_path, registry_path, date(2025, 6, 22), RUN_DATE)
    entries = InstallRegistry(spark, registry_path).read_with_dates()
    return entries.filter(F.col("added_on").isNotNull())


def registry_catch_up_ctes(first_date: str) -> str:
    """Build CTEs for ``visible`` events and ``added`` users per run date from ``first_date`` on."""
    return f"""
{PARSED_CTES},
run_dates AS (
    SELECT unnest(generate_series(DATE '{first_date}', DATE '2025-06-30', INTERVAL 1 DAY))::DATE
        AS run_date
),
visible AS (SELECT * FROM run_dates JOIN parsed ON d BETWEEN run_date - 20 AND run_date),
added AS (
    SELECT user_id, min(event_time) AS estimated_install_time, run_date AS added_on
    FROM visible ANTI JOIN install_registry USING (user_id)
    WHERE user_id IS NOT NULL GROUP BY user_id, run_date
    QUALIFY run_date = min(run_date) OVER (PARTITION BY user_id)
)
"""


REGISTRY_CATCH_UP_SQL = build_statement(
    registry_catch_up_ctes("2025-06-22"), "SELECT * FROM added"
)


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each user's registry entry with their first event in the lake."""
    data = Dataset(spark, data_dir)
    return reconcile_registry(data.events(), data.registry())


REGISTRY_AUDIT_SQL = build_statement(
    PARSED_CTES,
    """
    registered AS (
        SELECT user_id, count(*) AS entries, min(estimated_install_time) AS registered_time
        FROM install_registry GROUP BY user_id
    ),
    seen AS (
        SELECT user_id, count(*) AS event_rows, min(event_time) AS first_event_time
        FROM parsed WHERE user_id IS NOT NULL GROUP BY user_id
    )
    """,
    """
    SELECT user_id, coalesce(entries, 0) AS registry_rows, registered_time, first_event_time,
        CASE
            WHEN entries IS NULL THEN 'unregistered'
            WHEN event_rows IS NULL THEN 'no_events'
            WHEN registered_time IS NULL OR first_event_time IS NULL THEN 'no_time'
            WHEN registered_time::DATE = first_event_time::DATE THEN 'same_date'
            WHEN registered_time > first_event_time THEN 'registered_later'
            ELSE 'registered_earlier'
        END AS status
    FROM registered FULL JOIN seen USING (user_id)
    """,
)


def cohort_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort sizes and the training scan range for each run date since 1 February."""
    return plan_cohorts(Dataset(spark, data_dir).registry(), date(2025, 2, 1), RUN_DATE)


COHORT_CALENDAR_SQL = build_statement(
    """
    run_dates AS (
        SELECT unnest(generate_series(DATE '2025-02-01', DATE '2025-06-30', INTERVAL 1 DAY))::DATE
            AS run_date
    ),
    installs AS (SELECT user_id, estimated_install_time::DATE AS installed FROM install_registry)
    """,
    """
    SELECT run_date,
        count(DISTINCT user_id) FILTER (installed <= run_date - 91) AS training_users,
        min(installed) FILTER (installed <= run_date - 91) AS scan_start,
        max(installed + 90) FILTER (installed <= run_date - 91) AS scan_end,
        count(DISTINCT user_id) FILTER (installed = run_date - 8) AS scoring_users
    FROM run_dates LEFT JOIN installs ON installed BETWEEN run_date - 121 AND run_date - 8
    GROUP BY run_date
    """,
)
