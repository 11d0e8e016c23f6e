"""Queries for churn predictions and explanations from the stored models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.model.explaining import attribution_rows, explain, summarise_reasons
from ebbwatch.model.scoring import score
from ebbwatch.operators.selection import get_latest_per_user
from ebbwatch.plans.scoring import (
    backfill_scores,
    explain_features,
    score_daily,
    score_features,
)
from ebbwatch.queries.common_sql import (
    build_cleaning_ctes,
    build_feature_ctes,
    latest_user_rows_cte,
    latest_run_cte,
    scoring_ctes,
    build_statement,
    unpivot_subquery,
)
from ebbwatch.queries.dataset import RUN_DATE, Dataset
from ebbwatch.queries.features import SCORING_COHORT_FEATURES_CTES
from ebbwatch.queries.ingestion import TRAINING_SNAPSHOT_CTES
from ebbwatch.queries.registry import registry_catch_up_ctes
from ebbwatch.reports.scores import (
    compare_flags,
    rank_at_risk_users_by_country,
    serving_skew,
)
from ebbwatch.schemas import FEATURE_COLUMNS, PREDICTIONS_SCHEMA
from ebbwatch.session import new_workspace_path

_SELECT_PREDICTIONS = "SELECT user_id, churn_probability, churn_label FROM scores"


def score_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest feature run with the latest model and return the published predictions."""
    dataset = Dataset(spark, data_dir)
    output_path = new_workspace_path(spark, "predictions")
    run = score_features(spark, dataset.scoring_path, dataset.model_path, output_path)
    return spark.read.schema(PREDICTIONS_SCHEMA).parquet(run.path)


SCORE_LATEST_FEATURES_SQL = build_statement(
    latest_run_cte("scoring_features"), scoring_ctes(), _SELECT_PREDICTIONS
)


def daily_churn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job end to end from the data lake and return the published predictions."""
    dataset = Dataset(spark, data_dir)
    output_path = new_workspace_path(spark, "daily")
    return score_daily(
        spark,
        dataset.lake_path,
        dataset.export_registry(),
        dataset.model_path,
        output_path,
        RUN_DATE,
    )


DAILY_CHURN_SCORING_SQL = build_statement(
    SCORING_COHORT_FEATURES_CTES, scoring_ctes("features"), _SELECT_PREDICTIONS
)


def scoring_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time predictions for the seven daily runs ending on the run date."""
    dataset = Dataset(spark, data_dir)
    output_path = new_workspace_path(spark, "backfill")
    return backfill_scores(
        spark,
        dataset.lake_path,
        dataset.export_registry(),
        dataset.model_path,
        output_path,
        date(2025, 6, 24),
        RUN_DATE,
    )


SCORING_BACKFILL_SQL = build_statement(
    registry_catch_up_ctes("2025-06-24"),
    """
    cohorts AS (
        SELECT user_id, estimated_install_time::DATE + 8 AS run_date FROM install_registry
        UNION
        SELECT user_id, estimated_install_time::DATE + 8 FROM added
        WHERE added_on <= estimated_install_time::DATE + 8
    ),
    snapshot_rows AS (SELECT * FROM visible SEMI JOIN cohorts USING (run_date, user_id))
    """,
    build_cleaning_ctes("snapshot_rows", "run_date, user_id"),
    build_feature_ctes(key="run_date, user_id"),
    scoring_ctes("features", "run_date, user_id"),
    "SELECT run_date, user_id, churn_probability, churn_label FROM scores",
)


def top_at_risk_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 flagged users most likely to churn in each country."""
    dataset = Dataset(spark, data_dir)
    return rank_at_risk_users_by_country(
        score(get_latest_per_user(dataset.scoring_runs()), dataset.models.load())
    )


TOP_AT_RISK_USERS_SQL = build_statement(
    latest_user_rows_cte("scoring_features"),
    scoring_ctes(),
    """
    flagged AS (
        SELECT * REPLACE (coalesce(country, 'unknown') AS country) FROM scores WHERE churn_label = 1
    )
    """,
    """
    SELECT country,
        (row_number() OVER (PARTITION BY country ORDER BY log_odds DESC, user_id))::INT
            AS risk_rank,
        user_id, churn_probability
    FROM flagged QUALIFY risk_rank <= 100
    """,
)


def compare_model_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each older model's churn flags with the latest model's, per scoring run."""
    dataset = Dataset(spark, data_dir)
    return compare_flags(dataset.scoring_runs(), dataset.models.load_all())


COMPARE_MODEL_FLAGS_SQL = build_statement(
    scoring_ctes("scoring_features", "run_id, user_id", every_model=True),
    """
    SELECT run_id, older.model_id AS older_model_id,
        count(*) FILTER (newest.churn_label + older.churn_label = 2) AS both_flag,
        count(*) FILTER (newest.churn_label > older.churn_label) AS only_newest_flags,
        count(*) FILTER (newest.churn_label < older.churn_label) AS only_older_flags,
        count(*) FILTER (newest.churn_label + older.churn_label = 0) AS neither_flags,
        avg(abs(newest.churn_probability - older.churn_probability)) AS mean_abs_change,
        max(abs(newest.churn_probability - older.churn_probability)) AS max_abs_change
    FROM scores newest JOIN scores older USING (run_id, user_id)
    WHERE newest.model_id = (SELECT max(model_id) FROM model_scalers)
        AND older.model_id < newest.model_id
    GROUP BY run_id, older.model_id
    """,
)


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew in each feature and score of the training cohort."""
    dataset = Dataset(spark, data_dir)
    return serving_skew(
        dataset.events(), dataset.registry(), dataset.models.load(), RUN_DATE
    )


_SKEW_COLUMNS = (*FEATURE_COLUMNS, "churn_probability", "churn_label")
TRAINING_SERVING_SKEW_SQL = build_statement(
    TRAINING_SNAPSHOT_CTES,
    """
    scoring_dates AS (
        SELECT user_id, min(estimated_install_time)::DATE + 8 AS scored_on FROM cohort GROUP BY ALL
    ),
    both_views AS (
        SELECT 'training' AS seen_by, * FROM snapshot_rows
        UNION ALL BY NAME
        SELECT 'serving' AS seen_by, * FROM parsed JOIN scoring_dates USING (user_id)
        WHERE d BETWEEN scored_on - 20 AND scored_on
    )
    """,
    build_cleaning_ctes("both_views", "seen_by, user_id"),
    build_feature_ctes(key="seen_by, user_id"),
    scoring_ctes("features", "seen_by, user_id"),
    f"""
    pairs AS (
        SELECT user_id, feature AS measure, max(value) FILTER (seen_by = 'training') AS training,
            max(value) FILTER (seen_by = 'serving') AS serving
        FROM {unpivot_subquery("scores", "seen_by, user_id", _SKEW_COLUMNS)} GROUP BY ALL HAVING count(*) = 2
    )
    """,
    f"""
    SELECT measure, count(user_id) AS user_count,
        count(*) FILTER (abs(training - serving) > 1e-6) AS changed_users,
        avg(training) AS training_mean, avg(serving) AS serving_mean,
        avg(abs(training - serving)) AS mean_abs_difference
    FROM (SELECT unnest({list(_SKEW_COLUMNS)}) AS measure) LEFT JOIN pairs USING (measure) GROUP BY ALL
    """,
)


def explain_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features contributing most to each user's score in the latest run."""
    dataset = Dataset(spark, data_dir)
    output_path = new_workspace_path(spark, "explanations")
    explain_features(spark, dataset.scoring_path, dataset.model_path, output_path)
    return spark.read.parquet(output_path)


def shap_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SHAP value of every feature for each user in the latest run."""
    dataset = Dataset(spark, data_dir)
    model = dataset.models.load()
    return attribution_rows(explain(dataset.newest_scoring_run(), model), model).select(
        "user_id", "feature", "shap_value", "base_value", "log_odds"
    )


def churn_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise feature attributions for flagged and unflagged users in the latest run."""
    dataset = Dataset(spark, data_dir)
    model = dataset.models.load()
    return summarise_reasons(explain(dataset.newest_scoring_run(), model), model)
