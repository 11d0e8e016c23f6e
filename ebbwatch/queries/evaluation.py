"""Queries that evaluate the stored models on labelled users."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.model.evaluation import (
    confusion_by_threshold,
    gains_by_decile,
    loss_curves,
    mark_early_stopping,
    roc_points,
    segment_metrics,
)
from ebbwatch.plans.artifacts import evaluate_models, report_importances
from ebbwatch.queries.common_sql import (
    CLEAN_CTES,
    LABEL_CTES,
    build_feature_ctes,
    latest_user_rows_cte,
    latest_run_cte,
    scoring_ctes,
    build_statement,
)
from ebbwatch.queries.dataset import RUN_DATE, Dataset
from ebbwatch.reports.scores import backtest
from ebbwatch.session import new_workspace_path

_SCORED_USERS_CTES = f"{latest_user_rows_cte('training_features')}, {scoring_ctes()}"


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision and exact AUC for each stored model."""
    data = Dataset(spark, data_dir)
    output_path = new_workspace_path(spark, "evaluation")
    metrics = evaluate_models(spark, data.training_path, data.model_path, output_path)
    return metrics.drop("churned_users")


EVALUATE_STORED_MODELS_SQL = build_statement(
    latest_user_rows_cte("training_features"),
    scoring_ctes(every_model=True),
    """
    ranked AS (
        SELECT model_id, churn, (churn_probability > 0.5)::INT AS predicted,
            rank() OVER (PARTITION BY model_id ORDER BY log_odds)
                + (count(*) OVER (PARTITION BY model_id, log_odds) - 1) / 2 AS mid_rank
        FROM scores
    )
    """,
    """
    SELECT model_id, count(*) AS user_count, avg((predicted = churn)::INT) AS accuracy,
        coalesce(avg(churn) FILTER (predicted = 1), 0) AS churn_precision,
        (sum(mid_rank * churn) - sum(churn) * (sum(churn) + 1) / 2)
            / nullif(sum(churn) * sum(1 - churn), 0) AS auc
    FROM ranked GROUP BY model_id
    """,
)


def approx_segment_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's approximate AUC by country and by device type."""
    metrics = segment_metrics(Dataset(spark, data_dir).scored_training_users())
    return metrics.select("dimension", "segment", "user_count", "churned_users", "auc")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's full ROC curve."""
    return roc_points(Dataset(spark, data_dir).scored_training_users()).drop("model_id")


ROC_CURVE_SQL = build_statement(
    _SCORED_USERS_CTES,
    """
    SELECT DISTINCT dense_rank() OVER falling AS point_no, log_odds,
        (sum(churn) OVER falling)::BIGINT AS true_positives,
        (sum(1 - churn) OVER falling)::BIGINT AS false_positives,
        true_positives / nullif(sum(churn) OVER (), 0) AS true_positive_rate,
        false_positives / nullif(sum(1 - churn) OVER (), 0) AS false_positive_rate
    FROM scores WINDOW falling AS (ORDER BY log_odds DESC)
    """,
)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's precision and recall at each classification threshold."""
    return confusion_by_threshold(Dataset(spark, data_dir).scored_training_users())


THRESHOLD_SWEEP_SQL = build_statement(
    _SCORED_USERS_CTES,
    """
    trials AS (
        SELECT *, churn_probability >= threshold_pct / 100 AS flagged
        FROM (SELECT *, unnest(range(1, 100))::INT AS threshold_pct FROM scores)
    )
    """,
    """
    SELECT threshold_pct, count(*) FILTER (flagged AND churn = 1) AS true_positives,
        count(*) FILTER (flagged AND churn = 0) AS false_positives,
        count(*) FILTER (NOT flagged AND churn = 1) AS false_negatives,
        count(*) FILTER (NOT flagged AND churn = 0) AS true_negatives,
        coalesce(avg(churn) FILTER (flagged), 0) AS churn_precision,
        coalesce(avg(flagged::INT) FILTER (churn = 1), 0) AS churn_recall
    FROM trials GROUP BY threshold_pct
    """,
)


def risk_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's cumulative gains and calibration by risk decile."""
    return gains_by_decile(Dataset(spark, data_dir).scored_training_users()).drop(
        "model_id"
    )


RISK_DECILES_SQL = build_statement(
    _SCORED_USERS_CTES,
    """
    placed AS (
        SELECT *, row_number() OVER (ORDER BY log_odds DESC, user_id) - 1 AS place,
            count(*) OVER () AS n
        FROM scores
    ),
    deciles AS (
        SELECT (1 + 10 * place // n)::INT AS decile, count(*) AS user_count,
            sum(churn)::BIGINT AS churned_users, avg(churn_probability) AS mean_probability,
            avg(churn) AS churn_rate
        FROM placed GROUP BY decile
    )
    """,
    """
    SELECT *, sum(churned_users) OVER (ORDER BY decile) / nullif(sum(churned_users) OVER (), 0)
        AS captured_share
    FROM deciles
    """,
)


def validation_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-round loss on the latest training run and mark early stopping."""
    data = Dataset(spark, data_dir)
    return mark_early_stopping(
        loss_curves(data.newest_training_run(), data.models.load_all())
    )


VALIDATION_LOSS_CURVE_SQL = build_statement(
    latest_run_cte("training_features"),
    scoring_ctes(every_model=True),
    """
    staged AS (
        SELECT model_id, tree_no + 1 AS round_no, churn,
            sum(leaf_value) OVER (PARTITION BY model_id, user_id ORDER BY tree_no) AS log_odds
        FROM leaves JOIN users USING (user_id)
    ),
    losses AS MATERIALIZED (
        SELECT model_id, round_no, avg(ln(1 + exp((1 - 2 * churn) * log_odds))) AS log_loss
        FROM staged GROUP BY model_id, round_no
    ),
    tracked AS (
        SELECT a.*, first(b.round_no ORDER BY b.log_loss, b.round_no) AS best_so_far
        FROM losses a JOIN losses b ON a.model_id = b.model_id AND b.round_no <= a.round_no
        GROUP BY ALL
    ),
    stops AS (
        SELECT model_id, round_no AS stop_round, best_so_far AS best_round FROM tracked
        QUALIFY round_no = coalesce(
            min(round_no) FILTER (round_no = best_so_far + 15) OVER (PARTITION BY model_id),
            max(round_no) OVER (PARTITION BY model_id))
    )
    """,
    """
    SELECT losses.*, round_no <= stop_round AS is_reached, round_no = best_round AS is_best
    FROM losses JOIN stops USING (model_id)
    """,
)


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each stored model's features by mean split gain."""
    model_path = Dataset(spark, data_dir).model_path
    importances = report_importances(
        spark, model_path, new_workspace_path(spark, "importances")
    )
    return importances.drop("feature_no")


FEATURE_IMPORTANCES_SQL = build_statement(
    """
    gains AS (
        SELECT model_id, feature, count(split_gain) AS split_count,
            coalesce(avg(split_gain), 0) AS gain
        FROM model_scalers
            LEFT JOIN (SELECT * FROM model_nodes WHERE NOT is_leaf) USING (model_id, feature)
        GROUP BY model_id, feature
    ),
    shares AS (
        SELECT model_id, feature, split_count,
            coalesce(gain / nullif(sum(gain) OVER (PARTITION BY model_id), 0), 0) AS importance
        FROM gains
    )
    """,
    """
    SELECT *, (row_number() OVER (PARTITION BY model_id ORDER BY importance DESC, feature))::INT
        AS importance_rank
    FROM shares
    """,
)


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the latest model's predictions against actual churn, by install week."""
    data = Dataset(spark, data_dir)
    return backtest(data.events(), data.models.load(), RUN_DATE)


SCORE_BACKTEST_SQL = build_statement(
    CLEAN_CTES,
    LABEL_CTES,
    build_feature_ctes(),
    """
    users AS (SELECT * FROM features JOIN labelled USING (user_id, install_time) WHERE is_settled)
    """,
    scoring_ctes(),
    """
    SELECT date_trunc('week', install_time)::DATE AS install_week, count(*) AS user_count,
        sum(churn)::BIGINT AS churned_users, sum(churn_label)::BIGINT AS flagged_users,
        sum(churn * churn_label)::BIGINT AS true_positives,
        avg(churn_probability) AS mean_probability
    FROM scores GROUP BY install_week
    """,
)
