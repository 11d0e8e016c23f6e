"""Queries that profile the feature tables and prepare them as model input."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.model.splitting import split_users
from ebbwatch.plans.artifacts import (
    encode_runs,
    save_scaler,
    save_vocabulary,
    standardise_runs,
)
from ebbwatch.queries.common_sql import (
    latest_user_rows_cte,
    latest_run_cte,
    build_statement,
    unpivot_subquery,
)
from ebbwatch.queries.dataset import Dataset
from ebbwatch.reports.profiles import (
    compute_correlations,
    measure_drift,
    compute_approx_quantiles,
)
from ebbwatch.schemas import FEATURE_COLUMNS
from ebbwatch.session import new_workspace_path


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled users 70/10/20 into train, validation and test sets, stratified by label."""
    return split_users(
        Dataset(spark, data_dir).training_users().select("user_id", "churn")
    )


def fit_feature_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a standard scaler on the labelled users, then save and return its statistics."""
    features_path = Dataset(spark, data_dir).training_path
    return save_scaler(spark, features_path, new_workspace_path(spark, "scaler"))


_SCALER_CTES = f"""
{latest_user_rows_cte("training_features")},
scaler AS (
    SELECT feature, feature_no, avg(value) AS center,
        if(min(value) = max(value), 1, stddev_pop(value)) AS spread, count(*) AS user_count
    FROM {unpivot_subquery("users")} GROUP BY feature, feature_no
)
"""
FIT_FEATURE_SCALER_SQL = build_statement(_SCALER_CTES, "SELECT * FROM scaler")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise all scoring rows with a scaler fitted on the labelled users."""
    data = Dataset(spark, data_dir)
    workspace = new_workspace_path(spark, "scaling")
    save_scaler(spark, data.training_path, f"{workspace}/scaler")
    scaled = standardise_runs(
        spark, data.scoring_path, f"{workspace}/scaler", f"{workspace}/rows"
    )
    return scaled.select("user_id", "run_id", *FEATURE_COLUMNS)


_STANDARDISED_COLUMNS = ", ".join(
    f"max((value - center) / spread) FILTER (feature = '{name}') AS {name}"
    for name in FEATURE_COLUMNS
)
STANDARDIZE_FEATURES_SQL = build_statement(
    _SCALER_CTES,
    f"""
    SELECT user_id, run_id, {_STANDARDISED_COLUMNS}
    FROM {unpivot_subquery("scoring_features", "user_id, run_id")} JOIN scaler USING (feature)
    GROUP BY user_id, run_id
    """,
)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring row's one-hot country and device indices from the training vocabulary."""
    data = Dataset(spark, data_dir)
    workspace = new_workspace_path(spark, "encoding")
    save_vocabulary(spark, data.training_path, f"{workspace}/vocabulary")
    encoded = encode_runs(
        spark, data.scoring_path, f"{workspace}/vocabulary", f"{workspace}/rows"
    )
    return encoded.drop("one_hot").withColumnRenamed("device_type_slot", "device_slot")


ENCODE_CATEGORIES_SQL = build_statement(
    """
    countries AS (
        SELECT value, row_number() OVER (ORDER BY value) - 1 AS place
        FROM (SELECT DISTINCT coalesce(country, 'unknown') AS value FROM training_features)
    ),
    devices AS (
        SELECT value, row_number() OVER (ORDER BY value) - 1 AS place
        FROM (SELECT DISTINCT coalesce(device_type, 'unknown') AS value FROM training_features)
    ),
    sized AS (
        SELECT *, (SELECT count(*) FROM countries) AS country_count,
            (SELECT count(*) FROM devices) AS device_count
        FROM scoring_features
    )
    """,
    """
    SELECT user_id, run_id, coalesce(countries.place, country_count)::INT AS country_slot,
        (country_count + 1 + coalesce(devices.place, device_count))::INT AS device_slot,
        (country_count + device_count + 2)::INT AS slot_count
    FROM sized
        LEFT JOIN countries ON countries.value = coalesce(country, 'unknown')
        LEFT JOIN devices ON devices.value = coalesce(device_type, 'unknown')
    """,
)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles that divide each feature into 256 equal-frequency bins."""
    return compute_approx_quantiles(Dataset(spark, data_dir).training_users())


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among all features and the churn label."""
    return compute_correlations(Dataset(spark, data_dir).training_users())


FEATURE_CORRELATIONS_SQL = build_statement(
    latest_user_rows_cte("training_features"),
    f"cells AS {unpivot_subquery('users', columns=(*FEATURE_COLUMNS, 'churn'))}",
    """
    SELECT a.feature AS column_a, b.feature AS column_b,
        CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
    FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.feature < b.feature
    GROUP BY a.feature, b.feature
    """,
)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each scoring run's feature drift (PSI) against the latest training run."""
    data = Dataset(spark, data_dir)
    return measure_drift(data.newest_training_run(), data.scoring_runs())


FEATURE_DRIFT_SQL = build_statement(
    latest_run_cte("training_features"),
    f"""
    baseline AS {unpivot_subquery("users", "run_id")},
    cut_points AS (
        SELECT feature, list_distinct(list_transform(
            range(1, 10), lambda k: ordered[(k * len(ordered) + 9) // 10])) AS cuts
        FROM (SELECT feature, list(value ORDER BY value) AS ordered FROM baseline GROUP BY feature)
    ),
    histograms AS (
        SELECT is_baseline, run_id, feature, avg(value) AS mean, count(*) AS n,
            histogram(len(list_filter(cuts, lambda cut: cut < value))) AS bins
        FROM (
            SELECT true AS is_baseline, * FROM baseline
            UNION ALL SELECT false, * FROM {unpivot_subquery("scoring_features", "run_id")}
        ) JOIN cut_points USING (feature)
        GROUP BY is_baseline, run_id, feature
    ),
    shares AS (
        SELECT *, greatest(coalesce(bins[bin], 0) / n, 0.0001) AS share
        FROM (SELECT *, unnest(range(10)) AS bin FROM histograms)
    )
    """,
    """
    SELECT s.run_id, feature, sum((s.share - b.share) * ln(s.share / b.share)) AS stability_index,
        b.mean AS baseline_mean, s.mean AS run_mean
    FROM shares b JOIN shares s USING (feature, bin) WHERE b.is_baseline AND NOT s.is_baseline
    GROUP BY s.run_id, feature, b.mean, s.mean
    """,
)
