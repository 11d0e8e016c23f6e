"""Jobs that fit and apply preprocessing, and write model reports and activity summaries."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.model.encoding import encode, fit_vocabulary
from ebbwatch.model.ensemble import rank_importances
from ebbwatch.model.evaluation import classification_metrics
from ebbwatch.model.scaling import (
    collect_scales,
    compute_scaler_statistics,
    standardise,
)
from ebbwatch.model.scoring import score_models_long
from ebbwatch.operators.selection import get_latest_per_user
from ebbwatch.reports.activity import build_daily_user_sketches
from ebbwatch.schemas import (
    CATEGORY_COLUMNS,
    FEATURE_COLUMNS,
    SCALER_SCHEMA,
    SCORING_FEATURES_SCHEMA,
    TRAINING_FEATURES_SCHEMA,
    VOCABULARY_SCHEMA,
)
from ebbwatch.session import checkpoint_dataframe
from ebbwatch.sources.folders import Folder
from ebbwatch.sources.lake import EventLake
from ebbwatch.sources.models import (
    Metrics,
    ModelStore,
    write_evaluation,
    write_feature_names,
    write_importances,
)
from ebbwatch.sources.runs import RunFolders, open_runs


def save_scaler(spark: SparkSession, features_path: str, output_path: str) -> DataFrame:
    """Fit per-feature scaler statistics on the training users and write them as a new run."""
    latest_features = get_latest_per_user(
        open_runs(spark, features_path).read_all(TRAINING_FEATURES_SCHEMA)
    )
    return _write_run(compute_scaler_statistics(latest_features), output_path)


def save_vocabulary(
    spark: SparkSession, features_path: str, output_path: str
) -> DataFrame:
    """Fit the one-hot encoding vocabulary on all training rows and write it as a new run."""
    features = open_runs(spark, features_path).read_all(TRAINING_FEATURES_SCHEMA)
    return _write_run(fit_vocabulary(features), output_path)


def standardise_runs(
    spark: SparkSession, features_path: str, scaler_path: str, output_path: str
) -> DataFrame:
    """Apply the latest saved scaler to all feature runs and write the scaled columns and vector."""
    scales = collect_scales(RunFolders(spark, scaler_path).read(SCALER_SCHEMA))
    features = (
        open_runs(spark, features_path)
        .read_all(SCORING_FEATURES_SCHEMA)
        .drop(*CATEGORY_COLUMNS)
    )
    return _write_run(standardise(features, scales), output_path)


def encode_runs(
    spark: SparkSession, features_path: str, vocabulary_path: str, output_path: str
) -> DataFrame:
    """Apply the latest saved vocabulary to all feature runs and write one-hot indices and vectors."""
    vocabulary = RunFolders(spark, vocabulary_path).read(VOCABULARY_SCHEMA)
    features = (
        open_runs(spark, features_path)
        .read_all(SCORING_FEATURES_SCHEMA)
        .drop(*FEATURE_COLUMNS)
    )
    return _write_run(encode(features, vocabulary).drop(*CATEGORY_COLUMNS), output_path)


def save_user_sketches(
    spark: SparkSession, lake_path: str, output_path: str
) -> DataFrame:
    """Write compact sketches of daily active users as a new run."""
    return _write_run(
        build_daily_user_sketches(EventLake(spark, lake_path).scan()), output_path
    )


def evaluate_models(
    spark: SparkSession, features_path: str, model_path: str, output_path: str
) -> DataFrame:
    """Evaluate every stored model on the labelled users and write per-model metrics as JSON."""
    latest_features = get_latest_per_user(
        open_runs(spark, features_path).read_all(TRAINING_FEATURES_SCHEMA)
    )
    predictions = score_models_long(
        latest_features, ModelStore(spark, model_path).load_all()
    )
    metrics = checkpoint_dataframe(classification_metrics(predictions, ["model_id"]))
    run_folder = _new_run_folder(spark, output_path)
    for row in metrics.collect():
        model_metrics = Metrics(row.accuracy, row.churn_precision, row.auc)
        write_evaluation(run_folder / row.model_id, model_metrics)
    run_folder.mark_finished()
    return metrics


def report_importances(
    spark: SparkSession, model_path: str, output_path: str
) -> DataFrame:
    """Write every stored model's feature importances as CSV and its feature names as text."""
    store = ModelStore(spark, model_path)
    importances = checkpoint_dataframe(rank_importances(store.scalers(), store.nodes()))
    importances_by_model = defaultdict(list)
    for row in sorted(importances.collect(), key=lambda row: row.feature_no):
        importances_by_model[row.model_id].append(row)

    run_folder = _new_run_folder(spark, output_path)
    for model_id, model_importances in importances_by_model.items():
        write_importances(run_folder / model_id, model_importances)
        write_feature_names(
            run_folder / model_id, (row.feature for row in model_importances)
        )
    run_folder.mark_finished()
    return importances


def _write_run(df: DataFrame, output_path: str) -> DataFrame:
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        RunFolders(spark, output_path).write(df).path
    )


def _new_run_folder(spark: SparkSession, output_path: str) -> Folder:
    runs = RunFolders(spark, output_path)
    return runs.root / runs.next_run_id()
