"""Jobs that publish churn scores and their explanations."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.times import dates_between
from ebbwatch.model.ensemble import ChurnModel
from ebbwatch.model.explaining import REASON_COUNT, explain, top_reasons
from ebbwatch.model.scoring import score
from ebbwatch.operators.cohorts import select_scoring_cohorts
from ebbwatch.operators.features import compute_first_week_features
from ebbwatch.operators.skew import UserLookup
from ebbwatch.plans.features import build_features
from ebbwatch.plans.ingestion import snapshot_scoring_events
from ebbwatch.plans.journal import StageJournal
from ebbwatch.plans.registry import catch_up_registry
from ebbwatch.rules import (
    EXPLANATION_THRESHOLD,
    LOOKBACK_DAYS,
    SCORING_COHORT_AGE_DAYS,
    SCORING_THRESHOLD,
)
from ebbwatch.schemas import (
    DATE,
    PREDICTIONS_SCHEMA,
    SCORING_FEATURES_SCHEMA,
    build_schema,
)
from ebbwatch.session import checkpoint_dataframe, create_dataframe, union_all
from ebbwatch.sources.folders import Folder
from ebbwatch.sources.lake import EventLake
from ebbwatch.sources.models import ModelStore
from ebbwatch.sources.registry import InstallRegistry
from ebbwatch.sources.runs import Run, RunFolders, open_runs

log = logging.getLogger(__name__)

_DATED_PREDICTIONS_SCHEMA = build_schema(
    build_schema(run_date=DATE), PREDICTIONS_SCHEMA
)


def score_features(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    output_path: str,
    features_run_id: str | None = None,
    model_id: str | None = None,
    threshold: float = SCORING_THRESHOLD,
) -> Run:
    """Score a feature run and publish the predictions. Defaults to the latest run and model."""
    model = ModelStore(spark, model_path).load(model_id)
    features = _read_features(spark, features_path, features_run_id, model)
    return _publish(score(features, model, threshold), RunFolders(spark, output_path))


def explain_features(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    output_path: str,
    features_run_id: str | None = None,
    model_id: str | None = None,
    threshold: float = EXPLANATION_THRESHOLD,
    reason_count: int = REASON_COUNT,
) -> None:
    """Write each user's score and top contributing features. The output path must be new."""
    Folder(spark, output_path).require_new()
    model = ModelStore(spark, model_path).load(model_id)
    features = _read_features(spark, features_path, features_run_id, model)
    top_reasons(explain(features, model, threshold), model, reason_count).write.parquet(
        output_path
    )


def score_daily(
    spark: SparkSession,
    lake_path: str,
    registry_path: str,
    model_path: str,
    output_path: str,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
    cohort_age: int = SCORING_COHORT_AGE_DAYS,
) -> DataFrame:
    """Run the daily pipeline: registry update, snapshot, features and predictions.

    The features include country and device type if the latest model uses them. A rerun for the
    same date resumes after the last completed stage. Returns the predictions.
    """
    model = ModelStore(spark, model_path).load()
    output = Folder(spark, output_path)
    snapshots_path = (output / "scoring_events").path
    features_path = (output / "scoring_features").path
    prediction_runs = RunFolders(spark, (output / "predictions").path)
    journal = StageJournal(
        output / f"journal/scoring_{run_date}_age{cohort_age}_back{lookback_days}"
    )

    snapshot_id = journal.once(
        "snapshot",
        lambda: snapshot_scoring_events(
            spark,
            lake_path,
            registry_path,
            snapshots_path,
            run_date,
            lookback_days=lookback_days,
            cohort_age=cohort_age,
        ).run.run_id,
    )
    with_categories = bool(model.slots)
    features_run_id = journal.once(
        "features_with_categories" if with_categories else "features",
        lambda: build_features(
            spark,
            snapshots_path,
            features_path,
            "scoring",
            snapshot_id,
            with_categories,
        ).run.run_id,
    )
    features = _read_features(spark, features_path, features_run_id, model)
    predictions_run_id = journal.once(
        "predictions", lambda: _publish(score(features, model), prediction_runs).run_id
    )
    return prediction_runs.read(PREDICTIONS_SCHEMA, predictions_run_id).drop("run_id")


def backfill_scores(
    spark: SparkSession,
    lake_path: str,
    registry_path: str,
    model_path: str,
    output_path: str,
    first_date: date,
    last_date: date,
    lookback_days: int = LOOKBACK_DAYS,
    cohort_age: int = SCORING_COHORT_AGE_DAYS,
    dates_per_pass: int = 14,
) -> DataFrame:
    """Backfill missed daily runs, each using only the events available on its run date.

    Adjacent dates read nearly the same partitions, so they are batched to share one lake scan.
    Predictions are written to ``run_date=<date>``, skipping dates that already have output. Returns
    the predictions for the full date range.
    """
    model = ModelStore(spark, model_path).load()
    catch_up_registry(
        spark, lake_path, registry_path, first_date, last_date, lookback_days
    )
    # Safe to reuse for all dates: a user first seen after a run date has no events visible to it.
    registry = InstallRegistry(spark, registry_path).read()
    runs_by_date = {
        run_date: RunFolders(
            spark, (Folder(spark, output_path) / f"run_date={run_date}").path
        )
        for run_date in dates_between(first_date, last_date)
    }

    pending_dates = [
        run_date for run_date, runs in runs_by_date.items() if not runs.run_ids()
    ]
    for offset in range(0, len(pending_dates), dates_per_pass):
        batch_dates = pending_dates[offset : offset + dates_per_pass]
        cohorts = UserLookup(select_scoring_cohorts(registry, batch_dates, cohort_age))
        events = EventLake(spark, lake_path).scan(
            batch_dates[0] - timedelta(days=lookback_days), batch_dates[-1]
        )
        lookback_events = cohorts.join(events).filter(
            F.datediff("run_date", "d").between(0, lookback_days)
        )
        features = compute_first_week_features(
            checkpoint_dataframe(lookback_events),
            partition_by=["run_date"],
            with_categories=bool(model.slots),
        )
        scored = checkpoint_dataframe(
            score(features, model).select(*_DATED_PREDICTIONS_SCHEMA.names)
        )
        for run_date in batch_dates:
            _publish(
                scored.filter(F.col("run_date") == run_date), runs_by_date[run_date]
            )

    daily_predictions = (
        runs.read(PREDICTIONS_SCHEMA)
        .drop("run_id")
        .withColumn("run_date", F.lit(run_date))
        for run_date, runs in runs_by_date.items()
    )
    return union_all(
        [create_dataframe(spark, [], _DATED_PREDICTIONS_SCHEMA), *daily_predictions]
    )


def _read_features(
    spark: SparkSession, path: str, run_id: str | None, model: ChurnModel
) -> DataFrame:
    runs = open_runs(spark, path)
    features = runs.read(SCORING_FEATURES_SCHEMA, run_id)
    model.require_inputs(runs.stored_columns(run_id))
    return features


def _publish(scored: DataFrame, output: RunFolders) -> Run:
    run = output.write(scored.select(*PREDICTIONS_SCHEMA.names))
    log.info("Wrote predictions for %d users to %s", run.row_count, run.path)
    return run
