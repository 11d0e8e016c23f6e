"""Job that computes and writes a report selected by name."""

import logging
from collections.abc import Callable
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.model import evaluation, linear
from ebbwatch.model.explaining import explain, summarise_reasons
from ebbwatch.model.scoring import score, score_models_long
from ebbwatch.model.validation import walk_forward
from ebbwatch.operators import cohorts, labels, sessions
from ebbwatch.operators.selection import get_latest_per_user
from ebbwatch.plans.inputs import DataSources
from ebbwatch.reports import activity, profiles, quality, retention, scores
from ebbwatch.rules import SCORING_COHORT_AGE_DAYS, TRAINING_COHORT_AGE_DAYS
from ebbwatch.sources.runs import Run, RunFolders

log = logging.getLogger(__name__)


def _report_active_users(data: DataSources, _: date) -> DataFrame:
    return activity.estimate_rolling_active_users(
        activity.build_daily_user_sketches(data.events())
    )


def _report_cohort_calendar(data: DataSources, run_date: date) -> DataFrame:
    """Build the calendar of runs in the last four months and upcoming runs with known cohorts."""
    first_date = run_date - timedelta(TRAINING_COHORT_AGE_DAYS.last)
    last_date = run_date + timedelta(SCORING_COHORT_AGE_DAYS)
    return cohorts.plan_cohorts(data.registry(), first_date, last_date)


def _report_loss_curves(data: DataSources, _: date) -> DataFrame:
    curves = evaluation.loss_curves(data.newest_training_run(), data.models.load_all())
    return evaluation.mark_early_stopping(curves)


def _report_calibration(data: DataSources, _: date) -> DataFrame:
    scored = score_models_long(data.newest_training_run(), data.models.load_all())
    return linear.fit_calibrations(scored)


def _report_at_risk_users(data: DataSources, _: date) -> DataFrame:
    users = get_latest_per_user(data.scoring_runs())
    return scores.rank_at_risk_users_by_country(score(users, data.models.load()))


def _report_reasons(data: DataSources, _: date) -> DataFrame:
    model = data.models.load()
    return summarise_reasons(explain(data.newest_scoring_run(), model), model)


REPORTS: dict[str, Callable[[DataSources, date], DataFrame]] = {
    "cleaning-stages": lambda data, _: quality.count_cleaning_stages(data.events()),
    "partition-health": lambda data, _: quality.profile_partitions(data.events()),
    "daily-volume": lambda data, _: quality.daily_volume(data.events()),
    "window-shortfall": lambda data, _: quality.measure_shortfall(data.events()),
    "registry-audit": lambda data, _: quality.reconcile_registry(
        data.events(), data.registry()
    ),
    "cohort-calendar": _report_cohort_calendar,
    "sessions": lambda data, _: sessions.summarise_sessions(data.events()),
    "session-gaps": lambda data, _: sessions.sequence_sessions(data.events()),
    "active-users": _report_active_users,
    "retention": lambda data, _: retention.compute_retention_curves(data.events()),
    "notification-funnel": lambda data, _: retention.compute_notification_funnel(
        data.events()
    ),
    "labels": lambda data, run_date: labels.compute_churn_labels(
        data.events(), run_date
    ),
    "segments": lambda data, run_date: retention.compute_churn_by_segment(
        data.events(), run_date
    ),
    "event-lift": lambda data, run_date: retention.compute_churn_lift_by_event_type(
        data.events(), run_date
    ),
    "label-windows": lambda data, run_date: retention.compare_label_windows(
        data.events(), run_date
    ),
    "quantiles": lambda data, _: profiles.compute_approx_quantiles(
        data.training_users()
    ),
    "correlations": lambda data, _: profiles.compute_correlations(
        data.training_users()
    ),
    "drift": lambda data, _: profiles.measure_drift(
        data.newest_training_run(), data.scoring_runs()
    ),
    "linear-baseline": lambda data, _: linear.fit_baseline(data.training_users()),
    "walk-forward": lambda data, _: walk_forward(data.training_runs()),
    "roc": lambda data, _: evaluation.roc_points(data.scored_training_users()),
    "thresholds": lambda data, _: evaluation.confusion_by_threshold(
        data.scored_training_users()
    ),
    "deciles": lambda data, _: evaluation.gains_by_decile(data.scored_training_users()),
    "segment-metrics": lambda data, _: evaluation.segment_metrics(
        data.scored_training_users()
    ),
    "loss-curves": _report_loss_curves,
    "calibration": _report_calibration,
    "backtest": lambda data, run_date: scores.backtest(
        data.events(), data.models.load(), run_date
    ),
    "serving-skew": lambda data, run_date: scores.serving_skew(
        data.events(), data.registry(), data.models.load(), run_date
    ),
    "flag-changes": lambda data, _: scores.compare_flags(
        data.scoring_runs(), data.models.load_all()
    ),
    "at-risk": _report_at_risk_users,
    "reasons": _report_reasons,
}


def write_report(
    spark: SparkSession,
    name: Literal[*REPORTS],
    output_path: str,
    run_date: date,
    lake_path: str | None = None,
    registry_path: str | None = None,
    training_path: str | None = None,
    scoring_path: str | None = None,
    model_path: str | None = None,
) -> Run:
    """Write the named report as a new run. Only the input paths it reads are required."""
    data = DataSources(
        spark, lake_path, registry_path, training_path, scoring_path, model_path
    )
    run = RunFolders(spark, output_path).write(REPORTS[name](data, run_date))
    log.info("Wrote %d rows of the report %s to %s", run.row_count, name, run.path)
    return run
