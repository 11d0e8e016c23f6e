"""Tests for ingestion, feature and scoring jobs on a partitioned lake: reports, errors, retries."""

import json
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from ebbwatch.errors import (
    EmptyInputError,
    MissingColumnError,
    ModelTooLargeError,
    NotFoundError,
)
from ebbwatch.model.encoding import OneHotSlot
from ebbwatch.model.ensemble import ChurnModel
from ebbwatch.model.scaling import FeatureScale
from ebbwatch.model.scoring import score
from ebbwatch.model.trees import Node
from ebbwatch.operators.cleaning import parse_event_time
from ebbwatch.plans.artifacts import evaluate_models, report_importances
from ebbwatch.plans.feature_table import FeatureTable
from ebbwatch.plans.features import build_features, merge_runs, update_feature_table
from ebbwatch.plans.ingestion import snapshot_scoring_events, snapshot_training_events
from ebbwatch.plans.registry import top_up_registry
from ebbwatch.plans.scoring import backfill_scores, score_daily, score_features
from ebbwatch.queries.dataset import Dataset
from ebbwatch.schemas import PREDICTIONS_SCHEMA
from ebbwatch.sources import models
from ebbwatch.sources.registry import InstallRegistry
from ebbwatch.sources.runs import RunFolders
from tests.support import (
    at,
    make_event,
    make_events_df,
    parse_date,
    collect_sorted_rows,
    count_plan_nodes,
    fail_before_commit,
    write_lake,
    write_registry,
)

RUN_DATE = parse_date("2025-06-30")


@pytest.fixture
def lake(tmp_path) -> str:
    return write_lake(
        tmp_path / "lake",
        *[make_event("stays", "2025-03-10 10:00:00")] * 2,
        make_event("stays", "2025-04-20 10:00:00"),
        make_event("leaves", "2025-03-11 10:00:00"),
        make_event("never clean", "2025-03-11 10:00:00", session_id=-1),
        make_event("due earlier", "2025-06-20 10:00:00"),
        make_event("due", "2025-06-22 10:00:00"),
        make_event("new and due", "2025-06-22 11:00:00"),
    )


@pytest.fixture
def registry(spark, tmp_path) -> str:
    entries = [
        (user_id, "2025-03-10")
        for user_id in ("stays", "leaves", "leaves", "never clean")
    ]
    return write_registry(spark, tmp_path / "registry", *entries, ("due", "2025-06-22"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def add_corrupt_file(lake_path: str, partition_date: str) -> None:
    """Write a synthetic corrupt Parquet file to the given date partition."""
    Path(lake_path, f"d={partition_date}", "junk.parquet").write_text(
        "junk, and no footer"
    )


@pytest.mark.usefixtures("either_route")
def test_training_ingestion_and_feature_jobs_report_counts(
    spark, lake, registry, output
):
    add_corrupt_file(lake, "2025-03-11")
    snapshot = snapshot_training_events(
        spark, lake, registry, f"{output}/events", RUN_DATE
    )
    result = build_features(spark, f"{output}/events", f"{output}/features", "training")

    assert (snapshot.cohort_users, snapshot.run.row_count) == (3, 6)
    assert (
        len(snapshot.faults.missing_dates),
        len(snapshot.faults.unreadable_files),
    ) == (88, 1)
    assert (result.events_read, result.clean_events, result.run.row_count) == (6, 3, 2)
    features_df = spark.read.parquet(result.run.path)
    assert collect_sorted_rows(features_df, "user_id", "churn") == [
        ("leaves", 1),
        ("stays", 0),
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_counts_are_correct_when_skewed_user_has_no_valid_events(spark, output):
    events_df = make_events_df(
        spark, make_event("a"), *[make_event("heavy", session_id=-1)] * 40
    )
    RunFolders(spark, output).write(parse_event_time(events_df))
    result = build_features(spark, output, f"{output}-features")
    assert (result.events_read, result.clean_events, result.run.row_count) == (41, 1, 1)


def test_ingestion_copies_only_selected_columns(spark, lake, registry, output):
    columns = ["user_id", "event_time", "country"]
    snapshot = snapshot_scoring_events(spark, lake, registry, output, RUN_DATE, columns)
    assert spark.read.parquet(snapshot.run.path).columns == columns
    with pytest.raises(MissingColumnError, match="event_type"):
        build_features(spark, output, f"{output}-features")
    with pytest.raises(MissingColumnError, match="event_time"):
        snapshot_training_events(spark, lake, registry, output, RUN_DATE, ["user_id"])


@pytest.mark.parametrize(
    ("job", "run_date", "message"),
    [
        (snapshot_training_events, "2025-05-01", "cohort of 2025-05-01 is empty"),
        (snapshot_training_events, "2024-04-15", "found no events"),
        (snapshot_scoring_events, "2025-06-29", "cohort of 2025-06-29 is empty"),
        (snapshot_scoring_events, "2025-08-01", "found no events"),
    ],
)
def test_empty_cohort_or_scan_fails_without_committing_snapshot(
    spark, lake, output, tmp_path, job, run_date, message
):
    registry_path = write_registry(
        spark, tmp_path / "registry", ("long gone", "2024-01-01")
    )
    with pytest.raises(EmptyInputError, match=message):
        job(spark, lake, registry_path, output, parse_date(run_date))
    with pytest.raises(NotFoundError, match="No finished run"):
        build_features(spark, output, f"{output}-features")


def test_daily_ingestion_registers_no_users_if_lookback_is_corrupt(
    spark, lake, registry, output
):
    add_corrupt_file(lake, "2025-06-20")
    with pytest.raises(Py4JJavaError, match="junk.parquet"):
        snapshot_scoring_events(spark, lake, registry, output, RUN_DATE)
    assert InstallRegistry(spark, registry).top_up_dates() == set()


def test_daily_job_recovers_from_failure_in_each_stage(
    spark, lake, registry, awkward_tables, output
):
    add_corrupt_file(lake, "2025-04-20")
    job_args = spark, lake, registry, awkward_tables, output, RUN_DATE
    for failing_write in (1, 2, 2, 2):
        with fail_before_commit(failing_write):
            score_daily(*job_args)

    predictions = collect_sorted_rows(score_daily(*job_args))

    assert [user_id for user_id, *_ in predictions] == ["due", "new and due"]
    assert collect_sorted_rows(score_daily(*job_args)) == predictions
    added_df = (
        InstallRegistry(spark, registry)
        .read_with_dates()
        .filter("added_on IS NOT NULL")
    )
    assert collect_sorted_rows(added_df, "user_id") == [
        ("due earlier",),
        ("new and due",),
    ]
    for stage in ("scoring_events", "scoring_features", "predictions"):
        assert len(RunFolders(spark, f"{output}/{stage}").run_ids()) == 1


def test_daily_and_backfill_scoring_apply_categorical_split_on_country(
    spark, registry, output, tmp_path
):
    events = [
        make_event(country, "2025-06-22", country=country) for country in ("DE", "US")
    ]
    lake_path = write_lake(tmp_path / "lake", *events)
    model_path = str(tmp_path / "models")
    leaves = (Node(-1, 0.0, -1, -1, log_odds, 1.0, 0.0) for log_odds in (-2.0, 2.0))
    tree = Node(1, 0.5, 1, 2, 0.0, 2.0, 1.0), *leaves
    model = ChurnModel(
        (FeatureScale("total_events_7d", 0.0, 1.0),), (tree,), model_id="2025-01-01"
    )
    slots = OneHotSlot("country_DE", "country", "DE"), OneHotSlot(
        "country (unseen)", "country", None
    )
    models.ModelStore(spark, model_path).stage(model.with_slots(slots)).mark_finished()
    job_args = spark, lake_path, registry, model_path, output, RUN_DATE

    for predictions_df in score_daily(*job_args), backfill_scores(*job_args, RUN_DATE):
        assert collect_sorted_rows(predictions_df, "user_id", "churn_label") == [
            ("DE", 1),
            ("US", 0),
        ]


def test_daily_job_fails_before_writing_if_model_is_missing(
    spark, lake, registry, output
):
    with pytest.raises(NotFoundError, match="No model"):
        score_daily(spark, lake, registry, f"{output}/models", output, RUN_DATE)
    assert not Path(output).exists()


def test_inactive_cohort_returns_empty_predictions(
    spark, lake, awkward_tables, output, tmp_path
):
    registry_path = write_registry(
        spark, tmp_path / "registry", ("silent", "2025-06-21")
    )
    assert score_daily(
        spark, lake, registry_path, awkward_tables, output, parse_date("2025-06-29")
    ).isEmpty()


def test_resumed_backfill_skips_completed_dates(
    spark, lake, registry, awkward_tables, output
):
    job_args = (
        spark,
        lake,
        registry,
        awkward_tables,
        output,
        parse_date("2025-06-28"),
        RUN_DATE,
    )
    with fail_before_commit(write=3):
        backfill_scores(*job_args)
    first_partition_files = set(Path(output, "run_date=2025-06-28").rglob("*"))

    predictions_df = backfill_scores(*job_args, dates_per_pass=1)

    assert collect_sorted_rows(predictions_df, "run_date", "user_id") == [
        (parse_date("2025-06-28"), "due earlier"),
        (RUN_DATE, "due"),
        (RUN_DATE, "new and due"),
    ]
    assert set(Path(output, "run_date=2025-06-28").rglob("*")) == first_partition_files


def test_backfill_scores_users_registered_by_later_run(
    spark, lake, registry, awkward_tables, output
):
    top_up_registry(spark, lake, registry, RUN_DATE)
    missed_date = parse_date("2025-06-28")
    predictions_df = backfill_scores(
        spark, lake, registry, awkward_tables, output, missed_date, missed_date
    )
    assert collect_sorted_rows(predictions_df, "user_id") == [("due earlier",)]


def test_scoring_defaults_to_latest_run_and_model(
    spark, awkward_tables, output, tmp_path
):
    dataset = Dataset(spark, awkward_tables)
    runs = RunFolders(spark, str(tmp_path / "features"))
    users_df = dataset.newest_scoring_run().drop("run_id")
    runs.write(users_df, "2025-06-29")
    runs.write(users_df.limit(2), "2025-06-30")
    oldest_model = dataset.models.load_all()[0]

    default_run = score_features(spark, runs.root.path, awkward_tables, output)
    pinned_run = score_features(
        spark,
        runs.root.path,
        awkward_tables,
        output,
        "2025-06-29",
        oldest_model.model_id,
    )

    assert default_run.row_count == 2
    expected = collect_sorted_rows(
        score(users_df, oldest_model), *PREDICTIONS_SCHEMA.names
    )
    assert collect_sorted_rows(spark.read.parquet(pinned_run.path)) == expected
    with pytest.raises(NotFoundError, match="No model 1999"):
        score_features(
            spark, runs.root.path, awkward_tables, output, model_id="1999-01-01"
        )


def test_error_names_missing_or_null_model_input(
    spark, awkward_tables, output, tmp_path
):
    dataset = Dataset(spark, awkward_tables)
    runs = RunFolders(spark, str(tmp_path / "features"))
    model = dataset.models.load()
    required_col = model.input_names[0]
    runs.write(dataset.scoring_runs().drop(required_col))

    with pytest.raises(MissingColumnError, match=required_col):
        score_features(spark, runs.root.path, awkward_tables, output)
    with pytest.raises(SparkRuntimeException, match=required_col):
        score(
            dataset.scoring_runs().withColumn(
                required_col, F.nullif(required_col, required_col)
            ),
            model,
        ).collect()


def test_filtering_scores_evaluates_udf_once_without_shuffle(spark, awkward_tables):
    dataset = Dataset(spark, awkward_tables)
    flagged_df = score(dataset.scoring_runs(), dataset.models.load()).filter(
        "churn_label = 1"
    )
    assert (
        count_plan_nodes("ArrowEvalPython", flagged_df),
        count_plan_nodes("Exchange", flagged_df),
    ) == (1, 0)


def test_oversized_model_raises_instead_of_truncating(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(models, "MAX_LOADED_ROWS", 40)
    with pytest.raises(ModelTooLargeError):
        Dataset(spark, awkward_tables).models.load_all()


def test_writes_report_files_for_every_model(spark, awkward_tables, tmp_path):
    dataset = Dataset(spark, awkward_tables)
    metrics_df = evaluate_models(
        spark, dataset.training_path, awkward_tables, str(tmp_path)
    )
    report_importances(spark, awkward_tables, str(tmp_path))

    def read_report(model_id: str, filename: str) -> str:
        (path,) = tmp_path.glob(f"*/{model_id}/{filename}")
        return path.read_text()

    aucs = collect_sorted_rows(metrics_df, "model_id", "auc")
    for model, (_, auc) in zip(dataset.models.load_all(), aucs, strict=True):
        evaluation = json.loads(read_report(model.model_id, "evaluation.json"))
        assert evaluation["binary_classification_metrics"]["auc"] == {"value": auc}
        assert (
            read_report(model.model_id, "feature_names.txt").splitlines()
            == model.input_names
        )
        importances = read_report(
            model.model_id, "feature_importances.csv"
        ).splitlines()
        assert len(importances) == 1 + len(model.scales)


def test_merge_runs_is_order_independent_and_idempotent(
    spark, awkward_tables, output, tmp_path
):
    newer_runs, older_runs = (
        RunFolders(spark, str(tmp_path / name)) for name in ("newer", "older")
    )
    user_df = Dataset(spark, awkward_tables).training_runs().drop("run_id").limit(1)
    newer_runs.write(user_df.drop("country"), "2025-02-01")
    older_runs.write(user_df.withColumn("country", F.lit("US")), "2025-01-01")

    initial_df = merge_runs(spark, newer_runs.root.path, output)
    with fail_before_commit():
        merge_runs(spark, older_runs.root.path, output)
    assert collect_sorted_rows(initial_df, "run_count") == [(1,)]

    for runs in (older_runs, newer_runs, older_runs):
        merged_df = merge_runs(spark, runs.root.path, output)
        assert collect_sorted_rows(merged_df, "run_id", "run_count", "country") == [
            ("2025-02-01", 2, None)
        ]


def test_feature_table_upserts_late_events_after_failed_update(spark, output, tmp_path):
    lake_path = write_lake(
        tmp_path / "lake",
        *(
            make_event(user_id, "2025-03-01")
            for user_id in ("moved", "grown", "repeated", "outgrown")
        ),
        make_event("moved", "2025-03-07"),
        make_event("moved", "2025-02-25", d="2025-03-20"),
        make_event("grown", "2025-03-08 23:59:59", d="2025-03-20"),
        make_event("repeated", "2025-03-01", d="2025-03-20"),
        make_event("outgrown", "2025-03-09", d="2025-03-20"),
        make_event("new", "2025-03-20"),
    )
    update_feature_table(spark, lake_path, output, last_date=parse_date("2025-03-19"))
    with fail_before_commit(write=2):
        update_feature_table(
            spark, lake_path, output, first_date=parse_date("2025-03-20")
        )

    merged_df = update_feature_table(
        spark, lake_path, output, first_date=parse_date("2025-03-20")
    )
    stored_event_count = FeatureTable(spark, output).events.read().count()
    rerun_df = update_feature_table(spark, lake_path, output)

    assert collect_sorted_rows(
        merged_df, "user_id", "install_time", "total_events_7d", "change_kind"
    ) == [
        ("grown", at("2025-03-01"), 2, "updated"),
        ("moved", at("2025-02-25"), 2, "updated"),
        ("new", at("2025-03-20"), 1, "inserted"),
        ("outgrown", at("2025-03-01"), 1, "unchanged"),
        ("repeated", at("2025-03-01"), 1, "unchanged"),
    ]
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(
        merged_df.withColumn("change_kind", F.lit("unchanged"))
    )
    assert FeatureTable(spark, output).events.read().count() == stored_event_count == 8
