import inspect

import pytest

from ebbwatch import cli
from ebbwatch.plans.reports import REPORTS, write_report
from ebbwatch.plans.streams import STREAMS, run_stream
from ebbwatch.queries.dataset import RUN_DATE, Dataset
from ebbwatch.schemas import PREDICTIONS_SCHEMA
from ebbwatch.session import run_in_parallel
from ebbwatch.sources.models import ModelStore
from ebbwatch.sources.runs import RunFolders
from ebbwatch.streaming.installs import RegistryStream
from tests.support import make_event, collect_sorted_rows, write_lake


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, conf: spark)
    return lambda command: cli.main(command.split())


@pytest.mark.parametrize("name", cli.JOBS)
def test_job_parameters_are_exposed_as_cli_options(name, capsys):
    with pytest.raises(SystemExit):
        cli.main([name, "--help"])
    usage = capsys.readouterr().out
    for parameter in set(inspect.signature(cli.JOBS[name]).parameters) - {
        "spark",
        "settings",
    }:
        assert "--" + parameter.replace("_", "-") in usage


def test_end_to_end_from_raw_events_to_score_explanations(
    spark, run, small_tables, tmp_path
):
    source_args = f"--lake-path {small_tables}/app_events.parquet --registry-path {tmp_path}/registry"
    model_args = f"--model-path {tmp_path}/models"
    job_args = (
        f"{source_args} {model_args} --output-path {tmp_path} --run-date 2025-06-30"
    )
    feature_args = f"--features-path {tmp_path}/scoring_features"

    assert run(f"build-registry {source_args}") == 0
    assert run(f"retrain {job_args} --max-rounds 2 --min-leaf-rows 3") == 0
    assert run(f"score-daily {job_args}") == 0
    assert (
        run(f"explain {feature_args} {model_args} --output-path {tmp_path}/reasons")
        == 0
    )

    columns = "user_id", "churn_probability"
    predictions = collect_sorted_rows(
        RunFolders(spark, f"{tmp_path}/predictions").read(PREDICTIONS_SCHEMA), *columns
    )
    assert predictions
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/reasons"), *columns)
        == predictions
    )
    assert len(ModelStore(spark, f"{tmp_path}/models").load().trees) <= 2


def test_stream_without_interval_processes_available_data(spark, run, tmp_path):
    inbox_path = write_lake(tmp_path / "inbox", make_event("a"))
    assert (
        run(
            f"stream --name registry --inbox-path {inbox_path} --output-path {tmp_path}/job"
        )
        == 0
    )
    assert collect_sorted_rows(
        RegistryStream(spark, f"{tmp_path}/job").read(), "user_id"
    ) == [("a",)]


def test_all_reports_write_non_empty_output(spark, awkward_tables, tmp_path):
    dataset = Dataset(spark, awkward_tables)
    input_paths = (
        dataset.lake_path,
        dataset.export_registry(),
        dataset.training_path,
        dataset.scoring_path,
    )

    def run_report(name: str) -> int:
        output_path = str(tmp_path / name)
        return write_report(
            spark, name, output_path, RUN_DATE, *input_paths, dataset.model_path
        ).row_count

    assert all(run_in_parallel(spark, run_report, list(REPORTS)))


def test_all_streams_start_with_empty_input(spark, awkward_tables, tmp_path):
    registry_path = Dataset(spark, awkward_tables).export_registry()
    inbox_path = tmp_path / "inbox"
    inbox_path.mkdir()
    for name in STREAMS:
        run_stream(
            spark,
            name,
            str(inbox_path),
            str(tmp_path / name),
            registry_path,
            awkward_tables,
        )


def test_report_error_identifies_missing_path(run, tmp_path, capsys):
    assert run(f"report --name retention --output-path {tmp_path}") == 1
    assert "needs a lake path" in capsys.readouterr().err


def test_failed_job_prints_error_and_exits_nonzero(run, tmp_path, capsys):
    assert run(f"score --features-path f --model-path {tmp_path} --output-path o") == 1
    assert f"ebbwatch: No model in {tmp_path}" in capsys.readouterr().err
