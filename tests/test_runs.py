import pytest

from ebbwatch.errors import (
    AlreadyExistsError,
    ConfigurationError,
    EmptyInputError,
    NotFoundError,
)
from ebbwatch.schemas import LONG, STRING, build_schema
from ebbwatch.sources.runs import RunFolders, open_runs
from tests.support import collect_sorted_rows, fail_before_commit, write_table

ID_SCHEMA = build_schema(id=LONG)


@pytest.fixture
def runs(spark, tmp_path) -> RunFolders:
    return RunFolders(spark, str(tmp_path))


def test_reads_all_files_of_latest_committed_run(spark, runs, tmp_path):
    runs.write(spark.range(10, 13, numPartitions=3), "2025-01-31_05-00-00")
    runs.write(spark.range(1), "2025-01-31")
    spark.range(1).write.parquet(str(tmp_path / "tmp"))
    with fail_before_commit():
        runs.write(spark.range(1), "2099-01-01_00-00-00")

    latest_rows = [(row_id, "2025-01-31_05-00-00") for row_id in (10, 11, 12)]
    assert collect_sorted_rows(runs.read(ID_SCHEMA)) == latest_rows
    assert collect_sorted_rows(runs.read(ID_SCHEMA, "2025-01-31")) == [
        (0, "2025-01-31")
    ]
    assert collect_sorted_rows(runs.read_all(ID_SCHEMA)) == [
        (0, "2025-01-31"),
        *latest_rows,
    ]
    with pytest.raises(NotFoundError, match="2099"):
        runs.read(ID_SCHEMA, "2099-01-01_00-00-00")


def test_back_to_back_runs_get_increasing_ids(spark, runs):
    written_runs = [runs.write(spark.range(row_count)) for row_count in range(3)]
    assert [run.row_count for run in written_runs] == [0, 1, 2]
    assert runs.run_ids() == [run.run_id for run in written_runs]


def test_write_rejects_duplicate_or_invalid_run_id(spark, runs):
    runs.write(spark.range(1), "2025-01-31")
    with pytest.raises(AlreadyExistsError):
        runs.write(spark.range(2), "2025-01-31")
    with pytest.raises(ConfigurationError):
        runs.write(spark.range(2), "latest")
    assert runs.read(ID_SCHEMA).count() == 1


def test_empty_run_is_not_committed_when_rows_are_required(spark, runs):
    with pytest.raises(EmptyInputError, match="nothing here"):
        runs.write(spark.range(0), if_empty="nothing here")
    for read in (runs.read, runs.read_all):
        with pytest.raises(NotFoundError, match="No finished run"):
            read(ID_SCHEMA)


def test_single_table_is_read_like_run_folders(spark, tmp_path):
    rows = [(1, "2025-01-30"), (2, "2025-01-31")]
    table = open_runs(
        spark,
        write_table(
            tmp_path / "a.parquet", rows, build_schema(ID_SCHEMA, run_id=STRING)
        ),
    )
    table_without_run_id = open_runs(
        spark, write_table(tmp_path / "b.parquet", [(3,)], ID_SCHEMA)
    )

    assert collect_sorted_rows(table.read(ID_SCHEMA)) == rows[1:]
    assert collect_sorted_rows(table.read(ID_SCHEMA, "2025-01-30")) == rows[:1]
    assert collect_sorted_rows(table_without_run_id.read(ID_SCHEMA)) == [(3, None)]
    with pytest.raises(NotFoundError):
        table.read(ID_SCHEMA, "2025-02-01")
