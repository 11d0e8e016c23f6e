from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from ebbwatch.errors import ConfigurationError, NotFoundError, UnreadableDataError
from ebbwatch.plans.registry import (
    RegistryBuildResult,
    build_registry,
    catch_up_registry,
    copy_registry,
    top_up_registry,
)
from ebbwatch.sources.registry import InstallRegistry
from tests.awkward_tables import EDGE_CASE_IDS
from tests.support import (
    at,
    make_event,
    parse_date,
    make_registry_df,
    collect_sorted_rows,
    fail_before_commit,
    write_lake,
    write_registry,
)

HEADER = "user_id,estimated_install_time\n"


def test_csv_round_trip_preserves_ids_and_timestamps(spark, tmp_path):
    user_ids = [
        *EDGE_CASE_IDS,
        '""',
        '"',
        "\\",
        "a\r",
        "\n",
        "\t",
        "null",
        "user_id",
        "\ufeffa",
        "a\0",
    ]
    timestamps = [
        "2025-03-09 02:30:00.000001",
        "1969-12-31 23:59:59.5",
        "0001-01-01",
        None,
        None,
    ]
    entries = [(user_id, timestamp) for user_id in user_ids for timestamp in timestamps]
    registry_path = write_registry(spark, tmp_path, *entries)

    assert collect_sorted_rows(
        InstallRegistry(spark, registry_path).read()
    ) == collect_sorted_rows(make_registry_df(spark, *entries))
    assert all(file.read_text().startswith(HEADER) for file in tmp_path.glob("*/*.csv"))


@pytest.mark.parametrize(
    "text",
    [
        "id,time\n007,2025-03-01\n",
        HEADER + "007,not a time\n",
        HEADER + "007,2025-02-30\n",
    ],
)
def test_read_fails_on_invalid_header_or_timestamp(spark, tmp_path, text):
    (tmp_path / "installs.csv").write_text(text)
    with pytest.raises(SparkRuntimeException, match="installs.csv"):
        InstallRegistry(spark, str(tmp_path / "installs.csv")).read().collect()


@pytest.mark.parametrize("time", ["2025", "2025-06", "2025-06-22 10"])
def test_truncated_timestamp_is_rejected_even_when_selecting_only_ids(
    spark, tmp_path, time
):
    csv_path = tmp_path / "installs.csv"
    csv_path.write_text(f"{HEADER}a,2025-06-22\nb,{time}\n")

    with pytest.raises(SparkRuntimeException, match=f"'{time}'"):
        InstallRegistry(spark, str(csv_path)).read().select("user_id").collect()
    with pytest.raises(UnreadableDataError, match=f"'{time}'"):
        copy_registry(spark, str(csv_path), str(tmp_path / "registry"))
    with pytest.raises(NotFoundError):
        InstallRegistry(spark, str(tmp_path / "registry")).read()


def test_reads_timezone_offsets_and_crlf_line_endings(spark, tmp_path):
    lines = [
        HEADER.strip(),
        "a,2025-06-22T10:00:00Z",
        '"b\r\n","2025-06-22 10:00:00+00:00"',
        "c,2025-06-22 15:30:00+05:30",
        "d,",
        "",
    ]
    (tmp_path / "installs.csv").write_text(
        "".join(f"{line}\r\n" for line in lines), newline=""
    )

    expected_time = at("2025-06-22 10:00")
    entries = collect_sorted_rows(InstallRegistry(spark, str(tmp_path)).read())
    assert entries == [
        ("a", expected_time),
        ("b\r\n", expected_time),
        ("c", expected_time),
        ("d", None),
    ]


def test_standalone_csv_is_importable_but_read_only(spark, tmp_path):
    csv_path = tmp_path / "installs.csv"
    csv_path.write_text(HEADER + "007,2025-03-01 10:00:00.123\n8,2025-03-02\n9,\n")

    copy_registry(spark, str(csv_path), str(tmp_path / "registry"))

    assert collect_sorted_rows(
        InstallRegistry(spark, str(tmp_path / "registry")).read()
    ) == [
        ("007", at("2025-03-01 10:00:00.123")),
        ("8", at("2025-03-02")),
        ("9", None),
    ]
    with pytest.raises(ConfigurationError, match="import"):
        InstallRegistry(spark, str(csv_path)).add(
            make_registry_df(spark), parse_date("2025-06-30")
        )


def test_missing_registry_raises_not_found(spark, tmp_path):
    with pytest.raises(NotFoundError):
        InstallRegistry(spark, str(tmp_path)).read()


def test_registry_replace_is_atomic(spark, tmp_path):
    registry = InstallRegistry(spark, write_registry(spark, tmp_path, ("old", None)))
    with fail_before_commit():
        registry.replace(make_registry_df(spark, ("new", None)))
    assert collect_sorted_rows(registry.read()) == [("old", None)]

    registry.replace(make_registry_df(spark, ("new", None)))
    assert collect_sorted_rows(registry.read()) == [("new", None)]


def test_build_registry_counts_invalid_events_as_activity(spark, tmp_path):
    lake_path = write_lake(
        tmp_path / "lake",
        make_event("a", "2025-03-02"),
        make_event("a", "1999-01-01", None, -1, d="2025-03-03"),
        make_event("", "?", d="2025-03-03"),
        make_event(None),
    )
    registry_path = str(tmp_path / "registry")
    assert build_registry(spark, lake_path, registry_path) == RegistryBuildResult(
        event_count=4, user_count=2
    )
    assert collect_sorted_rows(InstallRegistry(spark, registry_path).read()) == [
        ("", None),
        ("a", at("1999-01-01")),
    ]


def test_incremental_update_is_insert_only_and_skips_write_without_new_users(
    spark, tmp_path
):
    registry_path = write_registry(
        spark, tmp_path / "registry", ("known", "2025-06-20"), ("blank", None)
    )
    lake_path = write_lake(
        tmp_path / "lake",
        *(
            make_event(user_id, "2025-06-10")
            for user_id in ("known", "blank", "new", None)
        ),
        *(
            make_event(user_id, "2025-06-09")
            for user_id in ("new", "before the lookback")
        ),
    )
    assert (
        top_up_registry(spark, lake_path, registry_path, parse_date("2025-06-30")) == 1
    )
    assert collect_sorted_rows(
        InstallRegistry(spark, registry_path).read_with_dates()
    ) == [
        ("blank", None, None),
        ("known", at("2025-06-20"), None),
        ("new", at("2025-06-10"), parse_date("2025-06-30")),
    ]

    files_before = set(Path(registry_path).rglob("*"))
    assert (
        top_up_registry(spark, lake_path, registry_path, parse_date("2025-06-30")) == 0
    )
    assert set(Path(registry_path).rglob("*")) == files_before


def test_interrupted_catch_up_resumes_from_first_incomplete_date(spark, tmp_path):
    registry_path = write_registry(spark, tmp_path / "registry")
    lake_path = write_lake(
        tmp_path / "lake",
        make_event("a", "2025-06-05"),
        make_event("b", "2025-06-23"),
        make_event("b", "2025-06-01", d="2025-06-24"),
        make_event("c", "?", d="2025-06-25"),
        make_event("c", "2025-06-26"),
        make_event("after the last run", "2025-06-27"),
    )
    job_args = (
        spark,
        lake_path,
        registry_path,
        parse_date("2025-06-22"),
        parse_date("2025-06-26"),
    )
    registry = InstallRegistry(spark, registry_path)

    with fail_before_commit(write=2):
        catch_up_registry(*job_args)
    assert collect_sorted_rows(registry.read(), "user_id") == [("a",)]

    assert [catch_up_registry(*job_args), catch_up_registry(*job_args)] == [2, 0]
    assert collect_sorted_rows(registry.read_with_dates()) == [
        ("a", at("2025-06-05"), parse_date("2025-06-22")),
        ("b", at("2025-06-23"), parse_date("2025-06-23")),
        ("c", None, parse_date("2025-06-25")),
    ]
