from collections import Counter
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import TimestampType

from ebbwatch.errors import MissingColumnError, NotFoundError, UnreadableDataError
from ebbwatch.operators.cleaning import clean_events
from ebbwatch.operators.selection import sample_deterministically
from ebbwatch.queries.dataset import Dataset
from ebbwatch.queries.ingestion import sample_events
from ebbwatch.schemas import (
    CLEAN_EVENTS_SCHEMA,
    DOUBLE,
    BOOLEAN,
    LAKE_EVENTS_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from ebbwatch.sources.lake import (
    LAKE_COLUMNS_KEY,
    EventLake,
    append_to_lake,
    read_deliveries,
)
from tests.support import (
    at,
    make_event,
    make_events_df,
    parse_date,
    get_physical_plan,
    collect_sorted_rows,
    settings_of,
    write_lake,
    write_table,
)

FIRST = parse_date("2025-03-02")
LAST = parse_date("2025-03-04")


@pytest.fixture
def damaged(spark, tmp_path: Path) -> EventLake:
    """Create a lake with synthetic corrupt files and no partition for 2025-03-03."""
    write_lake(
        tmp_path, *(make_event(str(day), f"2025-03-0{day}") for day in (1, 2, 4, 5))
    )
    valid_bytes = (tmp_path / "d=2025-03-02/part-0.parquet").read_bytes()
    (tmp_path / "d=2025-03-02/notes.txt").write_text("not data")
    (tmp_path / "d=2025-03-04/cut-short.parquet").write_bytes(valid_bytes[:-20])
    (tmp_path / "d=2025-03-04/no-bytes.parquet").touch()
    (tmp_path / "d=2025-03-05/junk.parquet").write_text("junk outside the range")
    write_table(tmp_path / "d=2025-03-02/no-rows.parquet", [], LAKE_EVENTS_SCHEMA[:-1])
    return EventLake(spark, str(tmp_path))


def test_tolerant_scan_skips_corrupt_files(damaged):
    events_df = damaged.scan(FIRST, LAST, tolerant=True)
    assert collect_sorted_rows(events_df, "user_id", "d") == [("2", FIRST), ("4", LAST)]


def test_reports_missing_partitions_and_corrupt_files_in_range(damaged):
    faults = damaged.find_faults(FIRST, LAST)
    assert faults.missing_dates == (parse_date("2025-03-03"),)
    assert [Path(path).stem for path in faults.unreadable_files] == [
        "cut-short",
        "no-bytes",
    ]


def test_strict_scan_fails_only_on_corrupt_files_in_range(damaged):
    assert damaged.scan(last=FIRST).count() == 2
    with pytest.raises(Py4JJavaError, match="cut-short.parquet"):
        damaged.scan(FIRST, LAST).collect()


@pytest.fixture
def mixed(spark, tmp_path: Path) -> EventLake:
    """Create a lake with five rows in each of three schemas in both date partitions. The last
    partition also has two deliberately corrupted files: one with a bad page, one a bad footer.
    """
    base_schema = LAKE_EVENTS_SCHEMA[:-1]
    noon = "2025-03-01 12:00:00"
    schema_variants = {
        "text": (base_schema, make_event("text", noon, paying="true")),
        "flag [1]": (
            build_schema(base_schema, paying=BOOLEAN),
            make_event("flag", noon, paying=True),
        ),
        "instant": (
            build_schema(base_schema, event_time=TimestampType()),
            make_event("instant", at(f"{noon}Z"), paying="true", d="2025-03-01"),
        ),
    }
    for partition_date in FIRST, LAST:
        for name, (schema, row) in schema_variants.items():
            write_table(
                tmp_path / f"d={partition_date}/{name}.parquet", [row] * 5, schema
            )
    valid_bytes = (tmp_path / f"d={LAST}/text.parquet").read_bytes()
    footer_start = len(valid_bytes) - 8 - int.from_bytes(valid_bytes[-8:-4], "little")
    corrupt_ranges = {
        "bad page": (footer_start - 70, footer_start),
        "bad footer": (footer_start, len(valid_bytes) - 8),
    }
    for name, (start, end) in corrupt_ranges.items():
        corrupt_bytes = (
            valid_bytes[:start] + b"\xff" * (end - start) + valid_bytes[end:]
        )
        (tmp_path / f"d={LAST}/{name}.parquet").write_bytes(corrupt_bytes)
    return EventLake(spark, str(tmp_path))


def test_scan_reads_all_valid_files_and_reports_corrupt_files(mixed):
    events_df, faults = mixed.scan_around_faults(LAST, LAST)

    assert Counter(
        collect_sorted_rows(events_df, "user_id", "event_time", "paying")
    ) == {
        (user_id, "2025-03-01 12:00:00", "true"): 5
        for user_id in ("text", "flag", "instant")
    }
    assert events_df.select("user_id").count() == 15
    assert [Path(path).stem for path in faults.unreadable_files] == [
        "bad footer",
        "bad page",
    ]


def test_strict_scan_allows_schema_drift_but_fails_on_corrupt_files(mixed):
    assert len(mixed.scan(last=FIRST).collect()) == 15
    corrupt_files_pattern = r"damaged: [^,]*bad footer[^,]*, [^,]*bad page[^,]*$"
    with pytest.raises(UnreadableDataError, match=corrupt_files_pattern):
        mixed.scan()


def test_scan_prunes_partitions_and_columns(damaged):
    events_df = damaged.scan(FIRST, LAST, ["user_id", "event_time"])
    assert {Path(path).parent.name for path in events_df.inputFiles()} == {
        f"d={FIRST}",
        f"d={LAST}",
    }
    assert "ReadSchema: struct<user_id:string,event_time:string>" in get_physical_plan(
        events_df
    )


def test_date_range_without_partitions_is_empty(damaged):
    assert damaged.scan(first=parse_date("2026-01-01")).isEmpty()
    assert (
        len(
            damaged.find_faults(
                parse_date("2026-01-01"), parse_date("2026-01-02")
            ).missing_dates
        )
        == 2
    )


def test_scan_raises_on_missing_path_or_column(spark, damaged, tmp_path):
    with pytest.raises(NotFoundError):
        EventLake(spark, str(tmp_path / "nowhere")).scan()
    with pytest.raises(MissingColumnError, match="colour"):
        damaged.scan(columns=["user_id", "colour"])


def test_appended_events_round_trip_unchanged(spark, tmp_path):
    events_df = make_events_df(
        spark, make_event(), make_event(), make_event(None, None, d="2025-03-02")
    )
    append_to_lake(events_df, str(tmp_path))
    append_to_lake(events_df, str(tmp_path))
    assert collect_sorted_rows(
        EventLake(spark, str(tmp_path)).scan()
    ) == collect_sorted_rows(events_df.union(events_df))


def test_schema_override_supports_timestamp_and_boolean_columns(spark, tmp_path):
    row = ("a", at("2025-03-01 12:00"), "open", 1, "US", "iOS", True)
    write_table(tmp_path / "d=2025-03-01/part-0.parquet", [row], CLEAN_EVENTS_SCHEMA)
    with settings_of(
        spark, {LAKE_COLUMNS_KEY: "event_time timestamp_ntz, paying boolean"}
    ):
        assert collect_sorted_rows(
            clean_events(EventLake(spark, str(tmp_path)).scan())
        ) == [row]


def test_read_deliveries_aligns_columns_by_name(spark, tmp_path):
    noon = at("2025-03-01 12:00")
    drifted_schema = build_schema(
        sdk=STRING,
        paying=BOOLEAN,
        session_id=DOUBLE,
        event_time=TIMESTAMP_NTZ,
        user_id=LONG,
    )
    paths = [
        write_table(
            tmp_path / "usual.parquet",
            [make_event(paying="TRUE")] * 2,
            LAKE_EVENTS_SCHEMA,
        ),
        write_table(
            tmp_path / "other.parquet",
            [("v2", None, float("nan"), noon, 7)],
            drifted_schema,
        ),
    ]
    standard_row = ("a", noon, "other", 1, "US", "Android", True, noon.date())
    assert collect_sorted_rows(read_deliveries(spark, paths)) == [
        ("7", noon, None, None, None, None, False, None),
        standard_row,
        standard_row,
    ]


def test_sampling_preserves_rows_and_is_independent_of_partitioning(
    spark, awkward_tables
):
    events_df = Dataset(spark, awkward_tables).events()
    sample = collect_sorted_rows(sample_events(spark, awkward_tables))

    assert len(sample) == 100
    assert not Counter(sample) - Counter(collect_sorted_rows(events_df))
    assert (
        collect_sorted_rows(
            sample_deterministically(events_df.repartition(5, "event_type"))
        )
        == sample
    )
    assert (
        sample_deterministically(
            make_events_df(spark, make_event(), make_event())
        ).count()
        == 2
    )
