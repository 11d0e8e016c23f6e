import re

import pytest

from ebbwatch.operators.skew import UserLookup
from ebbwatch.schemas import LONG, STRING, build_schema
from ebbwatch.session import create_dataframe
from ebbwatch.sources.tables import MAX_LIVE_VERSIONS, KeyedTable, VersionedTable
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    fail_after_commit,
    fail_before_commit,
)

SCHEMA = build_schema(key=STRING, value=LONG)


@pytest.fixture
def rows(spark):
    return lambda **values: create_dataframe(spark, values.items(), SCHEMA)


def test_table_without_versions_is_empty(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "new"), SCHEMA)
    assert table.read().columns == SCHEMA.names
    assert table.read().isEmpty()


def test_append_is_idempotent_per_version(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, partition_by=["value"])
    table.append(rows(a=1), 0)
    with fail_before_commit():
        table.append(rows(b=2), 1)
    assert collect_sorted_rows(table.read()) == [("a", 1)]

    table.append(rows(b=2), 1)
    table.append(rows(b=2), 1)
    table.append(rows(), 2)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]
    assert collect_sorted_rows(table.read(before=1)) == [("a", 1)]
    assert [collect_sorted_rows(table.written_in(version)) for version in (1, 2)] == [
        [("b", 2)],
        [],
    ]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows(a=1))
    snapshot_df = table.read()
    table.replace(rows(b=2))
    table.append(rows(c=3))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [("a", 1)],
        [("b", 2), ("c", 3)],
    )


def test_upsert_keeps_latest_row_across_compactions(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=2)
    expected = {}
    for updates in [{"a": 1, "b": 1}, {"b": None}, {"c": 3, "a": 3}, {}, {"b": 5}]:
        table.upsert(rows(**updates))
        expected |= updates
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
        assert len(table.versions()) <= 2


def test_compaction_bounds_live_versions_and_write_amplification(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    live_version_counts = []
    for version in range(40):
        table.append(rows(a=version), version)
        live_version_counts.append(len(table.versions()))

    assert max(live_version_counts) == MAX_LIVE_VERSIONS
    assert collect_sorted_rows(table.read()) == [
        ("a", version) for version in range(40)
    ]
    assert collect_sorted_rows(table.read(before=5)) == [
        ("a", version) for version in range(5)
    ]
    assert collect_sorted_rows(table.written_in(MAX_LIVE_VERSIONS - 1)) == [
        ("a", MAX_LIVE_VERSIONS - 1)
    ]
    assert spark.read.parquet(str(tmp_path)).count() < 3 * 40


def test_failure_during_or_after_compaction_leaves_data_unchanged(
    spark, tmp_path, rows
):
    table = VersionedTable(
        spark, str(tmp_path), SCHEMA, partition_by=["value"], compact_every=2
    )
    table.append(rows(a=0))
    table.append(rows(a=1))
    for injected_failure in fail_before_commit(), fail_after_commit():
        with injected_failure:
            table.append(rows(a=2), 2)
        assert collect_sorted_rows(table.read()) == [("a", 0), ("a", 1)]

    table.append(rows(a=2), 2)
    assert collect_sorted_rows(table.read()) == [("a", 0), ("a", 1), ("a", 2)]


@pytest.mark.usefixtures("either_route")
def test_read_for_filters_by_user_before_shuffle(spark, tmp_path):
    schema = build_schema(user_id=STRING, value=LONG)
    table = KeyedTable(spark, str(tmp_path), schema, ["user_id"])
    for value in 1, 2:
        table.upsert(
            create_dataframe(
                spark, [(str(user_id), value) for user_id in range(50)], schema
            )
        )

    filtered_df = table.read_for(
        UserLookup.of_users_in(create_dataframe(spark, [("7", 0)], schema))
    )

    pre_shuffle_plan = re.split(r"\n\(\d+\) Exchange", get_physical_plan(filtered_df))[
        0
    ].partition("(1) Scan")[2]
    assert re.search("LeftSemi|xxhash64", pre_shuffle_plan)
    assert collect_sorted_rows(filtered_df) == [("7", 2)]


def test_deduplicates_within_and_across_batches_in_one_shuffle(
    spark, tmp_path, monkeypatch
):
    schema = build_schema(key=STRING, arrival=LONG, week=LONG)
    table = VersionedTable(spark, str(tmp_path), schema, partition_by=["week"])
    shuffle_counts = []

    def count_shuffles_and_append(df, version):
        shuffle_counts.append(get_physical_plan(df).count("hashpartitioning"))
        VersionedTable.append(table, df, version)

    monkeypatch.setattr(table, "append", count_shuffles_and_append)
    monkeypatch.setattr("ebbwatch.sources.tables._BUNDLE_ROWS", 10)
    old_rows, new_rows = (
        [(f"{week}-{i}", 5, week) for i in range(50)] for week in (1, 2)
    )
    late_rows = [("1-0", 0, 1), ("late", 7, 1), ("late", 6, 1)]

    table.append_unseen(
        create_dataframe(spark, old_rows + old_rows + new_rows[:5], schema), ["key"], 0
    )
    table.append_unseen(
        create_dataframe(spark, new_rows + late_rows, schema), ["key"], 1
    )
    table.append_unseen(create_dataframe(spark, [], schema), ["key"], 2)

    assert collect_sorted_rows(table.read()) == sorted(
        [*old_rows, *new_rows, ("late", 6, 1)]
    )
    assert shuffle_counts[:2] == [1, 1]
