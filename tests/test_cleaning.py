import pytest

from ebbwatch.errors import MissingColumnError
from ebbwatch.operators.cleaning import clean_events
from ebbwatch.queries.dataset import Dataset
from ebbwatch.reports.quality import count_cleaning_stages, profile_partitions
from tests.support import (
    at,
    make_event,
    make_events_df,
    parse_date,
    get_physical_plan,
    collect_sorted_rows,
)


def test_incomplete_and_sessionless_events_are_dropped(spark):
    events_df = make_events_df(
        spark,
        make_event("kept"),
        make_event("negative session", session_id=-2),
        make_event("empty type", event_type=""),
        make_event(None),
        make_event("no time", None, d="2025-03-01"),
        make_event("bad time", "not a time", d="2025-03-01"),
        make_event("no type", event_type=None),
        make_event("no session", session_id=None),
        make_event("outside a session", session_id=-1),
    )
    assert collect_sorted_rows(clean_events(events_df), "user_id") == [
        ("empty type",),
        ("kept",),
        ("negative session",),
    ]


def test_timestamp_bounds_are_inclusive(spark):
    timestamps = [
        "2017-12-31 23:59:59.999999",
        "2018-01-01",
        "2030-12-31",
        "2030-12-31 00:00:01",
    ]
    cleaned_df = clean_events(
        make_events_df(spark, *(make_event(event_time=ts) for ts in timestamps))
    )
    assert collect_sorted_rows(cleaned_df, "event_time") == [
        (at("2018-01-01"),),
        (at("2030-12-31"),),
    ]


def test_fills_null_categories_and_preserves_empty_strings(spark):
    events_df = make_events_df(
        spark, make_event(country=None, device_type=None), make_event(country="")
    )
    assert collect_sorted_rows(clean_events(events_df), "country", "device_type") == [
        ("", "Android"),
        ("unknown", "unknown"),
    ]


def test_paying_flag_requires_case_insensitive_true(spark):
    raw_values = ["true", "TRUE", "True", None, "1", "yes", " true", "false"]
    events_df = make_events_df(
        spark, *(make_event(str(value), paying=value) for value in raw_values)
    )
    paying_users = {
        user
        for user, flag in collect_sorted_rows(
            clean_events(events_df), "user_id", "paying"
        )
        if flag
    }
    assert paying_users == {"true", "TRUE", "True"}


def test_deduplicates_normalized_events_across_arrival_dates(spark):
    events_df = make_events_df(
        spark,
        make_event(event_time="2025-03-01 12:00:00", country=None, paying=None),
        make_event(
            event_time="2025-03-01T14:00:00+02:00", country="unknown", d="2025-03-20"
        ),
        make_event(event_time="2025-03-01 12:00:00", country="Unknown"),
    )
    assert collect_sorted_rows(clean_events(events_df), "country") == [
        ("Unknown",),
        ("unknown",),
    ]


def test_cleaning_is_idempotent(spark, awkward_tables):
    cleaned_df = clean_events(Dataset(spark, awkward_tables).events())
    assert collect_sorted_rows(clean_events(cleaned_df)) == collect_sorted_rows(
        cleaned_df
    )


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(MissingColumnError, match="session_id"):
        clean_events(make_events_df(spark).drop("session_id"))


def test_parses_timestamps_once_and_pushes_down_filters(spark, small_tables):
    plan = get_physical_plan(clean_events(Dataset(spark, small_tables).events()))
    assert plan.count("RLIKE") == 1
    assert "Not(EqualTo(session_id,-1))" in plan
    assert "d:date" not in plan


def test_stage_counts_are_zero_for_empty_input(spark):
    stages_df = count_cleaning_stages(make_events_df(spark))
    assert collect_sorted_rows(stages_df, "row_count", "user_count") == [(0, 0)] * 6


def test_partition_profile_includes_dates_without_rows(spark):
    profile_df = profile_partitions(
        make_events_df(spark, make_event(), make_event(), make_event(d="2025-03-03"))
    )
    assert collect_sorted_rows(
        profile_df, "d", "row_count", "late_rows", "repeated_rows"
    ) == [
        (parse_date("2025-03-01"), 2, 0, 1),
        (parse_date("2025-03-02"), 0, 0, 0),
        (parse_date("2025-03-03"), 1, 1, 0),
    ]
