import pytest

from ebbwatch.operators.cohorts import (
    select_cohort_events,
    horizon_events,
    horizons,
    install_dates,
    merged_horizons,
    select_scoring_cohort,
    count_sliding_cohorts,
    select_training_cohort,
)
from ebbwatch.operators.skew import UserLookup
from tests.support import (
    make_event,
    make_events_df,
    parse_date,
    make_registry_df,
    collect_sorted_rows,
)

RUN_DATE = parse_date("2025-06-30")


def test_training_cohort_is_91_to_121_calendar_days_old(spark):
    registry_df = make_registry_df(
        spark,
        ("90", "2025-04-01 00:00:00"),
        ("91", "2025-03-31 23:59:59"),
        ("121", "2025-03-01 00:00:00"),
        ("122", "2025-02-28 23:59:59"),
        ("no time", None),
    )
    assert collect_sorted_rows(
        select_training_cohort(registry_df, RUN_DATE), "user_id"
    ) == [("121",), ("91",)]


@pytest.mark.usefixtures("either_route")
def test_scoring_cohort_join_preserves_duplicate_events_without_fan_out(spark):
    registry_df = make_registry_df(
        spark, ("a", "2025-06-22"), ("a", "2025-06-22 23:59"), ("A", "2025-06-23")
    )
    events_df = make_events_df(
        spark,
        make_event("a"),
        make_event("a"),
        make_event("a", "?", d="2025-06-22"),
        make_event("A"),
    )
    snapshot_df = select_cohort_events(
        events_df, UserLookup(select_scoring_cohort(registry_df, RUN_DATE))
    )
    assert [
        (user_id, ts is None)
        for user_id, ts in collect_sorted_rows(snapshot_df, "user_id", "event_time")
    ] == [
        ("a", True),
        ("a", False),
        ("a", False),
    ]


@pytest.mark.usefixtures("either_route")
@pytest.mark.parametrize(
    ("spans", "days"), [(horizons, [0, 89, 90, 90]), (merged_horizons, [0, 90, 91])]
)
def test_duplicate_registry_users_fan_out_events_unless_horizons_are_merged(
    spark, spans, days
):
    registry_df = make_registry_df(
        spark, ("a", "2025-03-01 12:00"), ("a", "2025-03-02 12:00")
    )
    timestamps = [
        "2025-03-01 11:59:59",
        "2025-03-01 12:00:00",
        "2025-05-31 11:59:59",
        "2025-05-31 12:00:00",
        "2025-06-01 12:00:00",
    ]
    events_df = make_events_df(
        spark,
        *(make_event("a", ts) for ts in timestamps),
        make_event(None),
        make_event("b")
    )
    joined_df = horizon_events(events_df, UserLookup(spans(registry_df)))
    assert collect_sorted_rows(joined_df, "days_after_install") == [
        (day,) for day in days
    ]


def test_sliding_cohorts_count_distinct_users_per_window(spark):
    registry_df = make_registry_df(
        spark,
        ("a", "2025-03-01"),
        ("a", "2025-03-02"),
        ("a", "2025-03-06"),
        ("b", "2025-03-02"),
    )
    windows_df = count_sliding_cohorts(install_dates(registry_df), window_days=3)
    counts = collect_sorted_rows(
        windows_df, "window_end", "window_users", "last_day_users"
    )
    assert [(window_end.day, *user_counts) for window_end, *user_counts in counts] == [
        (1, 1, 1),
        (2, 2, 2),
        (3, 2, 0),
        (4, 2, 0),
        (6, 1, 1),
        (7, 1, 0),
        (8, 1, 0),
    ]
