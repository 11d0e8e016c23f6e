import re
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise
from statistics import fmean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.operators.features import compute_first_week_features
from ebbwatch.operators.installs import get_registered_installs
from ebbwatch.operators.labels import compute_churn_labels
from ebbwatch.queries.dataset import Dataset
from ebbwatch.rules import (
    CORE_EVENTS,
    DEFAULT_RULES,
    NOTIFICATION_ALLOWED,
    DayRange,
    FeatureRules,
)
from ebbwatch.schemas import FEATURE_COLUMNS
from tests.support import (
    LARGE_SCALE_CONF,
    at,
    make_event,
    make_events_df,
    parse_date,
    get_physical_plan,
    make_registry_df,
    collect_sorted_rows,
    settings_of,
    count_plan_nodes,
)

EXAMPLE_EVENTS = [
    make_event("a", "2024-01-01 23:00:00", "session_start", 1),
    make_event("a", "2024-01-01 23:10:00", "notification_permission_allowed", 1),
    make_event("a", "2024-01-02 01:00:00", "radar_tab_shown", 2, paying="true"),
    make_event("a", "2024-01-02 01:30:00", "radar_tab_shown", 2, paying="true"),
    # Day 7 after install (the ninth calendar date), then exactly day 8 and exactly day 30.
    make_event("a", "2024-01-09 22:00:00", "notification_opened", 3),
    make_event("a", "2024-01-09 23:00:00", "other", 4),
    make_event("a", "2024-01-31 23:00:00", "other", 5),
    # Returns just outside the label window: one second before day 30 and exactly on day 91.
    make_event("b", "2024-01-01 12:00:00", "other", 1),
    make_event("b", "2024-01-31 11:59:59", "other", 2),
    make_event("b", "2024-04-01 12:00:00", "other", 3),
    # Two sessions start at install time, and the user returns in the last second of day 90.
    make_event("c", "2024-01-01 00:00:00", "session_start", 1, paying="true"),
    make_event("c", "2024-01-01 00:00:00", "other", 2),
    make_event("c", "2024-01-03 00:00:00", "other", 3),
    make_event("c", "2024-03-31 23:59:59", "other", 4),
]
EXPECTED_FEATURES = {
    "total_events_7d": (5, 1, 3),
    "distinct_event_types_7d": (4, 1, 2),
    "total_sessions_7d": (3, 1, 3),
    "active_days_7d": (3, 1, 2),
    "avg_events_per_session_7d": (5 / 3, 1, 1),
    "events_per_active_day": (5 / 3, 1, 1.5),
    "paying_user": (0.4, 0, 1 / 3),
    "time_to_first_session_min": (120, 0, 0),
    "time_between_sessions_avg_min": (5730, 0, 1440),
    "core_event_interaction_count_7d": (3, 0, 1),
    "session_duration_mean_min": (40 / 3, 0, 0),
    "session_duration_max_min": (30, 0, 0),
    "session_duration_total_min": (40, 0, 0),
    "notifications_enabled": (1, 0, 0),
    "early_monetization": (1, 0, 1),
    "distinct_events_per_session": (4 / 3, 1, 1),
    "days_with_notifications": (2, 0, 0),
    "max_gap_days": (7, 0, 2),
    "event_density": (5 / 3, 1, 1.5),
    "core_event_ratio": (0.6, 0, 1 / 3),
    "monetization_latency": (120, -1, 0),
    "churn": (0, 1, 0),
}


@pytest.mark.usefixtures("either_route")
def test_features_and_labels_match_expected_values(spark):
    events_df = make_events_df(spark, *EXAMPLE_EVENTS, *reversed(EXAMPLE_EVENTS))
    features = (
        compute_first_week_features(events_df, labelled=True)
        .toArrow()
        .sort_by("user_id")
    )
    for name, expected in EXPECTED_FEATURES.items():
        assert features[name].to_pylist() == pytest.approx(expected), name


def test_standalone_labels_match_and_are_final_after_91_calendar_days(spark):
    events_df = make_events_df(
        spark, *EXAMPLE_EVENTS, make_event("d", "2024-01-02 00:00:00")
    )
    assert collect_sorted_rows(
        compute_churn_labels(events_df, parse_date("2024-04-01")),
        "user_id",
        "churn",
        "is_settled",
    ) == [
        ("a", 0, True),
        ("b", 1, True),
        ("c", 0, True),
        ("d", 1, False),
    ]


def test_detects_label_window_activity_between_out_of_window_events(spark):
    rows = [
        make_event(
            f"{install_day}/{return_day}",
            str(at("2024-01-01") + timedelta(days=install_day + offset)),
        )
        for install_day in range(61)
        for return_day in (29.999, 30, 60, 90.999, 91)
        for offset in (0, 29.9999, return_day, 91)
    ]
    labels_df = compute_churn_labels(
        make_events_df(spark, *rows), parse_date("2025-01-01")
    )
    for user_id, churn in collect_sorted_rows(labels_df, "user_id", "churn"):
        assert churn == (not 30 <= float(user_id.split("/")[1]) < 91), user_id


def reference_features(events: set[tuple]) -> list[float]:
    install_time = min(ts for ts, *_ in events)
    week_events = [row for row in events if (row[0] - install_time).days <= 7]
    sessions = defaultdict(list)
    for ts, event_type, session_id, _ in week_events:
        sessions[session_id].append((ts, event_type))
    minute = timedelta(minutes=1)
    session_starts = sorted(min(session)[0] for session in sessions.values())
    durations = [
        (max(session)[0] - min(session)[0]) / minute for session in sessions.values()
    ]
    gaps = [
        (later - earlier) / minute for earlier, later in pairwise(session_starts)
    ] or [0]
    event_types = [row[1] for row in week_events]
    active_dates = {row[0].date() for row in week_events}
    core_count = sum(name in CORE_EVENTS for name in event_types)
    paying_count = sum(row[3] for row in week_events)
    return [
        len(week_events),
        len(set(event_types)),
        len(sessions),
        len(active_dates),
        len(week_events) / len(sessions),
        len(week_events) / len(active_dates),
        paying_count / len(week_events),
        gaps[0],
        fmean(gaps),
        core_count,
        fmean(durations),
        max(durations),
        sum(durations),
        int(NOTIFICATION_ALLOWED in event_types),
        int(paying_count > 0),
        fmean(len({name for _, name in session}) for session in sessions.values()),
        len(
            {
                row[0].date()
                for row in week_events
                if row[1] in DEFAULT_RULES.notification_events
            }
        ),
        max(
            ((b.date() - a.date()).days for a, b in pairwise(session_starts)), default=0
        ),
        len(week_events) / len(active_dates),
        core_count / len(week_events),
        gaps[0] if paying_count else -1,
    ]


_EVENTS = st.tuples(
    st.integers(0, 40).map(
        lambda step: at("2025-03-01 18:00") + timedelta(hours=6 * step)
    ),
    st.sampled_from(["session_start", "other", *DEFAULT_RULES.notification_events]),
    st.integers(0, 4),
    st.booleans(),
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(_EVENTS, min_size=1, max_size=15), min_size=12, max_size=12))
def test_features_match_reference(spark, histories):
    rows = [
        make_event(str(user_id), str(ts), event_type, session_id, paying=str(paying))
        for user_id, history in enumerate(histories)
        for ts, event_type, session_id, paying in history
    ]
    feature_rows = collect_sorted_rows(
        compute_first_week_features(make_events_df(spark, *rows)),
        "user_id",
        *FEATURE_COLUMNS,
    )
    assert len(feature_rows) == len(histories)
    for user_id, *features in feature_rows:
        assert features == pytest.approx(
            reference_features(set(histories[int(user_id)]))
        )


@pytest.mark.usefixtures("either_route")
def test_supplied_installs_keep_pre_install_events_and_drop_unmatched_users(spark):
    pre_install_events = [
        make_event("a", f"2024-{month:02}-01", session_id=month)
        for month in range(1, 13)
    ]
    events_df = make_events_df(
        spark,
        *pre_install_events,
        make_event("a", "2025-01-09"),
        make_event("b"),
        make_event("c"),
    )
    registry_df = make_registry_df(
        spark, ("a", "2025-01-01"), ("a", "2025-02-01"), ("b", None)
    )

    (user,) = compute_first_week_features(
        events_df, installs=get_registered_installs(registry_df)
    ).collect()

    assert (user.user_id, user.install_time, user.active_days_7d) == (
        "a",
        at("2025-01-01"),
        12,
    )
    assert user.time_to_first_session_min == -335 * 24 * 60
    assert user.max_gap_days == 31


def test_windows_and_core_events_are_configurable(spark):
    rules = FeatureRules(
        last_observed_day=0, label_days=DayRange(2, 2), core_events=("other",)
    )
    features_df = compute_first_week_features(
        make_events_df(spark, *EXAMPLE_EVENTS), labelled=True, rules=rules
    )
    assert collect_sorted_rows(
        features_df, "user_id", "total_events_7d", "core_event_ratio", "churn"
    ) == [
        ("a", 4, 0.0, 1),
        ("b", 1, 1.0, 1),
        ("c", 2, 0.5, 0),
    ]


def test_events_are_filtered_by_time_before_single_shuffle(spark, small_tables):
    features_df = compute_first_week_features(
        Dataset(spark, small_tables).events(), labelled=True
    )

    assert (
        count_plan_nodes("Scan parquet", features_df),
        count_plan_nodes("Exchange", features_df),
    ) == (1, 1)
    pre_shuffle_plan = re.split(r"\n\(\d+\) Exchange", get_physical_plan(features_df))[
        0
    ]
    assert (
        "INTERVAL '91" in pre_shuffle_plan
        and count_plan_nodes("Window", features_df) == 0
    )


@pytest.mark.parametrize(
    "settings, passes", [({}, 2), (LARGE_SCALE_CONF, 3)], ids=["even", "heavy"]
)
def test_events_are_scanned_at_most_three_times(spark, settings, passes):
    rows = [make_event(str(user_id)) for user_id in range(60)] + [
        make_event("heavy")
    ] * 40
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    events_df = make_events_df(spark, *rows)
    with settings_of(spark, settings):
        features_df = compute_first_week_features(
            events_df.mapInArrow(count_rows, events_df.schema), labelled=True
        )
        assert len(features_df.collect()) == 61
    assert rows_read.value == passes * len(rows)


@pytest.mark.usefixtures("either_route")
def test_categories_use_earliest_event_and_break_ties_by_smallest_value(spark):
    events_df = make_events_df(
        spark,
        make_event("a", "2025-03-02", country="AT"),
        make_event("a", "2025-03-01", country="US", device_type="Android"),
        make_event("a", "2025-03-01", country="DE", device_type=None),
    )
    features_df = compute_first_week_features(events_df, with_categories=True)
    assert collect_sorted_rows(features_df, "country", "device_type") == [
        ("DE", "unknown")
    ]
