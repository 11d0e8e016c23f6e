import pytest

from ebbwatch.operators.sessions import sequence_sessions, summarise_sessions
from ebbwatch.queries.dataset import Dataset
from tests.support import (
    at,
    make_event,
    make_events_df,
    collect_sorted_rows,
    count_plan_nodes,
)


@pytest.mark.usefixtures("either_route")
def test_sessions_span_inactivity_gaps_and_are_scoped_per_user(spark):
    events_df = make_events_df(
        spark,
        make_event("a", "2025-03-01 10:00:00", "open"),
        make_event("a", "2025-03-01 10:00:00", "open"),
        make_event("a", "2025-03-01 10:00:00", "Zoom"),
        make_event("a", "2025-03-02 10:00:30", "open"),
        make_event("b", "2025-03-05 08:00:00", "open"),
    )
    assert collect_sorted_rows(summarise_sessions(events_df)) == [
        (
            "a",
            1,
            at("2025-03-01 10:00:00"),
            at("2025-03-02 10:00:30"),
            1440.5,
            3,
            2,
            "Zoom",
        ),
        (
            "b",
            1,
            at("2025-03-05 08:00:00"),
            at("2025-03-05 08:00:00"),
            0.0,
            1,
            1,
            "open",
        ),
    ]


@pytest.mark.usefixtures("either_route")
def test_tied_first_sessions_are_all_install_sessions(spark):
    events_df = make_events_df(
        spark,
        make_event(event_time="2025-03-01 23:00:00", session_id=9),
        make_event(event_time="2025-03-01 23:00:00", session_id=5),
        make_event(event_time="2025-03-02 01:00:00", session_id=2),
        make_event(event_time="2025-03-09 00:00:00", session_id=5),
    )
    sessions_df = sequence_sessions(events_df).drop(
        "user_id", "session_start", "previous_start"
    )
    assert collect_sorted_rows(sessions_df) == [
        (2, 3, False, False, 120.0, 1),
        (5, 1, True, False, None, None),
        (9, 2, True, True, 0.0, 0),
    ]


def test_summarise_sessions_uses_single_shuffle(spark, small_tables):
    assert (
        count_plan_nodes(
            "Exchange", summarise_sessions(Dataset(spark, small_tables).events())
        )
        == 1
    )
