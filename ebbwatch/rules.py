"""Business rules for event validation, cohort selection and churn labelling.

A user's "day n" starts n * 24 hours after their install. Cohorts, in contrast, are selected by
the calendar date of the install. All times are UTC.
"""

from dataclasses import dataclass
from typing import NamedTuple


class DayRange(NamedTuple):
    """An inclusive range of whole days."""

    first: int
    last: int

    @property
    def length(self) -> int:
        return self.last - self.first + 1


# Inclusive bounds for valid event times. Values outside them indicate an incorrect device clock.
EARLIEST_EVENT_TIME = "2018-01-01 00:00:00"
LATEST_EVENT_TIME = "2030-12-31 00:00:00"

# Sentinel values for events sent outside a session and for missing categories.
MISSING_SESSION_ID = -1
UNKNOWN = "unknown"

# Calendar days since install at which users are selected for training and scoring.
TRAINING_COHORT_AGE_DAYS = DayRange(91, 121)
SCORING_COHORT_AGE_DAYS = 8

# Number of daily partitions the daily job reads before the run date; also the allowed lateness.
LOOKBACK_DAYS = 20

# Probability thresholds for flagging a user in predictions, explanations and evaluation.
SCORING_THRESHOLD = 0.7
EXPLANATION_THRESHOLD = 0.5
EVALUATION_THRESHOLD = 0.5

# Event types that represent core app usage.
CORE_EVENTS = (
    "session_start",
    "whats_new_screen_shown",
    "forecast_tab_shown",
    "radar_tab_shown",
    "splash_screen_started",
)

# Event types in the notification funnel.
NOTIFICATION_ALLOWED = "notification_permission_allowed"
NOTIFICATION_RECEIVED = "notification_received"
NOTIFICATION_OPENED = "notification_opened"


@dataclass(frozen=True)
class FeatureRules:
    """Configuration for feature computation and churn labelling.

    The "first week" runs through the end of ``last_observed_day``, so by default it spans 192
    hours. A user has churned if they have no activity during ``label_days``.
    """

    last_observed_day: int = 7
    label_days: DayRange = DayRange(30, 90)
    core_events: tuple[str, ...] = CORE_EVENTS
    opt_in_event: str = NOTIFICATION_ALLOWED
    notification_events: tuple[str, ...] = (
        NOTIFICATION_RECEIVED,
        NOTIFICATION_OPENED,
        NOTIFICATION_ALLOWED,
    )


DEFAULT_RULES = FeatureRules()
