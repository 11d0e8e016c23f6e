from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ebbwatch.functions.times import (
    day_number,
    minutes_between,
    parse_time,
    to_utc_time,
    start_of_week,
)
from ebbwatch.schemas import STRING, TIMESTAMP_NTZ, build_schema
from ebbwatch.session import create_dataframe
from tests.support import at, parse_date

VALID_TIMESTAMPS = {
    "2025-03-01": "2025-03-01 00:00:00",
    "2024-02-29 23:59:59": "2024-02-29 23:59:59",
    "2025-03-01T10:00:00.5": "2025-03-01 10:00:00.500000",
    "2025-03-01 10:00:00.123456Z": "2025-03-01 10:00:00.123456",
    "2025-03-01T10:00:00+14:00": "2025-02-28 20:00:00",
    "2025-03-01T10:00:00-00:30": "2025-03-01 10:30:00",
    "2025-03-09 02:30:00": "2025-03-09 02:30:00",
}
# Synthetic examples of malformed timestamps.
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025",
    "2025-3-1",
    "2025-02-29",
    "0000-00-00 00:00:00",
    "2025-03-01Z",
    "2025-03-01+02:00",
    "2025-03-01 10:00",
    "2025-03-01 24:00:00",
    "2025-03-01 23:59:60",
    "2025-03-01 10:00:00.",
    "2025-03-01 10:00:00.1234567",
    "2025-03-01t10:00:00",
    "2025-03-01T10:00:00+14:01",
    "2025-03-01T10:00:00+0200",
    "2025-03-01 10:00:00 UTC",
    " 2025-03-01",
    "2025-03-01\n",
    "٢٠٢٥-٠٣-٠١",
    "1743508800123",
    "now",
]


def parsed(spark, timestamp_strings) -> list:
    df = create_dataframe(
        spark, [(text,) for text in timestamp_strings], build_schema(text=STRING)
    )
    return [row[0] for row in df.select(parse_time(F.col("text"))).collect()]


def between(spark, time_func, start: str, *ends: str) -> list:
    df = create_dataframe(
        spark,
        [(at(start), at(end)) for end in ends],
        build_schema(a=TIMESTAMP_NTZ, b=TIMESTAMP_NTZ),
    )
    return [row[0] for row in df.select(time_func(F.col("a"), F.col("b"))).collect()]


def test_valid_timestamps_parse_to_utc(spark):
    assert parsed(spark, VALID_TIMESTAMPS) == [
        at(timestamp) for timestamp in VALID_TIMESTAMPS.values()
    ]


def test_invalid_timestamps_parse_to_null(spark):
    assert dict(
        zip(INVALID_TIMESTAMPS, parsed(spark, INVALID_TIMESTAMPS))
    ) == dict.fromkeys(INVALID_TIMESTAMPS)


_TIMEZONES = st.integers(-840, 840).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.datetimes(datetime(1000, 1, 1), datetime(9000, 1, 1), timezones=_TIMEZONES)
    )
)
def test_parse_time_matches_standard_library(spark, timestamps):
    expected_utc = [
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        for timestamp in timestamps
    ]
    assert (
        parsed(spark, [timestamp.isoformat() for timestamp in timestamps])
        == expected_utc
    )


def test_to_utc_time_is_independent_of_session_timezone(spark):
    timestamp_df = spark.sql("SELECT TIMESTAMP '2025-11-02 06:30:00.000001Z' AS moment")
    utc_df = timestamp_df.select(
        to_utc_time(F.col("moment"), timestamp_df.schema["moment"].dataType)
    )
    assert utc_df.first()[0] == at("2025-11-02 06:30:00.000001")


def test_day_number_floors_to_24_hour_periods(spark):
    timestamps = [
        "2025-03-08 22:59:59.999999",
        "2025-03-09 01:00:00",
        "2025-03-09 22:59:59.999999",
        "2025-03-09 23:00:00",
    ]
    assert between(spark, day_number, "2025-03-08 23:00:00", *timestamps) == [
        -1,
        0,
        0,
        1,
    ]


def test_minutes_between_keeps_fractions_and_ignores_daylight_saving(spark):
    assert between(
        spark, minutes_between, "2025-03-09 01:00:00", "2025-03-09 04:00:30"
    ) == [180.5]


def test_weeks_start_on_monday(spark):
    week_starts = between(
        spark,
        lambda _, end: start_of_week(end),
        "2025-01-01",
        "2025-03-09 23:59",
        "2025-03-10",
    )
    assert week_starts == [parse_date("2025-03-03"), parse_date("2025-03-10")]
