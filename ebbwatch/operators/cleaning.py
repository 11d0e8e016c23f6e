"""Validation, normalisation and deduplication of raw events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.times import date_of, time_literal, to_utc_time
from ebbwatch.rules import (
    EARLIEST_EVENT_TIME,
    LATEST_EVENT_TIME,
    MISSING_SESSION_ID,
    UNKNOWN,
)
from ebbwatch.schemas import (
    CATEGORY_COLUMNS,
    EVENT_COLUMNS,
    LAKE_EVENTS_SCHEMA,
    TIMESTAMP_NTZ,
    require_columns,
)


def is_complete() -> Column:
    """Check that the user id, event time, event type and session id are all non-null."""
    return (
        F.col("user_id").isNotNull()
        & F.col("event_time").isNotNull()
        & F.col("event_type").isNotNull()
        & F.col("session_id").isNotNull()
    )


def is_in_session() -> Column:
    """Check that the session id is not the missing-session sentinel."""
    return F.col("session_id") != MISSING_SESSION_ID


def has_plausible_time() -> Column:
    """Check that the parsed event time is in the accepted range, to catch misconfigured clocks."""
    return F.col("event_time").between(
        time_literal(EARLIEST_EVENT_TIME), time_literal(LATEST_EVENT_TIME)
    )


def is_valid() -> Column:
    """Check that a normalised event passes all validation rules."""
    return is_complete() & is_in_session() & has_plausible_time()


def is_paying() -> Column:
    """Check that ``paying`` is boolean true or case-insensitive "true"; "1" and "yes" are false."""
    return F.lower(F.col("paying").cast("string")).eqNullSafe("true")


def category_or_unknown(name: str) -> Column:
    """Fill nulls in a categorical column with "unknown". Empty strings remain a distinct value."""
    return F.coalesce(F.col(name).cast("string"), F.lit(UNKNOWN))


def user_hour_hash() -> Column:
    """Hash the user id, event date and hour, so even a hot key maps to many hash values."""
    return F.xxhash64("user_id", date_of("event_time"), F.hour("event_time"))


def parse_event_time(events: DataFrame) -> DataFrame:
    """Replace ``event_time`` with a UTC timestamp, or null if it cannot be parsed."""
    data_type = events.schema["event_time"].dataType
    if data_type == TIMESTAMP_NTZ:
        return events
    # Catalyst inlines a projected expression into every filter on it, which would parse each row
    # four times. A generator prevents that while still allowing pushdown of other predicates.
    parsed = to_utc_time(F.col("event_time"), data_type)
    return events.withColumn("event_time", F.explode(F.array(parsed)))


def normalise_events(events: DataFrame) -> DataFrame:
    """Parse event times, fill null categories and convert ``paying`` to boolean. Keeps all rows."""
    require_columns(events.columns, EVENT_COLUMNS, "the events")
    categories = {name: category_or_unknown(name) for name in CATEGORY_COLUMNS}
    return parse_event_time(events).withColumns({**categories, "paying": is_paying()})


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return normalised events that pass validation, keeping duplicates and extra columns.

    This needs no shuffle, so prefer it when duplicates cannot affect the result.
    """
    return normalise_events(events).filter(is_valid())


def clean_events(events: DataFrame) -> DataFrame:
    """Return valid events, deduplicated after normalisation."""
    return filter_valid_events(events).select(*EVENT_COLUMNS).distinct()


def conform_events(batch: DataFrame) -> DataFrame:
    """Conform a raw batch to the lake schema by name, parsing ``event_time`` and ``paying``.

    Missing columns are filled with null and extra columns are dropped. All rows are kept.
    """
    missing = {
        name: F.lit(None)
        for name in LAKE_EVENTS_SCHEMA.names
        if name not in batch.columns
    }
    events = parse_event_time(batch.withColumns(missing))
    converted = {"event_time": F.col("event_time"), "paying": is_paying()}
    return events.select(
        *(
            converted.get(field.name, F.col(field.name).try_cast(field.dataType)).alias(
                field.name
            )
            for field in LAKE_EVENTS_SCHEMA
        )
    )
