"""Streaming job that incrementally updates session summaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.times import date_of, start_of_week
from ebbwatch.operators.cleaning import user_hour_hash, filter_valid_events
from ebbwatch.operators.sessions import (
    SESSION_KEY,
    to_event_spans,
    span_merge_aggregates,
    aggregate_spans_by_session,
    aggregate_spans_by_type,
)
from ebbwatch.operators.skew import UserLookup
from ebbwatch.schemas import (
    CLEAN_EVENTS_SCHEMA,
    DATE,
    DOUBLE,
    EVENT_COLUMNS,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from ebbwatch.sources.tables import (
    COMPRESSION_OPTIONS,
    KeyedTable,
    VersionedTable,
    repartition_for_write,
    count_rows_by_partition,
)
from ebbwatch.streaming.job import StreamJob

_SESSION_SCHEMA = build_schema(
    user_id=STRING,
    session_id=LONG,
    session_start=TIMESTAMP_NTZ,
    session_end=TIMESTAMP_NTZ,
)
_SPANS_SCHEMA = build_schema(
    _SESSION_SCHEMA, event_type=STRING, event_count=LONG, id_week=LONG
)
_SUMMARIES_SCHEMA = build_schema(
    _SESSION_SCHEMA, duration_min=DOUBLE, event_count=LONG, distinct_event_types=LONG
)

_MILLIS_PER_WEEK = 7 * 24 * 60 * 60 * 1000
_NUM_WEEK_BUCKETS = 256


class SessionStream(StreamJob):
    """Upserts the summary of each session with new events in a micro-batch. Sessions never expire.

    Duplicates can arrive at any time, so deduplication uses a table rather than executor state.
    New events are pre-aggregated into one span per session, event type and date. Summaries are
    rebuilt from these spans, so even very large sessions never need an event-level rescan. Spans
    are partitioned by the week encoded in the session ID, and a batch reads only its sessions' weeks.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.seen = VersionedTable(
            spark,
            f"{self.path}/seen_events",
            build_schema(CLEAN_EVENTS_SCHEMA, event_week=DATE),
            partition_by=["event_week"],
            options=COMPRESSION_OPTIONS,
        )
        self.spans = VersionedTable(
            spark,
            f"{self.path}/spans",
            _SPANS_SCHEMA,
            partition_by=["id_week"],
            options=COMPRESSION_OPTIONS,
        )
        self.sessions = KeyedTable(
            spark, f"{self.path}/sessions", _SUMMARIES_SCHEMA, SESSION_KEY
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = filter_valid_events(batch_df).withColumn(
            "event_week", start_of_week("event_time")
        )
        self.seen.append_unseen(valid_df, EVENT_COLUMNS, batch_id, user_hour_hash())
        self.spans.append(
            _aggregate_partitioned_spans(self.seen.written_in(batch_id)), batch_id
        )

        new_spans_df = self.spans.written_in(batch_id)
        affected_sessions_df = new_spans_df.select(*SESSION_KEY).distinct()
        user_spans_df = UserLookup.of_users_in(new_spans_df).narrow(
            self.spans.read_beside(new_spans_df, batch_id)
        )
        prior_spans_df = user_spans_df.join(
            affected_sessions_df, list(SESSION_KEY), "left_semi"
        )
        spans_df = new_spans_df.unionByName(prior_spans_df).repartition(*SESSION_KEY)
        self.sessions.upsert(
            aggregate_spans_by_session(aggregate_spans_by_type(spans_df)), batch_id
        )

    def read(self) -> DataFrame:
        return self.sessions.read()


def _aggregate_partitioned_spans(events_df: DataFrame) -> DataFrame:
    """Aggregate events into spans and repartition them for writing in a single shuffle.

    Each span covers one date, so a long-running session is still distributed across tasks.
    """
    spans_df = to_event_spans(events_df).withColumns(
        {"id_week": _session_week_bucket(), "date": date_of("session_start")}
    )
    row_counts = count_rows_by_partition(spans_df, "id_week")
    return (
        repartition_for_write(
            spans_df, "id_week", row_counts, F.xxhash64(*SESSION_KEY, "date")
        )
        .groupBy("id_week", "bundle", *SESSION_KEY, "event_type", "date")
        .agg(*span_merge_aggregates())
    )


def _session_week_bucket() -> Column:
    """Return the week bucket of a session ID, interpreted as a start time in epoch milliseconds.

    Counter-based IDs all fall in bucket 0. Buckets wrap around, so the number of partitions stays
    bounded even for random IDs.
    """
    return F.pmod(
        F.floor(F.col("session_id") / _MILLIS_PER_WEEK), F.lit(_NUM_WEEK_BUCKETS)
    )
