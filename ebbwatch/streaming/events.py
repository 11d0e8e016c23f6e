"""Streaming jobs that store cleaned events or route raw events to install cohorts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.functions.times import date_of
from ebbwatch.operators.cleaning import user_hour_hash, filter_valid_events
from ebbwatch.operators.cohorts import horizon_events, horizons, install_date
from ebbwatch.operators.installs import get_registered_installs
from ebbwatch.operators.skew import UserLookup
from ebbwatch.rules import LOOKBACK_DAYS
from ebbwatch.schemas import (
    CLEAN_EVENTS_SCHEMA,
    DATE,
    EVENT_COLUMNS,
    LONG,
    REGISTRY_SCHEMA,
    TIMESTAMP_NTZ,
    build_schema,
)
from ebbwatch.session import checkpoint_dataframe
from ebbwatch.sources.tables import VersionedTable
from ebbwatch.streaming.job import StreamJob


class CleanEventStream(StreamJob):
    """Stores valid, deduplicated events with their first arrival date, partitioned by event date.

    Lateness is evaluated per row, relative to that row's arrival date.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_days_late: int = LOOKBACK_DAYS
    ):
        super().__init__(spark, path)
        self.max_days_late = max_days_late
        schema = build_schema(CLEAN_EVENTS_SCHEMA, first_d=DATE, event_date=DATE)
        self.events = VersionedTable(
            spark, f"{self.path}/events", schema, partition_by=["event_date"]
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = (
            filter_valid_events(batch_df)
            .withColumn("event_date", date_of("event_time"))
            .filter(F.datediff("d", "event_date") <= self.max_days_late)
            .withColumn("first_d", F.col("d"))
        )
        self.events.append_unseen(valid_df, EVENT_COLUMNS, batch_id, user_hour_hash())

    def read(self) -> DataFrame:
        return self.events.read().drop("event_date")


class HorizonEventStream(StreamJob):
    """Appends registered users' raw events from days 0 to 90, partitioned by install date.

    The registry is read once, when the job is created. Each micro-batch looks up only the users it
    contains, and skewed users are detected per batch.
    """

    def __init__(self, spark: SparkSession, path: str, registry: DataFrame):
        super().__init__(spark, path)
        self.installs = checkpoint_dataframe(
            horizons(get_registered_installs(registry).toDF(*REGISTRY_SCHEMA.names))
        )
        raw_schema = StructType([self.input_schema[name] for name in EVENT_COLUMNS])
        enrichment_schema = build_schema(
            REGISTRY_SCHEMA,
            event_time=TIMESTAMP_NTZ,
            days_after_install=LONG,
            install_date=DATE,
        )
        self.events = VersionedTable(
            spark,
            f"{self.path}/events",
            build_schema(raw_schema, enrichment_schema),
            partition_by=["install_date"],
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        cohort = UserLookup(UserLookup.of_users_in(batch_df).narrow(self.installs))
        horizon_df = horizon_events(batch_df, cohort).withColumn(
            "install_date", install_date()
        )
        self.events.append(horizon_df.hint("rebalance", "install_date"), batch_id)

    def read(self) -> DataFrame:
        return self.events.read().drop("install_date")
