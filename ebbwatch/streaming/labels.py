"""Streaming job that updates churn labels as events arrive and label windows close."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ebbwatch.functions.times import is_on_or_before_day
from ebbwatch.operators.labels import (
    is_active_on,
    is_settled,
    period_of,
    build_user_timelines,
)
from ebbwatch.operators.skew import UserLookup
from ebbwatch.rules import DEFAULT_RULES, DayRange
from ebbwatch.schemas import STRING, TIMESTAMP_NTZ, build_schema
from ebbwatch.sources.tables import KeyedTable
from ebbwatch.streaming.job import StreamJob

_LABELS_SCHEMA = build_schema(
    user_id=STRING,
    install_time=TIMESTAMP_NTZ,
    status=STRING,
    landmarks=ArrayType(TIMESTAMP_NTZ),
)


class LabelStream(StreamJob):
    """Labels each user "retained", "churned" or "pending", and corrects labels on late events.

    The as-of date is the latest arrival date across all users, so label windows also close for
    inactive users. Instead of the full event history, at most six landmark timestamps are stored
    per user (see :func:`ebbwatch.operators.labels.build_user_timelines`). These are enough to
    determine the label even if a late event changes the install time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        label_days: DayRange = DEFAULT_RULES.label_days,
    ):
        super().__init__(spark, path)
        self.label_days = label_days
        self.labels = KeyedTable(
            spark,
            f"{self.path}/labels",
            _LABELS_SCHEMA,
            ["user_id"],
            partition_by=["status"],
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_arrival = batch_df.agg(F.max("d")).first()[0]
        if latest_arrival is None or self.labels.has_reached(batch_id):
            return
        # The as-of date is stored in the version label, so it commits atomically with the rows.
        prior_as_of_dates = [
            date.fromisoformat(version.label) for version in self.labels.versions()
        ]
        as_of_date = max([latest_arrival, *prior_as_of_dates])

        # Users outside this batch can change only if the new as-of date closes their label window.
        was_settled = is_settled(
            max(prior_as_of_dates, default=as_of_date), self.label_days
        )
        newly_settled_df = self.labels.scan().filter(
            (F.col("status") == "pending")
            & is_settled(as_of_date, self.label_days)
            & ~was_settled
        )
        affected_users = UserLookup.of_users_in(
            batch_df.select("user_id").union(newly_settled_df.select("user_id"))
        )
        existing_df = self.labels.read_for(affected_users).select(
            "user_id", F.struct("status", "landmarks").alias("known")
        )
        incoming_df = build_user_timelines(batch_df, self.label_days.length).select(
            "user_id", "landmarks"
        )
        timestamps = F.flatten(F.array_compact(F.array("known.landmarks", "landmarks")))
        status = (
            F.when(is_active_on(self.label_days), "retained")
            .when(is_settled(as_of_date, self.label_days), "churned")
            .otherwise("pending")
        )
        labels_df = (
            existing_df.join(incoming_df, "user_id", "full")
            .filter(
                F.col("landmarks").isNotNull() | (F.col("known.status") == "pending")
            )
            # explode() stops Catalyst from re-sorting the array everywhere it is referenced.
            .withColumn(
                "times", F.explode(F.array(F.sort_array(F.array_distinct(timestamps))))
            )
            .withColumn("install_time", F.get("times", 0))
            .withColumn("landmarks", self._landmarks_among(F.col("times")))
            .withColumn("status", status)
        )
        changed_df = labels_df.filter(
            ~F.struct("status", "landmarks").eqNullSafe(F.col("known"))
        )
        self.labels.upsert(changed_df, batch_id, label=as_of_date.isoformat())

    def read(self) -> DataFrame:
        return self.labels.read().drop("landmarks")

    def _landmarks_among(self, sorted_timestamps: Column) -> Column:
        """Return the first and last timestamp in each period, up to the last label day."""

        def is_landmark(timestamp: Column, index: Column) -> Column:
            prev_period, current_period, next_period = (
                period_of(
                    F.get(sorted_timestamps, index + offset), self.label_days.length
                )
                for offset in (-1, 0, 1)
            )
            is_interior = prev_period.eqNullSafe(
                current_period
            ) & next_period.eqNullSafe(current_period)
            return ~is_interior & is_on_or_before_day(
                F.col("install_time"), timestamp, self.label_days.last
            )

        return F.filter(sorted_timestamps, is_landmark)
