"""Incrementally maintained table of per-user first-week features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.functions.times import (
    dates_between,
    start_of_day,
    is_on_or_before_day,
    start_of_week,
)
from ebbwatch.model.ensemble import ChurnModel
from ebbwatch.model.scoring import score
from ebbwatch.operators.cleaning import user_hour_hash, filter_valid_events
from ebbwatch.operators.features import compute_first_week_features, is_observed
from ebbwatch.operators.skew import UserLookup
from ebbwatch.rules import DEFAULT_RULES, FeatureRules
from ebbwatch.schemas import (
    CLEAN_EVENTS_SCHEMA,
    DATE,
    EVENT_COLUMNS,
    FEATURES_SCHEMA,
    LONG,
    PREDICTIONS_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from ebbwatch.session import checkpoint_dataframe
from ebbwatch.sources.tables import KeyedTable, VersionedTable


class FeatureTable:
    """Incremental feature table that always matches a full recompute over all merged events.

    A late-arriving event can move an install time earlier, but never later. Events after a user's
    first week therefore cannot affect the features, so only first-week events are stored alongside
    the table. A merge recomputes only the users with new first-week events, reading just the weekly
    partitions that overlap their first week.

    If ``model`` is given, each row also includes its churn score.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: ChurnModel | None = None,
        rules: FeatureRules = DEFAULT_RULES,
    ):
        self.model = model
        self.rules = rules
        self.events = VersionedTable(
            spark,
            f"{path}/first_week_events",
            build_schema(CLEAN_EVENTS_SCHEMA, event_week=DATE),
            partition_by=["event_week"],
        )
        user_schema = build_schema(user_id=STRING, install_time=TIMESTAMP_NTZ)
        score_schemas = [PREDICTIONS_SCHEMA] if model else []
        schema = build_schema(
            user_schema,
            FEATURES_SCHEMA,
            *score_schemas,
            change_kind=STRING,
            merge_no=LONG,
        )
        self.features = KeyedTable(spark, f"{path}/features", schema, ["user_id"])

    def read(self) -> DataFrame:
        """Return one row per user, with ``change_kind`` showing the effect of the latest merge."""
        in_latest_merge = F.col("merge_no") == self.features.next_number() - 1
        change_kind = F.when(in_latest_merge, F.col("change_kind")).otherwise(
            "unchanged"
        )
        return (
            self.features.read().withColumn("change_kind", change_kind).drop("merge_no")
        )

    def merge(self, events: DataFrame, merge_no: int | None = None) -> None:
        """Merge raw events into the table. Idempotent: previously merged events have no effect."""
        if merge_no is None:
            merge_no = self.features.next_number()
        elif self.features.has_reached(merge_no):
            return

        affected = self._affected_users(events)
        observed = filter_valid_events(affected.join(events)).filter(
            is_observed(self.rules)
        )
        version = self.events.next_number()
        with_week = observed.select(
            *EVENT_COLUMNS, start_of_week("event_time").alias("event_week")
        )
        # Deduplication reads the rows several times, so checkpoint to avoid recomputing the join.
        self.events.append_unseen(
            checkpoint_dataframe(with_week), EVENT_COLUMNS, version, user_hour_hash()
        )

        first_week_events = self.events.written_in(version)
        if version > 0:
            first_week_events = first_week_events.unionByName(
                self._earlier_events(affected, version)
            )
        with_categories = bool(self.model and self.model.slots)
        recomputed = compute_first_week_features(
            first_week_events, with_categories=with_categories, rules=self.rules
        )

        is_unchanged = (F.col("install_time") == F.col("known_install")) & (
            F.col("total_events_7d") == F.col("known_events")
        )
        change_kind = F.when(F.isnull("known_install"), "inserted").when(
            ~is_unchanged, "updated"
        )
        changes = (
            recomputed.join(affected.users.drop("install_time"), "user_id")
            .withColumns(
                {"change_kind": change_kind, "merge_no": F.lit(merge_no).cast(LONG)}
            )
            .filter(F.col("change_kind").isNotNull())
        )
        self.features.upsert(
            score(changes, self.model) if self.model else changes, merge_no
        )

    def _affected_users(self, events: DataFrame) -> UserLookup:
        """Return users with a first-week event in ``events``, with their updated install times."""
        last_day = self.rules.last_observed_day
        first_new_time = F.min("event_time").alias("first_new_time")
        incoming = UserLookup(
            filter_valid_events(events).groupBy("user_id").agg(first_new_time)
        )
        existing = self.features.read_for(incoming).select(
            "user_id",
            F.col("install_time").alias("known_install"),
            F.col("total_events_7d").alias("known_events"),
        )
        install_time = F.col("install_time")
        users = (
            incoming.users.join(existing, "user_id", "left")
            .withColumn("install_time", F.least("first_new_time", "known_install"))
            .filter(
                is_on_or_before_day(install_time, F.col("first_new_time"), last_day)
            )
            .drop("first_new_time")
        )
        week_range = F.array(
            start_of_week(install_time),
            start_of_week(start_of_day(install_time, last_day + 1)),
        )
        # Users without a feature row may still have events stored by an interrupted merge.
        return UserLookup(users, weeks=F.collect_set(week_range))

    def _earlier_events(self, affected: UserLookup, version: int) -> DataFrame:
        weeks = {
            day
            for week_range in affected.metrics["weeks"]
            for day in dates_between(*week_range)[::7]
        }
        stored_events = self.events.read(before=version).filter(
            F.col("event_week").isin(sorted(weeks))
        )
        return checkpoint_dataframe(affected.join(stored_events, "left_semi"))
