"""Data quality reports for the data lake and install registry used in training and scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.scores import total, sum_if
from ebbwatch.functions.times import date_of
from ebbwatch.operators.cleaning import (
    has_plausible_time,
    is_complete,
    is_in_session,
    is_valid,
    normalise_events,
    parse_event_time,
    filter_valid_events,
)
from ebbwatch.operators.features import is_observed
from ebbwatch.operators.installs import estimate_installs
from ebbwatch.operators.skew import UserStrategy, apply_per_user
from ebbwatch.rules import SCORING_COHORT_AGE_DAYS
from ebbwatch.schemas import EVENT_COLUMNS


def count_cleaning_stages(events: DataFrame) -> DataFrame:
    """Count the rows and users left after each stage, from raw events to the first-week filter."""
    occurrences = F.col("count")
    distinct_weight = F.lit(1)
    stage_weights = {
        "raw": occurrences,
        "complete": F.when(is_complete(), occurrences),
        "distinct": F.when(is_complete(), distinct_weight),
        "in_session": F.when(is_complete() & is_in_session(), distinct_weight),
        "valid_time": F.when(is_valid(), distinct_weight),
        "first_week": F.when(is_valid() & is_observed(), distinct_weight),
    }

    def count_stage_rows(raw_events: DataFrame, strategy: UserStrategy) -> DataFrame:
        normalised = normalise_events(raw_events).select(*EVENT_COLUMNS)
        normalised = strategy.annotate(
            normalised, install_time=F.min(F.when(is_valid(), F.col("event_time")))
        )
        distinct_events = normalised.groupBy(*normalised.columns).count()
        stage_counts = (
            F.sum(weight).alias(stage) for stage, weight in stage_weights.items()
        )
        return distinct_events.groupBy("user_id").agg(*stage_counts)

    null_user_counts = events.filter(F.col("user_id").isNull()).agg(
        F.count("*").alias("raw")
    )
    counts_by_user = apply_per_user(events, count_stage_rows).unionByName(
        null_user_counts, allowMissingColumns=True
    )
    stages = (
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            total(stage).alias("row_count"),
            F.count(F.when(F.col(stage) > 0, F.col("user_id"))).alias("user_count"),
        )
        for stage_no, stage in enumerate(stage_weights, 1)
    )
    return counts_by_user.agg(F.array(*stages).alias("stages")).select(
        F.inline("stages")
    )


def daily_volume(events: DataFrame) -> DataFrame:
    """Count the rows and distinct users in each non-empty partition."""
    return events.groupBy("d").agg(
        F.count("*").alias("row_count"), F.count_distinct("user_id").alias("user_count")
    )


def profile_partitions(events: DataFrame) -> DataFrame:
    """Count invalid, late and duplicate rows per partition, filling missing dates with zeros."""
    event_time = F.col("event_time")
    is_time_in_range = has_plausible_time()
    issue_conditions = {
        "no_user_rows": F.isnull("user_id"),
        "no_type_rows": F.isnull("event_type"),
        "no_session_rows": F.isnull("session_id") | ~is_in_session(),
        "unreadable_time_rows": event_time.isNull(),
        "out_of_range_rows": ~is_time_in_range,
        "late_rows": is_time_in_range & (date_of(event_time) < F.col("d")),
    }
    distinct_events = parse_event_time(events.groupBy(*EVENT_COLUMNS, "d").count())
    counts = distinct_events.groupBy("d").agg(
        F.sum("count").alias("row_count"),
        *(
            sum_if(condition, "count").alias(name)
            for name, condition in issue_conditions.items()
        ),
        F.sum(F.col("count") - 1).alias("repeated_rows"),
    )
    date_range = events.agg(F.sequence(F.min("d"), F.max("d")).alias("dates"))
    return (
        date_range.select(F.explode("dates").alias("d"))
        .join(counts, "d", "left")
        .fillna(0)
    )


def reconcile_registry(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Compare each user's registry rows with their first raw event and assign a status."""
    registered_users = registry.groupBy("user_id").agg(
        F.count("*").alias("registry_rows"),
        F.min("estimated_install_time").alias("registered_time"),
    )
    first_events = estimate_installs(events).select(
        "user_id",
        F.col("estimated_install_time").alias("first_event_time"),
        F.lit(True).alias("has_events"),
    )
    days_late = F.datediff(date_of("registered_time"), date_of("first_event_time"))
    status = (
        F.when(F.isnull("registry_rows"), "unregistered")
        .when(F.isnull("has_events"), "no_events")
        .when(days_late.isNull(), "no_time")
        .when(days_late == 0, "same_date")
        .when(days_late > 0, "registered_later")
        .otherwise("registered_earlier")
    )
    return (
        registered_users.join(first_events, "user_id", "full")
        .withColumn("status", status)
        .drop("has_events")
        .fillna({"registry_rows": 0})
    )


def measure_shortfall(
    events: DataFrame, cohort_age_days: int = SCORING_COHORT_AGE_DAYS
) -> DataFrame:
    """Count first-week events that arrived too late for scoring, per install date."""

    def count_missed_events(raw_events: DataFrame, strategy: UserStrategy) -> DataFrame:
        valid_events = strategy.annotate(
            filter_valid_events(raw_events), install_time=F.min("event_time")
        )
        first_week_events = valid_events.filter(is_observed())
        arrivals = first_week_events.groupBy(
            *EVENT_COLUMNS, date_of("install_time").alias("install_date")
        ).agg(F.min("d").alias("arrived_on"))
        is_missed = F.datediff("arrived_on", "install_date") >= cohort_age_days
        return arrivals.groupBy("user_id", "install_date").agg(
            F.count("*").alias("events"), F.count_if(is_missed).alias("missed")
        )

    return (
        apply_per_user(events, count_missed_events)
        .groupBy("install_date")
        .agg(
            F.count("*").alias("user_count"),
            F.sum("events").alias("event_count"),
            F.sum("missed").alias("missed_events"),
            F.count_if(F.col("missed") > 0).alias("affected_users"),
            (F.sum("missed") / F.sum("events")).alias("missed_share"),
        )
    )
