"""Select user cohorts by install date range and filter events to those cohorts."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.scores import sum_if
from ebbwatch.functions.times import date_of, day_number, start_of_day
from ebbwatch.operators.cleaning import parse_event_time
from ebbwatch.operators.skew import UserLookup
from ebbwatch.rules import (
    DEFAULT_RULES,
    SCORING_COHORT_AGE_DAYS,
    TRAINING_COHORT_AGE_DAYS,
    DayRange,
)

# Training needs a user's events through the last label day.
HORIZON_DAYS = DEFAULT_RULES.label_days.last


def install_date() -> Column:
    """Return the calendar date of ``estimated_install_time``."""
    return date_of("estimated_install_time")


def select_training_cohort(
    registry: DataFrame, run_date: date, age_range: DayRange = TRAINING_COHORT_AGE_DAYS
) -> DataFrame:
    """Return registry rows for users who installed just long enough ago to have a final label."""
    return registry.filter(
        F.datediff(F.lit(run_date), install_date()).between(*age_range)
    )


def select_scoring_cohort(
    registry: DataFrame, run_date: date, age_days: int = SCORING_COHORT_AGE_DAYS
) -> DataFrame:
    """Return distinct users with an install date exactly ``age_days`` days before the run date."""
    cohort = registry.filter(
        install_date() == F.lit(run_date - timedelta(days=age_days))
    )
    return cohort.select("user_id").distinct()


def select_scoring_cohorts(
    registry: DataFrame, run_dates: list[date], age_days: int = SCORING_COHORT_AGE_DAYS
) -> DataFrame:
    """Return the scoring cohorts for several dates as distinct (``user_id``, ``run_date``) pairs."""
    user_run_dates = registry.select(
        "user_id", F.date_add(install_date(), age_days).alias("run_date")
    )
    return user_run_dates.filter(F.col("run_date").isin(run_dates)).distinct()


def select_cohort_events(events: DataFrame, cohort: UserLookup) -> DataFrame:
    """Filter raw events to the cohort's users and parse the event time."""
    return parse_event_time(cohort.join(events, "left_semi"))


def horizons(cohort: DataFrame, last_day: int = HORIZON_DAYS) -> DataFrame:
    """Add ``horizon_end``, the exclusive end timestamp of ``last_day``, to each registry row."""
    horizon_end = start_of_day(F.col("estimated_install_time"), last_day + 1)
    return cohort.withColumn("horizon_end", horizon_end)


def merged_horizons(cohort: DataFrame, last_day: int = HORIZON_DAYS) -> DataFrame:
    """Merge the :func:`horizons` of each user's registry rows into one row per user.

    A cohort spans fewer days than a horizon, so a user's horizons always overlap. The merged
    horizon therefore matches the same events, without duplicates.
    """
    return (
        horizons(cohort, last_day)
        .groupBy("user_id")
        .agg(
            F.min("estimated_install_time").alias("estimated_install_time"),
            F.max("horizon_end").alias("horizon_end"),
        )
    )


def scan_bounds() -> dict[str, Column]:
    """Return aggregates over horizons for the ``first`` and ``last`` partitions training reads."""
    return {
        "first": F.min(install_date()),
        "last": F.date_sub(date_of(F.max("horizon_end")), 1),
    }


def horizon_events(events: DataFrame, cohort: UserLookup) -> DataFrame:
    """Join raw events to each user horizon they fall within, and add ``days_after_install``."""
    install_time = F.col("estimated_install_time")
    event_time = F.col("event_time")
    return (
        parse_event_time(cohort.join(events))
        .filter((event_time >= install_time) & (event_time < F.col("horizon_end")))
        .withColumn("days_after_install", day_number(install_time, event_time))
        .drop("horizon_end")
    )


def install_dates(registry: DataFrame) -> DataFrame:
    """Return distinct non-null (``user_id``, ``install_date``) pairs."""
    return (
        registry.select("user_id", install_date().alias("install_date"))
        .dropna()
        .distinct()
    )


def count_sliding_cohorts(
    user_install_dates: DataFrame, window_days: int = TRAINING_COHORT_AGE_DAYS.length
) -> DataFrame:
    """Count exact distinct users per ``window_days`` sliding window over :func:`install_dates`.

    An install date only counts towards windows that exclude the user's previous install date.
    Counts are aggregated before dates are exploded into windows, so user rows never fan out.
    """
    # A user has at most one row per calendar date here.
    previous_install_date = F.lag("install_date").over(
        Window.partitionBy("user_id").orderBy("install_date")
    )
    shared_windows = F.greatest(
        window_days - F.datediff("install_date", previous_install_date), F.lit(0)
    )
    offset = F.col("offset")
    return (
        user_install_dates.withColumn("shared_windows", shared_windows)
        .groupBy("install_date", "shared_windows")
        .count()
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))))
        .groupBy(F.date_add("install_date", offset).alias("window_end"))
        .agg(
            sum_if(offset >= F.col("shared_windows"), "count").alias("window_users"),
            sum_if(offset == 0, "count").alias("last_day_users"),
            F.min("install_date").alias("first_install"),
            F.max("install_date").alias("last_install"),
        )
    )


def plan_cohorts(
    registry: DataFrame,
    first_run_date: date,
    last_run_date: date,
    training_age: DayRange = TRAINING_COHORT_AGE_DAYS,
    scoring_age: int = SCORING_COHORT_AGE_DAYS,
) -> DataFrame:
    """Return both cohort sizes and the training partition range for each run date."""
    window_counts = count_sliding_cohorts(install_dates(registry), training_age.length)
    # Each window is the training cohort for one run date; its last day is the scoring cohort for another.
    cohorts_by_run = window_counts.withColumn(
        "is_training", F.explode(F.lit([True, False]))
    ).withColumn(
        "run_date",
        F.date_add(
            "window_end",
            F.when(F.col("is_training"), training_age.first).otherwise(scoring_age),
        ),
    )
    date_spine = registry.sparkSession.range(
        (last_run_date - first_run_date).days + 1
    ).select(
        F.date_add(F.lit(first_run_date), F.col("id").cast("int")).alias("run_date")
    )
    is_training = F.col("is_training")
    return (
        date_spine.join(cohorts_by_run, "run_date", "left")
        .groupBy("run_date")
        .agg(
            sum_if(is_training, "window_users").alias("training_users"),
            F.min(F.when(is_training, F.col("first_install"))).alias("scan_start"),
            F.max(F.when(is_training, F.date_add("last_install", HORIZON_DAYS))).alias(
                "scan_end"
            ),
            sum_if(~is_training, "last_day_users").alias("scoring_users"),
        )
    )
