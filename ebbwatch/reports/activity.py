"""Active user counts over any date range, estimated from daily HyperLogLog sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.times import date_of
from ebbwatch.operators.cleaning import filter_valid_events

# 2**14 registers: at most 16 KiB per date, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

_TRAILING_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build one HLL sketch per ``activity_date`` of the users with a valid event."""
    # Hash the ID because sketches ignore empty strings, and an empty string is a valid user ID.
    user_hash = F.xxhash64("user_id")
    return (
        filter_valid_events(events)
        .groupBy(date_of("event_time").alias("activity_date"))
        .agg(F.hll_sketch_agg(user_hash, _HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_active_users(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the estimated ``active_users`` in the inclusive date range."""
    sketches_in_range = sketches.filter(
        F.col("activity_date").between(start_date, end_date)
    )
    return sketches_in_range.agg(
        _estimate_distinct_count(F.col("sketch")).alias("active_users")
    )


def estimate_rolling_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate active users over the trailing 1, 7 and 30 days for each date with events."""
    age = F.col("age")
    ages = F.sequence(F.lit(0), F.lit(max(_TRAILING_DAYS.values()) - 1))
    estimates = (
        _estimate_distinct_count(F.when(age < days, F.col("sketch"))).alias(name)
        for name, days in _TRAILING_DAYS.items()
    )
    return (
        sketches.withColumn("age", F.explode(ages))
        .groupBy(F.date_add("activity_date", age).alias("activity_date"))
        .agg(F.min(age).alias("youngest"), *estimates)
        .filter(F.col("youngest") == 0)
        .drop("youngest")
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    union = F.hll_union_agg(sketch)
    # An unmerged sketch's estimate depends on input order. A self-union forces the register-based
    # estimator, which depends only on the set of users.
    return F.hll_sketch_estimate(F.hll_union(union, union))
