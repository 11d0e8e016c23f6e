"""Score reports: backtesting, training-serving skew, model comparison and at-risk user ranking."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbwatch.functions.scores import sigmoid
from ebbwatch.functions.times import start_of_week
from ebbwatch.model.ensemble import ChurnModel
from ebbwatch.model.scoring import score, score_models_wide
from ebbwatch.operators.cleaning import category_or_unknown, parse_event_time
from ebbwatch.operators.cohorts import (
    install_date,
    merged_horizons,
    scan_bounds,
    select_training_cohort,
)
from ebbwatch.operators.features import compute_first_week_features
from ebbwatch.operators.labels import is_settled
from ebbwatch.operators.skew import UserLookup
from ebbwatch.rules import LOOKBACK_DAYS, SCORING_COHORT_AGE_DAYS, SCORING_THRESHOLD
from ebbwatch.schemas import (
    DATE,
    EVENT_COLUMNS,
    FEATURE_COLUMNS,
    INT,
    STRING,
    build_schema,
)
from ebbwatch.session import checkpoint_dataframe, create_dataframe

_VIEWS = "training", "serving"
_MEASURES_SCHEMA = build_schema(feature_no=INT, measure=STRING)
_SKEW_TOLERANCE = 1e-6


def backtest(events: DataFrame, model: ChurnModel, run_date: date) -> DataFrame:
    """Compare predicted and actual churn by install week, for users whose label is final."""
    features = compute_first_week_features(
        events,
        labelled=True,
        with_categories=bool(model.slots),
        only=is_settled(run_date),
    )
    has_churned = F.col("churn") == 1
    is_flagged = F.col("churn_label") == 1
    return (
        score(features, model)
        .groupBy(start_of_week("install_time").alias("install_week"))
        .agg(
            F.count("*").alias("user_count"),
            F.count_if(has_churned).alias("churned_users"),
            F.count_if(is_flagged).alias("flagged_users"),
            F.count_if(has_churned & is_flagged).alias("true_positives"),
            F.avg("churn_probability").alias("mean_probability"),
        )
    )


def serving_skew(
    events: DataFrame, registry: DataFrame, model: ChurnModel, run_date: date
) -> DataFrame:
    """Measure training-serving skew in the training cohort's features and scores.

    Training includes late events and complete first weeks. Serving covers only the lookback window,
    but includes events before the registered install. Both views come from one data lake scan.
    """
    cohort = UserLookup(
        merged_horizons(select_training_cohort(registry, run_date)), **scan_bounds()
    )
    start_date, end_date = (
        F.lit(cohort.metrics[bound]).cast(DATE) for bound in ("first", "last")
    )
    arrival_date = F.col("d")
    event_time = F.col("event_time")
    in_horizon = (event_time >= F.col("estimated_install_time")) & (
        event_time < F.col("horizon_end")
    )
    days_before_scoring = (
        F.datediff(install_date(), arrival_date) + SCORING_COHORT_AGE_DAYS
    )
    views = F.array(
        F.when(arrival_date.between(start_date, end_date) & in_horizon, "training"),
        F.when(days_before_scoring.between(0, LOOKBACK_DAYS), "serving"),
    )
    scanned_events = events.filter(
        arrival_date.between(
            F.date_sub(start_date, LOOKBACK_DAYS - SCORING_COHORT_AGE_DAYS), end_date
        )
    )
    view = F.explode(F.array_compact(views)).alias("view")
    events_by_view = checkpoint_dataframe(
        parse_event_time(cohort.join(scanned_events)).select(*EVENT_COLUMNS, view)
    )
    features = compute_first_week_features(
        events_by_view, partition_by=["view"], with_categories=bool(model.slots)
    )

    measures = (*FEATURE_COLUMNS, "churn_probability", "churn_label")
    abs_difference = F.abs(F.col("training") - F.col("serving"))
    skew_stats = (
        _pair_training_serving_values(score(features, model), measures)
        .groupBy("feature_no")
        .agg(
            F.count("*").alias("user_count"),
            F.count_if(abs_difference > _SKEW_TOLERANCE).alias("changed_users"),
            *(F.avg(view).alias(f"{view}_mean") for view in _VIEWS),
            F.avg(abs_difference).alias("mean_abs_difference"),
        )
    )
    measure_names = create_dataframe(
        events.sparkSession, enumerate(measures), _MEASURES_SCHEMA
    )
    report = measure_names.join(skew_stats, "feature_no", "left").drop("feature_no")
    return report.fillna(0, ["user_count", "changed_users"])


def _pair_training_serving_values(
    scored_users: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Pair the training and serving values of each measure (``feature_no``) for users in both views.

    Pivot the views before exploding the measures to shuffle one row per user instead of per value.
    """

    def get_view_value(view: str, measure: str) -> Column:
        return F.max(
            F.when(F.col("view") == view, F.col(measure).cast("double"))
        ).alias(view)

    pairs = F.array(
        *(
            F.struct(*(get_view_value(view, name) for view in _VIEWS))
            for name in measures
        )
    )
    return (
        scored_users.groupBy("user_id")
        .agg(pairs.alias("pairs"))
        .select(F.posexplode("pairs").alias("feature_no", "pair"))
        .select("feature_no", "pair.*")
        .dropna()
    )


def compare_flags(
    runs: DataFrame, models: Sequence[ChurnModel], threshold: float = SCORING_THRESHOLD
) -> DataFrame:
    """Compare each earlier model's churn flags with those of the last in ``models``, per run."""
    newest_prob = sigmoid(F.col("newest_log_odds"))
    older_prob = sigmoid(F.col("log_odds"))
    newest_flags = newest_prob >= threshold
    older_flags = older_prob >= threshold
    newest_log_odds = F.element_at("scores", -1)["log_odds"].alias("newest_log_odds")
    return (
        score_models_wide(runs, models)
        .select(
            "run_id", newest_log_odds, F.inline(F.slice("scores", 1, len(models) - 1))
        )
        .groupBy("run_id", F.col("model_id").alias("older_model_id"))
        .agg(
            F.count_if(newest_flags & older_flags).alias("both_flag"),
            F.count_if(newest_flags & ~older_flags).alias("only_newest_flags"),
            F.count_if(~newest_flags & older_flags).alias("only_older_flags"),
            F.count_if(~newest_flags & ~older_flags).alias("neither_flags"),
            F.avg(F.abs(newest_prob - older_prob)).alias("mean_abs_change"),
            F.max(F.abs(newest_prob - older_prob)).alias("max_abs_change"),
        )
    )


def rank_at_risk_users_by_country(
    scored_users: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` highest-scoring flagged users in each country.

    Spark applies the rank limit in each task before the shuffle, so large countries do not cause
    skew. This only holds for limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    risk_window = Window.partitionBy("country").orderBy(F.desc("log_odds"), "user_id")
    return (
        scored_users.filter(F.col("churn_label") == 1)
        .withColumn("country", category_or_unknown("country"))
        .withColumn("risk_rank", F.row_number().over(risk_window))
        .filter(F.col("risk_rank") <= top_n)
        .select("country", "risk_rank", "user_id", "churn_probability")
    )
