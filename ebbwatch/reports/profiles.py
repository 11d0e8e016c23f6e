"""Feature table profiling: quantiles, correlations and drift."""

import math
from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.model.scaling import (
    collect_scales,
    feature_name,
    unpivot_features,
    compute_scaler_statistics,
    standardise,
)
from ebbwatch.operators.ordering import running_in_ranges, running_sum
from ebbwatch.schemas import DOUBLE, FEATURE_COLUMNS, STRING, build_schema
from ebbwatch.session import (
    checkpoint_with_metrics,
    checkpoint_dataframe,
    create_dataframe,
)

_DRIFT_BINS = 10
# Keeps the logarithm finite when a bin is empty.
_MIN_BIN_FRACTION = 0.0001

_CORRELATIONS_SCHEMA = build_schema(
    column_a=STRING, column_b=STRING, correlation=DOUBLE
)


def compute_approx_quantiles(
    features: DataFrame, num_bins: int = 256, relative_error: float = 0.0005
) -> DataFrame:
    """Compute equal-frequency bin boundaries per feature, within the given relative rank error."""
    quantiles = [cut_no / num_bins for cut_no in range(1, num_bins)]
    return (
        unpivot_features(features)
        .groupBy("feature_no")
        .agg(
            F.percentile_approx(
                "value", quantiles, math.ceil(1 / relative_error)
            ).alias("cuts"),
            F.count("*").alias("user_count"),
        )
        .select(
            "feature_no", "user_count", F.posexplode("cuts").alias("place", "cut_value")
        )
        .select(
            feature_name(F.col("feature_no")).alias("feature"),
            (F.col("place") + 1).alias("cut_no"),
            "cut_value",
            "user_count",
        )
    )


def compute_correlations(
    features: DataFrame, columns: Sequence[str] = (*FEATURE_COLUMNS, "churn")
) -> DataFrame:
    """Compute the Pearson correlation of each column pair, or null if either column is constant."""
    names = sorted(columns)
    values, metrics = checkpoint_with_metrics(
        features.select(*names), rows=F.count("*")
    )
    matrix = None
    if metrics["rows"] > 1:
        # MLlib treats very small variances as zero. Standardise so each variance is 1 or exactly 0.
        scaled = standardise(
            values, collect_scales(compute_scaler_statistics(values, names))
        )
        matrix = Correlation.corr(scaled, "features").first()[0]

    def get_correlation(i: int, j: int) -> float | None:
        return None if matrix is None or math.isnan(matrix[i, j]) else matrix[i, j]

    pairs = combinations(range(len(names)), 2)
    rows = ((names[i], names[j], get_correlation(i, j)) for i, j in pairs)
    return create_dataframe(features.sparkSession, rows, _CORRELATIONS_SCHEMA)


def measure_drift(baseline: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) per feature and run, using baseline deciles."""
    # Safe to broadcast: one row per feature, regardless of the baseline's size.
    deciles = F.broadcast(_compute_exact_deciles(baseline))
    cumulative_counts = (
        F.count_if(F.col("value") <= F.get("cuts", i)) for i in range(_DRIFT_BINS - 1)
    )
    comparison = (
        unpivot_features(runs, "run_id")
        .join(deciles, "feature_no")
        .groupBy("run_id", "feature_no")
        .agg(
            F.array(F.lit(0), *cumulative_counts, F.count("*")).alias("run_ranks"),
            F.avg("value").alias("run_mean"),
        )
        .join(deciles, "feature_no")
    )
    fractions = zip(_bin_fractions("baseline_ranks"), _bin_fractions("run_ranks"))
    stability_index = sum(
        (actual - expected) * F.ln(actual / expected) for expected, actual in fractions
    )
    return comparison.select(
        "run_id",
        feature_name(F.col("feature_no")).alias("feature"),
        stability_index.alias("stability_index"),
        "baseline_mean",
        "run_mean",
    )


def _compute_exact_deciles(baseline: DataFrame) -> DataFrame:
    """Compute each feature's nine decile boundaries and the cumulative row count at each bin edge.

    Duplicate boundaries define a bin that is empty in every run, so it does not affect the PSI.
    """
    counts = unpivot_features(baseline).groupBy("feature_no", "value").count()
    ranked = running_in_ranges(
        counts, ["feature_no"], ["value"], rows=running_sum("count")
    )
    value = F.col("value")
    rank = F.col("rows_before") + F.col("count")
    decile_conditions = [
        rank * _DRIFT_BINS >= F.col("rows_overall") * cut_no
        for cut_no in range(1, _DRIFT_BINS)
    ]
    decile_ranks = (F.min(F.when(condition, rank)) for condition in decile_conditions)
    deciles = ranked.groupBy("feature_no").agg(
        F.array(
            *(F.min(F.when(condition, value)) for condition in decile_conditions)
        ).alias("cuts"),
        F.array(F.lit(0), *decile_ranks, F.sum("count")).alias("baseline_ranks"),
        (F.sum(value * F.col("count")) / F.sum("count")).alias("baseline_mean"),
    )
    return checkpoint_dataframe(deciles)


def _bin_fractions(ranks_column: str) -> list[Column]:
    edge_ranks = [F.get(ranks_column, i) for i in range(_DRIFT_BINS + 1)]
    min_fraction = F.lit(_MIN_BIN_FRACTION)
    return [
        F.greatest((upper - lower) / edge_ranks[-1], min_fraction)
        for lower, upper in pairwise(edge_ranks)
    ]
