"""Standardisation: ``(value - center) / spread``, with both fitted on training users only."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.errors import EmptyInputError
from ebbwatch.schemas import FEATURE_COLUMNS, require_columns


class FeatureScale(NamedTuple):
    """Standardisation parameters for one model input."""

    feature: str
    center: float
    spread: float

    def apply(self, value: Column) -> Column:
        return (value.cast("double") - self.center) / self.spread


def unpivot_features(
    users: DataFrame, *id_cols: str, features: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Unpivot to one row per user and feature, with ``feature_no`` and ``value``."""
    require_columns(users.columns, features, "the feature table")
    values = F.array(*features).cast("array<double>")
    return users.select(*id_cols, F.posexplode(values).alias("feature_no", "value"))


def feature_name(
    feature_no: Column, features: Sequence[str] = FEATURE_COLUMNS
) -> Column:
    """Look up a feature name by its index."""
    return F.get(F.lit(list(features)), feature_no)


def compute_scaler_statistics(
    users: DataFrame, features: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Compute each feature's mean and population standard deviation.

    Constant features get a spread of 1 and standardise to exactly 0.
    """
    is_constant = F.min("value") == F.max("value")
    return (
        unpivot_features(users, features=features)
        .groupBy("feature_no")
        .agg(
            F.when(is_constant, F.min("value"))
            .otherwise(F.avg("value"))
            .alias("center"),
            F.when(is_constant, 1.0).otherwise(F.stddev_pop("value")).alias("spread"),
            F.count("*").alias("user_count"),
        )
        .select(feature_name(F.col("feature_no"), features).alias("feature"), "*")
    )


def collect_scales(statistics: DataFrame) -> tuple[FeatureScale, ...]:
    """Collect the output of :func:`compute_scaler_statistics` to the driver, in feature order."""
    rows = sorted(statistics.collect(), key=lambda row: row.feature_no)
    if not rows:
        raise EmptyInputError("There are no users to fit the scaling on")
    return tuple(FeatureScale(row.feature, row.center, row.spread) for row in rows)


def standardise(users: DataFrame, scales: Sequence[FeatureScale]) -> DataFrame:
    """Standardise the feature columns and assemble them, in order, into a ``features`` vector."""
    names = [scale.feature for scale in scales]
    require_columns(users.columns, names, "the feature table")
    scaled = users.withColumns(
        {scale.feature: scale.apply(F.col(scale.feature)) for scale in scales}
    )
    return scaled.withColumn("features", array_to_vector(F.array(*names)))
