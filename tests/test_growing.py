from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.model import boosting
from ebbwatch.model.boosting import (
    BoostingSettings,
    fit_boosted_trees,
    prepare_training_data,
)
from ebbwatch.schemas import FEATURE_COLUMNS
from ebbwatch.session import checkpoint_dataframe

FAST_BOOSTING_SETTINGS = BoostingSettings(
    max_rounds=5, max_depth=3, bins=32, min_leaf_rows=50
)


def make_synthetic_users(spark: SparkSession, num_users: int) -> DataFrame:
    """Generate users whose churn is a noisy function of the first two features. The third is constant."""
    cardinalities = [1000, 7, 1] + [100] * (len(FEATURE_COLUMNS) - 3)
    features = [
        F.pmod(F.xxhash64("id", F.lit(i)), F.lit(cardinality))
        for i, cardinality in enumerate(cardinalities)
    ]
    noise = F.pmod(F.xxhash64("id"), F.lit(1000))
    return spark.range(num_users).select(
        F.col("id").cast("string").alias("user_id"),
        *(feature.alias(name) for feature, name in zip(features, FEATURE_COLUMNS)),
        (features[0] + 100 * features[1] + 3 * noise > 2300).cast("int").alias("churn"),
        F.when(F.col("id") % 8 == 7, "validation")
        .otherwise("train")
        .alias("split_name"),
    )


def assert_blocks_match_mllib(
    training_data, settings, monkeypatch
) -> boosting.BoostingResult:
    spark = training_data.train.sparkSession
    mllib_result = fit_boosted_trees(training_data, settings)
    monkeypatch.setattr(boosting, "_FEWEST_ROWS_FOR_BLOCKS", 0)
    block_result = fit_boosted_trees(training_data, settings)

    assert isinstance(block_result.fitted, tuple) and not isinstance(
        mllib_result.fitted, tuple
    )
    assert block_result.validation_loss == pytest.approx(mllib_result.validation_loss)
    for tree, expected in zip(
        block_result.kept_trees(spark), mllib_result.kept_trees(spark), strict=True
    ):
        assert [node[:4] for node in tree] == [node[:4] for node in expected]
        np.testing.assert_allclose(tree, expected, atol=1e-9)
    return block_result


def test_split_thresholds_are_preserved_with_extreme_outlier(spark, monkeypatch):
    feature = FEATURE_COLUMNS[0]
    users_df = make_synthetic_users(spark, 4_000).filter("split_name = 'train'")
    users_df = users_df.withColumn(
        feature, F.when(F.col("user_id") == "0", 10**14).otherwise(F.col(feature))
    )
    training_data = prepare_training_data(checkpoint_dataframe(users_df))

    result = assert_blocks_match_mllib(
        training_data, replace(FAST_BOOSTING_SETTINGS, max_rounds=18), monkeypatch
    )

    assert len(result.fitted) == 18 and result.fitted[0][0].input_no == 0


def test_high_cardinality_categorical_features_stay_sparse(monkeypatch):
    monkeypatch.setattr(boosting, "_classifier", classifier := Mock())
    training_data = boosting.TrainingData(
        None, Mock(), 10**6, None, tuple(range(5_000))
    )

    fit_boosted_trees(training_data, FAST_BOOSTING_SETTINGS)

    classifier.return_value.fit.assert_called_once_with(training_data.train)
