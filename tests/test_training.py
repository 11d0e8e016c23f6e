import csv
import json
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from ebbwatch.model import boosting
from ebbwatch.model.boosting import (
    BoostingSettings,
    TrainingData,
    fit_boosted_trees,
    fit_model,
    choose_partition_count,
)
from ebbwatch.model.scoring import score
from ebbwatch.queries.features import BUILD_TRAINING_FEATURES_SQL
from ebbwatch.schemas import FEATURE_COLUMNS
from ebbwatch.sources.models import ModelStore
from tests.support import (
    reference_auc,
    collect_sorted_rows,
)

FAST_BOOSTING_SETTINGS = BoostingSettings(
    max_rounds=4, max_depth=2, patience=2, min_leaf_rows=2
)


def assert_auc_meets_baseline(
    scored_df: pd.DataFrame, users_df: pd.DataFrame, margin: float
) -> None:
    """Assert that model AUC exceeds the best single-feature AUC minus a small-sample margin."""
    joined_df = scored_df[["user_id", "churn_probability"]].merge(
        users_df, on="user_id"
    )
    baseline_auc = (
        max(
            abs(reference_auc(joined_df[name], joined_df.churn) - 0.5)
            for name in FEATURE_COLUMNS
        )
        + 0.5
    )
    assert joined_df.churn_probability.between(0, 1, inclusive="neither").all()
    assert (
        reference_auc(joined_df.churn_probability, joined_df.churn)
        > baseline_auc - margin
    )


@pytest.mark.parametrize(
    ("train_rows", "lengths"), [(1_000, [30, 200]), (100_000, [200])]
)
def test_strictly_decreasing_loss_requires_at_most_one_extra_short_fit(
    spark, monkeypatch, train_rows, lengths
):
    def make_mock_classifier(_, num_rounds: int) -> Mock:
        losses = [1 / iteration for iteration in range(1, num_rounds + 1)]
        return Mock(fit=lambda _: Mock(evaluateEachIteration=lambda _: losses))

    classifier_factory = Mock(side_effect=make_mock_classifier)
    monkeypatch.setattr(boosting, "_classifier", classifier_factory)
    df = spark.range(1)

    assert (
        fit_boosted_trees(
            TrainingData(None, df, train_rows, df), BoostingSettings()
        ).best_round
        == 200
    )
    assert [call.args[1] for call in classifier_factory.call_args_list] == lengths


def test_model_supports_high_cardinality_categorical_features(spark, tmp_path):
    row_id = F.col("id")
    users_df = spark.range(12_500).select(
        row_id.cast("string").alias("user_id"),
        *(F.lit(1).alias(name) for name in FEATURE_COLUMNS),
        F.when(row_id < 500, "leaving")
        .otherwise(F.format_string("c%d", row_id))
        .alias("country"),
        F.lit("phone").alias("device_type"),
        (row_id < 500).cast("int").alias("churn"),
        F.lit("train").alias("split_name"),
    )
    fitted_model = fit_model(
        users_df,
        replace(FAST_BOOSTING_SETTINGS, column_sampling=1.0),
        with_categories=True,
    )
    store = ModelStore(spark, str(tmp_path))
    store.stage(replace(fitted_model, model_id="2025-01-01")).mark_finished()

    model = store.load()

    assert len(model.slots) == 12_004
    assert model.input_names[model.trees[0][0].input_no] == "country_leaving"
    assert set(collect_sorted_rows(score(users_df, model), "churn", "churn_label")) == {
        (0, 0),
        (1, 1),
    }


@pytest.mark.parametrize(
    "cores, rows, tasks",
    [(8, 100, 2), (8, 10**6, 8), (4000, 10**8, 4000), (8, 10**8, 100)],
)
def test_partition_count_scales_with_default_parallelism_and_row_count(
    cores, rows, tasks
):
    assert (
        choose_partition_count(Mock(sparkContext=Mock(defaultParallelism=cores)), rows)
        == tasks
    )
