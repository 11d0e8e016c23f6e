import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ebbwatch.errors import ModelTooLargeError
from ebbwatch.model.encoding import encode, fit_vocabulary
from ebbwatch.model.ensemble import ChurnModel
from ebbwatch.model.scaling import (
    FeatureScale,
    collect_scales,
    compute_scaler_statistics,
    standardise,
)
from ebbwatch.model.trees import InputBatch
from ebbwatch.queries.preparation import stratified_split
from ebbwatch.schemas import DOUBLE, LONG, STRING, build_schema
from ebbwatch.session import create_dataframe
from ebbwatch.sources import models
from ebbwatch.sources.models import collect_slots
from tests.support import read_latest_training_rows, collect_sorted_rows

CATEGORIES_SCHEMA = build_schema(country=STRING, device_type=STRING)


def make_labelled_users(spark, retained_count: int, churned_count: int):
    return spark.range(retained_count + churned_count).select(
        F.format_string("%05d", "id").alias("user_id"),
        (F.col("id") >= retained_count).cast("int").alias("churn"),
    )


def test_split_deduplicates_users_across_runs_and_keeps_latest_label(
    spark, awkward_tables
):
    latest_rows = read_latest_training_rows(awkward_tables)
    split_rows = collect_sorted_rows(
        stratified_split(spark, awkward_tables), "user_id", "churn"
    )
    assert split_rows == sorted(zip(latest_rows.user_id, latest_rows.churn))


def test_scaling_uses_population_stddev_and_zeroes_constant_features(spark):
    schema = build_schema(varying=LONG, constant=DOUBLE)
    train_df = create_dataframe(spark, [(1, 0.1), (3, 0.1)] * 3, schema)
    scales = collect_scales(
        compute_scaler_statistics(train_df, ["varying", "constant"])
    )
    assert scales == (
        FeatureScale("varying", 2.0, 1.0),
        FeatureScale("constant", 0.1, 1.0),
    )

    scaled = standardise(
        create_dataframe(spark, [(102, 0.1)], schema), scales[::-1]
    ).first()
    assert (scaled.varying, scaled.constant, list(scaled.features)) == (
        100.0,
        0.0,
        [0.0, 100.0],
    )


def test_one_hot_vectors_match_slot_order(spark):
    vocabulary = fit_vocabulary(
        create_dataframe(spark, [("US", None), ("DE", "iOS")] * 2, CATEGORIES_SCHEMA)
    )
    slots = collect_slots(vocabulary)
    assert [slot.name for slot in slots] == [
        "country_DE",
        "country_US",
        "country (unseen)",
        "device_type_iOS",
        "device_type_unknown",
        "device_type (unseen)",
    ]

    users_df = create_dataframe(
        spark, [("US", None), ("us", "watch"), (None, "iOS")], CATEGORIES_SCHEMA
    )
    model = ChurnModel((FeatureScale("slot_count", 0.0, 1.0),)).with_slots(slots)
    encoded_rows = (
        encode(users_df, vocabulary).withColumn("inputs", model.input_row()).collect()
    )
    assert {row.country: list(row.one_hot.toArray()) for row in encoded_rows} == {
        "US": [0, 1, 0, 0, 1, 0],
        "us": [0, 0, 1, 0, 0, 1],
        None: [0, 0, 1, 1, 0, 0],
    }
    inputs = InputBatch(
        pa.array([row.inputs.asDict() for row in encoded_rows]), model.layout
    )
    scoring_vectors = np.transpose(
        [inputs[1 + slot_index] for slot_index in range(len(slots))]
    )
    assert scoring_vectors.tolist() == [
        list(row.one_hot.toArray()) for row in encoded_rows
    ]


def test_oversized_vocabulary_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(models, "MAX_LOADED_ROWS", 3)
    with pytest.raises(ModelTooLargeError):
        collect_slots(
            fit_vocabulary(create_dataframe(spark, [("US", "iOS")], CATEGORIES_SCHEMA))
        )
