"""Score feature rows within their existing partitions, without a shuffle."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.scores import flag, sigmoid
from ebbwatch.model.ensemble import ChurnModel
from ebbwatch.model.trees import InputBatch, leaf_values
from ebbwatch.rules import SCORING_THRESHOLD


def log_odds(model: ChurnModel) -> Column:
    """Return a column expression for the model's predicted log-odds.

    Trees are evaluated on Arrow batches. Equivalent ``CASE`` expressions would exceed the JVM's
    method size limit and take longer to plan and compile than this UDF takes to run.
    """
    trees, layout = model.trees, model.layout

    @F.arrow_udf("double")
    def score_batch(batch: pa.Array) -> pa.Array:
        inputs = InputBatch(batch, layout)
        return pa.array(
            sum((leaf_values(tree, inputs) for tree in trees), np.zeros(len(batch)))
        )

    # The UDF is deterministic; marking it otherwise just stops Catalyst copying it into filters.
    return score_batch.asNondeterministic()(model.input_row())


def score(
    users: DataFrame, model: ChurnModel, threshold: float = SCORING_THRESHOLD
) -> DataFrame:
    """Add ``model_id``, ``log_odds``, ``churn_probability`` and the predicted ``churn_label``."""
    model.require_inputs(users.columns)
    scored = users.withColumns(
        {"model_id": F.lit(model.model_id), "log_odds": log_odds(model)}
    )
    return with_churn_predictions(scored, threshold)


def score_models_wide(users: DataFrame, models: Sequence[ChurnModel]) -> DataFrame:
    """Add ``scores``, an array of (``model_id``, ``log_odds``) structs, in a single pass."""
    for model in models:
        model.require_inputs(users.columns)
    scores = (
        F.struct(
            F.lit(model.model_id).alias("model_id"), log_odds(model).alias("log_odds")
        )
        for model in models
    )
    return users.withColumn("scores", F.array(*scores))


def score_models_long(users: DataFrame, models: Sequence[ChurnModel]) -> DataFrame:
    """Score as in :func:`score`, returning one row per feature row and model."""
    wide_scores = score_models_wide(users, models)
    return with_churn_predictions(
        wide_scores.select(*users.columns, F.inline("scores"))
    )


def with_churn_predictions(
    scored: DataFrame, threshold: float = SCORING_THRESHOLD
) -> DataFrame:
    """Derive ``churn_probability`` and ``churn_label`` from ``log_odds``."""
    churn_probability = sigmoid(F.col("log_odds"))
    return scored.withColumns(
        {
            "churn_probability": churn_probability,
            "churn_label": flag(churn_probability, threshold),
        }
    )
