"""Explain predictions with exact SHAP values for the model's inputs, in log-odds."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.model.ensemble import ChurnModel
from ebbwatch.model.scaling import feature_name
from ebbwatch.model.scoring import with_churn_predictions
from ebbwatch.model.trees import InputBatch, add_shapley_values, leaf_values
from ebbwatch.rules import EXPLANATION_THRESHOLD

REASON_COUNT = 3


def explain(
    users: DataFrame, model: ChurnModel, threshold: float = EXPLANATION_THRESHOLD
) -> DataFrame:
    """Score feature rows and add ``shap_values``, one for each of ``model.explained_inputs``.

    The model's base value and a row's SHAP values sum to the row's ``log_odds``.
    """
    model.require_inputs(users.columns)
    trees = model.trees
    layout = model.layout
    input_nos = list(model.explained_inputs)

    @F.arrow_udf("log_odds double, shap_values array<double>")
    def explain_batch(batch: pa.Array) -> pa.Array:
        inputs = InputBatch(batch, layout)
        scores = np.zeros(len(batch))
        shap_values = np.zeros((len(input_nos), len(batch)))
        shap_by_input = dict(zip(input_nos, shap_values))
        for tree in trees:
            scores += leaf_values(tree, inputs)
            add_shapley_values(tree, inputs, shap_by_input)
        shap_per_user = pa.FixedSizeListArray.from_arrays(
            shap_values.T.ravel(), len(input_nos)
        )
        return pa.StructArray.from_arrays(
            [scores, shap_per_user.cast(pa.list_(pa.float64()))],
            ["log_odds", "shap_values"],
        )

    # SHAP costs far more per row than a shuffle, and a run may be stored in very few files.
    repartitioned = users.repartition("user_id")
    explained = repartitioned.withColumn(
        "result", explain_batch.asNondeterministic()(model.input_row())
    )
    return with_churn_predictions(
        explained.select(*users.columns, "result.*"), threshold
    )


def attribution_rows(explained: DataFrame, model: ChurnModel) -> DataFrame:
    """Explode each row into one per input, with ``feature``, ``shap_value`` and ``base_value``."""
    exploded = explained.select(
        "*", F.posexplode("shap_values").alias("input_no", "shap_value")
    )
    return exploded.withColumns(
        {
            "feature": _input_name(F.col("input_no"), model),
            "base_value": F.lit(float(model.base_value)),
        }
    ).drop("shap_values", "input_no")


def top_reasons(
    explained: DataFrame, model: ChurnModel, top_n: int = REASON_COUNT
) -> DataFrame:
    """Return each user's prediction, top contributing inputs and their signed SHAP values."""
    reasons = {index + 1: F.get("reasons", index) for index in range(top_n)}
    return explained.withColumn("reasons", _ranked_reasons()).select(
        "user_id",
        "churn_probability",
        "churn_label",
        *(
            _input_name(reason["input_no"], model).alias(f"top{rank}_feature")
            for rank, reason in reasons.items()
        ),
        *(
            reason["value"].alias(f"top{rank}_shap_value")
            for rank, reason in reasons.items()
        ),
    )


def summarise_reasons(explained: DataFrame, model: ChurnModel) -> DataFrame:
    """Aggregate SHAP values and top-1 and top-3 counts by predicted label and input."""
    position = F.col("place")
    return (
        explained.select(
            "churn_label", F.posexplode(_ranked_reasons()).alias("place", "reason")
        )
        .groupBy("churn_label", F.col("reason.input_no").alias("feature"))
        .agg(
            F.count("*").alias("user_count"),
            F.avg("reason.value").alias("mean_shap"),
            F.avg("reason.size").alias("mean_abs_shap"),
            F.count_if(position == 0).alias("top1_users"),
            F.count_if(position < 3).alias("top3_users"),
        )
        .withColumn("feature", _input_name(F.col("feature"), model))
    )


def _input_name(index: Column, model: ChurnModel) -> Column:
    return feature_name(index, list(model.explained_inputs.values()))


def _ranked_reasons() -> Column:
    """Sort inputs by descending absolute SHAP value, breaking ties by descending index."""
    reasons = F.transform(
        "shap_values",
        lambda value, input_no: F.struct(
            F.abs(value).alias("size"), input_no.alias("input_no"), value.alias("value")
        ),
    )
    return F.sort_array(reasons, asc=False)
