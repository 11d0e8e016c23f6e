"""The churn model: feature preprocessing and the tree ensemble used for scoring."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbwatch.functions.scores import ratio_or_zero
from ebbwatch.model.encoding import OneHotSlot
from ebbwatch.model.scaling import FeatureScale
from ebbwatch.model.trees import InputLayout, Tree
from ebbwatch.operators.cleaning import category_or_unknown
from ebbwatch.schemas import (
    MODEL_NODES_SCHEMA,
    MODEL_SCALERS_SCHEMA,
    VOCABULARY_SCHEMA,
    require_columns,
)
from ebbwatch.session import create_dataframe


@dataclass(frozen=True)
class ChurnModel:
    """A boosted tree ensemble whose leaf values sum to the log-odds of churn.

    ``scales`` lists every input in order: the named feature columns, followed by an unscaled
    one-hot indicator for each of ``slots``.
    """

    scales: tuple[FeatureScale, ...]
    trees: tuple[Tree, ...] = ()
    slots: tuple[OneHotSlot, ...] = ()
    model_id: str = "unsaved"

    @property
    def input_names(self) -> list[str]:
        return [scale.feature for scale in self.scales]

    @property
    def base_value(self) -> float:
        """The SHAP base value: the expected log-odds, with leaves weighted by cover."""
        return sum(
            node.leaf_value * node.cover / tree[0].cover
            for tree in self.trees
            for node in tree
            if node.is_leaf
        )

    @property
    def explained_inputs(self) -> dict[int, str]:
        """Input names by index, for all numeric features and any slots used in a split."""
        split_inputs = {
            node.input_no for tree in self.trees for node in tree if not node.is_leaf
        }
        input_nos = sorted(split_inputs.union(range(len(self._features))))
        return {input_no: self.scales[input_no].feature for input_no in input_nos}

    @property
    def layout(self) -> InputLayout:
        """The layout that tasks use to decode :meth:`input_row`."""
        seen_slots = [slot for slot in self.slots if slot.value is not None]
        values_by_category = {
            category: pa.array(
                [slot.value for slot in seen_slots if slot.category == category],
                "string",
            )
            for category in self._categories
        }
        return InputLayout(len(self._features), values_by_category)

    @property
    def _features(self) -> tuple[FeatureScale, ...]:
        return self.scales[: len(self.scales) - len(self.slots)]

    @property
    def _categories(self) -> list[str]:
        return list(dict.fromkeys(slot.category for slot in self.slots))

    def with_slots(self, slots: Sequence[OneHotSlot]) -> Self:
        """Return a copy with one-hot inputs appended. The model must not already have slots."""
        unscaled = tuple(FeatureScale(slot.name, 0.0, 1.0) for slot in slots)
        return replace(self, scales=self.scales + unscaled, slots=tuple(slots))

    def require_inputs(self, columns: Sequence[str]) -> None:
        """Raise if any column required for scoring is missing."""
        required = [scale.feature for scale in self._features] + self._categories
        require_columns(
            columns, required, f"the features given to model {self.model_id}"
        )

    def input_row(self) -> Column:
        """Build a struct of standardised ``numbers`` and categories. Null features raise errors."""

        def require_non_null(name: str) -> Column:
            return F.coalesce(
                name, F.raise_error(f"The model input {name} is missing or null")
            )

        scaled = F.array(
            *(scale.apply(require_non_null(scale.feature)) for scale in self._features)
        )
        categories = (
            category_or_unknown(name).alias(name) for name in self._categories
        )
        return F.struct(scaled.alias("numbers"), *categories)

    def scaler_table(self, spark: SparkSession) -> DataFrame:
        rows = (
            (self.model_id, scale.feature, input_no, scale.center, scale.spread)
            for input_no, scale in enumerate(self.scales)
        )
        return create_dataframe(spark, rows, MODEL_SCALERS_SCHEMA)

    def vocabulary_table(self, spark: SparkSession) -> DataFrame:
        rows = ((slot_no, *slot) for slot_no, slot in enumerate(self.slots))
        return create_dataframe(spark, rows, VOCABULARY_SCHEMA)

    def node_table(self, spark: SparkSession) -> DataFrame:
        names = self.input_names
        rows = (
            (
                self.model_id,
                tree_no,
                node_no,
                node.is_leaf,
                "" if node.is_leaf else names[node.input_no],
                node.threshold,
                node.left_no,
                node.right_no,
                node.leaf_value,
                node.cover,
                node.split_gain,
            )
            for tree_no, tree in enumerate(self.trees)
            for node_no, node in enumerate(tree)
        )
        return create_dataframe(spark, rows, MODEL_NODES_SCHEMA)


def rank_importances(scalers: DataFrame, nodes: DataFrame) -> DataFrame:
    """Rank each model's inputs by mean split gain, normalised to sum to 1."""
    gains = (
        nodes.filter(~F.col("is_leaf"))
        .groupBy("model_id", "feature")
        .agg(F.count("*").alias("split_count"), F.avg("split_gain").alias("gain"))
    )
    window = Window.partitionBy("model_id")
    return (
        scalers.join(gains, ["model_id", "feature"], "left")
        .fillna(0, ["split_count", "gain"])
        .withColumn(
            "importance", ratio_or_zero(F.col("gain"), F.sum("gain").over(window))
        )
        .withColumn(
            "importance_rank",
            F.row_number().over(window.orderBy(F.desc("importance"), "feature")),
        )
        .select(
            "model_id",
            "feature",
            "feature_no",
            "split_count",
            "importance",
            "importance_rank",
        )
    )
