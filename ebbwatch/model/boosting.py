"""Train the churn model with distributed gradient-boosted trees.

Small or very wide training sets use MLlib; all others use :mod:`ebbwatch.model.growing`.
"""

import logging
import math
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ebbwatch.errors import EmptyInputError
from ebbwatch.model.encoding import encode, fit_vocabulary
from ebbwatch.model.ensemble import ChurnModel
from ebbwatch.model.evaluation import mark_early_stopping
from ebbwatch.model.growing import (
    find_thresholds,
    grow_trees,
    mean_losses,
    to_blocks,
    with_trees,
)
from ebbwatch.model.scaling import collect_scales, compute_scaler_statistics
from ebbwatch.model.settings import BoostingSettings
from ebbwatch.model.splitting import TRAIN, VALIDATION
from ebbwatch.model.trees import Node, Tree
from ebbwatch.schemas import CATEGORY_COLUMNS, DOUBLE, INT, STRING, build_schema
from ebbwatch.session import checkpoint_dataframe, new_workspace_path, create_dataframe
from ebbwatch.sources.models import collect_slots

log = logging.getLogger(__name__)

_CURVE = build_schema(model_id=STRING, round_no=INT, log_loss=DOUBLE)

# Each task sends histograms for every tree level. Below this size, that costs more than the scan.
_FEWEST_TASK_ROWS = 6_000
_MOST_TASK_ROWS = 1_000_000
# Below this size, task launch overhead dominates, and MLlib launches tasks faster.
_FEWEST_ROWS_FOR_BLOCKS = 250_000
# Blocks are dense, and each input needs a separate fit to find its split thresholds.
_MOST_INPUTS_FOR_BLOCKS = 256

DEFAULT_SETTINGS = BoostingSettings()


@dataclass(frozen=True)
class TrainingData:
    """MLlib feature vectors for the inputs in ``input_nos``, plus the model without its trees."""

    inputs: ChurnModel
    train: DataFrame
    train_rows: int
    validation: DataFrame | None
    input_nos: tuple[int, ...] = ()


@dataclass(frozen=True)
class BoostingResult:
    """A fitted MLlib model or tuple of trees. Use only the first ``best_round`` trees."""

    fitted: GBTClassificationModel | tuple[Tree, ...]
    best_round: int
    validation_loss: float | None

    def kept_trees(self, spark: SparkSession) -> tuple[Tree, ...]:
        trees = (
            self.fitted
            if isinstance(self.fitted, tuple)
            else export_trees(spark, self.fitted)
        )
        return trees[: self.best_round]


def fit_model(
    users: DataFrame,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    with_categories: bool = False,
) -> ChurnModel:
    """Fit a model on labelled users with a ``split_name`` column, ignoring the test split.

    ``users`` is scanned several times, so it should be materialised or checkpointed.
    """
    data = prepare_training_data(users, with_categories, settings.min_leaf_rows)
    result = fit_boosted_trees(data, settings)

    def remap_input_no(node: Node) -> Node:
        return (
            node
            if node.is_leaf
            else node._replace(input_no=data.input_nos[node.input_no])
        )

    trees = result.kept_trees(users.sparkSession)
    return replace(
        data.inputs, trees=tuple(tuple(map(remap_input_no, tree)) for tree in trees)
    )


def prepare_training_data(
    users: DataFrame,
    with_categories: bool = False,
    min_leaf_rows: int = 1,
    fits_at_once: int = 1,
) -> TrainingData:
    """Fit the scaler and optional vocabulary on train, then transform train and validation.

    One-hot features are sparse. No tree can split on a slot with fewer than ``min_leaf_rows``
    users, so those slots remain model inputs but are omitted from the vectors. ``fits_at_once`` is
    the number of concurrent fits sharing the session's cores.
    """
    split_sizes = dict(users.groupBy("split_name").count().collect())
    if TRAIN not in split_sizes:
        raise EmptyInputError("There are no users to train on")

    is_train = F.col("split_name") == TRAIN
    model = ChurnModel(
        collect_scales(compute_scaler_statistics(users.filter(is_train)))
    )
    input_nos = list(range(len(model.scales)))
    df = users.withColumn("features", array_to_vector(model.input_row()["numbers"]))
    if with_categories:
        vocabulary = checkpoint_dataframe(fit_vocabulary(users.filter(is_train)))
        model, df = model.with_slots(collect_slots(vocabulary)), encode(df, vocabulary)
        if slot_nos := _find_frequent_slots(df.filter(is_train), min_leaf_rows):
            df = _append_slots(df, slot_nos)
            input_nos += [len(input_nos) + slot_no for slot_no in slot_nos]

    def prepare_split(name: str) -> DataFrame:
        # MLlib samples rows by position, so sort them to make the fit reproducible.
        partitions = choose_partition_count(
            users.sparkSession, split_sizes[name], fits_at_once
        )
        split_df = df.filter(F.col("split_name") == name)
        sorted_df = split_df.repartition(partitions, "user_id").sortWithinPartitions(
            "user_id"
        )
        label = F.col("churn").cast("double").alias("label")
        return checkpoint_dataframe(sorted_df.select("features", label))

    validation = prepare_split(VALIDATION) if VALIDATION in split_sizes else None
    return TrainingData(
        model, prepare_split(TRAIN), split_sizes[TRAIN], validation, tuple(input_nos)
    )


def choose_partition_count(
    spark: SparkSession, rows: int, fits_at_once: int = 1
) -> int:
    """Choose one partition per core available to a fit, within the rows-per-task limits."""
    cores = math.ceil(spark.sparkContext.defaultParallelism / fits_at_once)
    target_partitions = max(cores, math.ceil(rows / _MOST_TASK_ROWS))
    return max(min(target_partitions, math.ceil(rows / _FEWEST_TASK_ROWS)), 2)


def fit_boosted_trees(data: TrainingData, settings: BoostingSettings) -> BoostingResult:
    """Boost until the validation loss has not improved for ``patience`` rounds.

    MLlib supports neither early-stopping patience nor warm starts, so train to an estimated
    stopping round and refit with more rounds if it was too low. Earlier trees do not depend on the
    total number of rounds, so the estimate affects only runtime.
    """
    is_narrow = len(data.input_nos) <= _MOST_INPUTS_FOR_BLOCKS
    if is_narrow and data.train_rows >= _FEWEST_ROWS_FOR_BLOCKS:
        return _boost_in_blocks(data, settings)
    if data.validation is None:
        fitted = _classifier(settings, settings.max_rounds).fit(data.train)
        return BoostingResult(fitted, settings.max_rounds, None)

    estimate = _estimate_best_round(data.train_rows, settings)
    while True:
        rounds = estimate + settings.patience
        # Beyond half of max_rounds, a refit costs more than a correct estimate saves.
        if 2 * rounds > settings.max_rounds:
            rounds = settings.max_rounds
        fitted = _classifier(settings, rounds).fit(data.train)
        # MLlib's logistic loss is twice the log loss.
        losses = [loss / 2 for loss in fitted.evaluateEachIteration(data.validation)]
        best_round = _find_best_round(
            data.train.sparkSession, losses, settings.patience
        )
        log.info(
            "After %d trees the best is number %d, at %.5f",
            rounds,
            best_round,
            losses[best_round - 1],
        )
        if best_round <= estimate or rounds == settings.max_rounds:
            return BoostingResult(fitted, best_round, losses[best_round - 1])
        still_improving = best_round == rounds
        estimate = (
            settings.max_rounds if still_improving else max(rounds, best_round * 3 // 2)
        )


def _boost_in_blocks(data: TrainingData, settings: BoostingSettings) -> BoostingResult:
    """Grow trees incrementally, evaluating the loss only when early stopping could trigger."""
    thresholds = find_thresholds(data.train, data.train_rows, settings)
    rounds = grow_trees(data.train, thresholds, settings)
    if data.validation is None:
        return BoostingResult(
            tuple(tree for tree, _ in rounds), settings.max_rounds, None
        )

    val_blocks = prev_blocks = to_blocks(data.validation, thresholds, settings)
    trees = []
    pending_trees = []
    losses = []
    best_round = 1
    try:
        for tree, binned_tree in rounds:
            trees.append(tree)
            pending_trees.append(binned_tree)
            if len(trees) >= min(best_round + settings.patience, settings.max_rounds):
                losses += mean_losses(val_blocks, pending_trees)
                best_round = _find_best_round(
                    data.train.sparkSession, losses, settings.patience
                )
                log.info("After %d trees the best is number %d", len(trees), best_round)
                if len(trees) >= best_round + settings.patience:
                    break
                if prev_blocks is not val_blocks:
                    prev_blocks.unpersist()
                prev_blocks, val_blocks = val_blocks, with_trees(
                    val_blocks, pending_trees, len(trees)
                )
                pending_trees = []
    finally:
        rounds.close()
        prev_blocks.unpersist()
        val_blocks.unpersist()
    return BoostingResult(tuple(trees), best_round, losses[best_round - 1])


def _find_frequent_slots(encoded: DataFrame, min_rows: int) -> list[int]:
    slots = F.array(*(f"{category}_slot" for category in CATEGORY_COLUMNS))
    counts = encoded.select(F.explode(slots).alias("slot")).groupBy("slot").count()
    return sorted(
        row.slot for row in counts.filter(F.col("count") >= min_rows).collect()
    )


def _append_slots(encoded: DataFrame, slot_nos: list[int]) -> DataFrame:
    slicer = VectorSlicer(inputCol="one_hot", outputCol="slots", indices=slot_nos)
    assembler = VectorAssembler(inputCols=["numbers", "slots"], outputCol="features")
    assembled = assembler.transform(
        slicer.transform(encoded.withColumnRenamed("features", "numbers"))
    )
    # Clear the ML attribute metadata so slots get threshold splits like every other input.
    return assembled.withMetadata("features", {})


def _estimate_best_round(train_rows: int, settings: BoostingSettings) -> int:
    """Estimate the best boosting round from the training set size and hyperparameters.

    More rows, a lower learning rate and shallower trees all delay overfitting. With default
    settings, 80,000 users are enough for the first fit to run to ``max_rounds``.
    """
    overfit_rate = settings.learning_rate * settings.max_depth
    return max(
        settings.patience, math.ceil(0.18 * math.sqrt(train_rows) / overfit_rate)
    )


def _classifier(settings: BoostingSettings, rounds: int) -> GBTClassifier:
    return GBTClassifier(
        maxIter=rounds,
        stepSize=settings.learning_rate,
        maxDepth=settings.max_depth,
        subsamplingRate=settings.row_sampling,
        featureSubsetStrategy=str(float(settings.column_sampling)),
        maxBins=settings.bins,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
    )


def _find_best_round(spark: SparkSession, losses: list[float], patience: int) -> int:
    curve = create_dataframe(
        spark, [("", *point) for point in enumerate(losses, 1)], _CURVE
    )
    return (
        mark_early_stopping(curve.coalesce(1), patience)
        .filter("is_best")
        .first()
        .round_no
    )


def export_trees(
    spark: SparkSession, fitted: GBTClassificationModel
) -> tuple[Tree, ...]:
    """Extract the trees of an MLlib model, with leaf values in log-odds.

    The model is saved and read back because node row counts are not otherwise exposed to Python.
    """
    path = new_workspace_path(spark, "boosted-trees")
    fitted.write().save(path)
    nodes_df = spark.read.parquet(f"{path}/data")
    rows = sorted(
        nodes_df.select("treeID", "nodeData.*").collect(), key=lambda row: row[:2]
    )
    weights = fitted.treeWeights
    return tuple(
        tuple(_to_node(row, weights[tree_no]) for row in nodes)
        for tree_no, nodes in groupby(rows, key=lambda row: row.treeID)
    )


def _to_node(row: Row, tree_weight: float) -> Node:
    # Subsampling a tiny training set can leave a tree with no rows.
    cover = float(max(row.rawCount, 1))
    if row.leftChild < 0:
        # MLlib's margin is half the log-odds.
        return Node(-1, 0.0, -1, -1, 2 * tree_weight * row.prediction, cover, 0.0)
    input_no = row.split.featureIndex
    threshold = row.split.leftCategoriesOrThreshold[0]
    return Node(
        input_no, threshold, row.leftChild, row.rightChild, 0.0, cover, row.gain * cover
    )
