"""Persistence for models and their reports.

A model is stored as two Parquet tables, so it can be queried like any other dataset and loaded
without executing arbitrary code.
"""

import csv
import io
import json
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.errors import ModelTooLargeError, NotFoundError
from ebbwatch.model.encoding import OneHotSlot
from ebbwatch.model.ensemble import ChurnModel
from ebbwatch.model.scaling import FeatureScale
from ebbwatch.model.trees import Node, Tree
from ebbwatch.schemas import MODEL_NODES_SCHEMA, MODEL_SCALERS_SCHEMA, VOCABULARY_SCHEMA
from ebbwatch.sources.folders import Folder
from ebbwatch.sources.runs import RunFolders

NODES_TABLE = "model_nodes.parquet"
SCALERS_TABLE = "model_scalers.parquet"
VOCABULARY_TABLE = "vocabulary.parquet"
FEATURE_NAMES_FILE = "feature_names.txt"
IMPORTANCES_FILE = "feature_importances.csv"
EVALUATION_FILE = "evaluation.json"

# Loaded models are sent to every executor. For scale, 200 full trees of depth 6 have 25,400 nodes.
MAX_LOADED_ROWS = 2_000_000


class Metrics(NamedTuple):
    """Evaluation metrics on held-out users. The defaults represent an empty holdout set."""

    accuracy: float | None = None
    precision: float = 0.0
    auc: float | None = None


class ModelStore:
    """Stores each model version in its own run directory. The highest ID is the latest version.

    ``path`` may also contain the two tables directly, holding any number of models.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = RunFolders(spark, path)

    def scalers(self) -> DataFrame:
        """Read the scaler parameters, with one row per model and feature."""
        return self._read(self._folders(), SCALERS_TABLE, MODEL_SCALERS_SCHEMA)

    def nodes(self) -> DataFrame:
        """Read the tree nodes, with one row per model, tree and node."""
        return self._read(self._folders(), NODES_TABLE, MODEL_NODES_SCHEMA)

    def load(self, model_id: str | None = None) -> ChurnModel:
        """Load the given model, defaulting to the latest."""
        folders = self._folders(model_id)
        # Root-level tables are listed first and the latest version last, so only check those two.
        candidates = {
            candidate_id: (folder, scales)
            for folder in dict.fromkeys([folders[0], folders[-1]])
            for candidate_id, scales in self._scales_in(folder).items()
        }
        model_id = model_id or max(candidates)
        if model_id not in candidates:
            raise NotFoundError(f"No model {model_id} in {self.versions.root.path}")
        folder, scales = candidates[model_id]
        return self._models_in(folder, {model_id: scales})[0]

    def load_all(self) -> list[ChurnModel]:
        """Load all models, oldest first. ``MAX_LOADED_ROWS`` applies to their combined size."""
        models, total_rows = [], 0
        for folder in self._folders():
            for model in self._models_in(folder, self._scales_in(folder)):
                total_rows += len(model.scales) + sum(map(len, model.trees))
                if total_rows > MAX_LOADED_ROWS:
                    raise ModelTooLargeError(
                        f"The models have more than {MAX_LOADED_ROWS} rows"
                    )
                models.append(model)
        return models

    def stage(self, model: ChurnModel) -> Folder:
        """Write a model under its ID. Readers ignore it until the returned folder is committed."""
        folder = self.versions.root / model.model_id
        table_builders = {
            NODES_TABLE: model.node_table,
            SCALERS_TABLE: model.scaler_table,
        }
        if model.slots:
            table_builders[VOCABULARY_TABLE] = model.vocabulary_table
        for table_name, build_table in table_builders.items():
            build_table(self.spark).coalesce(1).write.parquet(
                (folder / table_name).path
            )
        return folder

    def _folders(self, model_id: str | None = None) -> list[Folder]:
        root = self.versions.root
        folders = [root] if (root / NODES_TABLE).exists() else []
        folders += [
            root / run_id
            for run_id in self.versions.run_ids()
            if model_id in (None, run_id)
        ]
        if not folders:
            description = f"model {model_id}" if model_id else "model"
            raise NotFoundError(f"No {description} in {root.path}")
        return folders

    def _read(
        self, folders: list[Folder], table_name: str, schema: StructType
    ) -> DataFrame:
        paths = [(folder / table_name).path for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths)

    def _scales_in(self, folder: Folder) -> dict[str, list[FeatureScale]]:
        rows = _collect(self._read([folder], SCALERS_TABLE, MODEL_SCALERS_SCHEMA))
        if not rows:
            raise NotFoundError(f"No model in {folder.path}")
        scales = defaultdict(list)
        for row in sorted(rows, key=lambda row: (row.model_id, row.feature_no)):
            scales[row.model_id].append(
                FeatureScale(row.feature, row.center, row.spread)
            )
        return dict(scales)

    def _models_in(
        self, folder: Folder, scales: dict[str, list[FeatureScale]]
    ) -> list[ChurnModel]:
        nodes_df = self._read([folder], NODES_TABLE, MODEL_NODES_SCHEMA)
        nodes_by_model = defaultdict(list)
        for row in _collect(nodes_df.filter(F.col("model_id").isin(list(scales)))):
            nodes_by_model[row.model_id].append(row)
        slots = ()
        if (folder / VOCABULARY_TABLE).exists():
            slots = collect_slots(
                self._read([folder], VOCABULARY_TABLE, VOCABULARY_SCHEMA)
            )
        return [
            ChurnModel(
                tuple(model_scales),
                _to_trees(nodes_by_model[model_id], model_scales),
                slots,
                model_id,
            )
            for model_id, model_scales in scales.items()
        ]


def collect_slots(vocabulary: DataFrame) -> tuple[OneHotSlot, ...]:
    """Collect a vocabulary as one-hot model features, ordered by slot index."""
    rows = sorted(_collect(vocabulary), key=lambda row: row.slot)
    return tuple(OneHotSlot(row.slot_name, row.category, row.value) for row in rows)


def _collect(df: DataFrame) -> list[Row]:
    rows = df.take(MAX_LOADED_ROWS + 1)
    if len(rows) > MAX_LOADED_ROWS:
        raise ModelTooLargeError(f"A model table has more than {MAX_LOADED_ROWS} rows")
    return rows


def _to_trees(rows: list[Row], scales: list[FeatureScale]) -> tuple[Tree, ...]:
    feature_index = {scale.feature: index for index, scale in enumerate(scales)}
    trees = defaultdict(list)
    for _, tree_no, _, is_leaf, feature, *node_fields in sorted(rows):
        trees[tree_no].append(
            Node(-1 if is_leaf else feature_index[feature], *node_fields)
        )
    return tuple(map(tuple, trees.values()))


def write_feature_names(folder: Folder, names: Iterable[str]) -> None:
    """Write one feature name per line in input order, escaping embedded line breaks."""
    lines = (name.replace("\r", r"\r").replace("\n", r"\n") + "\n" for name in names)
    folder.write_text(FEATURE_NAMES_FILE, "".join(lines))


def write_importances(folder: Folder, importances: Iterable[Row]) -> None:
    """Write a model's feature importances as CSV, most important first."""
    ranked = sorted(importances, key=lambda row: row.importance_rank)
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n")
    writer.writerow(["feature", "importance"])
    writer.writerows((row.feature, row.importance) for row in ranked)
    folder.write_text(IMPORTANCES_FILE, buffer.getvalue())


def write_evaluation(folder: Folder, metrics: Metrics) -> None:
    """Write the metrics in the nested JSON format expected by model registries."""
    values = {name: {"value": value} for name, value in metrics._asdict().items()}
    report = {"binary_classification_metrics": values}
    folder.write_text(EVALUATION_FILE, json.dumps(report, indent=2) + "\n")


def read_evaluation(folder: Folder) -> Metrics:
    """Read the metrics written by :func:`write_evaluation`."""
    values = json.loads(folder.read_text(EVALUATION_FILE))[
        "binary_classification_metrics"
    ]
    return Metrics(*(values[name]["value"] for name in Metrics._fields))
