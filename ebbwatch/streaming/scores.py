"""Streaming jobs that keep each user's churn score up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ebbwatch.model.ensemble import ChurnModel
from ebbwatch.model.scoring import score
from ebbwatch.operators.skew import UserLookup
from ebbwatch.plans.feature_table import FeatureTable
from ebbwatch.schemas import (
    PREDICTIONS_SCHEMA,
    SCORING_FEATURES_SCHEMA,
    STRING,
    build_schema,
)
from ebbwatch.sources.folders import Folder
from ebbwatch.sources.runs import RunFolders, open_runs
from ebbwatch.sources.tables import KeyedTable
from ebbwatch.streaming.job import StreamJob


class FirstWeekScoreStream(StreamJob):
    """Recomputes features and scores for users with new first-week events in a micro-batch."""

    def __init__(self, spark: SparkSession, path: str, model: ChurnModel):
        super().__init__(spark, path)
        self.table = FeatureTable(spark, self.path, model)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("change_kind")


class FeatureRunScoreStream(StreamJob):
    """Scores feature runs as they arrive and keeps each user's prediction from their latest run.

    The input path contains run directories, and only completed runs are read. A path ending in
    ``.parquet`` is instead treated as a table whose incoming files have a ``run_id`` column.
    """

    def __init__(self, spark: SparkSession, path: str, model: ChurnModel):
        super().__init__(spark, path)
        self.model = model
        schema = build_schema(
            build_schema(user_id=STRING, run_id=STRING), PREDICTIONS_SCHEMA
        )
        self.predictions = KeyedTable(
            spark, f"{self.path}/predictions", schema, ["user_id"]
        )
        self.scored_runs = Folder(spark, f"{self.path}/scored_runs")

    @property
    def input_schema(self) -> StructType:
        return build_schema(SCORING_FEATURES_SCHEMA, run_id=STRING)

    def follow(self, input_path: str, max_files: int | None = None) -> DataStreamWriter:
        runs = open_runs(self.spark, input_path)
        if not isinstance(runs, RunFolders):
            return super().follow(input_path, max_files)
        # The file source cannot see a run's completion marker, so poll for it on every trigger.
        trigger_df = self.spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1
        )
        return trigger_df.writeStream.foreachBatch(
            lambda *_: self._merge_new_runs(runs)
        )

    def merge(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Score and upsert a batch. Idempotent, because only a newer run replaces a prediction."""
        run_id = F.coalesce(
            "run_id", F.raise_error("A feature row has no run id")
        ).alias("run_id")
        latest_prediction = F.max(
            F.struct(run_id, "churn_probability", "churn_label")
        ).alias("newest")
        incoming_lookup = UserLookup(
            score(batch_df, self.model).groupBy("user_id").agg(latest_prediction)
        )
        existing_df = self.predictions.read_for(incoming_lookup).select(
            "user_id", "run_id"
        )
        is_newer = F.isnull("run_id") | (F.col("newest.run_id") > F.col("run_id"))
        changed_df = incoming_lookup.users.join(existing_df, "user_id", "left").filter(
            is_newer
        )
        self.predictions.upsert(changed_df.select("user_id", "newest.*"), batch_id)

    def read(self) -> DataFrame:
        return self.predictions.read()

    def _merge_new_runs(self, runs: RunFolders) -> None:
        if run_ids := runs.run_ids(besides=set(self.scored_runs.names())):
            for run_id in run_ids:
                self.model.require_inputs(runs.stored_columns(run_id))
            self.merge(runs.read_all(SCORING_FEATURES_SCHEMA, run_ids))
            for run_id in run_ids:
                self.scored_runs.write_text(run_id, "")
