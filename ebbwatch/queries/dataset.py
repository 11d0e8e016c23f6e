"""Input tables for the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.plans.inputs import DataSources
from ebbwatch.schemas import REGISTRY_SCHEMA
from ebbwatch.session import new_workspace_path
from ebbwatch.sources.registry import InstallRegistry
from ebbwatch.sources.sizing import tune_partitions_for_input

# As-of date for the queries.
RUN_DATE = date(2025, 6, 30)


class Dataset(DataSources):
    """A directory containing the event lake, registry, feature runs and models as Parquet tables."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            lake_path=f"{path}/app_events.parquet",
            registry_path=f"{path}/install_registry.parquet",
            training_path=f"{path}/training_features.parquet",
            scoring_path=f"{path}/scoring_features.parquet",
            model_path=str(path),
        )

    def registry(self) -> DataFrame:
        tune_partitions_for_input(self.spark, [self.registry_path])
        return self.spark.read.schema(REGISTRY_SCHEMA).parquet(self.registry_path)

    def export_registry(self) -> str:
        """Export the registry as CSV to a new workspace for jobs to update, and return its path."""
        path = new_workspace_path(self.spark, "registry")
        InstallRegistry(self.spark, path).replace(self.registry())
        return path
