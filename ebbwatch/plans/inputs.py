"""Input data sources for reports and streaming jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.errors import ConfigurationError
from ebbwatch.model.scoring import score
from ebbwatch.operators.selection import get_latest_per_user
from ebbwatch.schemas import SCORING_FEATURES_SCHEMA, TRAINING_FEATURES_SCHEMA
from ebbwatch.sources.lake import EventLake
from ebbwatch.sources.models import ModelStore
from ebbwatch.sources.registry import InstallRegistry
from ebbwatch.sources.runs import open_runs


@dataclass(frozen=True)
class DataSources:
    """Paths and readers for each data source. A path is required only if its source is read."""

    spark: SparkSession
    lake_path: str | None = None
    registry_path: str | None = None
    training_path: str | None = None
    scoring_path: str | None = None
    model_path: str | None = None

    @property
    def models(self) -> ModelStore:
        return ModelStore(self.spark, self._path("model_path"))

    def events(self) -> DataFrame:
        return EventLake(self.spark, self._path("lake_path")).scan()

    def registry(self) -> DataFrame:
        return InstallRegistry(self.spark, self._path("registry_path")).read()

    def training_runs(self) -> DataFrame:
        return open_runs(self.spark, self._path("training_path")).read_all(
            TRAINING_FEATURES_SCHEMA
        )

    def newest_training_run(self) -> DataFrame:
        return open_runs(self.spark, self._path("training_path")).read(
            TRAINING_FEATURES_SCHEMA
        )

    def training_users(self) -> DataFrame:
        """Return the latest labelled row for each user."""
        return get_latest_per_user(self.training_runs())

    def scored_training_users(self) -> DataFrame:
        """Return the latest labelled row for each user, scored with the latest model."""
        return score(self.training_users(), self.models.load())

    def scoring_runs(self) -> DataFrame:
        return open_runs(self.spark, self._path("scoring_path")).read_all(
            SCORING_FEATURES_SCHEMA
        )

    def newest_scoring_run(self) -> DataFrame:
        return open_runs(self.spark, self._path("scoring_path")).read(
            SCORING_FEATURES_SCHEMA
        )

    def _path(self, field_name: str) -> str:
        path = getattr(self, field_name)
        if not path:
            raise ConfigurationError(f"This job needs a {field_name.replace('_', ' ')}")
        return path
