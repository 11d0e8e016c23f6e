"""Job that runs a streaming query selected by name."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import SparkSession

from ebbwatch.plans.inputs import DataSources
from ebbwatch.streaming.events import CleanEventStream, HorizonEventStream
from ebbwatch.streaming.installs import CohortSizeStream, RegistryStream
from ebbwatch.streaming.job import StreamJob
from ebbwatch.streaming.labels import LabelStream
from ebbwatch.streaming.scores import FeatureRunScoreStream, FirstWeekScoreStream
from ebbwatch.streaming.sessions import SessionStream

STREAMS: dict[str, Callable[[DataSources, str], StreamJob]] = {
    "clean-events": lambda data, path: CleanEventStream(data.spark, path),
    "horizon-events": lambda data, path: HorizonEventStream(
        data.spark, path, data.registry()
    ),
    "sessions": lambda data, path: SessionStream(data.spark, path),
    "registry": lambda data, path: RegistryStream(data.spark, path),
    "cohort-sizes": lambda data, path: CohortSizeStream(data.spark, path),
    "labels": lambda data, path: LabelStream(data.spark, path),
    "week-scores": lambda data, path: FirstWeekScoreStream(
        data.spark, path, data.models.load()
    ),
    "run-scores": lambda data, path: FeatureRunScoreStream(
        data.spark, path, data.models.load()
    ),
}


def run_stream(
    spark: SparkSession,
    name: Literal[*STREAMS],
    inbox_path: str,
    output_path: str,
    registry_path: str | None = None,
    model_path: str | None = None,
    interval: str | None = None,
) -> None:
    """Stream files from a directory into a table, triggering every ``interval`` or once if unset."""
    data = DataSources(spark, registry_path=registry_path, model_path=model_path)
    STREAMS[name](data, output_path).start(inbox_path, interval).awaitTermination()
