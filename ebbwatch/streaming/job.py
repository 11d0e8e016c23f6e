"""Base class and helpers for streaming jobs: file ingestion, checkpointing and replay."""

from abc import ABC, abstractmethod
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ebbwatch.session import new_workspace_path
from ebbwatch.sources.folders import Folder
from ebbwatch.sources.lake import get_lake_schema
from ebbwatch.sources.runs import RunFolders
from ebbwatch.sources.sizing import limit_task_bytes, tune_partitions_for_input

# Small row groups let a replayed batch be split across all tasks, even if it has few files.
_ROW_GROUP_BYTES = 2 * 2**20


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint under ``path``.

    A job recreated with the same path resumes from the checkpoint. Spark retries an interrupted
    micro-batch with the same batch ID and rows. Versioned tables skip batch IDs they have already
    committed, which gives exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def input_schema(self) -> StructType:
        """The declared schema of the input files."""
        return get_lake_schema(self.spark)

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last committed batch."""

    def follow(self, input_path: str, max_files: int | None = None) -> DataStreamWriter:
        """Build the stream writer that merges a directory of Parquet files into the output table."""

        def tune_and_merge(batch_df: DataFrame, batch_id: int) -> None:
            # Retune as the input grows. Batches run in a cloned session, so tune both sessions.
            for session in self.spark, batch_df.sparkSession:
                tune_partitions_for_input(session, [input_path])
            self.merge(batch_df, batch_id)

        reader = self.spark.readStream.schema(self.input_schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        stream_df = reader.parquet(input_path, pathGlobFilter="*.parquet")
        return stream_df.writeStream.foreachBatch(tune_and_merge)

    def start(
        self, input_path: str, interval: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if omitted."""
        tune_partitions_for_input(self.spark, [input_path])
        if interval:
            # Cap task size up front: Spark splits later files before their batch can be measured.
            limit_task_bytes(self.spark)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.follow(input_path, max_files).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.path}/checkpoint").start()

    def drain(self, input_path: str, max_files: int | None = None) -> None:
        """Process all available files, blocking until the query terminates."""
        self.start(input_path, max_files=max_files).awaitTermination()


def replay_by_date(
    job: StreamJob, events_df: DataFrame, num_batches: int = 3
) -> DataFrame:
    """Replay events through a new job in ordered batches of whole arrival dates; return its table.

    Each batch is staged in a workspace directory, and the job resumes from its checkpoint to
    process it. A single partitioned write of all batches would make every task sort its whole input.
    """
    arrival_dates = {day for (day,) in events_df.select("d").distinct().collect()}
    sorted_dates = sorted(arrival_dates - {None})
    if not sorted_dates:
        return job.read()

    days_per_batch = (sorted_dates[-1] - sorted_dates[0]).days // num_batches + 1
    date_groups = groupby(
        sorted_dates, lambda day: (day - sorted_dates[0]).days // days_per_batch
    )
    batch_filters = [
        F.col("d").between(days[0], days[-1])
        for days in (list(group) for _, group in date_groups)
    ]
    if None in arrival_dates:
        batch_filters.append(F.isnull("d"))

    input_dir = Folder(job.spark, new_workspace_path(job.spark, "inbox"))
    for batch_index, batch_filter in enumerate(batch_filters):
        writer = events_df.filter(batch_filter).write.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        writer.parquet((input_dir / str(batch_index)).path, compression="zstd")
        job.drain((input_dir / "*").path)
    return job.read()


def replay_unordered(job: StreamJob, df: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay rows through a new job in arbitrary order and return its table."""
    input_path = new_workspace_path(job.spark, "inbox")
    files_per_batch = job.spark.sparkContext.defaultParallelism
    df.repartition(num_batches * files_per_batch).write.parquet(input_path)
    job.drain(input_path, max_files=files_per_batch)
    return job.read()


def replay_runs(job: StreamJob, df: DataFrame) -> DataFrame:
    """Replay rows through a new job as out-of-order run directories and return its table."""
    runs = RunFolders(job.spark, new_workspace_path(job.spark, "runs"))
    run_ids = sorted(run_id for (run_id,) in df.select("run_id").distinct().collect())
    for batch_run_ids in run_ids[1::2], run_ids[::2]:
        for run_id in batch_run_ids:
            runs.write(df.filter(F.col("run_id") == run_id).drop("run_id"), run_id)
        job.drain(runs.root.path)
    return job.read()
