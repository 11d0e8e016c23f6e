"""Storage for job outputs, with one timestamped directory per run."""

import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.errors import ConfigurationError, EmptyInputError, NotFoundError
from ebbwatch.schemas import STRING, build_schema
from ebbwatch.sources.folders import Folder, writer_without_success_marker

# Run IDs are UTC timestamps or dates, formatted so that lexicographic order is chronological.
RUN_ID_FORMAT = "%Y-%m-%d_%H-%M-%S"
_RUN_ID_PATTERN = re.compile(r"\d{4}-\d{2}-\d{2}(_\d{2}-\d{2}-\d{2})?", re.ASCII)


@dataclass(frozen=True)
class Run:
    """Metadata for a committed run."""

    run_id: str
    path: str
    row_count: int


class RunFolders:
    """Run directories under one root. Unrelated directories and uncommitted runs are ignored."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, path)

    def run_ids(self, besides: Collection[str] = ()) -> list[str]:
        """Return the IDs of committed runs, oldest first, excluding those in ``besides``."""
        candidates = (name for name in self._candidates() if name not in besides)
        return [name for name in candidates if (self.root / name).is_finished()]

    def find(self, run_id: str | None = None) -> str:
        """Resolve the ID of a committed run, defaulting to the latest."""
        for name in [run_id] if run_id else reversed(self._candidates()):
            if (self.root / name).is_finished():
                return name
        description = f"run {run_id}" if run_id else "run"
        raise NotFoundError(f"No finished {description} in {self.root.path}")

    def path_of(self, run_id: str | None = None) -> str:
        """Return the path of the given run, defaulting to the latest."""
        return (self.root / self.find(run_id)).path

    def next_run_id(self) -> str:
        """Generate a run ID from the current UTC time, adding seconds until the ID is unused."""
        timestamp = datetime.now(timezone.utc)
        while (self.root / timestamp.strftime(RUN_ID_FORMAT)).exists():
            timestamp += timedelta(seconds=1)
        return timestamp.strftime(RUN_ID_FORMAT)

    def write(
        self, df: DataFrame, run_id: str | None = None, if_empty: str | None = None
    ) -> Run:
        """Write ``df`` as a new run. If ``if_empty`` is set, empty input fails with that message."""
        run_id = run_id or self.next_run_id()
        if not _RUN_ID_PATTERN.fullmatch(run_id):
            raise ConfigurationError(
                f"{run_id!r} is neither YYYY-MM-DD nor YYYY-MM-DD_HH-MM-SS"
            )
        folder = self.root / run_id
        folder.require_new()

        observation = Observation()
        writer_without_success_marker(
            df.observe(observation, F.count("*").alias("rows"))
        ).parquet(folder.path)
        run = Run(run_id, folder.path, observation.get["rows"])
        if if_empty and not run.row_count:
            raise EmptyInputError(if_empty)
        folder.mark_finished()
        return run

    def read(self, schema: StructType, run_id: str | None = None) -> DataFrame:
        """Read the given run, defaulting to the latest, and add a ``run_id`` column."""
        run_id = self.find(run_id)
        df = self.spark.read.schema(schema).parquet((self.root / run_id).path)
        return df.withColumn("run_id", F.lit(run_id))

    def read_all(self, schema: StructType, run_ids: Collection[str] = ()) -> DataFrame:
        """Read the given runs, or all committed runs, in one scan and add a ``run_id`` column."""
        paths = [(self.root / run_id).path for run_id in run_ids or self.run_ids()]
        if not paths:
            raise NotFoundError(f"No finished run in {self.root.path}")
        parent_folder = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
        return (
            self.spark.read.schema(schema)
            .parquet(*paths)
            .withColumn("run_id", parent_folder)
        )

    def stored_columns(self, run_id: str | None = None) -> list[str]:
        """Return the columns stored in a run. An explicit schema reads missing columns as null."""
        return self.spark.read.parquet((self.root / self.find(run_id)).path).columns

    def _candidates(self) -> list[str]:
        return [name for name in self.root.names() if _RUN_ID_PATTERN.fullmatch(name)]


class RunTable:
    """Reads runs like :class:`RunFolders`, but from one Parquet table with a ``run_id`` column.

    A table without that column is treated as a single run with a null ID.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, path)

    def find(self, run_id: str | None = None) -> str | None:
        runs = self.read_all(StructType())
        if run_id:
            runs = runs.filter(F.col("run_id") == run_id)
        latest_run = runs.orderBy(F.desc("run_id")).first()
        if latest_run is None:
            description = f"run {run_id}" if run_id else "run"
            raise NotFoundError(f"No finished {description} in {self.root.path}")
        return latest_run.run_id

    def path_of(self, run_id: str | None = None) -> str:
        return self.root.path

    def read(self, schema: StructType, run_id: str | None = None) -> DataFrame:
        return self.read_all(schema).filter(
            F.col("run_id").eqNullSafe(self.find(run_id))
        )

    def read_all(self, schema: StructType) -> DataFrame:
        if not self.root.exists():
            raise NotFoundError(f"No finished run in {self.root.path}")
        return self.spark.read.schema(build_schema(schema, run_id=STRING)).parquet(
            self.root.path
        )

    def stored_columns(self, run_id: str | None = None) -> list[str]:
        return self.spark.read.parquet(self.root.path).columns


def open_runs(spark: SparkSession, path: str) -> RunFolders | RunTable:
    """Return a :class:`RunTable` if ``path`` ends in ``.parquet``, otherwise :class:`RunFolders`."""
    is_table = path.rstrip("/").endswith(".parquet")
    return RunTable(spark, path) if is_table else RunFolders(spark, path)
