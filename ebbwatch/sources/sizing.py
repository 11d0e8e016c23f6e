"""Partition tuning based on input size.

Spark sizes tasks by compressed bytes. An event takes about 13 bytes in Parquet, but over 1,000 in
the hash tables and sorts used for deduplication and aggregation. With Spark's defaults a task
therefore needs gigabytes of memory, and with a fixed partition count that grows with the lake.
"""

import math
import re
from collections.abc import Iterable

from pyspark.sql import SparkSession

from ebbwatch.sources.folders import Folder

# Spark config for the target bytes per task, and its default. Set to 0 to disable tuning.
TASK_BYTES_KEY = "spark.ebbwatch.taskBytes"
_DEFAULT_TASK_BYTES = "8m"

_PARTITION_COUNT_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
# Shuffled events are about twice their Parquet size.
_SHUFFLE_EXPANSION_FACTOR = 2
# The scheduler tracks a shuffle block per map/reduce task pair. Past this cap, tasks grow and spill.
_MAX_PARTITIONS = 20_000
_SMALL_FILES_PER_TASK = 32


def tune_partitions_for_input(spark: SparkSession, paths: Iterable[str]) -> None:
    """Scale the partition count with the size of the given paths or globs to bound task size.

    Plans are evaluated lazily, so the settings persist on the session. Task sizes are only ever
    reduced, and adaptive query execution coalesces the partitions of small shuffles.
    """
    if not (task_bytes := _get_task_bytes(spark)):
        return
    input_bytes = sum(Folder(spark, path).size() for path in paths)
    num_partitions = min(
        math.ceil(_SHUFFLE_EXPANSION_FACTOR * input_bytes / task_bytes), _MAX_PARTITIONS
    )
    if num_partitions <= 1:
        return

    limit_task_bytes(spark)
    for key in _PARTITION_COUNT_KEYS:
        if (current_count := spark.conf.get(key)) and int(
            current_count
        ) < num_partitions:
            spark.conf.set(key, num_partitions)


def limit_task_bytes(spark: SparkSession) -> None:
    """Cap the size of file splits and coalesced shuffle partitions, regardless of input size."""
    if not (task_bytes := _get_task_bytes(spark)):
        return
    byte_limits = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.files.openCostInBytes": task_bytes // _SMALL_FILES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
    }
    for key, max_bytes in byte_limits.items():
        if _parse_byte_size(spark.conf.get(key)) > max_bytes:
            spark.conf.set(key, max_bytes)


def _get_task_bytes(spark: SparkSession) -> int:
    return _parse_byte_size(spark.conf.get(TASK_BYTES_KEY, _DEFAULT_TASK_BYTES))


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as "4096", "16m" or "64MB", into bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
