"""Helpers for processing text with NumPy inside Spark tasks, in small blocks of rows."""

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Small enough that the arrays derived from a block fit in the CPU cache.
BLOCK_BYTES = 2**18

# Spark defaults to 64 MiB, and the JVM and each of a task's Python workers hold several copies.
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_ARROW_BATCH_BYTES = 2 * 2**20


def map_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Mapping], schema: str
) -> DataFrame:
    """Apply ``func`` to each block of rows in ``df``, which must have a ``text`` column.

    ``func`` returns a mapping of column names to values. Also sets a small Arrow batch size on the
    session if none is configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES, None) is None:
        conf.set(_ARROW_BATCH_BYTES, _DEFAULT_ARROW_BATCH_BYTES)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in block_slices(batch["text"]):
                yield pa.RecordBatch.from_pydict(func(batch[block_slice]), arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Release unused memory to the OS.

    Workers outlive their tasks and would otherwise stay at peak memory usage. Arrow's system pool
    is the C allocator, which also backs NumPy arrays.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package along with its class definition.

    A plain broadcast would only pickle the class by reference.
    """

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def block_slices(texts: pa.Array) -> list[slice]:
    """Return row slices of at most ``BLOCK_BYTES`` each, not counting a slice's last text."""
    block_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // BLOCK_BYTES
    )
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(texts)])]


def select_columns(
    block: pa.RecordBatch | pa.Table, names: Sequence[str], indices=None
) -> dict:
    """Return the named columns as a dict, optionally taking only the rows at ``indices``."""
    if indices is None:
        return {name: block[name] for name in names}
    return {name: block[name].take(pa.array(indices, pa.int64())) for name in names}


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one row per input array. Requires at least one array."""
    offsets = lengths_to_offsets([len(array) for array in arrays])
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]
