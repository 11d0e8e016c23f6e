"""Test data builders and helpers for comparing results."""

import io
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from datetime import date, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbwatch.operators.skew import BROADCAST_MAX_BYTES, HEAVY_USER_MIN_ROWS
from ebbwatch.schemas import LAKE_EVENTS_SCHEMA, REGISTRY_SCHEMA
from ebbwatch.session import create_dataframe
from ebbwatch.sources.folders import Folder
from ebbwatch.sources.registry import InstallRegistry

LARGE_SCALE_CONF = {
    HEAVY_USER_MIN_ROWS: "1",
    BROADCAST_MAX_BYTES: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}

TABLES = (
    "app_events",
    "install_registry",
    "training_features",
    "scoring_features",
    "model_scalers",
    "model_nodes",
)

at = datetime.fromisoformat
parse_date = date.fromisoformat


def fail_before_commit(write: int = 1) -> AbstractContextManager:
    """Fail the enclosed job after its n-th write completes but before it is committed."""
    return _fail_at_write(write, is_published=False)


def fail_after_commit(write: int = 1) -> AbstractContextManager:
    """Fail the enclosed job as soon as its n-th write is committed and visible to readers."""
    return _fail_at_write(write, is_published=True)


@contextmanager
def _fail_at_write(write: int, is_published: bool) -> Iterator[None]:
    mark_finished = Folder.mark_finished
    call_counter = count(1)

    def commit_with_failure(folder: Folder) -> None:
        should_fail = next(call_counter) == write
        if is_published or not should_fail:
            mark_finished(folder)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with patch.object(Folder, "mark_finished", commit_with_failure):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def settings_of(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_event(
    user_id: str | None = "a",
    event_time: str | None = "2025-03-01 12:00:00",
    event_type: str | None = "other",
    session_id: int | None = 1,
    country: str | None = "US",
    device_type: str | None = "Android",
    paying: str | None = "false",
    d: str | None = None,
) -> tuple:
    """Build a raw event row. The arrival date `d` defaults to the event date."""
    arrival_date = parse_date(d or event_time[:10])
    return (
        user_id,
        event_time,
        event_type,
        session_id,
        country,
        device_type,
        paying,
        arrival_date,
    )


def make_events_df(spark: SparkSession, *events: tuple) -> DataFrame:
    return create_dataframe(spark, events, LAKE_EVENTS_SCHEMA)


def make_registry_df(
    spark: SparkSession, *entries: tuple[str, str | None]
) -> DataFrame:
    return create_dataframe(
        spark, [(user_id, ts and at(ts)) for user_id, ts in entries], REGISTRY_SCHEMA
    )


def write_table(path: Path, rows: Iterable[Sequence], schema: StructType) -> str:
    """Write rows to a single Parquet file without using Spark."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)
    return str(path)


def write_lake(path: Path, *events: tuple, name: str = "part-0") -> str:
    """Write events partitioned by arrival date, adding one file per partition."""
    for arrival_date in {row[-1] for row in events}:
        rows = [row for row in events if row[-1] == arrival_date]
        write_table(
            path / f"d={arrival_date}" / f"{name}.parquet",
            rows,
            LAKE_EVENTS_SCHEMA[:-1],
        )
    return str(path)


def write_registry(
    spark: SparkSession, path: Path, *entries: tuple[str, str | None]
) -> str:
    InstallRegistry(spark, str(path)).replace(make_registry_df(spark, *entries))
    return str(path)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including the details of each scan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_plan_nodes(name: str, df: DataFrame) -> int:
    """Count the physical plan nodes with the given name."""
    return len(re.findall(rf"^\(\d+\) {name}\b", get_physical_plan(df), re.MULTILINE))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding errors."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_columns])
        for table in (actual, expected)
    )
    assert (
        actual.select(exact_columns).to_pylist()
        == expected.select(exact_columns).to_pylist()
    )
    for name in set(actual.schema.names) - set(exact_columns):
        assert actual[name].is_null() == expected[name].is_null(), name
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-10, 1e-10, err_msg=name
        )


def reference_auc(scores: Sequence[float], labels: Sequence[int]) -> float | None:
    """Compute exact AUC by comparing every (churner, non-churner) pair."""
    scores = np.asarray(scores, dtype=float)
    labels = np.asarray(labels)
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(margins).mean() + 1) / 2 if margins.size else None


def read_latest_training_rows(data_dir: str) -> pd.DataFrame:
    features_pdf = pd.read_parquet(f"{data_dir}/training_features.parquet")
    return features_pdf.sort_values("run_id").drop_duplicates("user_id", keep="last")
