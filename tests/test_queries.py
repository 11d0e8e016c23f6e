"""Test that each query with reference SQL matches its result and has a scalable physical plan."""

import pkgutil
import re
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from importlib import import_module
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from ebbwatch import queries
from ebbwatch.session import checkpoint_dataframe
from ebbwatch.sources.runs import RunFolders
from tests.support import LARGE_SCALE_CONF, assert_same_rows, run_sql, settings_of

QUERY_MODULES = [
    import_module(f"{queries.__name__}.{module_info.name}")
    for module_info in pkgutil.iter_modules(queries.__path__)
]
# Maps query name to (function, SQL) for each function with a ``<NAME>_SQL`` constant in its module.
QUERIES_WITH_SQL = {
    name: (getattr(module, name), sql)
    for module in QUERY_MODULES
    for attr_name, sql in vars(module).items()
    if attr_name.endswith("_SQL") and (name := attr_name.removesuffix("_SQL").lower())
}


def assert_scalable(df: DataFrame) -> None:
    """Assert the plan has no keyless joins, row-at-a-time Python UDFs or unpartitioned windows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(
        r"Window \[.*\n(.*Sort \[.*\n)?.*Exchange SinglePartition", plan
    )


@contextmanager
def inspecting_writes() -> Iterator[None]:
    """Run ``assert_scalable`` on every DataFrame that a job or stream writes or checkpoints."""
    original_write = ClassicDataFrame.write.fget
    original_checkpoint = ClassicDataFrame.checkpoint

    def with_plan_check(method: Callable) -> Callable:
        def wrapper(df: DataFrame, *args):
            assert_scalable(df)
            return method(df, *args)

        return wrapper

    with patch.multiple(
        ClassicDataFrame,
        write=property(with_plan_check(original_write)),
        checkpoint=with_plan_check(original_checkpoint),
    ):
        yield


def test_plan_check_rejects_unscalable_writes_and_checkpoints(spark, tmp_path):
    left_df = spark.range(9)
    right_df = spark.range(9).toDF("other")
    unscalable_dfs = [
        left_df.join(right_df, F.col("id") < F.col("other")),
        left_df.select(F.udf(lambda value: value, "long", useArrow=False)("id")),
        left_df.select(F.row_number().over(Window.orderBy(F.desc("id")))),
    ]
    with inspecting_writes():
        for df in unscalable_dfs:
            with pytest.raises(AssertionError):
                RunFolders(spark, str(tmp_path)).write(df)
            with pytest.raises(AssertionError):
                checkpoint_dataframe(df)


def submit_selected_queries(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Run a test class's queries concurrently, since each is mostly idle on tables this small."""

    def run_query(name: str) -> tuple[pa.Table, pa.Table]:
        query, sql = QUERIES_WITH_SQL[name]
        result_df = query(spark, data_dir)
        assert_scalable(result_df)
        return result_df.toArrow(), run_sql(sql, data_dir)

    selected_tests = (test for test in request.session.items if test.cls is request.cls)
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with inspecting_writes(), ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
class TestOnGivenTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def outcomes(request, spark, medium_tables):
        yield from submit_selected_queries(request, spark, medium_tables)

    def test_query_matches_reference_sql(self, outcomes, name):
        actual, expected = outcomes[name].result()

        assert expected.num_rows > 0
        assert_same_rows(actual, expected)


class TestOnAwkwardTablesAsIfHuge(TestOnGivenTables):
    @pytest.fixture(scope="class")
    @staticmethod
    def outcomes(request, spark, awkward_tables):
        with settings_of(spark, LARGE_SCALE_CONF):
            yield from submit_selected_queries(request, spark, awkward_tables)
