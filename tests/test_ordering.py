import random

import pytest
from pyspark.sql import functions as F

from ebbwatch.operators.ordering import (
    running_max,
    running_min,
    row_count,
    running_in_ranges,
    running_in_task,
    running_sum,
)
from ebbwatch.schemas import LONG, STRING, build_schema
from ebbwatch.session import create_dataframe
from tests.support import collect_sorted_rows, settings_of

SCHEMA = build_schema(team=STRING, place=LONG, value=LONG)


@pytest.fixture(autouse=True)
def many_slices(spark):
    with settings_of(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.mark.parametrize("running", [running_in_task, running_in_ranges])
def test_running_aggregates_match_python_reference(spark, running):
    rng = random.Random(3)
    rows = [(rng.choice("aaaaabbc"), place, rng.randint(-9, 9)) for place in range(300)]
    expected = []
    for team, place, value in rows:
        team_rows = [row for row in rows if row[0] == team]
        preceding = [row[2] for row in team_rows if row[1] > place]
        overall = [row[2] for row in team_rows]
        expected.append(
            (
                team,
                place,
                value,
                len(preceding),
                len(overall),
                sum(preceding),
                sum(overall),
            )
            + (
                min(preceding, default=None),
                min(overall),
                max(preceding, default=None),
                max(overall),
            )
        )

    aggregates = {
        "rows": row_count(),
        "total": running_sum("value"),
        "least": running_min("value"),
        "most": running_max("value"),
    }
    result_df = running(
        create_dataframe(spark, rows, SCHEMA), ["team"], [F.desc("place")], **aggregates
    )

    aggregate_cols = [
        f"{name}_{scope}" for name in aggregates for scope in ("before", "overall")
    ]
    assert collect_sorted_rows(result_df, *SCHEMA.names, *aggregate_cols) == sorted(
        expected
    )


def test_row_numbers_are_stable_and_contiguous_after_shuffle_file_loss(spark):
    df = spark.range(20_000).select(
        F.lit("a").alias("team"), F.xxhash64("id").alias("place")
    )
    numbered_df = running_in_ranges(df, ["team"], ["place"], rows=row_count())
    initial_rows = collect_sorted_rows(numbered_df)

    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnHost(
        spark_env.blockManager().blockManagerId().host()
    )

    assert collect_sorted_rows(numbered_df) == initial_rows
    assert [position for _, _, position, _ in initial_rows] == list(range(20_000))


def test_empty_input_returns_empty_result(spark):
    empty_df = create_dataframe(spark, [], SCHEMA)
    assert running_in_ranges(empty_df, ["team"], ["place"], rows=row_count()).isEmpty()
