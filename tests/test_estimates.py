"""Test approximate aggregations against exact results."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbwatch.operators.cleaning import clean_events
from ebbwatch.queries.dataset import Dataset
from ebbwatch.queries.events import approx_active_users
from ebbwatch.queries.preparation import approx_feature_quantiles
from ebbwatch.reports.activity import (
    build_daily_user_sketches,
    estimate_rolling_active_users,
    estimate_active_users,
)
from ebbwatch.reports.profiles import compute_approx_quantiles
from ebbwatch.schemas import FEATURE_COLUMNS
from tests.support import (
    make_event,
    make_events_df,
    read_latest_training_rows,
    parse_date,
    collect_sorted_rows,
)


def test_active_user_estimates_are_close_to_exact_counts(spark, awkward_tables):
    events = collect_sorted_rows(
        clean_events(Dataset(spark, awkward_tables).events()), "user_id", "event_time"
    )
    estimates = collect_sorted_rows(approx_active_users(spark, awkward_tables))

    assert [row[0] for row in estimates] == sorted({ts.date() for _, ts in events})
    for end_date, *counts in estimates:
        for window_days, estimate in zip((1, 7, 30), counts):
            start_date = end_date - timedelta(days=window_days - 1)
            exact_count = len(
                {
                    user_id
                    for user_id, ts in events
                    if start_date <= ts.date() <= end_date
                }
            )
            assert estimate == pytest.approx(exact_count, rel=0.02)


def test_empty_user_id_counts_as_active_user(spark):
    sketches_df = build_daily_user_sketches(make_events_df(spark, make_event("")))
    assert collect_sorted_rows(estimate_rolling_active_users(sketches_df)) == [
        (parse_date("2025-03-01"), 1, 1, 1)
    ]


def test_high_cardinality_sketches_are_compact_and_ignore_order_and_duplicates(spark):
    template_df = make_events_df(
        spark, make_event(), make_event(event_time="2025-03-02")
    )
    user_ids = F.sequence(F.lit(1), F.lit(60_000)).cast("array<string>")
    events_df = template_df.withColumn("user_id", F.explode(user_ids))
    sketches_df = build_daily_user_sketches(events_df.coalesce(1))
    shuffled_df = build_daily_user_sketches(events_df.union(events_df).repartition(7))

    assert all(len(sketch) < 17_000 for _, sketch in sketches_df.collect())
    assert collect_sorted_rows(
        estimate_rolling_active_users(sketches_df)
    ) == collect_sorted_rows(estimate_rolling_active_users(shuffled_df))
    monthly_users = (
        estimate_active_users(
            sketches_df, parse_date("2025-03-01"), parse_date("2025-03-31")
        )
        .first()
        .active_users
    )
    assert monthly_users == pytest.approx(60_000, rel=0.03)


@pytest.mark.parametrize("tables", ["awkward_tables", "medium_tables"])
def test_quantiles_are_observed_values_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    users_pdf = read_latest_training_rows(data_dir)
    quantiles_pdf = (
        approx_feature_quantiles(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("cut_no")
    )

    assert set(quantiles_pdf.user_count) == {len(users_pdf)}
    ranks = len(users_pdf) * np.arange(1, 256) / 256
    tolerance = 0.002 * len(users_pdf) + 1
    for name in FEATURE_COLUMNS:
        values = np.sort(users_pdf[name])
        estimates = quantiles_pdf[quantiles_pdf.feature == name].cut_value
        assert estimates.is_monotonic_increasing and estimates.isin(values).all()
        assert (np.searchsorted(values, estimates, "left") <= ranks + tolerance).all()
        assert (np.searchsorted(values, estimates, "right") >= ranks - tolerance).all()


def test_quantiles_stay_accurate_when_merged_across_partitions(spark):
    row_count = 100_000
    features = (F.col("id").alias(name) for name in FEATURE_COLUMNS)
    users_df = spark.range(row_count, numPartitions=32).select(*features)
    quantiles_pdf = compute_approx_quantiles(users_df).toArrow().to_pandas()
    assert (
        quantiles_pdf.cut_value - row_count * quantiles_pdf.cut_no / 256
    ).abs().max() <= 0.002 * row_count
