"""Test scores and Shapley values against brute-force reference implementations."""

import random
from functools import cache
from itertools import combinations
from math import comb, exp

import numpy as np
import pandas as pd
import pytest

from ebbwatch.model.ensemble import ChurnModel
from ebbwatch.model.explaining import explain, top_reasons
from ebbwatch.model.scaling import FeatureScale
from ebbwatch.model.trees import Node, Tree, add_shapley_values
from ebbwatch.queries.dataset import Dataset
from ebbwatch.queries.scoring import (
    churn_reason_summary,
    explain_churn_scores,
    shap_attributions,
)
from ebbwatch.schemas import DOUBLE, STRING, build_schema
from ebbwatch.session import create_dataframe
from tests.awkward_tables import make_random_tree
from tests.support import count_plan_nodes


def expected_tree_output(
    tree: Tree, values, coalition: frozenset, node_idx: int = 0
) -> float:
    node = tree[node_idx]
    if node.is_leaf:
        return node.leaf_value
    if node.input_no in coalition:
        child_idx = (
            node.left_no if values[node.input_no] <= node.threshold else node.right_no
        )
        return expected_tree_output(tree, values, coalition, child_idx)
    return sum(
        tree[child_idx].cover
        / node.cover
        * expected_tree_output(tree, values, coalition, child_idx)
        for child_idx in (node.left_no, node.right_no)
    )


def reference_shapley_values(trees, values) -> list[float]:
    @cache
    def evaluate_coalition(coalition: frozenset) -> float:
        return sum(expected_tree_output(tree, values, coalition) for tree in trees)

    num_features = len(values)
    return [
        sum(
            (
                evaluate_coalition(frozenset({*subset, feature_idx}))
                - evaluate_coalition(frozenset(subset))
            )
            / (num_features * comb(num_features - 1, size))
            for size in range(num_features)
            for subset in combinations(set(range(num_features)) - {feature_idx}, size)
        )
        for feature_idx in range(num_features)
    ]


@pytest.mark.parametrize("copies", [1, 100])
@pytest.mark.parametrize("depth", range(9))
def test_tree_shap_matches_brute_force_across_batch_sizes(depth, copies):
    rng = random.Random(depth)
    for num_features in (2, 8):
        tree = make_random_tree(rng, num_features, depth)
        samples = [rng.choices([-1, -0.5, 0, 0.5, 1], k=num_features) for _ in range(3)]
        inputs = np.array(samples * copies, dtype=float).T
        shap_values = np.zeros_like(inputs)

        add_shapley_values(tree, inputs, shap_values)

        expected = [reference_shapley_values([tree], sample) for sample in samples]
        np.testing.assert_allclose(shap_values.T, expected * copies, atol=1e-12)


@pytest.fixture(scope="module")
def by_brute_force(spark, awkward_tables) -> pd.DataFrame:
    """Return reference SHAP values per user and feature for the latest scoring run and model."""
    dataset = Dataset(spark, awkward_tables)
    model, rows = dataset.models.load(), []
    for user in dataset.newest_scoring_run().collect():
        values = [(user[name] - center) / scale for name, center, scale in model.scales]
        all_features = frozenset(range(len(values)))
        base_value, log_odds = (
            sum(expected_tree_output(tree, values, coalition) for tree in model.trees)
            for coalition in (frozenset(), all_features)
        )
        shap_values = reference_shapley_values(model.trees, values)
        ranking = sorted(
            all_features, key=lambda idx: (abs(shap_values[idx]), idx), reverse=True
        )
        rows += [
            (
                user.user_id,
                model.input_names[idx],
                shap_values[idx],
                base_value,
                log_odds,
                rank,
            )
            for rank, idx in enumerate(ranking, 1)
        ]
    columns = ["user_id", "feature", "shap_value", "base_value", "log_odds", "place"]
    return pd.DataFrame(rows, columns=columns)


def assert_same_frame(actual, expected: pd.DataFrame, key_columns: list[str]) -> None:
    frames = (
        frame.set_index(key_columns).sort_index()
        for frame in (actual.toPandas(), expected)
    )
    pd.testing.assert_frame_equal(*frames, check_dtype=False, rtol=0, atol=1e-12)


def test_attributions_match_brute_force(spark, awkward_tables, by_brute_force):
    attributions_df = shap_attributions(spark, awkward_tables)
    assert count_plan_nodes("ArrowEvalPython", attributions_df) == 1
    assert_same_frame(
        attributions_df, by_brute_force.drop(columns="place"), ["user_id", "feature"]
    )


def test_top_reasons_match_brute_force(spark, awkward_tables, by_brute_force):
    explanations_df = explain_churn_scores(spark, awkward_tables)
    expected_rows = [
        (
            user_id,
            1 / (1 + exp(-top_features.log_odds.max())),
            int(top_features.log_odds.max() >= 0),
        )
        + (*top_features.feature, *top_features.shap_value)
        for user_id, top_features in by_brute_force.query("place <= 3").groupby(
            "user_id"
        )
    ]
    expected_pdf = pd.DataFrame(expected_rows, columns=explanations_df.columns)
    assert_same_frame(explanations_df, expected_pdf, ["user_id"])


def test_reason_summary_matches_brute_force(spark, awkward_tables, by_brute_force):
    key_columns = ["churn_label", "feature"]
    expected_pdf = (
        by_brute_force.assign(
            churn_label=(by_brute_force.log_odds >= 0).astype("int32")
        )
        .groupby(key_columns, as_index=False)
        .agg(
            user_count=("place", "size"),
            mean_shap=("shap_value", "mean"),
            mean_abs_shap=("shap_value", lambda values: values.abs().mean()),
            top1_users=("place", lambda ranks: (ranks == 1).sum()),
            top3_users=("place", lambda ranks: (ranks <= 3).sum()),
        )
    )
    assert_same_frame(
        churn_reason_summary(spark, awkward_tables), expected_pdf, key_columns
    )


def test_shap_additivity_holds_for_full_size_model(spark, medium_tables):
    by_user = (
        shap_attributions(spark, medium_tables).toArrow().to_pandas().groupby("user_id")
    )
    reconstructed_log_odds = by_user.base_value.first() + by_user.shap_value.sum()
    np.testing.assert_allclose(
        reconstructed_log_odds, by_user.log_odds.first(), atol=1e-11
    )


def test_top_reasons_break_ties_by_highest_feature_index_and_preserve_signs(spark):
    def make_stump(feature_idx: int) -> Tree:
        leaves = (Node(-1, 0.0, -1, -1, value, 1.0, 0.0) for value in (-1.0, 1.0))
        return Node(feature_idx, 0.0, 1, 2, 0.0, 2.0, 1.0), *leaves

    model = ChurnModel(
        tuple(FeatureScale(name, 0.0, 1.0) for name in "abcd"),
        (make_stump(0), make_stump(1)),
    )
    schema = build_schema(user_id=STRING, **dict.fromkeys("abcd", DOUBLE))
    users_df = create_dataframe(spark, [("u", 1.0, 0.0, 5.0, 5.0)], schema)

    reasons = top_reasons(explain(users_df, model), model).first()
    assert tuple(reasons) == ("u", 0.5, 1, "b", "a", "d", -1.0, 1.0, 0.0)
