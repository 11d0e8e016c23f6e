"""Test linear model fits against a Newton's method reference fitted on the same rows."""

import numpy as np
import pytest

from ebbwatch.model.linear import fit_baseline, fit_calibrations
from ebbwatch.queries.dataset import Dataset
from ebbwatch.schemas import DOUBLE, INT, STRING, build_schema
from ebbwatch.session import create_dataframe
from tests.support import collect_sorted_rows

SCORES_SCHEMA = build_schema(model_id=STRING, churn=INT, log_odds=DOUBLE)


def mean_log_loss(log_odds: np.ndarray, labels: np.ndarray) -> float:
    return np.logaddexp(0, (1 - 2 * labels) * log_odds).mean()


def fit_logistic_newton(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit an L2-regularised logistic regression and return its weights, with the intercept last."""
    design = np.column_stack([features, np.ones(len(labels))])
    ridge = np.diag([2 * l2_penalty] * features.shape[1] + [0])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probabilities - labels) / len(labels) + ridge @ weights
        hessian = (
            design.T * (probabilities * (1 - probabilities)) @ design / len(labels)
            + ridge
        )
        weights -= np.linalg.solve(hessian, gradient)
    return weights


@pytest.fixture(params=["awkward_tables", "medium_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_baseline_coefficients_are_null_for_single_class(spark, awkward_tables):
    churned_df = Dataset(spark, awkward_tables).training_users().filter("churn = 1")
    assert (
        collect_sorted_rows(fit_baseline(churned_df), "coefficient") == [(None,)] * 22
    )


def test_calibration_converges_on_nearly_separable_classes(spark):
    log_odds = np.array([-3, -2, -1, 0.01, -0.01, 1, 2, 3, 4])
    labels = np.array([0, 0, 0, 0, 1, 1, 1, 1, 1])
    rows = [("model", *sample) for sample in zip(labels, log_odds)]
    calibration = (
        fit_calibrations(create_dataframe(spark, rows, SCORES_SCHEMA))
        .select("slope", "intercept")
        .first()
    )
    assert list(calibration) == pytest.approx(
        fit_logistic_newton(log_odds[:, None], labels, 0), abs=1e-6
    )


def test_calibration_is_null_without_unique_finite_minimum(spark):
    cases = {
        "one class": [(1, 0.0), (1, 1.0)],
        "separated": [(0, -1.0), (1, 1.0)],
        "separated in reverse": [(1, -1.0), (0, 1.0)],
        "touching": [(0, -1.0), (0, 0.0), (1, 0.0), (1, 1.0)],
        "one score": [(0, 0.5), (1, 0.5)],
    }
    rows = [(name, *sample) for name, samples in cases.items() for sample in samples]
    scores_df = create_dataframe(spark, rows, SCORES_SCHEMA)
    for name, slope, intercept, loss_before, loss_after in collect_sorted_rows(
        fit_calibrations(scores_df)
    ):
        labels, log_odds = np.array(cases.pop(name)).T
        assert (slope, intercept, loss_after) == (None, None, None)
        assert loss_before == pytest.approx(mean_log_loss(log_odds, labels))
    assert not cases
