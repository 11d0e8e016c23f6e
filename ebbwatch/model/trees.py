"""Decision tree types and vectorised NumPy routines to score and explain a batch of users.

``inputs`` is indexed like a matrix with one row per model input and one column per user.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle


class Node(NamedTuple):
    """A split node (values <= ``threshold`` go left) or a leaf with a log-odds contribution."""

    input_no: int
    threshold: float
    left_no: int
    right_no: int
    leaf_value: float
    cover: float
    split_gain: float

    @property
    def is_leaf(self) -> bool:
        return self.left_no < 0


Tree = tuple[Node, ...]

# Gauss-Legendre quadrature rules by path length. MLlib limits tree depth to 30.
_QUADRATURE = [np.polynomial.legendre.leggauss(length // 2 + 1) for length in range(30)]


class InputLayout(NamedTuple):
    """Model input order: numeric features, then each category's value slots and unseen slot."""

    number_count: int
    values_of: dict[str, pa.Array]


class InputBatch:
    """Model inputs for a batch of users. Categories are stored as slot indices, not expanded."""

    def __init__(self, users: pa.StructArray, layout: InputLayout):
        features = users.field("numbers").flatten().to_numpy()
        self._numbers = np.ascontiguousarray(
            features.reshape(len(users), layout.number_count).T
        )
        self._slots, input_count = [], layout.number_count
        for category, values in layout.values_of.items():
            indices = pc.index_in(users.field(category), values).fill_null(len(values))
            self._slots.append(input_count + indices.to_numpy())
            input_count += len(values) + 1
        self.shape = input_count, len(users)

    def __getitem__(self, input_no: int) -> np.ndarray:
        if input_no < len(self._numbers):
            return self._numbers[input_no]
        return sum(slots == input_no for slots in self._slots)


def leaf_values(tree: Tree, inputs: InputBatch, node_no: int = 0) -> np.ndarray | float:
    """Traverse the tree and return the leaf value for each user."""
    node = tree[node_no]
    if node.is_leaf:
        return node.leaf_value
    return np.where(
        inputs[node.input_no] <= node.threshold,
        leaf_values(tree, inputs, node.left_no),
        leaf_values(tree, inputs, node.right_no),
    )


def add_shapley_values(
    tree: Tree, inputs: InputBatch, shap_by_input: dict[int, np.ndarray]
) -> None:
    """Add one tree's exact SHAP values to ``shap_by_input``, which has an array per tree input.

    A coalition weights a leaf by a product over the inputs on the leaf's path. An input outside the
    coalition contributes the fraction of training rows that followed the path; an input inside it
    contributes 1 if the user follows the path and 0 otherwise (Lundberg, Erion and Lee, 2018). Each
    user therefore reduces to a small bitmask of the inputs whose split conditions they fail.
    """

    def visit(
        node: Node, fractions: dict[int, float], off_path_masks: np.ndarray
    ) -> None:
        if not node.is_leaf:
            goes_left = inputs[node.input_no] <= node.threshold
            for child, is_off_path in (tree[node.left_no], ~goes_left), (
                tree[node.right_no],
                goes_left,
            ):
                fraction = fractions.get(node.input_no, 1.0) * child.cover / node.cover
                path = {**fractions, node.input_no: fraction}
                visit(
                    child,
                    path,
                    off_path_masks | is_off_path << list(path).index(node.input_no),
                )
        elif fractions:
            mask_count = 1 << len(fractions)
            use_lookup = mask_count < len(off_path_masks)
            masks = np.arange(mask_count) if use_lookup else off_path_masks
            contribs = node.leaf_value * _leaf_shapley_values(
                np.array(list(fractions.values())), masks
            )
            for input_no, contrib in zip(fractions, contribs):
                shap_by_input[input_no] += (
                    contrib.take(off_path_masks) if use_lookup else contrib
                )

    visit(tree[0], {}, np.zeros(inputs.shape[1], dtype=np.int64))


def _leaf_shapley_values(fractions: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Compute SHAP values per path input (rows) and mask (columns) for a leaf with value 1.

    A coalition's Shapley weight is the probability of sampling it when each other input is included
    with probability t, integrated over t from 0 to 1 (Owen, 1972). The integrand is a polynomial,
    so a few quadrature points give the exact sum over all coalitions.
    """
    fractions = fractions[:, None]
    on_path = 1 - (masks >> np.arange(len(fractions))[:, None] & 1)
    points, weights = _QUADRATURE[len(fractions) - 1]
    t = (points[:, None, None] + 1) / 2
    factors = (1 - t) * fractions + t * on_path
    leave_one_out = factors.prod(axis=1, keepdims=True) / factors
    return (on_path - fractions) * (weights[:, None, None] / 2 * leave_one_out).sum(
        axis=0
    )


# Pickle this module by value with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
