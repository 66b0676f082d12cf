"""Arrow UDFs that compute margins and Shapley contributions of boosted trees from a column of input vectors.

Trees are stored as a ``NODE_DTYPE`` array indexed by tree and node number. The root is node 1, and from
node ``n`` a row goes to ``2n`` if its input is below the split value, otherwise to ``2n + 1``. Thousands of
nodes are too many for one generated expression, so each batch is evaluated with vectorized NumPy operations.
"""

import sys
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A node's position is the vector index of the input it splits on, or one of the two sentinels below.
NODE_DTYPE = np.dtype(
    [("position", "i4"), ("split_value", "f8"), ("leaf_value", "f8"), ("cover", "i8")]
)
LEAF = -1
UNUSED = -2

MAX_DEPTH = 6


def init_trees(n_trees: int, depth: int) -> np.ndarray:
    """Allocate trees with capacity for ``depth``, each initialized to a single leaf of value 0."""
    if depth > MAX_DEPTH:
        raise ValueError(f"trees may be at most {MAX_DEPTH} deep, not {depth}")
    trees = np.zeros((n_trees, 2 ** (depth + 1)), NODE_DTYPE)
    trees["position"] = UNUSED
    trees["position"][:, 1] = LEAF
    return trees


def build_trees_from_nodes(
    nodes: Mapping[tuple[int, int], tuple[int, float, float, int]],
) -> np.ndarray:
    """Build the tree array from a mapping of ``(tree_no, node_no)`` to ``NODE_DTYPE`` field values."""
    row_by_tree = {
        tree_no: row
        for row, tree_no in enumerate(sorted({tree_no for tree_no, _ in nodes}))
    }
    trees = init_trees(
        len(row_by_tree),
        max((node_no.bit_length() - 1 for _, node_no in nodes), default=0),
    )
    for (tree_no, node_no), node in nodes.items():
        trees[row_by_tree[tree_no], node_no] = node
    return trees


def compact_to_used_inputs(trees: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return the trees reindexed to input 0 and the inputs used in splits, plus those inputs' original positions."""
    compact_trees = trees.copy()
    is_split = trees["position"] >= 0
    used_positions = np.union1d(trees["position"][is_split], [0])
    compact_trees["position"][is_split] = np.searchsorted(
        used_positions, trees["position"][is_split]
    )
    return compact_trees, used_positions.tolist()


def to_feature_major_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a batch of vectors to a matrix with one contiguous row per input."""
    return np.ascontiguousarray(
        vectors.flatten().to_numpy().reshape(len(vectors), -1).T
    )


def predict_leaf_indices(tree: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Return the node number of the leaf that each row in a batch reaches."""
    positions = tree["position"].tolist()
    split_values = tree["split_value"].tolist()
    leaves_by_node = {}
    for node_no in range(len(tree) - 1, 0, -1):
        if positions[node_no] == LEAF:
            leaves_by_node[node_no] = np.int8(node_no)
        elif positions[node_no] != UNUSED:
            left = leaves_by_node[2 * node_no]
            right = leaves_by_node[2 * node_no + 1]
            leaves_by_node[node_no] = left + (
                inputs[positions[node_no]] >= split_values[node_no]
            ).view(np.int8) * (right - left)
    return np.broadcast_to(leaves_by_node[1], inputs.shape[1])


def sum_leaf_values(trees: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    total = np.zeros(inputs.shape[1])
    for tree in trees:
        total += tree["leaf_value"].take(predict_leaf_indices(tree, inputs))
    return total


def margin(trees: np.ndarray, vector: Column) -> Column:
    """Return each row's margin: the sum of the values of the leaves it reaches."""

    @F.arrow_udf("double")
    def tree_margin(vectors: pa.Array) -> pa.Array:
        return pa.array(sum_leaf_values(trees, to_feature_major_matrix(vectors)))

    return tree_margin(vector)


def expected_margin(trees: np.ndarray) -> float:
    """Return the base value (the margin with all inputs absent): the sum of each tree's cover-weighted mean leaf value."""
    return float(
        (trees["leaf_value"] * trees["cover"] / trees["cover"][:, 1:2])[
            trees["position"] == LEAF
        ].sum()
    )


def _build_shapley_tables(
    trees: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """For the leaves at ``depth``, return their path nodes ``[leaf, step]`` and the Shapley values
    ``[leaf, step, pattern]`` of those nodes' inputs. Bit ``step`` of a pattern is set for a right branch.

    A leaf's weight is a product with one factor per input: an indicator that the row follows the path if
    the input is present, or the fraction of the cover that does if it is absent. The Shapley value of a
    product is its derivative integrated from all absent to all present (Owen, 1972), for which
    Gauss-Legendre quadrature is exact. An input repeated on a path is attributed to its first step.
    """
    tree_no, leaf_no = np.nonzero(
        (trees["position"] == LEAF) & (np.arange(trees.shape[1]) >> depth == 1)
    )
    child_no = leaf_no[:, None] >> np.arange(depth)[::-1]
    children = trees[tree_no[:, None], child_no]
    path = trees[tree_no[:, None], child_no >> 1]

    absent_factors = np.ones((len(path), depth, 1))
    present_factors = np.ones((len(path), depth, 2**depth))
    for step in range(depth):
        first_occurrence = np.arange(len(path)), (
            path["position"] == path["position"][:, [step]]
        ).argmax(axis=1)
        absent_factors[first_occurrence] *= (
            children["cover"][:, [step]] / path["cover"][:, [step]]
        )
        present_factors[first_occurrence] *= (
            np.arange(2**depth) >> step
        ) % 2 == child_no[:, [step]] % 2

    points, weights = np.polynomial.legendre.leggauss(depth // 2 + 1)
    integrals = np.zeros_like(present_factors)
    for point, weight in zip((points + 1) / 2, weights / 2):
        factors = absent_factors + point * (present_factors - absent_factors)
        integrals += weight * factors.prod(axis=1, keepdims=True) / factors
    return (
        path,
        trees["leaf_value"][tree_no, leaf_no, None, None]
        * (present_factors - absent_factors)
        * integrals,
    )


def contributions(
    trees: np.ndarray, vector: Column, output_indices: Sequence[int], n_outputs: int
) -> Column:
    """Return each input's exact Shapley value. Together with the expected margin, the values sum to the margin.

    ``output_indices`` maps each input to one of the ``n_outputs`` results. Inputs that share an index are summed.

    A leaf's contribution depends only on which branch a row takes at the few splits on its path. The values
    for every branch pattern are precomputed, so each row costs one lookup per split and path.
    """
    tables_by_path: dict[tuple[tuple[int, float], ...], np.ndarray] = {}
    for depth in range(1, MAX_DEPTH + 1):
        paths, tables = _build_shapley_tables(trees, depth)
        for splits, table in zip(
            map(tuple, paths[["position", "split_value"]].tolist()), tables
        ):
            tables_by_path[splits] = tables_by_path.get(splits, 0) + table

    @F.arrow_udf("array<double>")
    def tree_contributions(vectors: pa.Array) -> pa.Array:
        inputs = to_feature_major_matrix(vectors)
        goes_right = {
            (position, value): (inputs[position] >= value).view(np.uint8)
            for position, value in set().union(*tables_by_path)
        }
        totals = np.zeros((n_outputs, len(vectors)))
        for splits, table in tables_by_path.items():
            pattern = sum(
                goes_right[split] * np.uint8(2**step)
                for step, split in enumerate(splits)
            ).astype(np.intp)
            for (position, _), values in zip(splits, table):
                totals[output_indices[position]] += values.take(pattern)
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(totals)
        return pa.ListArray.from_arrays(offsets, totals.T.ravel())

    return tree_contributions(vector)
