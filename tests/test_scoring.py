"""Tests for scores and SHAP contributions against a reference implementation, and for bundle validation."""

import math
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from riskloom.features import AT_APPLICATION, PORTFOLIO
from riskloom.ml.bundles import (
    APPLICATION_BUNDLE,
    PORTFOLIO_BUNDLE,
    BundleError,
    build_bundle_tables,
    load_bundle,
)
from riskloom.ml.encoding import Encoder
from riskloom.sources.warehouse import Warehouse
from tests.helpers import run_sql


def _query_records(data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    return [dict(zip(columns, row)) for row in rows]


class BruteForceModel:
    """Pure-Python reference for the application model. Computes exact Shapley values over all input subsets."""

    def __init__(self, data_dir):
        bundle_filter = f"WHERE bundle_name = '{APPLICATION_BUNDLE}'"
        self.inputs = _query_records(
            data_dir, f"FROM model_inputs {bundle_filter} ORDER BY input_no"
        )
        self.trees = {}
        for node in _query_records(data_dir, f"FROM model_nodes {bundle_filter}"):
            self.trees.setdefault(node["tree_no"], {})[node["node_no"]] = node

    def encode(self, row):
        def encode_value(spec, raw_value):
            if spec["kind"] == "one_hot":
                return float(raw_value == spec["category"])
            return (
                0.0
                if raw_value is None or math.isnan(raw_value)
                else (float(raw_value) - spec["center"]) / spec["spread"]
            )

        return [encode_value(spec, row[spec["feature"]]) for spec in self.inputs]

    def expectation(self, tree, vector, coalition, node_no=1):
        node = tree[node_no]
        if node["input_no"] < 0:
            return node["leaf_value"]
        if node["input_no"] in coalition:
            return self.expectation(
                tree,
                vector,
                coalition,
                2 * node_no + (vector[node["input_no"]] >= node["split_value"]),
            )
        children = 2 * node_no, 2 * node_no + 1
        weighted_values = (
            tree[child]["cover"] * self.expectation(tree, vector, coalition, child)
            for child in children
        )
        return sum(weighted_values) / node["cover"]

    def margin(self, row, coalition):
        return sum(
            self.expectation(tree, self.encode(row), coalition)
            for tree in self.trees.values()
        )

    def contributions(self, row):
        vector = self.encode(row)
        shap_values = [0.0] * len(self.inputs)
        for tree in self.trees.values():
            split_inputs = {node["input_no"] for node in tree.values()} - {-1}
            subsets = [
                frozenset(combo)
                for size in range(len(split_inputs) + 1)
                for combo in combinations(split_inputs, size)
            ]
            expectations = {
                subset: self.expectation(tree, vector, subset) for subset in subsets
            }
            for subset in subsets:
                for input_no in split_inputs - subset:
                    inverse_weight = len(split_inputs) * math.comb(
                        len(split_inputs) - 1, len(subset)
                    )
                    shap_values[input_no] += (
                        expectations[subset | {input_no}] - expectations[subset]
                    ) / inverse_weight
        return shap_values

    def reasons(self, row):
        feature_totals = {}
        for spec, contribution in zip(self.inputs, self.contributions(row)):
            feature_totals[spec["feature"]] = (
                feature_totals.get(spec["feature"], 0.0) + contribution
            )
        return sorted(feature_totals.items(), key=lambda reason: -abs(reason[1]))[:3]


def _expected_contributions(model, forms):
    expected = []
    for form in forms:
        margins = model.margin(form, ()), model.margin(form, range(len(model.inputs)))
        for spec, value, contribution in zip(
            model.inputs, model.encode(form), model.contributions(form)
        ):
            expected.append(
                (
                    form["form_id"],
                    spec["input_no"],
                    spec["input_name"],
                    value,
                    contribution,
                    *margins,
                )
            )
    return expected


@pytest.fixture(scope="module")
def bundle(spark, odd_book):
    return load_bundle(Warehouse(spark, odd_book), APPLICATION_BUNDLE, AT_APPLICATION)


@pytest.mark.parametrize(
    "part, value",
    [
        ("feature_names", []),
        ("trained_at", None),
        ("metrics", None),
        ("metrics", {"roc_auc": 0.8}),
        ("metrics", {"roc_auc": math.nan, "pr_auc": 0.5}),
        ("trained_on_n_rows", 0),
        ("trained_on_n_rows", True),
        ("trained_on_n_rows", None),
    ],
)
def test_validate_rejects_incomplete_bundle(bundle, part, value):
    with pytest.raises(BundleError, match=part):
        replace(bundle, **{part: value}).validate(AT_APPLICATION)


def test_bundle_requires_trees_preprocessor_and_expected_row_count(bundle):
    empty_model = replace(bundle.model, encoder=Encoder(()), trees=())
    assert replace(bundle, model=empty_model).problems() == ["model", "preprocessor"]
    with pytest.raises(BundleError, match="fitted on 100 rows, not on all 125"):
        bundle.validate(AT_APPLICATION, expected_rows=125)


def test_saved_bundle_round_trips_and_preserves_other_bundles(
    spark, odd_book, tmp_path, bundle
):
    warehouse = Warehouse.for_job(spark, odd_book, str(tmp_path))
    for threshold in (0.4, 0.6):
        saved = replace(bundle, threshold=threshold)
        warehouse.publish(build_bundle_tables(warehouse, [saved]))
        loaded = load_bundle(
            Warehouse(spark, tmp_path), APPLICATION_BUNDLE, AT_APPLICATION
        )
        assert loaded.model.encoder == saved.model.encoder and np.array_equal(
            loaded.model.trees, saved.model.trees
        )
        assert replace(loaded, model=None) == replace(saved, model=None)
    assert (
        load_bundle(Warehouse(spark, tmp_path), PORTFOLIO_BUNDLE, PORTFOLIO).threshold
        is None
    )
