"""Model bundles: a model with its preprocessor and training metadata, stored in three warehouse tables."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.features import AT_APPLICATION, LABEL, PORTFOLIO, get_features
from riskloom.ml.boosting import MAX_NODES, BoostedModel
from riskloom.ml.encoding import Encoder, ModelInput
from riskloom.ml.trees import LEAF, NODE_DTYPE, UNUSED, build_trees_from_nodes
from riskloom.schema import TABLE_DDL
from riskloom.session import collect_bounded, create_small_dataframe
from riskloom.sources.warehouse import PartitionedWrite, Warehouse

APPLICATION_BUNDLE = "at_application_model"
PORTFOLIO_BUNDLE = "portfolio_risk_model"
RELEASED_BUNDLES = {PORTFOLIO: PORTFOLIO_BUNDLE, AT_APPLICATION: APPLICATION_BUNDLE}

REQUIRED_METRICS = ("roc_auc", "pr_auc")
# Enough fingerprints to detect a dataset containing 2% of the training loans with 99% probability.
N_TRAINING_FINGERPRINTS = 256


class BundleError(ValueError):
    """Raised when a bundle is not valid for saving or scoring."""


def _row_fingerprint() -> Column:
    return F.xxhash64(LABEL, *get_features(AT_APPLICATION))


def training_marks(train_df: DataFrame) -> list[int]:
    """Return the smallest content hashes of the training loans, to detect them even after appends or reloads."""
    fingerprints_df = (
        train_df.select(_row_fingerprint().alias("mark"))
        .distinct()
        .orderBy("mark")
        .limit(N_TRAINING_FINGERPRINTS)
    )
    return [row.mark for row in fingerprints_df.collect()]


@dataclass(frozen=True)
class Bundle:
    """A trained model and its metadata. All fields except ``model`` are columns of ``model_bundles``."""

    model: BoostedModel
    bundle_name: str
    feature_set: str | None
    feature_names: Sequence[str] | None
    trained_at: datetime | None
    trained_on_n_rows: int | None
    metrics: Mapping[str, float | None] | None
    metrics_method: str | None = None
    holdout_metrics: Mapping[str, float | None] | None = None
    positive_weight: float | None = None
    threshold: float | None = None
    training_marks: Sequence[int] | None = None

    def cutoff(self, threshold: float, use_saved: bool) -> float:
        """Return the bundle's saved threshold if ``use_saved`` is set, otherwise ``threshold``."""
        if use_saved and self.threshold is None:
            raise BundleError(
                f"no cutoff has been saved with bundle {self.bundle_name!r}"
            )
        return self.threshold if use_saved else threshold

    def require_unseen(self, df: DataFrame) -> DataFrame:
        """Return ``df``, raising if it matches a training fingerprint, since data leakage would inflate metrics."""
        if (
            self.training_marks
            and not df.filter(_row_fingerprint().isin(*self.training_marks)).isEmpty()
        ):
            raise BundleError(
                f"bundle {self.bundle_name!r} was fitted on these loans and cannot be judged on them"
            )
        return df

    def problems(self) -> list[str]:
        """Return the names of required components that are missing or invalid."""
        metrics = [(self.metrics or {}).get(name) for name in REQUIRED_METRICS]
        checks = {
            "model": len(self.model.trees),
            "preprocessor": self.model.encoder.inputs,
            "feature_names": self.feature_names,
            "trained_at": self.trained_at,
            "metrics": all(
                value is not None and not math.isnan(value) for value in metrics
            ),
            "trained_on_n_rows": type(self.trained_on_n_rows) is int
            and self.trained_on_n_rows > 0,
        }
        return [component for component, value in checks.items() if not value]

    def validate(self, feature_set: str, expected_rows: int | None = None) -> Bundle:
        """Raise unless the bundle is complete, matches ``feature_set`` and was trained on ``expected_rows``, if given."""
        if problems := self.problems():
            raise BundleError(
                f"bundle {self.bundle_name!r} has no usable {', '.join(problems)}"
            )
        features = get_features(feature_set)
        if tuple(self.feature_names) != features or not set(
            self.model.encoder.positions_by_feature()
        ) <= set(features):
            raise BundleError(
                f"the features of bundle {self.bundle_name!r} differ from the {feature_set} set"
            )
        if expected_rows not in (None, self.trained_on_n_rows):
            raise BundleError(
                f"bundle {self.bundle_name!r} was fitted on {self.trained_on_n_rows} rows, not on all {expected_rows}"
            )
        return self


def _read_bundle_rows(warehouse: Warehouse, table: str, name: str) -> DataFrame:
    return (
        warehouse.read(table).filter(F.col("bundle_name") == name).drop("bundle_name")
    )


def _read_model(warehouse: Warehouse, name: str) -> BoostedModel:
    inputs = (
        _read_bundle_rows(warehouse, "model_inputs", name)
        .toArrow()
        .sort_by("input_no")
        .to_pylist()
    )
    positions = {LEAF: LEAF} | {
        row["input_no"]: position for position, row in enumerate(inputs)
    }
    nodes = {}
    for row in collect_bounded(
        _read_bundle_rows(warehouse, "model_nodes", name),
        MAX_NODES,
        f"nodes in bundle {name!r}",
    ):
        if row["input_no"] not in positions:
            raise BundleError(
                f"the preprocessor of bundle {name!r} lacks input {row['input_no']}"
            )
        row["position"] = positions[row["input_no"]]
        nodes[row["tree_no"], row["node_no"]] = tuple(
            row[field] for field in NODE_DTYPE.names
        )
    return BoostedModel(
        Encoder(tuple(ModelInput(**row) for row in inputs)),
        build_trees_from_nodes(nodes),
    )


def load_model(warehouse: Warehouse, name: str) -> BoostedModel:
    """Load only a bundle's preprocessor and trees, which is enough to explain its predictions."""
    model = _read_model(warehouse, name)
    if not len(model.trees) or not model.encoder.inputs:
        raise BundleError(f"bundle {name!r} has no usable model")
    return model


def load_bundle(warehouse: Warehouse, name: str, feature_set: str) -> Bundle:
    """Load a bundle and validate it for scoring with ``feature_set``."""
    metadata_rows = collect_bounded(
        _read_bundle_rows(warehouse, "model_bundles", name), 1, f"bundle named {name!r}"
    )
    if not metadata_rows:
        raise BundleError(f"there is no bundle {name!r}")
    return Bundle(_read_model(warehouse, name), name, **metadata_rows[0]).validate(
        feature_set
    )


def build_bundle_tables(
    warehouse: Warehouse, bundles: Sequence[Bundle]
) -> dict[str, PartitionedWrite]:
    """Build the table writes that upsert ``bundles`` by bundle name."""
    rows_by_table: dict[str, list[dict[str, Any]]] = {
        "model_bundles": [],
        "model_inputs": [],
        "model_nodes": [],
    }
    for bundle in bundles:
        bundle.validate(bundle.feature_set)
        inputs, bundle_key = bundle.model.encoder.inputs, {
            "bundle_name": bundle.bundle_name
        }
        rows_by_table["model_bundles"].append(vars(bundle))
        rows_by_table["model_inputs"] += [
            bundle_key | asdict(model_input) for model_input in inputs
        ]
        for tree_no, node_no in np.argwhere(
            bundle.model.trees["position"] != UNUSED
        ).tolist():
            node = dict(
                zip(NODE_DTYPE.names, bundle.model.trees[tree_no, node_no].item())
            )
            input_no = (
                LEAF if node["position"] == LEAF else inputs[node["position"]].input_no
            )
            rows_by_table["model_nodes"].append(
                bundle_key
                | node
                | {"tree_no": tree_no, "node_no": node_no, "input_no": input_no}
            )

    bundle_names = [bundle.bundle_name for bundle in bundles]
    writes = {}
    for table, rows in rows_by_table.items():
        df = create_small_dataframe(warehouse.spark, rows, TABLE_DDL[table])
        if warehouse.has(table):
            df = df.unionByName(
                warehouse.read(table, bundle_names).filter(
                    ~F.col("bundle_name").isin(bundle_names)
                )
            )
        writes[table] = PartitionedWrite(df, "bundle_name", bundle_names)
    return writes
