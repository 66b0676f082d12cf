"""Encode features as model inputs by standardizing numeric features and one-hot encoding categorical ones."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.features import FeatureTypes
from riskloom.functions import sparse
from riskloom.functions.statistics import population_stddev
from riskloom.operators.reshaping import unpivot_columns

SCALED = "scaled"
ONE_HOT = "one_hot"

# Up to this many inputs, a dense vector built in SQL is cheaper than a sparse one built in Python.
MAX_DENSE_INPUTS = 100


def _double_literal(value: float) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)"


def _one_hot(feature: str, categories: Sequence[str]) -> Column:
    """One-hot encode a feature with one map lookup. An expression per category is too large for the JVM to compile."""
    *unit_vectors, zero_vector = (
        f"array({', '.join(f'{int(i == hot_idx)}D' for i in range(len(categories)))})"
        for hot_idx in range(len(categories) + 1)
    )
    vector_by_category = F.map_from_arrays(
        F.lit(list(categories)), F.expr(f"array({', '.join(unit_vectors)})")
    )
    return F.coalesce(
        F.try_element_at(vector_by_category, F.col(feature).cast("string")),
        F.expr(zero_vector),
    )


@dataclass(frozen=True)
class ModelInput:
    """One encoded model input. Missing values, unseen categories and features with no training values encode as 0."""

    input_no: int
    input_name: str
    feature: str
    kind: str
    category: str = ""
    center: float = 0.0
    spread: float = 1.0
    was_seen: bool = True

    @property
    def sql(self) -> str:
        if not self.was_seen:
            return "0D"
        if self.kind == ONE_HOT:
            # Use a hex literal so that the category needs no escaping.
            return f"double(string(`{self.feature}`) <=> string(X'{self.category.encode().hex()}'))"
        value = f"nanvl(double(`{self.feature}`), NULL)"
        return f"coalesce(({value} - {_double_literal(self.center)}) / {_double_literal(self.spread)}, 0D)"


def get_distinct_categories(
    df: DataFrame, categorical_cols: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct non-null ``(*per, column_name, value)`` rows, with no minimum frequency."""
    return unpivot_columns(df, categorical_cols, "string", per).distinct()


@dataclass(frozen=True)
class Encoder:
    """An immutable preprocessor, fitted on training rows only."""

    inputs: tuple[ModelInput, ...]

    @classmethod
    def fit(cls, df: DataFrame, feature_types: FeatureTypes) -> Encoder:
        """Learn means, population standard deviations (1 for constants) and categories, with no cardinality limit."""
        return cls.fit_each(df, feature_types, {"all": F.lit(True)})["all"]

    @classmethod
    def fit_each(
        cls, df: DataFrame, feature_types: FeatureTypes, subsets: Mapping[str, Column]
    ) -> dict[str, Encoder]:
        """Fit an encoder on the rows matching each named predicate, in one pass per feature type."""
        df = df.select(
            F.explode(
                F.array(
                    *[F.when(predicate, name) for name, predicate in subsets.items()]
                )
            ).alias("_subset"),
            *[
                F.expr(f"nanvl(double(`{name}`), NULL) AS `{name}`")
                for name in feature_types.numeric
            ],
            *feature_types.categorical,
        ).filter("_subset IS NOT NULL")
        inputs: dict[str, list[ModelInput]] = {subset: [] for subset in subsets}
        if feature_types.numeric:
            moments = F.array(
                *[
                    F.array(F.avg(name), population_stddev(name))
                    for name in feature_types.numeric
                ]
            )
            moments = dict(df.groupBy("_subset").agg(moments).collect())
            for subset, subset_inputs in inputs.items():
                for i, name in enumerate(feature_types.numeric):
                    mean, stddev = (
                        moments[subset][i] if subset in moments else (None, None)
                    )
                    scaling_params = (
                        {"was_seen": False}
                        if mean is None
                        else {"center": mean, "spread": stddev or 1.0}
                    )
                    subset_inputs.append(
                        ModelInput(i, name, name, SCALED, **scaling_params)
                    )
        if feature_types.categorical:
            category_rows = get_distinct_categories(
                df, feature_types.categorical, per=["_subset"]
            ).collect()
            for subset, name, value in sorted(
                category_rows,
                key=lambda row: (feature_types.categorical.index(row[1]), row[2]),
            ):
                inputs[subset].append(
                    ModelInput(
                        len(inputs[subset]),
                        f"{name}_{value}",
                        name,
                        ONE_HOT,
                        category=value,
                    )
                )
        return {
            subset: cls(tuple(subset_inputs))
            for subset, subset_inputs in inputs.items()
        }

    def only(self, features: Collection[str]) -> Encoder:
        """Return an encoder restricted to ``features``, equivalent to refitting on those features alone."""
        selected_inputs = [
            model_input
            for model_input in self.inputs
            if model_input.feature in features
        ]
        return Encoder(
            tuple(
                replace(model_input, input_no=i)
                for i, model_input in enumerate(selected_inputs)
            )
        )

    def _numbers_and_categories(self) -> tuple[list[Column], dict[str, list[str]]]:
        categories: dict[str, list[str]] = {}
        for model_input in self.inputs:
            if model_input.kind == ONE_HOT:
                categories.setdefault(model_input.feature, []).append(
                    model_input.category
                )
        return [
            F.expr(model_input.sql)
            for model_input in self.inputs
            if model_input.kind == SCALED
        ], categories

    def sparse_vector(self) -> Column:
        """Return all inputs as a sparse vector with at most one entry per feature. Assumes the input order from ``fit``."""
        return sparse.build_sparse_vector(*self._numbers_and_categories())

    def ml_vector(self) -> Column:
        """Return the same values as ``sparse_vector``, as a Spark ML vector."""
        if len(self.inputs) > MAX_DENSE_INPUTS:
            return sparse.to_ml_vector(self.sparse_vector(), len(self.inputs))
        numeric_cols, categories = self._numbers_and_categories()
        return array_to_vector(
            F.concat(
                F.array(*numeric_cols), *map(_one_hot, categories, categories.values())
            )
        )

    def vector(self, positions: Sequence[int] | None = None) -> Column:
        """Return the inputs at ``positions`` (all by default) as an array of doubles."""
        selected_inputs = (
            self.inputs
            if positions is None
            else [self.inputs[position] for position in positions]
        )
        return F.expr(
            f"array({', '.join(model_input.sql for model_input in selected_inputs)})"
        )

    def positions_by_feature(self) -> dict[str, list[int]]:
        """Map each feature to the vector positions of its inputs, with features ordered by their first input."""
        positions: dict[str, list[int]] = {}
        for position, model_input in enumerate(self.inputs):
            positions.setdefault(model_input.feature, []).append(position)
        return positions
