"""Sparse vectors stored as maps from ascending indices to values. Missing indices are implicitly 0."""

import sys
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def build_sparse_vector(
    numeric_cols: Sequence[Column], categories: Mapping[str, Sequence[str]]
) -> Column:
    """Assemble a vector of the numeric columns followed by the one-hot encoded categorical columns.

    Categories use a hash lookup, so neither the query plan nor the per-row cost grows with cardinality.
    """
    n_numeric = len(numeric_cols)
    vocabularies = [
        pa.array(vocabulary, pa.string()) for vocabulary in categories.values()
    ]

    @F.arrow_udf("map<int, double>")
    def sparse_inputs(*columns: pa.Array) -> pa.Array:
        indices = np.tile(np.arange(len(columns), dtype=np.int32), (len(columns[0]), 1))
        values, start = np.ones(indices.shape), n_numeric
        for i in range(n_numeric):
            values[:, i] = columns[i].to_numpy()
        for i, vocabulary in enumerate(vocabularies, n_numeric):
            indices[:, i] = (
                pc.add(pc.index_in(columns[i], vocabulary), start)
                .fill_null(-1)
                .to_numpy()
            )
            start += len(vocabulary)
        is_set = indices >= 0
        offsets = np.append(0, is_set.sum(axis=1).cumsum()).astype(np.int32)
        return pa.MapArray.from_arrays(offsets, indices[is_set], values[is_set])

    return sparse_inputs(
        *numeric_cols, *[F.col(name).cast("string") for name in categories]
    )


def interpolate(start: Column, end: Column, fraction: Column) -> Column:
    """Linearly interpolate from vector ``start`` to vector ``end`` by ``fraction``."""

    def lerp(_: Column, start_value: Column, end_value: Column) -> Column:
        return F.zeroifnull(start_value) + fraction * (
            F.zeroifnull(end_value) - F.zeroifnull(start_value)
        )

    return F.map_from_entries(
        F.sort_array(F.map_entries(F.map_zip_with(start, end, lerp)))
    )


def to_ml_vector(vector: Column, size: int) -> Column:
    """Convert to a Spark ML vector. SQL can build the struct, but a UDF is needed to type it as ``VectorUDT``."""

    @F.arrow_udf(VectorUDT())
    def ml_vector(fields: pa.Array) -> pa.Array:
        return fields

    fields = F.struct(F.lit(0), F.lit(size), F.map_keys(vector), F.map_values(vector))
    return ml_vector(
        fields.cast(
            "struct<type tinyint, size int, indices array<int>, values array<double>>"
        )
    )


def to_matrix(
    vectors: pa.MapArray, indices: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a batch to a dense matrix with one column per index, and return ``(matrix, indices)``.

    ``indices`` defaults to those present in the batch. An extra last column holds the L2 norm of the
    omitted entries, so distances to any vector that only uses ``indices`` stay exact.
    """
    entries = vectors.cast(
        pa.list_(pa.struct({"key": pa.int32(), "value": pa.float64()}))
    )
    rows = np.repeat(np.arange(len(entries)), pc.list_value_length(entries).to_numpy())
    keys, values = (field.to_numpy() for field in entries.flatten().flatten())
    indices = np.unique(keys) if indices is None else indices
    is_selected = np.isin(keys, indices)
    matrix = np.zeros((len(vectors), len(indices) + 1))
    matrix[rows[is_selected], np.searchsorted(indices, keys[is_selected])] = values[
        is_selected
    ]
    matrix[:, -1] = np.sqrt(
        np.bincount(rows[~is_selected], values[~is_selected] ** 2, len(vectors))
    )
    return matrix, indices
