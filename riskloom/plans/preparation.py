"""Preprocessing steps for model training, each exposed as its own table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.features import AT_APPLICATION, LABEL, FeatureTypes, get_features
from riskloom.functions.randomness import DEFAULT_SEED
from riskloom.ml import oversampling
from riskloom.ml.encoding import Encoder, get_distinct_categories
from riskloom.ml.splits import LabelCounts, assign_splits
from riskloom.operators.joins import join_lookup_tables
from riskloom.operators.neighbours import BLOCK_ROWS, nearest_neighbours
from riskloom.operators.ordering import assign_row_numbers
from riskloom.plans.views import read_labelled_rows
from riskloom.session import logged_job, stage
from riskloom.sources.warehouse import Warehouse


def stage_application_rows(warehouse: Warehouse) -> DataFrame:
    """Materialize the labelled loans with only their application features for reuse."""
    return stage(
        read_labelled_rows(warehouse, spread=True).select(
            "loan_id", LABEL, *get_features(AT_APPLICATION)
        )
    )


def stage_split_rows(warehouse: Warehouse, seed: int) -> DataFrame:
    """Materialize the labelled loans for reuse and assign each a holdout flag and fold."""
    return assign_splits(stage(read_labelled_rows(warehouse).drop("client_id")), seed)


def _get_application_feature_kinds(rows: DataFrame) -> FeatureTypes:
    return FeatureTypes.of(
        rows, [name for name in get_features(AT_APPLICATION) if name in rows.columns]
    )


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labelled_rows(Warehouse(spark, data_dir), country=False).select(
        "loan_id", LABEL
    )


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the random 80/20 train/holdout split, stratified by label, used by all model comparisons."""
    return assign_splits(_read_labels(spark, data_dir), seed).drop("fold")


def stratified_folds(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign loans to five shuffled cross-validation folds, stratified by label."""
    return assign_splits(_read_labels(spark, data_dir), seed).drop("in_holdout")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and the weights the linear and boosted models use to offset class imbalance."""
    return (
        _read_labels(spark, data_dir)
        .selectExpr(
            f"count_if({LABEL} = 0) AS repaid", f"count_if({LABEL} = 1) AS defaulted"
        )
        .selectExpr("*", "posexplode(array(repaid, defaulted)) AS (label, n_rows)")
        .filter("n_rows > 0")
        .selectExpr(
            f"smallint(label) AS {LABEL}",
            "n_rows",
            "n_rows / (repaid + defaulted) AS share",
            "(repaid + defaulted) / (2 * n_rows) AS balanced_weight",
            "repaid / n_rows AS boosting_weight",
        )
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric features of application forms with a scaler fitted only on labelled loans."""
    warehouse = Warehouse(spark, data_dir)
    training_df = read_labelled_rows(warehouse, country=False)
    numeric_features = _get_application_feature_kinds(training_df).numeric
    scaler = Encoder.fit(training_df, FeatureTypes(numeric_features, categorical=()))
    forms_df = (
        warehouse.read("application_forms")
        .select("form_id", *numeric_features)
        .distinct()
    )
    return forms_df.selectExpr(
        "form_id",
        *[
            f"{model_input.sql} AS {model_input.feature}"
            for model_input in scaler.inputs
        ],
    )


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each form's active one-hot indices, using a vocabulary fitted on the labelled loans.

    The vocabulary stays in a DataFrame, so it can be any size. Unseen categories have no index.
    """
    warehouse = Warehouse(spark, data_dir)
    training_df = read_labelled_rows(warehouse)
    categorical_features = _get_application_feature_kinds(training_df).categorical
    feature_order = F.array_position(
        F.lit(list(categorical_features)), F.col("column_name")
    )
    vocabulary_df, n_slots = assign_row_numbers(
        get_distinct_categories(training_df, categorical_features),
        [feature_order, "value"],
        "row_no",
    )

    forms_df = (
        warehouse.read("application_forms")
        .select("form_id", *categorical_features)
        .distinct()
    )
    for name in categorical_features:
        categories_df = vocabulary_df.filter(F.col("column_name") == name)
        index_lookup_df = categories_df.selectExpr(
            f"value AS {name}", f"row_no - 1 AS {name}_slot"
        )
        forms_df = join_lookup_tables(
            forms_df, index_lookup_df, on=[name], row_id="form_id", how="left"
        )
    active_indices = F.array_compact(
        F.array(
            *[F.col(f"{name}_slot").cast("string") for name in categorical_features]
        )
    )
    return forms_df.select(
        "form_id",
        F.array_join(active_indices, ",").alias("hot_slots"),
        (len(categorical_features) - F.size(active_indices)).alias("n_unmatched"),
        F.lit(n_slots).alias("n_slots"),
    )


def _encode_loans(warehouse: Warehouse) -> tuple[Encoder, DataFrame]:
    training_df = stage_application_rows(warehouse)
    encoder = Encoder.fit(training_df, FeatureTypes.of(training_df))
    return encoder, oversampling.encode(training_df, encoder)


def minority_neighbours(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find each minority-class loan's five nearest same-class neighbours in the application model's feature space."""
    _, encoded_df = _encode_loans(Warehouse(spark, data_dir))
    minority_df = oversampling.minority_points(encoded_df, LabelCounts.of(encoded_df))
    neighbours_df = nearest_neighbours(
        minority_df, oversampling.N_NEIGHBOURS, seed, block_rows=block_rows
    )
    return neighbours_df.withColumnsRenamed(
        {"id": "loan_id", "neighbour_id": "neighbour_loan_id"}
    )


@logged_job("oversampling")
def smote_oversample(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Balance the classes with SMOTE, publish ``balanced_training_set`` and return its synthetic rows.

    Each row's ``vector`` is a sparse map from index to encoded value that omits inactive categories.
    The ``balanced_inputs`` metadata entry lists the input name for each index.
    """
    warehouse = Warehouse.for_job(spark, data_dir, target_dir)
    encoder, encoded_df = _encode_loans(warehouse)
    warehouse.publish(
        {
            "balanced_training_set": oversampling.balanced_rows(
                encoded_df, LabelCounts.of(encoded_df), seed
            )
        },
        notes={
            "balanced_inputs": [
                model_input.input_name for model_input in encoder.inputs
            ]
        },
    )
    feature_indices = encoder.positions_by_feature()
    preview_columns = [
        F.col("vector")[feature_indices[name][0]].alias(name)
        for name in ("loan_amnt", "income")
    ]
    synthetic_df = warehouse.read("balanced_training_set").filter(
        "synthetic_no IS NOT NULL"
    )
    return synthetic_df.select(
        "synthetic_no",
        LABEL,
        "base_loan_id",
        "neighbour_loan_id",
        "step",
        *preview_columns,
    )
