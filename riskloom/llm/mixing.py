"""Mix sources to target weights by capped water-filling.

The budget is allocated in proportion to source weights, but no source is repeated beyond ``max_epochs``.
Planning runs entirely on narrow Spark tables, so it handles any number of sources and heavy skew
towards one of them. Texts are only joined to a plan with one row per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.randomness import DEFAULT_SEED, random_sort_key
from riskloom.llm.columns import with_working_columns, restore, word_count
from riskloom.llm.tables import read_documents
from riskloom.operators.joins import join_lookup_tables
from riskloom.operators.ordering import assign_row_numbers, with_running_totals
from riskloom.session import stage

WEIGHT_CYCLE = (3.0, 1.0, 2.0)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2.0


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = WEIGHT_CYCLE
) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = stage(docs.select("source").distinct())
    numbered = assign_row_numbers(
        sources, [F.col("source").asc_nulls_last()], "source_no"
    ).rows
    cycle_idx = ((F.col("source_no") - 1) % len(cycle)).cast("int")
    return numbered.select("source", F.lit(list(cycle))[cycle_idx].alias("weight"))


def water_fill(sources: DataFrame, budget_share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a materialized DataFrame with ``source_size`` and ``weight`` columns.

    The water level is the target per unit of weight. Sources that would exceed their cap at that level are
    clamped and the remaining budget is redistributed, until no further source is clamped. If the caps sum
    to less than the budget, every source with a positive weight ends at its cap.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        remaining_budget, uncapped_weight = sources.agg(
            budget_share * F.sum("source_size")
            - max_epochs * F.sum(F.col("source_size") * is_capped.cast("int")),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= level:
            return sources.withColumn("target", F.least(cap, level * weight))
        level = remaining_budget / uncapped_weight


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budget_share: float = BUDGET_RATIO,
    max_epochs: float = MAX_EPOCHS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``source_size``, the source's ``target`` and the document's ``repeats`` in the mix.

    The budget is ``budget_share`` times the sum of ``size``. Every document appears once per full epoch of
    its source. For the fractional epoch, documents are randomly ordered by ``seed`` and ``doc_id`` and taken
    up to the document boundary nearest the target, so the error is at most half a document.

    A null source is treated as a regular source, and a null size as 0. Sources with zero size or without a
    positive weight get 0 repeats, and duplicate weight rows are summed. Rows that share an id are sampled
    together. Existing output columns are overwritten.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget must not be negative, and max_epochs must be positive"
        )
    rows = with_working_columns(
        docs,
        source=F.col("source"),
        draw=random_sort_key(seed, "mix", "doc_id"),
        size=F.coalesce(size, F.lit(0)),
    )
    sizes_by_draw = stage(
        rows.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    )
    cleaned_weights = weights.selectExpr(
        "source", "greatest(nanvl(double(weight), 0D), 0D) AS weight"
    )
    sources = (
        sizes_by_draw.unionByName(cleaned_weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.sum("weight").alias("weight"))
        .fillna(0, ["source_size", "weight"])
    )
    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources = water_fill(stage(sources), budget_share, max_epochs).withColumn(
        "epochs", full_epochs
    )

    join_options = {
        "on": ["source"],
        "row_id": "draw",
        "how": "left",
        "nulls_match": True,
    }
    cutoffs = (
        join_lookup_tables(
            with_running_totals(sizes_by_draw, ["source"], "draw", ["size"]),
            sources,
            **join_options,
        )
        .filter("size_cum - size / 2 < target - epochs * source_size")
        .groupBy("source")
        .agg(F.max("draw").alias("last_draw"))
    )
    return restore(
        join_lookup_tables(rows, sources, stage(cutoffs), **join_options),
        source_size=F.col("source_size"),
        target=F.col("target"),
        repeats=F.expr("int(epochs + if(draw <= last_draw, 1, 0))"),
    )


def mix(docs: DataFrame, weights: DataFrame, **plan_options: float) -> DataFrame:
    """Return the mixed corpus, repeating each row according to :func:`plan_mix` with sizes measured in words."""
    rows = with_working_columns(
        docs,
        doc_id=F.col("doc_id"),
        source=F.col("source"),
        size=word_count(F.col("text")),
    )
    planned = plan_mix(rows, weights, F.col("size"), **plan_options)
    return restore(
        planned.withColumn("repeat", F.explode(F.array_repeat(F.lit(0), "repeats")))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix of 150% of the corpus, capped at two epochs."""
    docs = read_documents(spark, data_dir)
    sizes = stage(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )
    return plan_mix(sizes, assign_cyclic_weights(sizes), F.col("size")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * repeats AS taken",
        "source",
        "repeats",
    )
