"""Self-join on the Jaccard similarity of word shingles, using MinHash LSH and Bayesian candidate pruning.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no further cost.
2. Nodes that share an LSH band are candidate pairs. Pairs that pass pruning connect the nodes into
   candidate groups; a shared passage alone is not enough.
3. Texts are fetched only for nodes in a candidate group, and the remaining pairs are verified exactly.

Pairs are generated only inside tasks, which emit one row per node. In a large bucket or candidate group,
nodes close to the hub need one comparison each. Only pairs involving a more distant node are compared,
in tiles of bounded size (see :mod:`riskloom.llm.tiles`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import minhash
from riskloom.llm.batches import configure_arrow_batch_size
from riskloom.llm.columns import with_working_columns, restore
from riskloom.llm.components import connected_components
from riskloom.llm.sieve import bloom_filter_condition
from riskloom.llm.tables import read_documents
from riskloom.llm.tiles import partition_pairs
from riskloom.operators.joins import join_lookup_tables
from riskloom.operators.reshaping import union_all
from riskloom.session import stage

SHINGLES_PER_BLOCK = 500_000
# Ids may be null or duplicated, so the row key combines the id with the text hash.
_ROW_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size, pruning error tolerance, and number of nodes per block."""

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-6
    block_nodes: int = 1024

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 <= self.tolerance < 1
            and min(self.shingle_words, self.block_nodes) > 0
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()


def similarity_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_links`` to other rows, and ``class_id``, the minimum id in its cluster.

    Two rows are linked if the Jaccard similarity of their lowercase word shingles meets the threshold,
    and a cluster is a connected component of links. Every link is verified on the full shingle sets. The
    false negative rate is about 1 in 100,000 at exactly the default threshold, and negligible above it.

    A text shorter than the shingle size is a single shingle, so blank texts are duplicates of each other,
    as are repeated rows. Null texts have no links. Null ids sort last. Other columns are ignored.
    """
    clustered_df = _assign_clusters(docs, config, count_links=True)
    return clustered_df.select(
        "doc_id", F.col("leader.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each :func:`similarity_join` cluster, unchanged."""
    is_leader = F.expr(
        "any(leader.doc_id <=> doc_id AND leader.text_hash = text_hash)"
    ).alias("is_leader")
    clustered_df = _assign_clusters(docs, config, count_links=False)
    key_stats = clustered_df.groupBy(*_ROW_KEY).agg(
        is_leader, F.count("*").alias("n_rows")
    )
    # Most rows are the sole leader of their cluster. Excluding their keys here lets them skip the shuffle.
    duplicate_keys = stage(key_stats.filter("n_rows > 1 OR NOT is_leader"))
    may_be_duplicate = bloom_filter_condition(duplicate_keys, _ROW_KEY)
    keyed_df = with_working_columns(
        docs, doc_id=F.col("doc_id"), text_hash=F.xxhash64("text")
    )
    join_args = {"on": _ROW_KEY, "row_id": "doc_id", "nulls_match": True}
    false_positives = join_lookup_tables(
        keyed_df.filter(may_be_duplicate), duplicate_keys, how="left", **join_args
    ).filter("n_rows IS NULL")
    repeated_leaders = join_lookup_tables(
        keyed_df.filter(may_be_duplicate),
        stage(duplicate_keys.filter("is_leader").hint("rebalance")),
        **join_args,
    )
    return union_all(
        map(
            restore,
            (
                keyed_df.filter(~may_be_duplicate),
                false_positives,
                repeated_leaders.dropDuplicates(_ROW_KEY),
            ),
        )
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using five-word shingles and a 0.8 threshold."""
    return similarity_join(read_documents(spark, data_dir))


def _assign_clusters(
    docs: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each row's key, the key of its cluster ``leader``, and ``n_links`` if ``count_links`` is set."""
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    sketches = stage(
        texts.select(
            *_ROW_KEY, _compute_sketch(config.shingle_words).alias("set")
        ).select(*_ROW_KEY, "set.*")
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("lacks_id"), *_ROW_KEY)
    nodes = stage(
        sketches.filter("set_hash IS NOT NULL")
        .groupBy("set_hash", "n_shingles", "signature")
        .agg(F.count("*").alias("n_copies"), F.min(sort_key).alias("first"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    links = _verify_links(
        _join_texts(_find_candidate_groups(nodes, config), texts), config, count_links
    )
    components = connected_components(links.select("node", "other"))
    components = components.join(
        links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node"
    )
    clusters = stage(
        nodes.join(components, "node", "left")
        .selectExpr(
            "set_hash",
            "first",
            "coalesce(component, node) AS class",
            "n_copies - 1 + coalesce(n_links, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    leaders = clusters.groupBy("class").agg(F.min("first").alias("leader"))
    clusters = join_lookup_tables(clusters, leaders, on=["class"], row_id="set_hash")
    count_cols = (
        [F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []
    )
    sketches = join_lookup_tables(
        sketches, clusters, on=["set_hash"], row_id="doc_id", how="left"
    )
    return sketches.select(
        *_ROW_KEY, F.coalesce("leader", sort_key).alias("leader"), *count_cols
    )


def _compute_sketch(shingle_size: int) -> Column:
    @F.arrow_udf("set_hash binary, n_shingles bigint, signature binary")
    def sketch_texts(texts: pa.Array) -> pa.Array:
        sketches = [
            (
                xxhash.xxh3_128_digest(shingles),
                len(shingles),
                minhash.compute_signature(shingles).tobytes(),
            )
            for shingles in minhash.iter_shingle_sets(texts, shingle_size)
        ]
        sketch_type = pa.struct(
            {
                "set_hash": pa.binary(),
                "n_shingles": pa.int64(),
                "signature": pa.binary(),
            }
        )
        return pa.array(
            sketches, sketch_type, mask=texts.is_null().to_numpy(zero_copy_only=False)
        )

    return sketch_texts("text")


def _find_lsh_bucket_members(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the materialized members of LSH buckets with ``n_nodes`` > 1, each with its ``signature``."""
    band_bytes = minhash.HASHES_PER_BAND * minhash.HASH_DTYPE.itemsize
    band_hashes = [
        F.xxhash64(F.lit(i), F.substring("signature", 1 + i * band_bytes, band_bytes))
        for i in range(minhash.N_BANDS)
    ]
    entries = nodes.select(
        "node", "signature", F.explode(F.array(*band_hashes)).alias("group")
    )
    # Near-duplicates collide in many bands, so deduplicate buckets with identical members.
    buckets = stage(
        entries.groupBy("group")
        .agg(
            F.count("*").alias("n_nodes"),
            F.min("node").alias("least"),
            F.bit_xor(F.xxhash64("node")).alias("all"),
        )
        .filter("n_nodes > 1")
        .groupBy("n_nodes", "least", "all")
        .agg(F.min("group").alias("group"))
        .select(
            "group",
            "n_nodes",
            F.when(F.col("n_nodes") > config.block_nodes, F.col("least")).alias("hub"),
        )
    )
    members = join_lookup_tables(
        entries.filter(bloom_filter_condition(buckets, ["group"])),
        buckets,
        on=["group"],
        row_id="node",
    )
    return stage(members).withColumn("load", F.lit(1 / config.block_nodes))


def _find_candidate_groups(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the materialized members of the connected components of candidate pairs that pass pruning."""
    min_matches = minhash.compute_min_matches(config.threshold, config.tolerance)

    @F.arrow_udf("boolean")
    def passes_pruning(signatures: pa.Array, hub_signatures: pa.Array) -> pa.Array:
        return pa.array(
            minhash.pairs_pass_pruning(
                minhash.signatures_to_matrix(signatures),
                minhash.signatures_to_matrix(hub_signatures),
                min_matches,
            )
        )

    bucket_members = _find_lsh_bucket_members(nodes, config)
    cores, tiles = partition_pairs(bucket_members, "signature", passes_pruning)
    edges = tiles.applyInArrow(
        lambda tile: _find_tile_components(tile, min_matches),
        "node bigint, other bigint",
    )
    groups = connected_components(
        stage(edges.union(cores.filter("node <> hub").select("node", "hub")))
    )

    load = F.greatest(
        F.lit(1 / config.block_nodes), F.col("n_shingles") / SHINGLES_PER_BLOCK
    ).alias("load")
    members = stage(
        nodes.join(groups.toDF("node", "group"), "node")
        .join(
            bucket_members.groupBy("node").agg(F.sum("n_nodes").alias("n_met")), "node"
        )
        .select(
            "node",
            "group",
            "n_copies",
            "n_met",
            load,
            "first.doc_id",
            "first.text_hash",
        )
    )
    # Use the node with the most bucket collisions as the hub: it is central, like an original among its copies.
    hub = F.when(F.sum("load") > 1, F.max_by("node", F.struct("n_met", "node"))).alias(
        "hub"
    )
    hubs = stage(members.groupBy("group").agg(hub).filter("hub IS NOT NULL"))
    return stage(
        join_lookup_tables(
            members.drop("n_met"), hubs, on=["group"], row_id="node", how="left"
        )
    )


def _join_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    texts = texts.filter(bloom_filter_condition(members, _ROW_KEY))
    members = join_lookup_tables(
        texts, members, on=_ROW_KEY, row_id="doc_id", nulls_match=True
    )
    return stage(members.drop(*_ROW_KEY).dropDuplicates(["node"]))


def _verify_links(
    members: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return a materialized row per linked node in each core or tile: a node in its cluster and its local ``n_links``.

    Jaccard distance satisfies the triangle inequality, so all nodes within half the maximum distance of a
    hub are linked to each other. Without ``count_links``, any node linked to the hub joins the core, and
    ``n_links`` is only guaranteed to be positive.
    """
    core_threshold = (
        (1 + config.exact_threshold) / 2 if count_links else config.exact_threshold
    )
    cores, tiles = partition_pairs(
        members,
        "text",
        _make_similarity_predicate(core_threshold, config.shingle_words),
    )
    core_sizes = cores.groupBy("group").agg(F.sum("n_copies").alias("n_rows"))
    core_links = join_lookup_tables(
        cores, stage(core_sizes), on=["group"], row_id="node"
    )
    core_links = core_links.selectExpr(
        "node", "hub AS other", "n_rows - n_copies AS n_links"
    ).filter("n_links > 0")
    min_matches = minhash.compute_min_matches(config.threshold, config.tolerance)
    schema = "node bigint, other bigint, n_links bigint"
    return stage(
        tiles.applyInArrow(
            lambda tile: _verify_tile(tile, min_matches, config, count_links), schema
        ).union(core_links)
    )


def _make_similarity_predicate(
    threshold: Fraction, shingle_size: int
) -> Callable[[str, str], Column]:
    """Return a UDF that checks whether a text's exact Jaccard similarity to its hub is at least ``threshold``."""

    @F.arrow_udf("boolean")
    def meets_threshold(texts: pa.Array, hub_texts: pa.Array) -> pa.Array:
        encoded_hubs = hub_texts.dictionary_encode()
        results = []
        hub_sets = list(
            minhash.iter_shingle_sets(encoded_hubs.dictionary, shingle_size)
        )
        for shingles, hub_index in zip(
            minhash.iter_shingle_sets(texts, shingle_size),
            encoded_hubs.indices.to_pylist(),
        ):
            intersection_size = len(
                np.intersect1d(shingles, hub_sets[hub_index], assume_unique=True)
            )
            results.append(
                intersection_size
                >= threshold
                * (len(shingles) + len(hub_sets[hub_index]) - intersection_size)
            )
        return pa.array(results, pa.bool_())

    return meets_threshold


def _find_tile_components(tile: pa.Table, min_matches: Sequence[int]) -> pa.Table:
    """Map each node to the smallest node reachable via pairs that pass pruning, skipping already connected pairs."""
    nodes = tile["node"].to_numpy()
    signatures = minhash.signatures_to_matrix(tile["signature"])
    roots, unvisited = nodes.copy(), np.argsort(nodes)
    while len(unvisited) > 1:
        stack, unvisited = [unvisited[0]], unvisited[1:]
        while stack and len(unvisited):
            current = stack.pop()
            neighbors = minhash.prune_candidates(
                signatures, current, unvisited, min_matches
            )
            roots[neighbors] = roots[current]
            unvisited = unvisited[roots[unvisited] != roots[current]]
            stack.extend(neighbors)
    return pa.table({"node": nodes[roots != nodes], "other": roots[roots != nodes]})


def _verify_tile(
    tile: pa.Table,
    min_matches: Sequence[int],
    config: SimilarityConfig,
    count_links: bool,
) -> pa.Table:
    """Verify the pairs between the tile's two blocks, or within its block if it has only one.

    Without ``count_links``, pairs that are already connected are skipped.
    """
    nodes, n_copies, blocks = (
        tile[name].to_numpy() for name in ("node", "n_copies", "block")
    )
    shingle_sets = list(
        minhash.iter_shingle_sets(tile["text"].combine_chunks(), config.shingle_words)
    )
    signatures = np.stack(
        [minhash.compute_signature(shingles) for shingles in shingle_sets]
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    distinct_shingles, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    shingle_sets, in_current_set = np.split(
        shingle_ids, np.cumsum(sizes)[:-1]
    ), np.zeros(len(distinct_shingles), bool)

    is_single_block = tile["low"][0] == tile["high"][0]
    threshold = config.exact_threshold
    roots = nodes.copy()
    n_links = np.zeros_like(n_copies)
    for i in range(len(nodes)):
        candidates = np.flatnonzero(
            nodes > nodes[i] if is_single_block else blocks > blocks[i]
        )
        if not count_links:
            candidates = candidates[roots[candidates] != roots[i]]
        candidates = minhash.prune_candidates(signatures, i, candidates, min_matches)
        if not len(candidates):
            continue
        in_current_set[shingle_sets[i]] = True
        hits = in_current_set.take(
            np.concatenate([shingle_sets[j] for j in candidates.tolist()])
        )
        in_current_set[shingle_sets[i]] = False
        intersection_sizes = np.add.reduceat(
            hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        union_sizes = sizes[i] + sizes[candidates] - intersection_sizes
        linked = candidates[
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        ]
        n_links[i] += n_copies[linked].sum()
        n_links[linked] += n_copies[i]
        roots_to_merge = np.append(roots[linked], roots[i])
        if roots_to_merge.min() < roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"node": nodes, "other": roots, "n_links": n_links}).filter(
        n_links > 0
    )
