"""Deduplicate logged snapshots of ongoing conversations and render the chats as training text.

Uses only built-in Spark SQL functions. Snapshots are detected from hashes alone, and texts are shuffled
only for rendering. No step requires a whole conversation to fit in one task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.columns import with_columns_no_inline
from riskloom.llm.sieve import bloom_filter_condition
from riskloom.llm.tables import read_table
from riskloom.operators.joins import join_on, join_lookup_tables
from riskloom.operators.ordering import with_running_totals
from riskloom.session import stage

UNKNOWN_ROLE = "unknown"
TURNS_PER_PART = 2_000

_PART_KEY = ["conv_id", "part"]
_HASH_COLUMNS = ["low_hash", "high_hash"]
_PREFIX_KEY = ["n_turns", *_HASH_COLUMNS]


class ChatTemplate(NamedTuple):
    """Chat template that renders each turn as ``{start}{role}\\n{text}{end}\\n``."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the conversations in ``(conv_id, turn, role, text)`` that are not a prefix of a longer one.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies``, ``text`` and ``trained_spans``: the zero-based,
    half-open code point ranges covering the trained role's texts and end markers. Identical conversations
    are deduplicated to the lowest id and counted in ``n_copies``. Those longer than ``turns_per_part`` turns
    are split across rows, numbered by ``part`` from 0. Markers inside a role or text are escaped with a
    space after their first character to prevent turn injection.

    Turn numbers are used only for ordering, with nulls last and ties broken by role and the MD5 of the
    text. Duplicate rows count once. A null role becomes ``unknown``, a null text becomes empty, and rows
    with a null id form one conversation. Other columns are ignored.
    """
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role")
    text = F.coalesce("text", F.lit("")).alias("text")
    sort_key = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        role,
        F.unhex(F.md5(text)).alias("digest"),
    )
    turns = _assign_parts(
        turns.select("conv_id", sort_key.alias("place"), text), turns_per_part
    )
    maximal_convs = stage(
        _find_maximal_conversations(_compute_prefix_hashes(turns, turns_per_part))
    )

    def escape_markers(content: Column) -> Column:
        for marker in (template.start, template.end):
            content = F.replace(
                content, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}")
            )
        return content

    header = F.concat(
        F.lit(template.start), escape_markers(F.col("place.role")), F.lit("\n")
    )
    body = F.concat(escape_markers(F.col("text")), F.lit(template.end))
    parts = (
        join_lookup_tables(
            turns, maximal_convs, on=["conv_id"], row_id="place", nulls_match=True
        )
        .groupBy(*_PART_KEY, "n_copies")
        .agg(
            F.collect_set(
                F.struct("place", header.alias("head"), body.alias("body"))
            ).alias("unordered")
        )
    )
    return with_columns_no_inline(
        parts, turns=F.array_distinct(F.sort_array("unordered"))
    ).select(
        "conv_id",
        "part",
        F.size("turns").cast("bigint").alias("n_turns"),
        "n_copies",
        F.array_join(
            F.transform(
                "turns", lambda turn: F.concat(turn.head, turn.body, F.lit("\n"))
            ),
            "",
        ).alias("text"),
        _loss_mask_spans(template.trained_role).alias("trained_spans"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render all maximal conversations as training text."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part``, with at most ``turns_per_part`` rows per part. Only conversations over that limit are sorted."""
    long_convs = stage(
        turns.groupBy("conv_id").count().filter(F.col("count") > turns_per_part)
    )
    turns = join_lookup_tables(
        turns, long_convs, on=["conv_id"], row_id="place", how="left", nulls_match=True
    )
    is_long = F.col("count").isNotNull()
    turn_key = ["conv_id", "place"]
    turns_to_split = turns.filter(is_long).distinct()
    numbered_turns = with_running_totals(
        turns_to_split.select(*turn_key, F.lit(1).alias("n")),
        ["conv_id"],
        "place",
        ["n"],
    )
    parts = numbered_turns.selectExpr(
        *turn_key, f"int((n_cum - 1) DIV {turns_per_part}) AS part"
    )
    split_turns = stage(
        join_on(turns_to_split, parts, turn_key, "inner", nulls_match=True)
    )
    return (
        turns.filter(~is_long)
        .withColumn("part", F.lit(0))
        .unionByName(split_turns)
        .drop("count")
    )


def _compute_prefix_hashes(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return the length and 128-bit rolling hash of each conversation prefix. ``is_whole`` flags the last turn.

    The hash is the cumulative XOR of the turn hashes, each salted with its position. It is computed
    within each part and then combined with the final hashes of the preceding parts.
    """
    turn_window = Window.partitionBy(*_PART_KEY).orderBy("place")
    part_window = Window.partitionBy("conv_id").orderBy("part")
    turn_hashes = {
        hash_col: F.xxhash64(F.lit(hash_col), "n_turns", "place.role", "place.digest")
        for hash_col in _HASH_COLUMNS
    }
    rolling_hashes = stage(
        turns.select(*_PART_KEY, "place")
        .repartition(*_PART_KEY)
        .distinct()
        .withColumn(
            "n_turns",
            F.col("part").cast("bigint") * turns_per_part
            + F.row_number().over(turn_window),
        )
        .withColumns(
            {
                hash_col: F.bit_xor(turn_hash).over(turn_window)
                for hash_col, turn_hash in turn_hashes.items()
            }
        )
        .withColumn("ends_part", F.lead("part").over(turn_window).isNull())
        .drop("place")
    )
    preceding_window = part_window.rowsBetween(Window.unboundedPreceding, -1)
    part_boundaries = rolling_hashes.filter(
        F.col("ends_part") & (F.col("n_turns") >= turns_per_part)
    ).select(
        *_PART_KEY,
        *[
            F.bit_xor(hash_col).over(preceding_window).alias(f"earlier_{hash_col}")
            for hash_col in _HASH_COLUMNS
        ],
        F.lead("part").over(part_window).alias("next_part"),
    )
    return join_lookup_tables(
        rolling_hashes,
        stage(part_boundaries),
        on=_PART_KEY,
        row_id="n_turns",
        how="left",
        nulls_match=True,
    ).selectExpr(
        "conv_id",
        "n_turns",
        *[
            f"{hash_col} ^ coalesce(earlier_{hash_col}, 0) AS {hash_col}"
            for hash_col in _HASH_COLUMNS
        ],
        "ends_part AND next_part IS NULL AS is_whole",
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``n_copies`` for each distinct conversation that is not a prefix of a longer one.

    Both sides of the anti-join have one row per hash, so a common prefix does not create a hot key.
    """
    full_convs = prefixes.filter("is_whole").groupBy(*_PREFIX_KEY)
    full_convs = stage(
        full_convs.agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
        )
    )
    proper_prefixes = (
        prefixes.filter(
            ~F.col("is_whole") & bloom_filter_condition(full_convs, _HASH_COLUMNS)
        )
        .select(*_PREFIX_KEY)
        .distinct()
    )
    return full_convs.join(proper_prefixes, _PREFIX_KEY, "left_anti").select(
        "conv_id", "n_copies"
    )


def _loss_mask_spans(trained_role: str) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc.length + F.length(turn.head)
        end = start + F.length(turn.body)
        extended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn.place.role == trained_role, extended_spans).otherwise(
            acc.spans
        )
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    initial_value = F.expr(
        "CAST((0, array()) AS struct<length bigint, spans array<struct<start bigint, `end` bigint>>>)"
    )
    return F.aggregate("turns", initial_value, add_turn, lambda acc: acc.spans)


FORMATTED_CHATS_SQL = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text FROM conversations),
chats AS (
    SELECT conv_id, list([role, text] ORDER BY turn NULLS LAST, role, md5(text)) AS turns FROM turns GROUP BY conv_id),
maximal AS (
    SELECT min(conv_id) AS conv_id, count(*) AS n_copies, turns
    FROM chats
    WHERE turns NOT IN (SELECT unnest(list_transform(range(1, len(turns)), lambda n: turns[:n])) FROM chats)
    GROUP BY turns),
defused AS (
    SELECT conv_id, n_copies, no,
           list_transform(turn, lambda x: regexp_replace(x, '<([|]im_(start|end)[|]>)', '< \\1', 'g')) AS turn
    FROM (SELECT conv_id, n_copies, unnest(turns) AS turn, generate_subscripts(turns, 1) AS no FROM maximal)),
rendered AS (
    SELECT *, '<|im_start|>' || turn[1] || chr(10) || turn[2] || '<|im_end|>' || chr(10) AS line,
           (sum(length(line)) OVER (PARTITION BY conv_id ORDER BY no))::BIGINT - 1 AS stop
    FROM defused)
SELECT conv_id, 0 AS part, count(*) AS n_turns, n_copies, string_agg(line, '' ORDER BY no) AS text,
       coalesce(list({'start': stop - length(turn[2]) - 10, 'end': stop} ORDER BY no)
           FILTER (turn[1] = 'assistant'), []) AS trained_spans
FROM rendered
GROUP BY conv_id, n_copies
"""
