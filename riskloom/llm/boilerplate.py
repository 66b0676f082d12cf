"""Per-host line deduplication: drop lines that appear on too large a fraction of a host's pages.

Uses only built-in Spark SQL functions. Counting shuffles only line hashes, after map-side aggregation. Texts
are then joined to one short hash list per host, with a broadcast join if the lists fit and a salted join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.columns import (
    WORD_PATTERN,
    with_columns_no_inline,
    with_working_columns,
    restore,
)
from riskloom.llm.tables import read_documents
from riskloom.operators.joins import join_lookup_tables
from riskloom.session import stage

MAX_RATIO = 0.01
MIN_PAGES = 3

_WHITESPACE = " \t\v\f\r"


def extract_host(origin: Column) -> Column:
    """Extract the lowercase host from a URL. Other values, such as source names, are returned unchanged."""
    host = F.regexp_extract(
        origin, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]+)", 1
    )
    return F.coalesce(F.nullif(F.lower(host), F.lit("")), origin)


def find_boilerplate_lines(
    pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Return ``(host, line_hash, n_pages, n_host_pages)`` for each line to drop. Requires ``host`` and ``text``."""
    non_blank_lines = F.filter(
        F.split(F.coalesce("text", F.lit("")), "\n"),
        lambda line: line.rlike(WORD_PATTERN),
    )
    # Append a null sentinel to every page so that the same aggregation also counts pages per host.
    hashes = F.array_append(
        F.array_distinct(F.transform(non_blank_lines, _line_hash)),
        F.lit(None).cast("bigint"),
    )
    counts = stage(
        pages.select("host", F.explode(hashes).alias("line_hash"))
        .groupBy("host", "line_hash")
        .agg(F.count("*").alias("n_pages"))
        .filter(F.col("n_pages") >= min_pages)
    )
    host_counts = counts.filter("line_hash IS NULL").selectExpr(
        "host", "n_pages AS n_host_pages"
    )
    line_counts = join_lookup_tables(
        counts.filter("line_hash IS NOT NULL"),
        host_counts,
        on=["host"],
        row_id="line_hash",
        nulls_match=True,
    )
    return line_counts.filter(F.col("n_pages") / F.col("n_host_pages") > max_ratio)


def strip_boilerplate(
    docs: DataFrame,
    origin_col: str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    with_counts: bool = True,
) -> DataFrame:
    """Remove lines from ``text`` that appear on over ``max_ratio`` of a host's pages and on at least ``min_pages``.

    ``origin_col`` holds URLs or source names. Lines are split on ``\\n`` and trimmed for comparison. Blank
    lines are always kept, and retained lines keep their original order and content.
    ``with_counts`` adds ``n_lines`` and ``n_dropped_lines``, overwriting existing columns with those names.

    Each row counts as one page and is preserved, even if it is a duplicate or loses all its lines. A null
    text stays null and has zero lines. Rows with a null origin are grouped as one host.
    """
    pages = with_working_columns(
        docs,
        doc_id=F.col("doc_id"),
        host=extract_host(F.col(origin_col)),
        text=F.col("text"),
    )
    # The size of a host's hash list is bounded by its mean number of lines per page divided by max_ratio.
    hashes_by_host = find_boilerplate_lines(pages, max_ratio, min_pages).groupBy("host")
    hashes_by_host = stage(
        hashes_by_host.agg(
            F.sort_array(F.collect_list("line_hash")).alias("boilerplate")
        )
    )
    pages = join_lookup_tables(
        pages,
        hashes_by_host,
        on=["host"],
        row_id="doc_id",
        how="left",
        nulls_match=True,
    )
    pages = with_columns_no_inline(pages, lines=F.split("text", "\n"))
    pages = with_columns_no_inline(
        pages, listed=F.transform(F.transform("lines", _line_hash), _is_boilerplate)
    )
    pages = with_columns_no_inline(
        pages, left=F.filter("lines", lambda _, line_idx: ~F.col("listed")[line_idx])
    )
    n_lines, n_retained = (
        F.coalesce(F.array_size(name), F.lit(0)).cast("bigint")
        for name in ("lines", "left")
    )
    count_cols = (
        {"n_lines": n_lines, "n_dropped_lines": n_lines - n_retained}
        if with_counts
        else {}
    )
    return restore(pages, text=F.array_join("left", "\n"), **count_cols)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by over 1% of a source's documents."""
    return strip_boilerplate(
        read_documents(spark, data_dir).select("doc_id", "source", "text")
    )


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(_WHITESPACE)))


def _is_boilerplate(line_hash: Column) -> Column:
    """Binary search the host's sorted hashes, avoiding quadratic time when both the page and the list are long."""
    sorted_hashes = F.col("boilerplate")
    steps = F.expr(
        "transform(sequence(int(log2(array_size(boilerplate))), 0, -1), bit -> shiftleft(1, bit))"
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_hashes, index + step) <= line_hash, index + step
        ).otherwise(index)

    return F.get(sorted_hashes, F.aggregate(steps, F.lit(0), advance)).eqNullSafe(
        line_hash
    )


WITHOUT_BOILERPLATE_SQL = r"""
WITH pages AS (
    SELECT row_number() OVER () AS page, doc_id, source, text, string_split(text, chr(10)) AS lines,
           count(*) OVER (PARTITION BY source) AS n_host_pages
    FROM documents),
lines AS (
    SELECT *, regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS bare
    FROM (SELECT page, source, n_host_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS no FROM pages)),
judged AS (
    SELECT *, bare <> '' AND n_pages >= 3 AND n_pages / n_host_pages > 0.01 AS dropped
    FROM (SELECT *, count(DISTINCT page) OVER (PARTITION BY source, bare) AS n_pages FROM lines)),
rebuilt AS (
    SELECT page, coalesce(string_agg(line, chr(10) ORDER BY no) FILTER (NOT dropped), '') AS text,
           count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped_lines
    FROM judged GROUP BY page)
SELECT doc_id, source, rebuilt.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped_lines, 0) AS n_dropped_lines
FROM pages LEFT JOIN rebuilt USING (page)
"""
