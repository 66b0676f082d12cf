"""Tests for per-host boilerplate line removal, using handcrafted sites and the reference SQL."""

import pytest
from pyspark.sql import functions as F

from riskloom.llm import boilerplate
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.helpers import (
    assert_preserves_clashing_columns,
    assert_equals_sql,
    assert_native_plan,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)


def test_drops_line_only_on_hosts_where_page_frequency_exceeds_max_ratio(spark):
    shop_pages = [
        "menu\none\n\nhalf",
        " menu\t\r\ntwo\n\nhalf\nmenu",
        "three\nmenu\n\nhalf",
        "menu",
        "x\nx\nx\nx",
        None,
    ]
    blog_pages = ["menu\nfive"] * 3 + [f"post {i}" for i in range(4)]
    urls = (
        [f"https://Shop.example:8080/{i}" for i in range(6)]
        + ["http://blog.example"] * 7
        + ["tiny"] * 2
    )
    rows = [
        (i, text, None, url)
        for i, (text, url) in enumerate(
            zip([*shop_pages, *blog_pages, "menu", "menu"], urls)
        )
    ]
    stripped_df = boilerplate.strip_boilerplate(
        with_clashing_columns(make_documents_df(spark, rows)), max_ratio=0.5
    )
    assert_native_plan(stripped_df)
    assert "Exchange hashpartitioning" not in get_physical_plan(stripped_df)

    actual = sorted(stripped_df.collect(), key=lambda row: row.doc_id)
    assert_preserves_clashing_columns(actual)
    expected_shop_pages = [
        "one\n\nhalf",
        "two\n\nhalf",
        "three\n\nhalf",
        "",
        "x\nx\nx\nx",
        None,
    ]
    assert [row.text for row in actual] == [
        *expected_shop_pages,
        *blog_pages,
        "menu",
        "menu",
    ]
    assert [(row.n_lines, row.n_dropped_lines) for row in actual[:6]] == [
        (4, 1),
        (5, 2),
        (4, 1),
        (1, 1),
        (4, 0),
        (0, 0),
    ]


def test_extract_host_parses_urls_and_leaves_other_values_unchanged(spark):
    expected_hosts = {
        "HTTPS://me@A.example:1/x@y": "a.example",
        "http://[::1]:80": "[::1]",
    }
    expected_hosts |= {name: name for name in ("Books", "", None)}
    origins_df = table(spark, [(origin,) for origin in expected_hosts], "origin string")
    assert (
        dict(
            origins_df.select(
                "origin", boilerplate.extract_host(F.col("origin"))
            ).collect()
        )
        == expected_hosts
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_edge_cases_with_skewed_host_and_long_line_lists_match_sql(spark, tmp_path):
    sources = ["hot", "hot", "hot", "web", None, "small"]
    rows = [
        (i, f"top {i % 7}\n{generate_text(i, 20)}\nend {i % 499}", "en", sources[i % 6])
        for i in range(3000)
    ]
    rows += make_edge_case_rows(5000) + [
        (6000 + i, f"{i}\n{generate_text('long', 60_000)}", "en", "books")
        for i in range(3)
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    stripped_df = boilerplate.documents_without_boilerplate(spark, str(tmp_path))
    assert "_salt" in get_physical_plan(stripped_df)
    assert_equals_sql(stripped_df, tmp_path, boilerplate.WITHOUT_BOILERPLATE_SQL)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(boilerplate.strip_boilerplate(make_documents_df(spark, [])))
        == []
    )


def test_sample_documents_match_sql(spark, medium_book):
    stripped_df = boilerplate.documents_without_boilerplate(spark, medium_book)
    assert_equals_sql(stripped_df, medium_book, boilerplate.WITHOUT_BOILERPLATE_SQL)
