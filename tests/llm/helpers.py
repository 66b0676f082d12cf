"""Test corpus builders and assertion helpers. All texts, pages and chats in these tests are synthetic."""

import random
import re
from pathlib import Path

import duckdb

from riskloom.session import create_small_dataframe, stage
from tests.helpers import get_physical_plan

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "en": "the and ing th er wh ou st of ly".split(),
    "de": "der und ung sch ein ä ü ich keit pf".split(),
    "el": "και το ου να ση μα λο πε ρι δε".split(),
}
# Names that collide with the operators' temporary columns, plus some that require quoting.
CLASHING_COLUMNS = (
    *"size draw host lines left words classes found rank length place count node group text_hash".split(),
    *(
        "weight",
        "epochs",
        "digest",
        "payload",
        "_salt",
        "_carried_text",
        "a.b",
        "odd`name",
    ),
)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, lang="en"):
    """Generate words of one to three syllables, twelve per line. Short words repeat most often."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + 12]) for start in range(0, n_words, 12)
    )


def table(spark, rows, schema):
    """Create a materialized DataFrame so that operators see accurate size statistics."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    return stage(
        create_small_dataframe(
            spark, [dict(zip(column_names, row)) for row in rows], schema
        ).coalesce(2)
    )


def make_documents_df(spark, rows):
    """Create a documents DataFrame from tuples, which may omit trailing columns."""
    return table(spark, rows, DOCUMENTS_SCHEMA)


def make_edge_case_rows(first_id):
    """Build rows with nulls in each column, empty and blank texts, a very long text and word, and a duplicate row and ID."""
    duplicate_row = (first_id, generate_text("repeated", 70), "en", "web")
    return [
        duplicate_row,
        duplicate_row,
        (first_id, generate_text("same id", 70), "en", "web"),
        (None, generate_text("no id", 70), "en", "web"),
        (first_id + 1, None, "en", "web"),
        (first_id + 2, "", "en", "web"),
        (first_id + 3, " \n\t\r\n", "de", "web"),
        (first_id + 4, generate_text("no language", 70), None, "web"),
        (first_id + 5, generate_text("no source", 70, "de"), "de", None),
        (first_id + 6, generate_text("long", 60_000), "en", "books"),
        (first_id + 7, "ü" * 30_000 + " \N{SLIGHTLY SMILING FACE}\0", "de", "web"),
        (None, None, None, None),
    ]


def with_clashing_columns(df):
    return df.selectExpr("*", *["map('kept', 1)"] * len(CLASHING_COLUMNS)).toDF(
        *df.columns, *CLASHING_COLUMNS
    )


def assert_preserves_clashing_columns(rows):
    assert rows and all(
        row[name] == {"kept": 1} for row in rows for name in CLASHING_COLUMNS
    )


def assert_native_plan(df):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(df)
    )


def run_corpus_sql(data_dir, sql):
    """Run a DuckDB query over the corpus tables in ``data_dir`` and return its rows as dictionaries."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.execute(sql)
        return [
            dict(zip((column[0] for column in result.description), row))
            for row in result.fetchall()
        ]


def assert_equals_sql(df, data_dir, sql):
    rows = [row.asDict(recursive=True) for row in df.collect()]
    assert rows and sorted(rows, key=repr) == sorted(
        run_corpus_sql(data_dir, sql), key=repr
    )
