"""Tests for the quality rules against a pure Python reference implementation. The junk texts are synthetic."""

import math
import unicodedata
from collections import Counter

import pytest

from riskloom.llm import divergence
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.helpers import (
    assert_preserves_clashing_columns,
    assert_native_plan,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    run_corpus_sql,
    with_clashing_columns,
    words,
)

CLEAN_ROWS = [
    (i, generate_text(i, 300, lang), lang) for i, lang in enumerate(["en", "de"] * 10)
]


def _classify_character(character):
    category = unicodedata.category(character)
    by_character = dict.fromkeys(" \t\n\v\f\r", "space") | dict.fromkeys(
        "#*$%&|<>", "symbol"
    )
    by_category = {
        "Ll": "small",
        "Lu": "capital",
        "L": "caseless",
        "M": "caseless",
        "N": "digit",
        "P": "punctuation",
    }
    return (
        by_character.get(character)
        or by_category.get(category)
        or by_category.get(category[0], "other")
    )


def _char_class_distribution(text):
    counts = Counter(map(_classify_character, text))
    return [counts[name] / len(text) for name in divergence.CHAR_CLASSES]


def _distribution_distance(left, right):
    terms = [
        prob * math.log2(2 * prob / sum(pair))
        for pair in zip(left, right)
        for prob in pair
        if prob > 0
    ]
    return math.sqrt(max(sum(terms) / 2, 0))


def _expected_distances(text, profile):
    counts = Counter(words(text))
    expected = list(profile.word_shares.values())
    observed = [counts[word] / counts.total() for word in profile.word_shares]
    word_distance = _distribution_distance(
        [*observed, 1 - sum(observed)], [*expected, 1 - sum(expected)]
    )
    return (
        _distribution_distance(_char_class_distribution(text), profile.class_shares),
        word_distance,
    )


def _expected_base_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def _get_base_metrics(row):
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
        row.base_failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    edge_case_rows = [
        (98, generate_text(98, 999, "el"), "el"),
        (99, None, "en"),
        (None, "", None),
    ]
    return divergence.build_language_profiles(
        with_clashing_columns(make_documents_df(spark, CLEAN_ROWS + edge_case_rows))
    )


def test_profiles_aggregate_all_texts_of_languages_with_enough_words(references):
    assert [profile.lang for profile in references] == ["de", "en"]
    for profile in references:
        texts = [text for _, text, lang in CLEAN_ROWS if lang == profile.lang]
        counts = Counter(word for text in texts for word in words(text))
        top_words = sorted(counts, key=lambda word: (-counts[word], word))[:16]
        assert profile.word_shares == {
            word: counts[word] / counts.total() for word in top_words
        }
        assert profile.class_shares == pytest.approx(
            _char_class_distribution("".join(texts))
        )


def test_long_frequent_words_are_counted_exactly_in_any_language(spark):
    texts = {
        "en": generate_text(0, 2_000),
        "de": generate_text(1, 2_000, "de") + " Datenschutz" * 90,
        None: "unmistakably " * 1_000,
    }
    profiles = divergence.build_language_profiles(
        make_documents_df(spark, [(0, text, lang) for lang, text in texts.items()])
    )
    assert [profile.lang for profile in profiles] == ["de", "en", None]
    for profile in profiles:
        counts = Counter(words(texts[profile.lang]))
        top_words = sorted(counts, key=lambda word: (-counts[word], word))[:16]
        assert profile.word_shares == {
            word: counts[word] / counts.total() for word in top_words
        }


def test_metrics_and_distances_for_edge_case_rows(spark, references):
    half_repeated = " ".join([*map(str, range(30)), *"abcdefghijklmno" * 2])
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "x\n\nx\n \n \nx \nx",
        half_repeated,
        f"{half_repeated} a b c",
    ]
    texts.append(
        generate_text(0, 60)
        + " 漢字 e\N{COMBINING ACUTE ACCENT} ²٣ «Ω» \N{NO-BREAK SPACE} <a|b> 5% + ^ \N{PEAR}"
    )
    rows = [*make_edge_case_rows(0), *enumerate(texts, 20)]
    results = divergence.apply_quality_rules(
        with_clashing_columns(make_documents_df(spark, rows)), references
    ).collect()
    assert len(results) == len(rows)
    assert_preserves_clashing_columns(results)
    for row in results:
        assert _get_base_metrics(row) == _expected_base_metrics(
            row.text
        ) and row.kept in (False, not row.base_failed)
        nearest = (
            min(
                (_expected_distances(row.text, profile) for profile in references),
                key=sum,
            )
            if row.n_words >= 50
            else (None, None)
        )
        assert (row.char_distance, row.word_distance) == pytest.approx(nearest)


def test_divergence_drops_junk_that_passes_base_rules(spark, references):
    texts = {
        "short English": generate_text(100, 50),
        "long German": generate_text(101, 400, "de"),
        "symbols": " ".join(f"{word}###" for word in words(generate_text(102, 200))),
        "capitals": generate_text(103, 200).upper(),
        "keywords": " ".join(
            word for word in words(generate_text(104, 600)) if len(word) > 5
        ),
        "numbers": " ".join(map(str, range(200))),
    }
    docs_df = make_documents_df(
        spark, [(0, text, None, name) for name, text in texts.items()]
    )
    result_df = divergence.apply_quality_rules(docs_df, references)
    assert collect_sorted_rows(result_df.filter("base_failed")) == []
    filtered_df = result_df.filter("kept")
    assert_native_plan(filtered_df)
    assert get_physical_plan(filtered_df).count(
        "split(regexp_replace("
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)
    assert collect_sorted_rows(filtered_df, "source", "nearest_lang") == [
        ("long German", "de"),
        ("short English", "en"),
    ]


def test_only_base_rules_apply_without_profiles(spark):
    empty_profiles = divergence.build_language_profiles(make_documents_df(spark, []))
    assert (
        empty_profiles
        == []
        == divergence.apply_quality_rules(
            make_documents_df(spark, []), empty_profiles
        ).collect()
    )
    result_df = divergence.apply_quality_rules(
        make_documents_df(
            spark, [(1, generate_text(1, 49)), (2, generate_text(2, 50))]
        ),
        empty_profiles,
    )
    assert collect_sorted_rows(result_df, "doc_id", "kept", "word_distance") == [
        (1, False, None),
        (2, True, None),
    ]


def test_sample_documents_match_python_reference_and_labels(spark, medium_book):
    results_by_id = {
        row.doc_id: row
        for row in divergence.rule_verdicts(spark, medium_book).collect()
    }
    confusion_matrix = Counter()
    for doc in run_corpus_sql(
        medium_book, "FROM documents LEFT JOIN labels USING (doc_id)"
    ):
        row = results_by_id.pop(doc["doc_id"])
        assert _get_base_metrics(row) == _expected_base_metrics(doc["text"])
        confusion_matrix[doc["quality"], row.kept] += not row.base_failed
    assert not results_by_id
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]
    )
