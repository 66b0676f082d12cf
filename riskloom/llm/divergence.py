"""Quality rules based on how far a document's character and word distributions diverge from a language profile.

Only built-in Spark SQL functions are used. Profiles are aggregated over the whole corpus; documents
are then scored row by row, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.columns import (
    WORD_PATTERN,
    with_columns_no_inline,
    with_working_columns,
    restore,
    split_on_whitespace,
)
from riskloom.llm.tables import read_documents
from riskloom.session import collect_bounded

# Mutually exclusive character classes, excluding whitespace and lowercase letters.
RARE_CHAR_CLASS_PATTERNS = {
    "capital": r"\p{Lu}",
    "caseless": r"[\p{Lo}\p{Lm}\p{Lt}\p{M}]",
    "digit": r"\p{N}",
    "symbol": r"[#*$%&|<>]",
    "punctuation": r"[\p{P}&&[^#*%&]]",
}
CHAR_CLASSES = ("space", "small", *RARE_CHAR_CLASS_PATTERNS, "other")

N_COMMON_WORDS = 16
MIN_REFERENCE_WORDS = 1_000
MAX_LANGUAGES = 10_000
SHORT_WORD_BYTES = 5
LONG_WORD_BUCKETS = 2_048

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_CHAR_DISTANCE = 0.35
MAX_WORD_DISTANCE = 0.25

# Totals are aggregated together with the word counts. The leading space prevents collisions with real words.
_TOTAL_KEYS = [f" {name}" for name in (*CHAR_CLASSES, "words")]


class LanguageProfile(NamedTuple):
    """Relative frequencies of a language's character classes and most common words."""

    lang: str | None
    class_shares: list[float]
    word_shares: dict[str, float]


def build_language_profiles(
    docs: DataFrame,
    n_common: int = N_COMMON_WORDS,
    min_words: int = MIN_REFERENCE_WORDS,
) -> list[LanguageProfile]:
    """Build a profile for each ``lang``, including null, that has at least ``min_words`` words.

    Counts are exact. Common words are nearly always short, so the first pass counts long words by hash
    bucket to avoid shuffling the full vocabulary. A bucket's count is an upper bound for each of its words;
    if a bucket ranks among a language's top words, that language is recounted without bucketing.
    """
    texts = docs.select("lang", "text")
    top_words = _count_top_words(
        texts, n_common, min_words, pooled=F.octet_length("word") > SHORT_WORD_BYTES
    )
    if recount_langs := [
        lang
        for lang, entries in top_words.items()
        if any(entry["word"] == "" for entry in entries)
    ]:
        needs_recount = F.col("lang").isin(recount_langs) | (
            F.col("lang").isNull() & F.lit(None in recount_langs)
        )
        top_words |= _count_top_words(
            texts.filter(needs_recount), n_common, min_words, pooled=F.lit(False)
        )

    profiles = []
    for lang in sorted(top_words, key=lambda lang: (lang is None, lang)):
        word_counts = dict(
            sorted((entry["word"], entry["count"]) for entry in top_words[lang])
        )
        *class_counts, n_words = (word_counts.pop(name) for name in _TOTAL_KEYS)
        word_shares = {word: count / n_words for word, count in word_counts.items()}
        profiles.append(
            LanguageProfile(
                lang, [count / sum(class_counts) for count in class_counts], word_shares
            )
        )
    return profiles


def apply_quality_rules(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    min_words: int = MIN_WORDS,
    max_char_distance: float = MAX_CHAR_DISTANCE,
    max_word_distance: float = MAX_WORD_DISTANCE,
) -> DataFrame:
    """Add statistics for the full ``text``, its distances to the nearest profile, and a ``kept`` flag.

    ``base_failed`` flags texts with fewer than ``min_words`` words, or with over half of their words in
    repeated trigrams. Any other text is kept if both Jensen-Shannon distances (0 to 1) are within their
    thresholds. Short texts diverge from their own language through sampling noise, so the word threshold
    is relaxed by that expected divergence. Below ``min_words``, or without profiles, the distances are
    null and do not affect ``kept``.

    Null text is treated as empty. The nearest profile minimizes the sum of the distances, with ties going
    to the earlier profile; the row's own ``lang`` is ignored. Existing output columns are overwritten.
    """
    rows = _with_words_and_char_classes(with_working_columns(docs, text=F.col("text")))
    lines = F.filter(
        F.split(F.coalesce("text", F.lit("")), "\n"),
        lambda line: line.rlike(WORD_PATTERN),
    )
    rows = with_columns_no_inline(
        rows, hashes=F.transform("words", lambda word: F.xxhash64(word)), lines=lines
    )
    n_dup_lines = F.size("lines") - F.size(F.array_distinct("lines"))
    rows = with_columns_no_inline(
        rows,
        n_words=F.size("words").cast("bigint"),
        n_dup_lines=n_dup_lines.cast("bigint"),
    )
    n_words = F.col("n_words")
    class_counts = {name: F.col("classes")[i] for i, name in enumerate(CHAR_CLASSES)}
    vocabulary = sorted({word for profile in profiles for word in profile.word_shares})
    rows = _with_word_frequencies(_with_repeat_word_count(rows), vocabulary)
    rows = _with_nearest_profile(rows, profiles, n_words >= max(min_words, 1))

    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    n_bins = max((len(profile.word_shares) for profile in profiles), default=0)
    expected_divergence = F.try_divide(F.lit(n_bins / (8 * math.log(2))), n_words)
    char_distance = F.col("nearest.char_distance")
    word_distance = F.col("nearest.word_distance")
    within_limits = (char_distance <= max_char_distance) & (
        word_distance**2 <= max_word_distance**2 + expected_divergence
    )
    return restore(
        rows,
        n_words=n_words,
        word_chars=sum(
            count for name, count in class_counts.items() if name != "space"
        ).cast("bigint"),
        n_symbols=class_counts["symbol"].cast("bigint"),
        n_dup_lines=F.col("n_dup_lines"),
        n_repeat_words=F.col("n_repeat_words"),
        base_failed=base_failed,
        kept=~base_failed & F.coalesce(within_limits, F.lit(True)),
        nearest_lang=F.col("nearest.lang"),
        char_distance=char_distance,
        word_distance=word_distance,
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to every document, using language profiles built from the same corpus."""
    docs = read_documents(spark, data_dir)
    return apply_quality_rules(
        docs.select("doc_id", "text"), build_language_profiles(docs)
    ).drop("text")


def _count_top_words(
    texts: DataFrame, n_common: int, min_words: int, pooled: Column
) -> dict[str | None, list[dict]]:
    """Return each language's totals and top words as ``(word, count)`` rows. Hash buckets have an empty ``word``."""
    rows = with_columns_no_inline(
        _with_words_and_char_classes(texts),
        totals=F.array_append("classes", F.size("words")),
    )
    entries = rows.select(
        "lang",
        "totals",
        F.posexplode(F.concat(F.lit(_TOTAL_KEYS), "words")).alias("no", "word"),
    )
    is_total = F.col("no") < len(_TOTAL_KEYS)
    is_bucketed = ~is_total & pooled
    counts = entries.groupBy(
        "lang",
        F.when(is_bucketed, "").otherwise(F.col("word")).alias("word"),
        F.when(is_bucketed, F.pmod(F.hash("word"), F.lit(LONG_WORD_BUCKETS)))
        .otherwise(0)
        .alias("bucket"),
    ).agg(
        F.sum(F.when(is_total, F.col("totals")[F.col("no")]).otherwise(1)).alias(
            "count"
        )
    )

    # Each task emits only its local top words, so a language's full vocabulary is never shuffled to a single task.
    rank_window = Window.partitionBy("lang").orderBy(
        ~F.col("word").startswith(" "), F.desc("count"), "word"
    )
    languages = (
        counts.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= len(_TOTAL_KEYS) + n_common)
        .groupBy("lang")
        .agg(F.collect_list(F.struct("word", "count")).alias("entries"))
        .filter(
            F.exists(
                "entries",
                lambda entry: (entry.word == " words")
                & (entry["count"] >= max(min_words, 1)),
            )
        )
    )
    return {
        row["lang"]: row["entries"]
        for row in collect_bounded(languages, MAX_LANGUAGES, "languages")
    }


def _with_words_and_char_classes(rows: DataFrame) -> DataFrame:
    """Add ``words`` and the character counts ``classes``.

    The two largest classes, whitespace and lowercase letters, are stripped first, starting with the cheapest regex.
    """
    text = F.coalesce("text", F.lit(""))
    rare_chars = F.regexp_replace(
        F.regexp_replace(text, "[ a-z]+", ""), r"[\s\p{Ll}]+", ""
    )
    rows = with_columns_no_inline(
        rows, parts=split_on_whitespace(text), rest=rare_chars
    )
    n_spaces = F.size("parts") - 1
    counts = [
        n_spaces,
        F.length(text) - n_spaces - F.length("rest"),
        *[
            F.length("rest") - F.length(F.regexp_replace("rest", f"{pattern}+", ""))
            for pattern in RARE_CHAR_CLASS_PATTERNS.values()
        ],
        F.length(
            F.regexp_replace(
                "rest", f"[{''.join(RARE_CHAR_CLASS_PATTERNS.values())}]+", ""
            )
        ),
    ]
    return with_columns_no_inline(
        rows, words=F.array_remove("parts", ""), classes=F.array(*counts)
    )


def _with_repeat_word_count(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of words covered by repeated trigrams.

    Sorting makes duplicate trigrams adjacent, but sorting strings is slow. Each trigram is therefore first
    packed into a long, with its hash in the upper 32 bits and its start position in the lower 32. Only
    trigrams with a duplicate hash are then sorted as strings.
    """
    low_mask = 2**32 - 1
    column_exprs = {
        "later": "slice(hashes, 2, size(hashes))",
        "unsorted": """
            transform(slice(hashes, 3, size(hashes)),
                (last, at) -> coalesce(((last ^ (later[at] >> 11) ^ (hashes[at] >> 23)) << 32) | at, 0L))
        """,
        "keys": "sort_array(unsorted)",
        "next_keys": "slice(keys, 2, size(keys))",
        "neighbours": f"zip_with(keys, next_keys, (a, b) -> IF((a ^ b) >> 32 = 0, (a << 32) | (b & {low_mask}), -1L))",
        "twins": "array_remove(neighbours, -1L)",
        "suspects": f"array_union(transform(twins, two -> int(two >> 32)), transform(twins, two -> int(two & {low_mask})))",
        "windows": """
            sort_array(transform(suspects,
                at -> named_struct('gram', concat_ws(' ', words[at], words[at + 1], words[at + 2]), 'at', at)))
        """,
        "covered": """
            array_distinct(flatten(transform(
                filter(windows, (own, i) -> own.gram = get(windows, i - 1).gram OR own.gram = get(windows, i + 1).gram),
                own -> array(own.at, own.at + 1, own.at + 2))))
        """,
    }
    for name, sql in column_exprs.items():
        rows = with_columns_no_inline(rows, **{name: F.expr(sql)})
    return rows.withColumn("n_repeat_words", F.size("covered").cast("bigint"))


def _with_word_frequencies(rows: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Add ``word_shares``, a map from word hash to relative frequency for the vocabulary words in the text."""
    vocab_hashes = [F.xxhash64(F.lit(word)) for word in vocabulary]
    rows = with_columns_no_inline(
        with_columns_no_inline(
            rows, met=F.filter("hashes", lambda h: h.isin(vocab_hashes))
        ),
        common=F.sort_array("met"),
    )
    rows = with_columns_no_inline(
        rows,
        starts=F.expr(
            "transform(common, (own, i) -> IF(own = get(common, i - 1), -1, i))"
        ),
    )
    rows = with_columns_no_inline(
        rows, borders=F.expr("array_append(array_remove(starts, -1), size(common))")
    )
    entries_sql = """
        transform(slice(borders, 2, size(borders)),
            (stop, no) -> struct(common[stop - 1], (stop - borders[no]) / size(hashes)))
    """
    return with_columns_no_inline(
        rows, word_shares=F.map_from_entries(F.expr(entries_sql))
    )


def _jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between two probability arrays."""

    def term(p: Column, q: Column) -> Column:
        return F.when(
            p * q > 0, p * F.log2(p / (p + q)) + q * F.log2(q / (p + q))
        ).otherwise(0.0)

    return F.sqrt(F.greatest(1 + _total(F.zip_with(left, right, term)) / 2, F.lit(0.0)))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _with_nearest_profile(
    rows: DataFrame, profiles: Sequence[LanguageProfile], is_long_enough: Column
) -> DataFrame:
    """Add ``nearest``, a struct with the ``lang``, ``char_distance`` and ``word_distance`` of the nearest profile.

    Each common-word histogram has one extra bin for all other words.
    """
    profile_fields = [
        (
            lang,
            class_shares,
            list(word_shares),
            [*word_shares.values(), max(1 - sum(word_shares.values()), 0.0)],
        )
        for lang, class_shares, word_shares in profiles
    ]
    profile_array = F.array(
        *[F.struct(*map(F.lit, values)) for values in profile_fields]
    )
    profile_array = profile_array.cast(
        "array<struct<lang string, classes array<double>, words array<string>, shares array<double>>>"
    )

    def get_word_share(word: Column) -> Column:
        return F.coalesce(F.col("word_shares")[F.xxhash64(word)], F.lit(0.0))

    def compute_distances(profile: Column, word_shares: Column) -> Column:
        histogram = F.array_append(
            word_shares, F.greatest(1 - _total(word_shares), F.lit(0.0))
        )
        return F.struct(
            profile.lang.alias("lang"),
            _jensen_shannon_distance(F.col("class_shares"), profile.classes).alias(
                "char_distance"
            ),
            _jensen_shannon_distance(histogram, profile.shares).alias("word_distance"),
        )

    counts = [F.col("classes")[i] for i in range(len(CHAR_CLASSES))]
    rows = with_columns_no_inline(
        rows,
        class_shares=F.array(*[F.try_divide(count, sum(counts)) for count in counts]),
    )
    rows = with_columns_no_inline(
        rows,
        by_reference=F.transform(
            profile_array, lambda profile: F.transform(profile.words, get_word_share)
        ),
    )
    candidates = F.transform(
        F.zip_with(profile_array, "by_reference", compute_distances),
        lambda distances, i: F.struct(
            distances.char_distance + distances.word_distance, i, distances.alias("to")
        ),
    )
    return with_columns_no_inline(
        rows, nearest=F.when(is_long_enough, F.array_min(candidates)["to"])
    )
