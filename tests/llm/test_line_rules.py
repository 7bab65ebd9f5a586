"""Tests for quality metrics (checked against brute force) and line and document filters. All texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from legwork.llm.line_rules import LineRules, clean_lines
from legwork.llm.queries import line_quality
from tests.llm.support import (
    create_documents_df,
    is_native_without_shuffle,
    random_prose,
    random_words,
    sample_and_edge_case_rows,
    read_stored_rows,
    tokenize_words,
    write_corpus,
)
from tests.support import sort_rows, collect_sorted_rows

pytestmark = pytest.mark.side_by_side

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    words = tokenize_words(text)
    lines = [line for line in text.split("\n") if tokenize_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_metrics_match_reference_on_sample_edge_case_and_repetitive_texts(
    spark, small_tables, tmp_path
):
    rng, fragments = random.Random(0), [
        "a ",
        "a",
        "b ",
        "A\t",
        "#😀 ",
        "\n",
        "\r\n",
        "c\n",
    ]
    repetitive_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(500)
    ]
    rows = sample_and_edge_case_rows(small_tables) + list(
        enumerate(repetitive_texts, start=1000)
    )
    result_df = line_quality(spark, write_corpus(tmp_path, rows)).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (doc_id, *reference_metrics(text or "")) for doc_id, text in rows
    )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    """This many distinct n-grams produce about ten 32-bit hash collisions."""
    text = " ".join(map(str, range(300_000)))
    assert clean_lines(create_documents_df(spark, [(1, text)])).select(
        "n_repeat_words"
    ).first() == (0,)


def test_each_rule_removes_matching_lines(spark):
    valid = [
        "A short sentence.",
        "",
        "He said: “Is it 3 > 2 and/or not at all?”",
        "短い文。",
        " ".join(random_words(1, 12)),
    ]
    punctuation = [
        "A heading without an end",
        "BUY!! NOW!! CHEAP!!",
        "so### many$$$ symbols*** here.",
    ]
    navigation = [
        "Home | News | Sport | Weather.",
        "Start > Products > Shoes",
        "« Read more…",
    ]
    boilerplate = ["This site USES COOKIES to work.", "© 2020 Example Ltd."]
    text = "\n".join([*navigation, *valid[:2], *punctuation, *valid[2:], *boilerplate])
    [row] = clean_lines(create_documents_df(spark, [(1, text)])).collect()
    assert row.cleaned_text == "\n".join(valid)
    assert (
        row.n_punctuation_lines,
        row.n_navigation_lines,
        row.n_boilerplate_lines,
    ) == (3, 3, 2)


def test_rejects_document_when_removed_fraction_exceeds_threshold(spark):
    docs_df = create_documents_df(
        spark,
        enumerate(
            ["ab cde.\nmenu", "ab cd.\nmenu", "abcdef.", None, random_prose(1, 30) * 2]
        ),
    )
    result_df = clean_lines(docs_df, LineRules(min_words=2)).select(
        "doc_id", "lost_share", "base_failed", "kept"
    )
    assert collect_sorted_rows(result_df) == [
        (0, 0.4, False, True),
        (1, 4 / 9, False, False),
        (2, 0.0, True, False),
        (3, 0.0, True, False),
        (4, 0.0, True, False),
    ]
    assert collect_sorted_rows(clean_lines(docs_df.limit(0))) == []


def test_filter_results_agree_with_quality_labels(spark, medium_tables):
    labels = dict(read_stored_rows(medium_tables, "labels", "doc_id", "quality"))
    result_df = line_quality(spark, medium_tables)
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept)
        for row in result_df.filter("NOT base_failed").collect()
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    assert is_native_without_shuffle(result_df)
