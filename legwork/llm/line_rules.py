"""Line-level cleaning followed by document-level quality filtering, using only native Spark expressions.

Lines that violate a punctuation, navigation or boilerplate rule are removed. A document is rejected if
this removes too much of its text, or if the original was too short or too repetitive. All metrics are
computed per row, so no shuffle is needed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.llm.corpus import select_id_and_text, let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3
PUNCTUATION, NAVIGATION, BOILERPLATE = RULE_NAMES = (
    "punctuation",
    "navigation",
    "boilerplate",
)

_SENTENCE_END = r"[.!?…][\"'”’»)\]]?(?:\s|$)|[。！？।؟]|[:;]\s*+$"
# Both patterns start with a single character class so the regex engine can skip ordinary text quickly.
_NOISE = r"[#*$%&<>=~^{}!?](?:[#*$%&<>=~^{}!?]++|(?<=[#*<>{}]))"
_SEPARATOR = r"[|•·›>»/](?:(?<![>»/])|(?<=\s.)\s)"
# Common menu and button labels, and phrases from boilerplate notices around an article.
NAVIGATION_PHRASES = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "back to top",
    "skip to content",
    "read more",
    "click here",
    "log in",
    "login",
    "sign in",
    "sign up",
    "share",
    "print",
    "contact us",
    "about us",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "subscribe to our",
    "follow us on",
    "powered by",
    "lorem ipsum",
    "licensed under",
    "general public license",
    "spdx-license-identifier",
    "©",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)


@dataclass(frozen=True)
class LineRules:
    """Line-level and document-level thresholds. Line-level ratios are relative to the line's word count."""

    # Lines with fewer words than this fail if they have no sentence terminator; longer lines count as prose.
    fragment_words: int = 12
    max_noise_share: float = 0.3
    max_separator_share: float = 0.2
    navigation_phrases: Sequence[str] = NAVIGATION_PHRASES
    # Longer lines that contain a boilerplate phrase are assumed to be content that discusses it.
    notice_words: int = 40
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return the doc_id, quality metrics, cleaned text and keep flag for each row of ``docs``, including duplicates.

    Columns describing the original text:
      n_words, word_chars  number of words (split on ASCII whitespace) and their total code points
      n_symbols            characters matching ``SYMBOL_PATTERN``
      n_dup_lines          non-blank lines that duplicate an earlier line
      n_repeat_words       words covered by a trigram that occurs more than once
      base_failed          true if there are too few words or too many repeated words
    Columns describing the cleaning result:
      n_<rule>_lines       lines removed by each of ``RULE_NAMES``; blank lines never violate a rule
      lost_share           fraction of word_chars in removed lines, or 0 if there are no words
      cleaned_text         the remaining lines, unchanged and in order
      kept                 true unless base_failed or lost_share exceeds its threshold

    Null text is treated as empty and is not kept. Null ids pass through, and other columns are ignored.
    """
    text, lines = F.col("text"), F.col("lines")

    def tokenize_line(line: Column) -> Column:
        return F.struct(
            line.alias("text"),
            F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0).alias("words"),
        )

    def compute_features(tokenized_lines: Column) -> Column:
        return F.struct(
            F.transform(
                tokenized_lines,
                lambda line: _evaluate_line(line.text, line.words, rules),
            ).alias("lines"),
            let(F.flatten(tokenized_lines.words), _count_repeated_words).alias(
                "n_repeat_words"
            ),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
        )

    # Using a generator makes Spark compute the features once, regardless of downstream projections and filters.
    features = F.inline(
        F.array(let(F.transform(F.split(text, "\n"), tokenize_line), compute_features))
    )
    parsed = select_id_and_text(docs).select("doc_id", features)

    non_blank_lines = F.filter(lines, lambda line: line.n_words > 0)["text"]
    counts = {
        "n_words": _sum(lines["n_words"]),
        "word_chars": _sum(lines["word_chars"]),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size(non_blank_lines)
        - F.size(F.array_distinct(non_blank_lines)),
        "n_repeat_words": F.col("n_repeat_words"),
        **{
            f"n_{rule}_lines": _count_equal(lines["broken_rule"], rule)
            for rule in RULE_NAMES
        },
        "lost_chars": _sum(
            F.filter(lines, lambda line: line.broken_rule.isNotNull())["word_chars"]
        ),
    }
    cleaned_text = F.array_join(
        F.filter(lines, lambda line: line.broken_rule.isNull())["text"], "\n"
    )
    metrics = parsed.select(
        "doc_id",
        *[count.cast("long").alias(name) for name, count in counts.items()],
        cleaned_text.alias("cleaned_text"),
    )

    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    lost_share = F.col("lost_chars") / F.greatest("word_chars", F.lit(1))
    keep_flag = ~base_failed & (lost_share <= rules.max_lost_share)
    return metrics.withColumns(
        {"lost_share": lost_share, "base_failed": base_failed, "kept": keep_flag}
    ).drop("lost_chars")


def broken_rule(
    line: Column, n_words: Column, rules: LineRules = LineRules()
) -> Column:
    """Return the name of the first rule violated by a line of ``n_words`` words, or null if it passes them all."""
    is_nav_label = line.rlike(
        rf"(?iu)^\W*+(?:{_build_phrase_pattern(rules.navigation_phrases)})\W*+$"
    )
    is_menu = (
        F.regexp_count(line, F.lit(_SEPARATOR)) > rules.max_separator_share * n_words
    )
    has_phrase = let(
        F.lower(line),
        lambda lowercased: _contains_any(lowercased, rules.boilerplate_phrases),
    )
    is_boilerplate = (n_words <= rules.notice_words) & has_phrase
    is_fragment = (n_words < rules.fragment_words) & ~line.rlike(_SENTENCE_END)
    is_noisy = F.regexp_count(line, F.lit(_NOISE)) > rules.max_noise_share * n_words
    return (
        F.when(n_words == 0, None)
        .when(is_nav_label | is_menu, NAVIGATION)
        .when(is_boilerplate, BOILERPLATE)
        .when(is_fragment | is_noisy, PUNCTUATION)
    )


def _evaluate_line(line: Column, words: Column, rules: LineRules) -> Column:
    return F.struct(
        line.alias("text"),
        F.size(words).alias("n_words"),
        F.length(F.concat_ws("", words)).alias("word_chars"),
        broken_rule(line, F.size(words), rules).alias("broken_rule"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, sorting the n-grams so that duplicates are adjacent.

    N-grams are first sorted as packed longs, with the hash in the high bits and the start position in
    the low bits. Only those with a duplicate hash are then sorted and compared word by word.
    """
    word_fields = [f"word_{offset}" for offset in range(WINDOW_WORDS)]

    def encode_ngram(start: Column) -> Column:
        return (
            F.shiftleft(
                F.hash(F.slice(words, start + 1, WINDOW_WORDS)).cast("long"), 32
            )
            + start
        )

    def decode_ngram(key: Column) -> Column:
        start = key.bitwiseAND((1 << 31) - 1).cast("int")
        return F.struct(
            *[
                words[start + offset].alias(name)
                for offset, name in enumerate(word_fields)
            ],
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        return _sum(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)
                ),
            )
        )

    ngram_keys = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), encode_ngram
    )
    hash_matches = _find_duplicate_values(
        ngram_keys, lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0
    )
    candidates = F.transform(hash_matches, decode_ngram)
    duplicates = _find_duplicate_values(
        candidates,
        lambda a, b: reduce(and_, [a[name] == b[name] for name in word_fields]),
    )
    return F.when(
        F.size(words) > WINDOW_WORDS,
        let(F.sort_array(duplicates["start"]), count_covered_words),
    ).otherwise(0)


def _find_duplicate_values(
    values: Column, are_equal: Callable[[Column, Column], Column]
) -> Column:
    """Sort ``values`` and return the elements that match an adjacent element according to ``are_equal``."""

    def select_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: are_equal(x, F.get(sorted_values, i - 1))
            | are_equal(x, F.get(sorted_values, i + 1)),
        )

    return let(F.sort_array(values), select_duplicates)


def _contains_any(text: Column, phrases: Sequence[str]) -> Column:
    return reduce(
        or_, [text.contains(phrase.lower()) for phrase in phrases], F.lit(False)
    )


def _build_phrase_pattern(phrases: Sequence[str]) -> str:
    return "|".join(rf"\Q{phrase}\E" for phrase in phrases) or "(?!)"


def _count_equal(values: Column, target: str) -> Column:
    return F.size(F.filter(values, lambda value: value == target))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, value: total + value)
