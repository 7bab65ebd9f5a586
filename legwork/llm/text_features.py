"""Document-level quality features that separate prose from junk in any whitespace-delimited language."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from legwork.llm.blocks import run_start_mask
from legwork.llm.words import Words, split_words, compute_window_hashes

# Character classes are measured as a fraction of the characters in a text's words, word classes as a fraction of its words.
CHARACTER_CLASSES = {
    "letter_share": r"\pL",
    "capital_share": r"\p{Lu}",
    "digit_share": r"\pN",
    "symbol_share": r"[#*%&@\\_\pS]",
}
WORD_CLASSES = {
    "letterless_word_share": r"^\PL+$",
    "sentence_end_share": r"[.!?。！？]$",
    "clause_end_share": r"[,;:]$",
    "mark_run_share": r"[!?#*%&\pS]{2}",
    "short_word_share": r"^\pL{1,3}\pP?$",
    "link_share": r"://|^www\.",
}
REPEAT_LENGTHS = (1, 2, 3, 5)
FEATURE_NAMES = (
    "log_words",
    "log_words_per_line",
    "log_word_length",
    *CHARACTER_CLASSES,
    *WORD_CLASSES,
    *(f"repeated_{length}_gram_share" for length in REPEAT_LENGTHS),
    "top_word_share",
    "repeated_line_share",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of finite features per text, in ``FEATURE_NAMES`` order. Texts without words get all zeros."""
    words = split_words(texts)
    text_idx = words.text_numbers()
    hashes = words.hashes()
    n_words = np.diff(words.offsets)

    def sum_per_text(distinct_word_values: pa.Array) -> np.ndarray:
        return np.bincount(
            text_idx,
            distinct_word_values.cast(pa.float64()).to_numpy()[words.index],
            len(texts),
        )

    lengths = pc.utf8_length(words.distinct)
    n_chars = sum_per_text(lengths)
    n_lines, n_repeated_lines = _count_lines(texts)
    repeats = [
        _count_repeats(text_idx, hashes, length, len(texts))
        for length in REPEAT_LENGTHS
    ]
    stripped_by_class = (
        pc.replace_substring_regex(words.distinct, f"{pattern}+", "")
        for pattern in CHARACTER_CLASSES.values()
    )
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(_safe_ratio(n_words, n_lines)),
            np.log1p(_safe_ratio(n_chars, n_words)),
            *(
                _safe_ratio(n_chars - sum_per_text(pc.utf8_length(stripped)), n_chars)
                for stripped in stripped_by_class
            ),
            *(
                _safe_ratio(
                    sum_per_text(pc.match_substring_regex(words.distinct, pattern)),
                    n_words,
                )
                for pattern in WORD_CLASSES.values()
            ),
            *(_safe_ratio(n_repeated, n_words) for n_repeated, _ in repeats),
            _safe_ratio(repeats[0][1], n_words),
            _safe_ratio(n_repeated_lines, n_lines),
        ]
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines of each text, and how many of them duplicate an earlier line."""
    split = pc.split_pattern(texts, "\n")
    lines = Words.of(pc.ascii_trim_whitespace(split.values), split.offsets.to_numpy())
    has_word = pc.binary_length(lines.distinct).to_numpy()[lines.index] > 0
    text_idx = lines.text_numbers()[has_word]
    n_repeated, _ = _count_repeats(text_idx, lines.hashes()[has_word], 1, len(texts))
    return np.bincount(text_idx, minlength=len(texts)), n_repeated


def _count_repeats(
    text_idx: np.ndarray, hashes: np.ndarray, ngram_size: int, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count n-gram repeats per text, excluding first occurrences: in total, and for the most frequent n-gram."""
    ngram_hashes = compute_window_hashes(hashes, ngram_size)
    ngram_text_idx = text_idx[: len(ngram_hashes)]
    # Pack the text index into the high bits so that a single sort groups the equal n-grams of each text.
    text_bits = np.uint64(n_texts.bit_length())
    keys = (
        ngram_text_idx.astype(np.uint64) << (64 - text_bits) | ngram_hashes >> text_bits
    )
    keys = np.sort(keys[ngram_text_idx == text_idx[ngram_size - 1 :]])
    starts = np.flatnonzero(run_start_mask(keys))
    n_repeats = np.diff(starts, append=len(keys)) - 1
    ngram_text_idx = (keys[starts] >> (64 - text_bits)).astype(np.int64)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, ngram_text_idx, n_repeats)
    return np.bincount(ngram_text_idx, n_repeats, n_texts), max_repeats


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
