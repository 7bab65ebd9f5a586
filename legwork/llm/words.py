"""Dictionary-encode the words in a block of texts so that each distinct word is processed once per block."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from legwork.llm.blocks import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)

PUNCTUATION_MARKS = ".,!?"
_BYTES_PER_BATCH = 1 << 18
# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` consists of ``distinct[index[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode a flat array of ``words``, with ``offsets`` marking the text boundaries."""
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), offsets
        )

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across blocks."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.index]

    def replace(self, replacements: pa.ListArray) -> pa.ListArray:
        """Look up each word in ``replacements`` (one list per distinct word) and concatenate the lists per text."""
        expanded = replacements.take(self.index)
        return pa.ListArray.from_arrays(
            expanded.offsets.take(self.offsets), expanded.values
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return Words.of(
        tokens.values.filter(is_word),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def pretoken_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets in UTF-8 ``data`` where the standard byte-level BPE regex must start a pretoken.

    Regardless of context, a pretoken starts at a space adjacent to a visible ASCII character, and at any of
    ``PUNCTUATION_MARKS`` that follows an ASCII letter. Text can safely be split or joined at these offsets.
    """
    mask = np.zeros(len(data) + 1, bool)
    for start in range(1, len(data) - 1, _BYTES_PER_BATCH):
        window = data[start - 1 : start + _BYTES_PER_BATCH + 1]
        is_visible, prev_lower, current = (
            (window > 0x20) & (window < 0x7F),
            window[:-2] | 0x20,
            window[1:-1],
        )
        is_punctuation = np.logical_or.reduce(
            [current == mark for mark in PUNCTUATION_MARKS.encode()]
        )
        after_letter = (
            is_punctuation & (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
        )
        mask[start : start + len(current)] = after_letter | (
            (current == 0x20) & (is_visible[:-2] | is_visible[2:])
        )
    return mask


def split_at_pretoken_boundaries(texts: pa.Array) -> Words:
    """Split texts losslessly at ``pretoken_start_mask`` offsets so that each part can be encoded independently."""
    data, offsets = get_bytes_and_offsets(texts)
    is_boundary = pretoken_start_mask(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    return Words.of(
        to_binary_array(data, boundaries),
        boundaries.searchsorted(offsets.astype(np.int32)),
    )


def as_single_words(texts: pa.Array) -> Words:
    """Treat each text as a single word."""
    return Words.of(texts, np.arange(len(texts) + 1))


def compute_window_hashes(
    values: np.ndarray, length: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """Return 64-bit hashes of the windows of ``length`` values at ``starts``, or of all full windows by default."""
    hashes = np.zeros(
        max(len(values) - length + 1, 0) if starts is None else len(starts), np.uint64
    )
    for shift in range(length):
        hashes += (
            values[shift : shift + len(hashes)]
            if starts is None
            else values[starts + shift]
        )
        hashes *= _HASH_MULTIPLIER
    return hashes
