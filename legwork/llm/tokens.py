"""Tokenize blocks of texts and find their sentence boundaries using the ``tokenizers`` library."""

import json
import os
import re
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from legwork.llm.blocks import (
    MEGABYTE,
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from legwork.llm.words import (
    PUNCTUATION_MARKS,
    pretoken_start_mask,
    split_at_pretoken_boundaries,
)

WORDS_PER_CALL = 64
# Each task caches token ids by word, and clears the cache once the cached words exceed this size.
MAX_CACHE_BYTES = 16 * MEGABYTE
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_ENDS_SENTENCE = re.compile(r"[.!?…][\"'”’»)\]]*\s*$")
_ENDS_WITHOUT_SPACE = re.compile(r"[\n。！？]$")


class BlockTokenizer:
    """Batch tokenizer whose ids match ``Tokenizer.encode(text, add_special_tokens=False)`` on each full text."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(tokenizer_json))

        all_ids = range(max(self._tokenizer.get_vocab().values()) + 1)
        # A byte-level token's string has one character per byte.
        self._n_bytes = np.array(
            [len(self._tokenizer.id_to_token(token_id) or "") for token_id in all_ids],
            np.int32,
        )
        decoded = [self._tokenizer.decode([token_id]) for token_id in all_ids]
        self._has_mark = pa.array(
            [bool(_ENDS_SENTENCE.search(token)) for token in decoded]
        )
        self._always_ends = pa.array(
            [bool(_ENDS_WITHOUT_SPACE.search(token)) for token in decoded]
        )
        self._opens_word = pa.array(
            [token[:1].isspace() or not self._by_word for token in decoded]
        )
        self._forget_words()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. If no token can span two words, encodings are cached per word."""
        if not self._by_word:
            ids = (
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            )
            return pa.array(ids, _TOKEN_IDS_TYPE)
        if self._known_words.nbytes > MAX_CACHE_BYTES:
            self._forget_words()
        words = split_at_pretoken_boundaries(texts)
        cache_idx = pc.index_in(words.distinct, self._known_words)
        new_words = words.distinct.filter(cache_idx.is_null())
        new_cache_idx = pa.array(
            len(self._known_words) + np.arange(len(new_words)), cache_idx.type
        )
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(new_words)]
        )
        return words.replace(
            self._known_ids.take(
                pc.replace_with_mask(cache_idx, cache_idx.is_null(), new_cache_idx)
            )
        )

    def sentence_ends(self, encoded: pa.ListArray) -> np.ndarray:
        """Return the positions, in the flattened ids of ``encoded``, of the tokens that end a sentence or line."""
        current_ids = encoded.values[:-1]
        next_ids = encoded.values[1:]
        ends_at_punctuation = pc.and_(
            self._has_mark.take(current_ids), self._opens_word.take(next_ids)
        )
        return np.flatnonzero(
            pc.or_(self._always_ends.take(current_ids), ends_at_punctuation)
        )

    def _forget_words(self) -> None:
        self._known_words, self._known_ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        # Spark gives a task one core, so the library must not start a thread for every core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # The words are already deduplicated, so the library's own cache would only add overhead.
        self._tokenizer.model._resize_cache(0)
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)

        data, offsets = get_bytes_and_offsets(words)
        is_chunk_start = ~pretoken_start_mask(data)[offsets]
        is_chunk_start[::WORDS_PER_CALL] = True
        chunks = (
            to_binary_array(data, offsets[is_chunk_start]).cast(pa.string()).to_pylist()
        )
        ids = np.fromiter(
            chain.from_iterable(encode([chunk])[0].ids for chunk in chunks), np.uint32
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(self._n_bytes[ids]).searchsorted(offsets), ids
        )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer only applies standard byte-level pre-tokenization and BPE within each pre-token."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                [
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ],
            )
        )
        and all(map(_is_never_split, config["added_tokens"]))
    )


def _is_never_split(added_token: dict) -> bool:
    is_context_sensitive = any(
        map(added_token.get, ["lstrip", "rstrip", "single_word"])
    )
    return not is_context_sensitive and all(
        "!" <= char <= "~" and char not in PUNCTUATION_MARKS
        for char in added_token["content"]
    )
