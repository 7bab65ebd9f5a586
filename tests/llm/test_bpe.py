"""Tests that BPE encoding matches tiktoken's token ids and that decoding restores the original text."""

import base64
import random
import sys
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.errors import PythonException

from legwork.llm import bpe
from legwork.llm.queries import RANK_FILE, token_round_trip
from tests.llm.support import (
    create_documents_df,
    sample_and_edge_case_rows,
    write_corpus,
)
from tests.support import sort_rows, collect_sorted_rows

pytestmark = pytest.mark.side_by_side

BYTE_RANKS = {bytes([value]): value for value in range(256)}


def read_ranks(path):
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }


def build_tiktoken_encoder(ranks, pattern=bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_sample_and_edge_case_texts_round_trip(
    spark, small_tables, tokenizer_dir, tmp_path
):
    rows = sample_and_edge_case_rows(small_tables)
    encode = build_tiktoken_encoder(read_ranks(tokenizer_dir / RANK_FILE))
    expected = []
    for doc_id, text in rows:
        ids = np.array(encode(text or ""), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(ids).hexdigest(),
                sha256((text or "").encode()).hexdigest(),
            )
        )
    assert collect_sorted_rows(
        token_round_trip(spark, write_corpus(tmp_path, rows))
    ) == sort_rows(expected)


@pytest.mark.parametrize("rank_file", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_matches_tiktoken_on_random_whitespace_quotes_and_unicode(
    tokenizer_dir, rank_file
):
    rng = random.Random(0)
    fragments = [
        *"   \n\t\r'.,!as1",
        "\u00a0",
        "\x85",
        "\x1c",
        "\u3000",
        "é",
        "中",
        "😀",
        "²",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    encode = build_tiktoken_encoder(read_ranks(tokenizer_dir / rank_file))
    vocabulary = bpe.Vocabulary.from_rank_file(tokenizer_dir / rank_file)
    assert bpe.encode_texts(pa.array(texts), vocabulary).to_pylist() == list(
        map(encode, texts)
    )


def test_pretokenization_matches_tiktoken_for_every_character():
    # With these ranks, a regex match that continues past a letter, digit or symbol produces a merged token.
    byte_pairs = [bytes(pair) for pair in product(b"a1#", range(256))]
    ranks = BYTE_RANKS | {
        token: rank for rank, token in enumerate(byte_pairs, start=256)
    }
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    test_characters = (
        regex.findall(r"[^\p{Cn}\p{Co}]", "".join(characters)) + characters[::997]
    )
    texts = [f"a{character}1{character}#{character}" for character in test_characters]
    encoded = bpe.encode_texts(pa.array(texts), bpe.Vocabulary(ranks)).to_pylist()
    encode = build_tiktoken_encoder(ranks)
    assert [text for text, ids in zip(texts, encoded) if ids != encode(text)] == []


def test_matches_tiktoken_when_merge_enables_lower_rank_merge():
    words = [
        "".join(letters).encode()
        for length in range(2, 6)
        for letters in product("ab", repeat=length)
    ]
    for seed in range(60):
        rng = random.Random(seed)
        ranks = BYTE_RANKS | {
            token: rank for rank, token in enumerate(rng.sample(words, 25), start=256)
        }
        texts = ["".join(rng.choices("aab", k=rng.randrange(40))) for _ in range(60)]
        encoded = bpe.encode_texts(pa.array(texts), bpe.Vocabulary(ranks), pattern=".+")
        assert encoded.to_pylist() == list(
            map(build_tiktoken_encoder(ranks, ".+"), texts)
        )


def test_encoding_is_independent_of_block_size_and_handles_empty_input(spark):
    vocabulary = bpe.Vocabulary(BYTE_RANKS | {b"aa": 256, b" b": 300})
    docs_df = create_documents_df(spark, [(1, "aaaaa b"), (2, None), (3, "")])
    expected = [(1, np.array([256, 256, 97, 300], "<u4").tobytes()), (2, b""), (3, b"")]
    assert (
        collect_sorted_rows(bpe.encode(docs_df, vocabulary, block_bytes=1))
        == collect_sorted_rows(bpe.encode(docs_df, vocabulary))
        == expected
    )
    assert (
        collect_sorted_rows(
            bpe.decode(bpe.encode(docs_df.limit(0), vocabulary), vocabulary)
        )
        == []
    )


def test_decode_allows_partial_utf8_but_rejects_unknown_ids(spark):
    vocabulary = bpe.Vocabulary(BYTE_RANKS | {b"aa": 300})
    encoded_df = spark.sql(
        "SELECT * FROM VALUES (1, X'C3000000'), (2, NULL), (3, X'00010000') AS t(doc_id, ids)"
    )
    assert collect_sorted_rows(
        bpe.decode(encoded_df.filter("doc_id < 3"), vocabulary).drop("ids")
    ) == [(1, b"\xc3"), (2, b"")]
    with pytest.raises(PythonException, match="vocabulary lacks"):
        bpe.decode(encoded_df, vocabulary).collect()


def test_vocabulary_requires_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary({b"a": 0})
