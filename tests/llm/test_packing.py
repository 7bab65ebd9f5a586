"""Tests that sequence packing preserves all tokens in order, needs little padding, and picks minimum-cost splits."""

import random
import zlib
from collections import Counter
from itertools import combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from legwork.llm.packing import (
    PackingConfig,
    find_optimal_splits,
    pack_documents,
    pack_and_pad,
    sequences,
)
from legwork.llm.queries import TOKENIZER_FILE, packed_pieces
from legwork.llm.tokens import BlockTokenizer
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    plan_text,
    random_prose,
    read_stored_rows,
)
from tests.support import sort_rows, collect_sorted_rows

pytestmark = pytest.mark.side_by_side


def reference_token_ids(tokenizer_dir, texts, file_name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / file_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous from offset 0."""
    lengths = {}
    for piece in pieces:
        assert piece.offset == lengths.get(piece.sequence_id, 0)
        lengths[piece.sequence_id] = piece.offset + piece.length
    return list(lengths.values())


def test_packs_all_sample_tokens_in_order_with_little_padding(
    spark, small_tables, tokenizer_dir
):
    doc_ids, texts = zip(
        *sorted(read_stored_rows(small_tables, "documents", "doc_id", "text"))
    )
    token_ids = {
        doc_id: np.array([*tokens, 1], "<u4")
        for doc_id, tokens in zip(doc_ids, reference_token_ids(tokenizer_dir, texts))
    }
    pieces = packed_pieces(spark, small_tables).sort("sequence_id", "offset").collect()

    covered_positions = [
        (piece.doc_id, piece.start + i) for piece in pieces for i in range(piece.length)
    ]
    assert covered_positions == [
        (doc_id, i) for doc_id in doc_ids for i in range(len(token_ids[doc_id]))
    ]
    for piece in pieces:
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 2048
    assert sum(lengths) >= 0.98 * 2048 * len(lengths)


def test_multi_shard_packing_of_edge_cases_is_independent_of_partitioning(
    spark, tokenizer_dir
):
    rows = EDGE_CASE_ROWS + [(100 + i, random_prose(i, 60)) for i in range(120)]
    config = PackingConfig(max_tokens=50, end_id=70_000)
    pieces, repartitioned_pieces = (
        pack_documents(
            create_documents_df(spark, input_rows, n_partitions),
            tokenizer_dir / TOKENIZER_FILE,
            config,
            30_000,
            9000,
        ).collect()
        for input_rows, n_partitions in [(rows, 1), (rows[::-1], 3)]
    )
    assert (
        pieces
        == repartitioned_pieces
        == sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    )
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 2
    assert max(sequence_lengths(pieces)) <= 50

    documents = []
    for piece in pieces:
        if piece.start == 0:
            documents.append((piece.doc_id, []))
        documents[-1][1].extend(np.frombuffer(piece.ids, "<u4").tolist())
    doc_ids, texts = zip(*rows)
    expected = [
        (doc_id, [*ids, config.end_id])
        for doc_id, ids in zip(doc_ids, reference_token_ids(tokenizer_dir, texts))
    ]
    assert sort_rows(documents) == sort_rows(expected)
    assert [doc_id for doc_id, _ in documents] == [
        doc_id for doc_id, _ in sort_rows(expected)
    ]


def test_splits_prefer_document_then_sentence_boundaries(spark, tokenizer_dir):
    docs_df = create_documents_df(
        spark, [(1, "one two three"), (2, "a b c d e. f g h i j. k l")]
    )
    pieces_df = pack_documents(
        docs_df, tokenizer_dir / TOKENIZER_FILE, PackingConfig(max_tokens=9, end_id=0)
    )
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
    sequence_rows = collect_sorted_rows(sequences(pieces_df, 9, pad_id=62))
    decoded = [
        (n_tokens, tokenizer.decode(np.frombuffer(ids, "<u4")))
        for _, n_tokens, ids in sequence_rows
    ]
    assert decoded == [
        (4, "one two three!_____"),
        (6, "a b c d e.___"),
        (9, " f g h i j. k l!"),
    ]


def test_pack_and_pad_matches_pack_documents_with_one_shuffle(spark, tokenizer_dir):
    args = (
        create_documents_df(spark, EDGE_CASE_ROWS),
        tokenizer_dir / TOKENIZER_FILE,
        PackingConfig(max_tokens=50),
        30_000,
        9000,
    )
    pieces_df = pack_documents(*args).cache()
    padded_df = pack_and_pad(*args, pad_id=7)
    assert (
        plan_text(padded_df).count("Exchange")
        == plan_text(args[0]).count("Exchange") + 1
    )
    assert collect_sorted_rows(
        padded_df.drop("doc_ids", "offsets")
    ) == collect_sorted_rows(sequences(pieces_df, 50, pad_id=7))
    exploded_df = padded_df.selectExpr(
        "sequence_id", "inline(arrays_zip(doc_ids, offsets))"
    )
    assert collect_sorted_rows(exploded_df) == collect_sorted_rows(
        pieces_df.select("sequence_id", "doc_id", "offset")
    )


def test_heavily_duplicated_row_is_packed_across_shards(spark, tokenizer_dir):
    rows = [(None, None)] * 3000 + [(i, random_prose(i, 20)) for i in range(100)]
    pieces = (
        pack_documents(
            create_documents_df(spark, rows),
            tokenizer_dir / TOKENIZER_FILE,
            shard_bytes=20_000,
        )
        .filter("start = 0")
        .collect()
    )
    assert [piece.doc_id for piece in pieces] == [doc_id for doc_id, _ in rows]
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 500


def test_empty_table_yields_no_pieces_and_null_text_yields_one(spark, tokenizer_dir):
    docs_df = create_documents_df(spark, [(5, None)])
    assert (
        collect_sorted_rows(
            pack_documents(docs_df.limit(0), tokenizer_dir / TOKENIZER_FILE)
        )
        == []
    )
    assert collect_sorted_rows(
        pack_documents(docs_df, tokenizer_dir / TOKENIZER_FILE)
    ) == [(5, 0, 1, 1, 0, 0, b"\x01\0\0\0")]


def test_optimal_splits_match_brute_force_minimum_cost():
    for seed in range(200):
        rng = random.Random(seed)
        positions = np.cumsum([0, *rng.choices(range(1, 9), k=9)]).tolist()
        penalties = {position: rng.choice([0, 3, 12]) for position in positions}

        def compute_cost(splits):
            return sum(
                12 - (end - start) + penalties[end] if end - start <= 12 else 10**6
                for start, end in pairwise(splits)
            )

        candidates = [
            [0, *inner, positions[-1]]
            for size in range(9)
            for inner in combinations(positions[1:-1], size)
        ]
        optimal_splits = find_optimal_splits(positions, list(penalties.values()), 12)
        assert optimal_splits in candidates
        assert compute_cost(optimal_splits) == min(map(compute_cost, candidates))


@pytest.mark.parametrize("file_name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_block_tokenization_matches_per_text_tokenization(tokenizer_dir, file_name):
    rng = random.Random(0)
    fragments = [
        *"   \n\t'.,!as1",
        "\u00a0",
        "\x85",
        "é",
        "中",
        "😀",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(2000)]
    tokenizer = BlockTokenizer((tokenizer_dir / file_name).read_text(encoding="utf-8"))
    blocks = [
        list(block) for _, block in groupby(texts, key=lambda text: len(text) == 0)
    ]
    encoded = [
        ids for block in blocks for ids in tokenizer.encode(pa.array(block)).to_pylist()
    ]
    assert encoded == reference_token_ids(tokenizer_dir, texts, file_name)
