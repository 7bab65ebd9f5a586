"""Byte-level BPE tokenization, with merges vectorized over each block of the corpus.

Each task deduplicates the words in its block, concatenates them and indexes every position by the
merge rank of its token pair. It then applies the merges in rank order, each at all of its positions
at once, and reindexes only the neighbouring pairs. There is no shuffle: joining every word occurrence
to a corpus-wide dictionary would cost far more than encoding each word once per block.

Token ids are stored as binary, four little-endian bytes each: ``numpy.frombuffer(ids, ID_TYPE)``.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from legwork.llm.blocks import (
    MEGABYTE,
    to_binary_array,
    get_bytes_and_offsets,
    map_blocks,
    lengths_to_offsets,
    run_start_mask,
)
from legwork.llm.corpus import select_id_and_text
from legwork.llm.words import Words, split_at_pretoken_boundaries, as_single_words

# Pre-tokenization pattern for the public 50k rank files. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_TYPE = np.dtype("<u4")
_NONE = -1
_UNASSIGNED_CHAR = "\uffff"


class Vocabulary:
    """A BPE vocabulary: tokens indexed by rank, and a merge table of all pairs that concatenate to a token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if missing := [value for value in range(256) if bytes([value]) not in ranks]:
            raise ValueError(
                f"a byte-level vocabulary needs a token for every byte, but lacks {missing}"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self.byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )

        merges = sorted(
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._merged = np.append(merged, _NONE).astype(np.int32)
        # Flag tokens that are an input to a merge of lower rank than their own.
        self.leads_back = np.zeros(len(self.tokens), bool)
        self.leads_back[
            np.concatenate([left[merged < left], right[merged < right]])
        ] = True

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "Vocabulary":
        """Load a vocabulary from a file where each line holds a base64-encoded token, a space and its rank."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair cannot be merged."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(self._pairs[indices] == pair_keys, self._merged[indices], _NONE)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = 8 * MEGABYTE,
) -> DataFrame:
    """Tokenize ``docs`` into (doc_id, ids) rows, encoding each ``pattern`` match separately without special tokens.

    Null and empty texts produce no tokens. Null doc_ids and duplicate rows are preserved, and other
    columns are ignored. ``block_bytes`` sets the batch size and does not affect the result.
    """

    def encode_block(block: pa.RecordBatch) -> list:
        ids = encode_texts(block["text"], vocabulary, pattern)
        return [
            block["doc_id"],
            to_binary_array(ids.values.to_numpy(), ids.offsets.to_numpy()),
        ]

    return map_blocks(
        select_id_and_text(docs), encode_block, "doc_id long, ids binary", block_bytes
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode (doc_id, ids) rows into (doc_id, ids, decoded).

    ``decoded`` is binary because a token sequence may end mid-character. Null ``ids`` are treated
    as empty. An out-of-vocabulary id fails the job.
    """
    tokens = vocabulary.tokens
    df = encoded_df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("ids", F.lit(b"")).alias("ids"),
    )
    schema = "doc_id long, ids binary, decoded binary"
    return map_blocks(
        df, lambda block: [*block.columns, _decode_ids(block["ids"], tokens)], schema
    )


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> pa.ListArray:
    """Return the token ids for each text in a block."""
    parts = (
        split_at_pretoken_boundaries(texts)
        if pattern == SPLIT_PATTERN
        else as_single_words(texts)
    )
    matches = pa.array(
        _find_matches(parts.distinct.to_pylist(), pattern), pa.list_(pa.string())
    )
    words = Words.of(matches.values, matches.offsets.to_numpy())
    return parts.replace(words.replace(_BpeMerger(words.distinct, vocabulary).run()))


def _find_matches(parts: Sequence[str], pattern: str) -> Iterator[list[str]]:
    """Find the ``pattern`` matches in each part, consistent with the tokenizer libraries' Unicode tables.

    Those tables lag behind the ones in ``regex``, so the libraries treat newer characters as neither
    letters nor numbers. Such characters are replaced with a Unicode noncharacter during matching.
    """
    splitter = regex.compile(pattern)
    unassigned_chars = normalizers.Replace(Regex(r"\P{Cn}+"), "").normalize_str(
        "".join(set("".join(parts)))
    )
    if not unassigned_chars:
        return map(splitter.findall, parts)
    replacements = dict.fromkeys(map(ord, unassigned_chars), _UNASSIGNED_CHAR)
    return (
        [
            part[slice(*match.span())]
            for match in splitter.finditer(part.translate(replacements))
        ]
        for part in parts
    )


def _decode_ids(packed_ids: pa.Array, tokens: pa.Array) -> pa.Array:
    data, offsets = get_bytes_and_offsets(packed_ids)
    ids = data.view(ID_TYPE)
    if (
        ids.max(initial=0) >= len(tokens)
        or (token_bytes := tokens.take(ids)).null_count
    ):
        raise ValueError("the ids hold a token that the vocabulary lacks")
    text, token_offsets = get_bytes_and_offsets(token_bytes)
    return to_binary_array(text, token_offsets[offsets // ID_TYPE.itemsize])


class _BpeMerger:
    """Applies BPE merges to a single doubly linked list of tokens, with a sentinel before and after each word."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = get_bytes_and_offsets(words)
        word_token_ids = (
            pc.index_in(words.cast(pa.binary()), vocabulary.tokens)
            .fill_null(_NONE)
            .to_numpy()
        )
        # A word already in the vocabulary needs no merges: store its token id at its first position.
        is_token = word_token_ids != _NONE
        tokens = np.where(
            np.repeat(is_token, np.diff(offsets)), _NONE, vocabulary.byte_ids[data]
        )
        tokens[offsets[:-1][is_token]] = word_token_ids[is_token]

        self.vocabulary = vocabulary
        self.borders = offsets + np.arange(len(offsets))
        self.token = np.insert(tokens, offsets, _NONE)
        self.before = np.arange(-1, len(self.token) - 1, dtype=np.int32)
        self.after = self.before + 2
        self.merge_at = np.full_like(self.token, _NONE)
        self.positions: dict[int, list[np.ndarray]] = {}
        self.ranks: list[int] = []

    def run(self) -> pa.ListArray:
        """Apply all merges, lowest rank first, and return the token ids for each word."""
        self._index(np.flatnonzero(self.token != _NONE).astype(np.int32))
        while self.ranks:
            rank = heapq.heappop(self.ranks)
            candidates = np.concatenate(self.positions.pop(rank))
            valid_positions = np.sort(candidates[self.merge_at[candidates] == rank])
            if len(valid_positions):
                self._merge(rank, valid_positions[run_start_mask(valid_positions)])
        has_token = self.token != _NONE
        return pa.ListArray.from_arrays(
            lengths_to_offsets(has_token)[self.borders],
            self.token[has_token].astype(ID_TYPE),
        )

    def _index(self, positions: np.ndarray) -> None:
        """Index each position by the merge rank of the pair starting there. Its earlier entries become stale."""
        ranks = self.merge_at[positions] = self.vocabulary.merged(
            self.token[positions], self.token[self.after[positions]]
        )
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(run_start_mask(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank in self.positions:
                self.positions[rank].append(positions[start:end])
            elif rank != _NONE:
                self.positions[rank] = [positions[start:end]]
                heapq.heappush(self.ranks, rank)

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        left = self._due(rank, positions) if len(positions) > 1 else positions
        right = self.after[left]
        self.token[left] = rank
        self.token[right] = self.merge_at[right] = _NONE
        self.after[left] = self.after[right]
        self.before[self.after[left]] = left
        self._index(
            np.concatenate(
                [self.before[left], positions[self.token[positions] != _NONE]]
            )
        )

    def _due(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Return the positions that sequential BPE (lowest rank first, then leftmost) would merge next."""
        overlaps = self.after[positions[:-1]] == positions[1:]
        if overlaps.any():
            indices = np.arange(len(positions))
            run_start = np.maximum.accumulate(
                np.where(np.append(False, overlaps), 0, indices)
            )
            positions = positions[(indices - run_start) % 2 == 0]
        if not self.vocabulary.leads_back[rank]:
            return positions

        # If the new token enables a lower-rank merge, defer the rest of the word so that merge runs first.
        next_pos = self.after[self.after[positions]]
        new_ids = np.full(len(positions), rank)
        left_ids = np.where(
            np.append(False, next_pos[:-1] == positions[1:]),
            rank,
            self.token[self.before[positions]],
        )
        new_ranks = np.stack(
            [
                self.vocabulary.merged(left_ids, new_ids),
                self.vocabulary.merged(new_ids, self.token[next_pos]),
            ]
        )
        blocking_pos = np.where(
            ((new_ranks != _NONE) & (new_ranks < rank)).any(axis=0), positions, _NONE
        )
        last_blocking_pos = np.maximum.accumulate(np.append(_NONE, blocking_pos[:-1]))
        return positions[
            last_blocking_pos < self.borders[self.borders.searchsorted(positions) - 1]
        ]
