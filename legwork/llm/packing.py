"""Pack documents into token sequences of bounded length, preserving document order.

The corpus is range-sorted by doc_id and split into chunks of a few thousand sequences. Within each
chunk, dynamic programming selects the split points that minimize padding plus penalties for splitting
a document. Chunks are packed independently, at the cost of one partially filled sequence per chunk.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.llm.blocks import (
    BLOCK_BYTES,
    MEGABYTE,
    to_binary_array,
    rebatch_by_size,
    map_partitions,
    lengths_to_offsets,
)
from legwork.llm.bpe import ID_TYPE
from legwork.llm.corpus import select_id_and_text, text_key
from legwork.llm.shards import sort_into_shards
from legwork.llm.tokens import BlockTokenizer
from legwork.scratch import materialize

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
SEQUENCE_SCHEMA = "sequence_id long, n_tokens long, ids binary, doc_ids array<long>, offsets array<long>"
SEQUENCES_PER_SHARD = 1 << 32
SHARD_BYTES = 48 * MEGABYTE
STRETCH_BYTES = 16 * MEGABYTE


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and split penalties, measured in padding tokens. Splits between documents have no penalty."""

    max_tokens: int = 2048
    end_id: int = 1
    sentence_penalty: int = 16
    # Sentences longer than this many tokens may also be split at this interval, so that any text fits.
    long_sentence: int = 64
    mid_sentence_penalty: int = 96

    def __post_init__(self):
        if self.max_tokens < 1 or self.long_sentence < 1:
            raise ValueError("max_tokens and long_sentence must be positive")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    config: PackingConfig = PackingConfig(),
    shard_bytes: int = SHARD_BYTES,
    chunk_bytes: int = STRETCH_BYTES,
) -> DataFrame:
    """Pack documents into sequences and return one ``PIECE_SCHEMA`` row per document piece.

    Each document is encoded as its token ids followed by ``config.end_id``, ``doc_tokens`` in total. A piece
    stores ``length`` tokens from ``start`` as binary ``ids`` (see ``bpe``) and begins at ``offset`` in its
    sequence. Sorting by (sequence_id, offset) reconstructs all documents in doc_id order. Sequence ids are
    increasing but not consecutive.

    Null or empty text is encoded as just the end id. Rows with a null id come first, duplicate rows are all
    packed, and other columns are ignored. The result is independent of how ``docs`` is partitioned.
    """
    return _pack_with_schema(
        _PackedChunk.pieces,
        PIECE_SCHEMA,
        docs,
        tokenizer_file,
        config,
        shard_bytes,
        chunk_bytes,
    )


def pack_and_pad(
    docs: DataFrame,
    tokenizer_file: str | Path,
    config: PackingConfig = PackingConfig(),
    shard_bytes: int = SHARD_BYTES,
    chunk_bytes: int = STRETCH_BYTES,
    pad_id: int = 0,
) -> DataFrame:
    """Pack like ``pack_documents``, but return one ``SEQUENCE_SCHEMA`` row per sequence without shuffling token ids.

    ``ids`` contains ``n_tokens`` ids, padded with ``pad_id`` to ``config.max_tokens``. Piece i of a sequence comes
    from ``doc_ids[i]`` and begins at ``offsets[i]``, so that a trainer can mask attention between documents.
    """

    def to_padded_sequences(chunk: _PackedChunk) -> list:
        return chunk.sequences(config.max_tokens, pad_id)

    return _pack_with_schema(
        to_padded_sequences,
        SEQUENCE_SCHEMA,
        docs,
        tokenizer_file,
        config,
        shard_bytes,
        chunk_bytes,
    )


def sequences(
    pieces: DataFrame, max_tokens: int = PackingConfig.max_tokens, pad_id: int = 0
) -> DataFrame:
    """Concatenate each sequence's pieces and pad to ``max_tokens``, returning (sequence_id, n_tokens, ids)."""
    sorted_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    concatenated = F.aggregate(
        sorted_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        max_tokens * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), padded.alias("ids")
    )


def find_candidate_splits(
    doc_bounds: np.ndarray, sentence_ends: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, ...]:
    """Return the sorted candidate split positions, from 0 to the end of the token stream, and their penalties."""
    boundaries = np.sort(np.concatenate([doc_bounds, sentence_ends]))
    stride = min(config.long_sentence, config.max_tokens)
    n_inner_splits = np.maximum(np.diff(boundaries) - 1, 0) // stride
    split_numbers = (
        np.arange(n_inner_splits.sum())
        - np.repeat(lengths_to_offsets(n_inner_splits)[:-1], n_inner_splits)
        + 1
    )
    splits_by_type = [
        doc_bounds,
        sentence_ends,
        np.repeat(boundaries[:-1], n_inner_splits) + split_numbers * stride,
    ]
    penalties = np.repeat(
        [0, config.sentence_penalty, config.mid_sentence_penalty],
        list(map(len, splits_by_type)),
    )
    positions, first_indices = np.unique(
        np.concatenate(splits_by_type), return_index=True
    )
    return positions, penalties[first_indices]


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], max_tokens: int
) -> list[int]:
    """Return the subset of ``positions``, including both endpoints, that minimizes padding plus penalties.

    A sequence from position i to position j costs ``max_tokens - (positions[j] - positions[i]) + penalties[j]``.
    The best predecessor of j is therefore the i within ``max_tokens`` that minimizes ``cost[i] + positions[i]``,
    which a monotonic queue provides in constant time. Ties are broken in favor of the later split.
    """
    predecessors = [0] * len(positions)
    candidates = deque([(positions[0], positions[0], 0)])
    for idx in range(1, len(positions)):
        position = positions[idx]
        while position - candidates[0][1] > max_tokens:
            candidates.popleft()
        window_min, _, predecessors[idx] = candidates[0]
        cost_plus_position = window_min + max_tokens + penalties[idx]
        while candidates and candidates[-1][0] >= cost_plus_position:
            candidates.pop()
        candidates.append((cost_plus_position, position, idx))

    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[idx] for idx in reversed(path)]


@dataclass(frozen=True)
class _PackedChunk:
    """A chunk's token ids, with the offsets of its document and sequence boundaries."""

    doc_ids: pa.Array
    ids: np.ndarray
    doc_bounds: np.ndarray
    cuts: np.ndarray
    first_sequence_id: int

    def pieces(self) -> list:
        """Return the ``PIECE_SCHEMA`` columns."""
        bounds = np.union1d(self.doc_bounds, self.cuts)
        starts = bounds[:-1]
        doc_idx = self.doc_bounds.searchsorted(starts, "right") - 1
        sequence_idx = self.cuts.searchsorted(starts, "right") - 1
        return [
            self.doc_ids.take(doc_idx),
            starts - self.doc_bounds[doc_idx],
            np.diff(bounds),
            np.diff(self.doc_bounds)[doc_idx],
            self.first_sequence_id + sequence_idx,
            starts - self.cuts[sequence_idx],
            to_binary_array(self.ids, bounds),
        ]

    def sequences(self, max_tokens: int, pad_id: int) -> list:
        """Return the ``SEQUENCE_SCHEMA`` columns."""
        n_tokens = np.diff(self.cuts)
        padded = np.full((len(n_tokens), max_tokens), pad_id, ID_TYPE)
        padded[np.arange(max_tokens) < n_tokens[:, None]] = self.ids
        doc_ids, *_, offsets, _ = self.pieces()
        list_offsets = np.append(np.flatnonzero(offsets == 0), len(offsets))
        return [
            self.first_sequence_id + np.arange(len(n_tokens)),
            n_tokens,
            to_binary_array(padded.ravel(), np.arange(len(self.cuts)) * max_tokens),
            pa.ListArray.from_arrays(list_offsets, doc_ids),
            pa.ListArray.from_arrays(list_offsets, offsets),
        ]


def _pack_with_schema(
    to_columns: Callable[[_PackedChunk], list],
    schema: str,
    docs: DataFrame,
    tokenizer_file: str | Path,
    config: PackingConfig,
    shard_bytes: int,
    chunk_bytes: int,
) -> DataFrame:
    tokenizer = BlockTokenizer(Path(tokenizer_file).read_text(encoding="utf-8"))

    def pack_shard(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        n_sequences = 0
        for chunk in chunks:
            ids, doc_bounds, sentence_ends = _build_token_stream(
                chunk, tokenizer, config.end_id
            )
            positions, penalties = find_candidate_splits(
                doc_bounds, sentence_ends, config
            )
            splits = np.array(
                find_optimal_splits(
                    positions.tolist(), penalties.tolist(), config.max_tokens
                )
            )
            first_id = chunk["shard"][0].as_py() * SEQUENCES_PER_SHARD + n_sequences
            n_sequences += len(splits) - 1
            yield to_columns(
                _PackedChunk(chunk["doc_id"], ids, doc_bounds, splits, first_id)
            )

    sort_keys = ["doc_id", "text_key"]
    keyed_docs = select_id_and_text(docs).withColumn("text_key", text_key())
    sizes = materialize(
        keyed_docs.select(*sort_keys, F.octet_length("text").alias("n_bytes"))
    )
    return map_partitions(
        sort_into_shards(keyed_docs, sizes, sort_keys, shard_bytes),
        pack_shard,
        schema,
        chunk_bytes,
    )


def _build_token_stream(
    chunk: pa.RecordBatch, tokenizer: BlockTokenizer, end_id: int
) -> tuple[np.ndarray, ...]:
    """Return the token ids with ``end_id`` after each document, the document bounds and the sentence end offsets."""
    id_arrays = []
    doc_lengths = []
    sentence_ends = []
    block_offset = 0
    for block in rebatch_by_size([chunk], BLOCK_BYTES):
        encoded = tokenizer.encode(block["text"])
        offsets = encoded.offsets.to_numpy()
        last_tokens = tokenizer.sentence_ends(encoded)
        id_arrays.append(np.insert(encoded.values.to_numpy(), offsets[1:], end_id))
        doc_lengths.append(np.diff(offsets) + 1)
        sentence_ends.append(
            block_offset + last_tokens + offsets.searchsorted(last_tokens, "right")
        )
        block_offset += len(id_arrays[-1])
        pa.default_memory_pool().release_unused()
    return (
        np.concatenate(id_arrays, dtype=ID_TYPE),
        lengths_to_offsets(np.concatenate(doc_lengths)),
        np.concatenate(sentence_ends),
    )
