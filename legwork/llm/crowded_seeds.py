"""Find shared passages among texts that contain the same hot seed, without enumerating all pairs.

The sources in each hot seed group are indexed by n-gram: unigrams, bigrams and seeds. The n-grams missing from a
source give a lower bound on a passage's edit distance. If even a source with all of a text's frequent n-grams could
not cover a new word, only sources with one of its rare n-grams can (prefix filtering; Chaudhuri, Ganti and Kaushik,
2006). These candidates are aligned earliest first, until none of the rest can cover a new word.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from legwork.llm.blocks import (
    BLOCK_BYTES,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    unpack_binary_column,
)
from legwork.llm.chaining import Match
from legwork.llm.seeded_alignment import SeededText, AlignmentParams, shared_passages
from legwork.llm.words import compute_window_hashes
from legwork.operators.joins import (
    broadcast_if_small,
    get_shuffle_partitions,
    skew_join,
)
from legwork.scratch import materialize

_DOC_KEY_COLUMNS = ["doc_id", "variant"]
_WORD_CODE_DTYPE = np.dtype(np.uint32)
_LEAST_PIECE_BYTES = BLOCK_BYTES // 128
_MOST_PIECE_BYTES = 2 * BLOCK_BYTES
# Each index entry is an n-gram hash with the source id packed into these low bits.
_SOURCE_INDEX_MASK = np.uint64((1 << 24) - 1)
_WORDS_PER_BATCH = 1 << 17
_INITIAL_BATCH_SIZE = 16


def align_hot_seed_groups(
    members: DataFrame, params: AlignmentParams, schema: StructType
) -> DataFrame:
    """Return alignments covering every uncovered word that a text repeats from an earlier source in its group.

    ``members`` has (crowd, is_source, doc_id, variant, offset, words, spans), where ``crowd`` is the group key and
    ``spans`` lists the word ranges already covered. The texts and sources of a large group are hashed into buckets,
    and each (text bucket, source bucket) pair is processed as one tile.
    """
    members = materialize(members.withColumn("n_bytes", F.length("words")))
    side_filters = {"text": ~F.col("is_source"), "source": F.col("is_source")}
    size_aggs = [
        F.sum(F.when(is_side, F.col("n_bytes"))).alias(f"{side}_bytes")
        for side, is_side in side_filters.items()
    ]
    group_sizes = materialize(members.groupBy("crowd").agg(*size_aggs).dropna())
    n_groups, n_bytes = group_sizes.agg(
        F.count("*"), F.sum(F.col("text_bytes") + F.col("source_bytes"))
    ).first()
    # Size the buckets so that the two in a tile fit within one task's even share of the data.
    bucket_bytes = min(
        max((n_bytes or 0) // get_shuffle_partitions(members) // 2, _LEAST_PIECE_BYTES),
        _MOST_PIECE_BYTES,
    )

    def assign_buckets(side: str) -> Column:
        n_buckets = F.ceil(F.col(f"{side}_bytes") / bucket_bytes)
        hash_bucket = F.array(
            F.pmod(F.xxhash64(*_DOC_KEY_COLUMNS, "offset"), n_buckets)
        )
        return F.explode(
            F.when(side_filters[side], hash_bucket).otherwise(
                F.sequence(F.lit(0), n_buckets - 1)
            )
        )

    arrow_schema = to_arrow_schema(schema)

    def process_tile(tile: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in _align_tile(tile, params)],
            arrow_schema,
        )

    tiles = skew_join(members, broadcast_if_small(group_sizes, n_groups), "crowd")
    tiles = tiles.withColumn("text_piece", assign_buckets("text")).withColumn(
        "source_piece", assign_buckets("source")
    )
    tiles = tiles.drop("n_bytes", "text_bytes", "source_bytes")
    tile_keys = ["crowd", "text_piece", "source_piece"]
    return (
        tiles.repartition(get_shuffle_partitions(tiles), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(process_tile, schema)
    )


def uncovered_word_mask(texts: pa.RecordBatch, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words in ``texts`` not covered by ``spans``. Each text starts at ``offset`` in its document."""
    spans = texts["spans"].flatten()
    row_indices = pc.list_parent_indices(texts["spans"]).to_numpy()
    coverage_deltas = np.zeros(offsets[-1] + 1, np.int64)
    for name, delta in ("start_word", 1), ("end_word", -1):
        relative_pos = (
            spans.field(name).to_numpy() - texts["offset"].to_numpy()[row_indices]
        )
        np.add.at(
            coverage_deltas,
            np.clip(
                offsets[row_indices] + relative_pos,
                offsets[row_indices],
                offsets[row_indices + 1],
            ),
            delta,
        )
    return coverage_deltas.cumsum()[:-1] == 0


class _SourceIndex:
    """Inverted index from n-grams to the sources in a tile. Source ids are assigned in document order."""

    def __init__(self, rows: pa.Table, params: AlignmentParams):
        rows = rows.sort_by(
            [(name, "ascending") for name in [*_DOC_KEY_COLUMNS, "offset"]]
        )
        self.documents = np.rec.fromarrays(
            [rows[name].to_numpy() for name in _DOC_KEY_COLUMNS]
        )
        self.offsets = rows["offset"].to_numpy()
        self.seeded = lru_cache(1024)(
            lambda source_id: SeededText(
                rows["words"][source_id].as_py(), params.seed_words
            )
        )
        codes, offsets = unpack_binary_column(rows["words"], _WORD_CODE_DTYPE)
        entries = _hash_ngrams(codes, params)
        entries |= np.repeat(np.arange(len(rows), dtype=np.uint64), np.diff(offsets))
        entries = entries.ravel()
        entries.sort()
        self.entries = entries[run_start_mask(entries)]

    def places(
        self, ngrams: np.ndarray, min_source_ids: np.ndarray | int
    ) -> np.ndarray:
        """Return the start position of each n-gram's entries with a source id of at least ``min_source_ids``."""
        return self.entries.searchsorted(ngrams | np.asarray(min_source_ids, np.uint64))

    def numbers(self, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct source ids in the entry ranges given by ``starts`` and ``counts``."""
        source_ids = np.sort(
            self.entries[concat_ranges(starts, counts)] & _SOURCE_INDEX_MASK
        )
        return source_ids[run_start_mask(source_ids)]

    def hold(self, ngrams: np.ndarray, source_ids: np.ndarray) -> np.ndarray:
        """Return a boolean matrix indicating whether each source (row) contains each n-gram (column)."""
        lookup_keys = ngrams[:, None] | source_ids
        return (
            self.entries.take(self.entries.searchsorted(lookup_keys), mode="clip")
            == lookup_keys
        ).T


def _hash_ngrams(codes: np.ndarray, params: AlignmentParams) -> np.ndarray:
    """Hash the unigram, bigram and seed at each position.

    Hash collisions and n-grams that cross a text boundary only cause false positives in the filter.
    """
    ngrams = np.zeros((3, len(codes)), np.uint64)
    for row, length in zip(ngrams, (1, 2, params.seed_words)):
        hashes = compute_window_hashes(codes, length)
        row[: len(hashes)] = hashes & ~_SOURCE_INDEX_MASK
    return ngrams


def _align_tile(tile: pa.Table, params: AlignmentParams) -> Iterator[tuple]:
    index = _SourceIndex(tile.filter(tile["is_source"]), params)
    for texts in tile.filter(pc.invert(tile["is_source"])).to_batches(
        max_chunksize=256
    ):
        codes, offsets = unpack_binary_column(texts["words"], _WORD_CODE_DTYPE)
        doc_keys = np.rec.fromarrays(
            [texts[name].to_numpy() for name in _DOC_KEY_COLUMNS]
        )
        n_earlier = index.documents.searchsorted(doc_keys)
        if not n_earlier.any():
            continue
        ngrams = _hash_ngrams(codes, params)
        is_uncovered = uncovered_word_mask(texts, offsets)
        # Prefilter: most texts would gain no coverage even from the union of all earlier sources' n-grams.
        first_source_ids = (
            index.entries.take(index.places(ngrams, 0), mode="clip") ^ ngrams
        )
        has_ngram = first_source_ids < np.repeat(
            n_earlier.astype(np.uint64), np.diff(offsets)
        )
        for row in np.flatnonzero(
            _may_cover_words(has_ngram, is_uncovered, offsets, params)
        ):
            span = slice(offsets[row], offsets[row + 1])
            offset = texts["offset"][row].as_py()
            for source_id, match in _find_covering_passages(
                codes[span],
                ngrams[:, span],
                is_uncovered[span],
                index,
                n_earlier[row],
                params,
            ):
                doc_pair = *doc_keys[row].item(), *index.documents[source_id].item()
                source_span = (
                    int(index.offsets[source_id]) + pos
                    for pos in (match.source_start, match.source_end)
                )
                yield *doc_pair, offset + match.start, offset + match.end, *source_span, match.n_edits


def _find_covering_passages(
    codes: np.ndarray,
    ngrams: np.ndarray,
    is_uncovered: np.ndarray,
    index: _SourceIndex,
    n_earlier: int,
    params: AlignmentParams,
) -> Iterator[tuple[int, Match]]:
    """Yield (source id, match) for each passage that covers at least one previously uncovered word of the text."""
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    text, is_uncovered = (
        SeededText(codes.tobytes(), params.seed_words),
        is_uncovered.copy(),
    )

    def may_add_coverage(membership: np.ndarray) -> np.ndarray:
        has_ngram = [
            membership.take(ngram_ids, axis=1).ravel()
            for ngram_ids in inverse.reshape(ngrams.shape)
        ]
        return _may_cover_words(
            has_ngram,
            np.tile(is_uncovered, len(membership)),
            len(codes) * np.arange(len(membership) + 1),
            params,
        )

    n_scanned = 0
    batch_size = _INITIAL_BATCH_SIZE
    stops = index.places(unique_ngrams, n_earlier)
    while n_scanned < n_earlier:
        starts = index.places(unique_ngrams, n_scanned)
        counts = stops - starts
        # No n-gram count exceeds the last cutoff, so at some cutoff the frequent n-grams alone cannot add coverage.
        cutoffs = (1 << np.arange(int(counts.max()).bit_length() + 1)) - 1
        is_rare = (
            counts <= cutoffs[may_add_coverage(counts > cutoffs[:, None]).argmin()]
        )
        source_ids = index.numbers(starts[is_rare], counts[is_rare])
        batch_size = min(4 * batch_size, _WORDS_PER_BATCH // len(codes) + 1)
        n_scanned = (
            int(source_ids[batch_size]) if len(source_ids) > batch_size else n_earlier
        )
        source_ids = source_ids[:batch_size]
        membership = index.hold(unique_ngrams, source_ids)
        candidates = np.flatnonzero(may_add_coverage(membership))
        while len(candidates):
            source_id = int(source_ids[candidates[0]])
            candidates = candidates[1:]
            matches = shared_passages(text, index.seeded(source_id), params)
            if covering_matches := [
                match
                for match in matches
                if is_uncovered[match.start : match.end].any()
            ]:
                for match in covering_matches:
                    is_uncovered[match.start : match.end] = False
                    yield source_id, match
                candidates = candidates[may_add_coverage(membership[candidates])]


def _may_cover_words(
    has_ngram: np.ndarray,
    is_uncovered: np.ndarray,
    offsets: np.ndarray,
    params: AlignmentParams,
) -> np.ndarray:
    """Return, per text, whether a source with only the n-grams flagged in ``has_ngram`` could cover an uncovered word."""
    has_word, has_bigram, has_seed = has_ngram
    may_cover = np.zeros(len(offsets) - 1, bool)
    seed_starts = np.flatnonzero(has_seed[: len(has_seed) - params.seed_words + 1])
    if not len(seed_starts) or not is_uncovered.any():
        return may_cover
    # A missing word costs one edit. An edit breaks at most two bigrams among the other words, so each costs half.
    half_edits = 2 * (~has_word).view(np.int8)
    half_edits[:-1] += has_word[:-1] & has_word[1:] & ~has_bigram[:-1]
    half_edits = lengths_to_offsets(half_edits)
    width, max_edits = params.densest_edits
    exceeds_max_edits = (
        half_edits[width - 1 :] - half_edits[: max(len(half_edits) - width + 1, 0)]
        > 2 * max_edits
    )
    invalid_windows, uncovered_words = (
        np.append(np.flatnonzero(mask), len(is_uncovered))
        for mask in (exceeds_max_edits, is_uncovered)
    )

    seed_ends, text_ids = (
        seed_starts + params.seed_words - 1,
        offsets.searchsorted(seed_starts, "right") - 1,
    )
    low = seed_ends.searchsorted(
        np.maximum(
            seed_starts + params.min_words - 1,
            uncovered_words[uncovered_words.searchsorted(seed_starts)],
        )
    )
    high = seed_ends.searchsorted(
        np.minimum(
            offsets[text_ids + 1],
            invalid_windows[invalid_windows.searchsorted(seed_starts)] + width - 1,
        )
    )
    seed_starts, text_ids, low, high = [
        values[low < high] for values in (seed_starts, text_ids, low, high)
    ]
    if len(seed_starts):
        # Starts with too many candidate ends are accepted unchecked, which keeps the cost linear in the word count.
        capped_high = np.minimum(high, low + params.short_words)
        scores = np.append(
            seed_ends + 1 - params.edit_cost / 2 * half_edits[seed_ends], 0
        )
        best_scores = np.maximum.reduceat(
            scores, np.stack([low, capped_high], axis=1).ravel()
        )[::2]
        # The 0.01 tolerance allows for floating-point rounding.
        may_cover[
            text_ids[
                (
                    best_scores + 0.01
                    >= seed_starts - params.edit_cost / 2 * half_edits[seed_starts]
                )
                | (capped_high < high)
            ]
        ] = True
    return may_cover
