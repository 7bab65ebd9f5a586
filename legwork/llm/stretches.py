"""Find the shared passages that long, subsampled seeds miss, using every short seed of every text.

1. Compute each seed's document frequency. Seeds are shuffled as packed arrays, one row per block and bucket.
2. Find candidate regions, where shared seeds are dense enough for a passage. Every passage lies within one region.
3. Each word of a passage is enclosed by two seeds that are ``AlignmentParams.reach`` apart. Join only on the rarer
   one, and only around words not yet covered, so a common line alone generates no candidate pairs.
4. Fully align the candidate region pairs that share enough bigrams; see ``seeded_alignment``.
5. For hot seeds (those with many postings), use an index lookup instead of generating pairs; see ``crowded_seeds``.
"""

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwork.llm.blocks import (
    BLOCK_BYTES,
    to_binary_array,
    rows_to_columns,
    get_bytes_and_offsets,
    map_blocks,
    lengths_to_offsets,
    concat_ranges,
    iter_rows,
    run_start_mask,
    unpack_binary_column,
)
from legwork.llm.crowded_seeds import align_hot_seed_groups, uncovered_word_mask
from legwork.llm.seeded_alignment import SeededText, AlignmentParams, shared_passages
from legwork.llm.words import compute_window_hashes
from legwork.operators.joins import (
    broadcast_if_small,
    get_shuffle_partitions,
    skew_join,
)
from legwork.scratch import materialize, materialize_and_clean_up
from legwork.session import BROADCAST_ROWS

_DOC = ["doc_id", "variant"]
_SOURCE = ["source_doc_id", "source_variant"]
_WORD_CODE_DTYPE = np.dtype(np.uint32)
# ``counts`` holds each seed's document frequency, negated where no earlier document contains the seed.
_SEED_TOTALS_SCHEMA = "block long, bucket long, counts binary"
_REGION_SCHEMA = "doc_id long, variant long, offset long, words binary, counts binary"
# ``before`` and ``after`` are bitsets of the hashed frequencies of a seed's possible partners on each side.
_SEED_SCHEMA = "seed long, doc_id long, variant long, offset long, start int, end int, before long, after long"
_STRETCH = [*_DOC, "offset"]
_SOURCE_STRETCH = [*_SOURCE, "source_offset"]
_EXCERPT_KEY_COLUMNS = [*_STRETCH, "start", "end"]
_SLOTS_PER_WORD = 16
_MAX_BITMAP_WORDS = 1 << 21
# Seeds with up to this many postings are joined directly with their probes. The same words are covered either way.
_HOT_SEED_THRESHOLD = 8


def with_remaining_passages(
    alignments: DataFrame, words: DataFrame, params: AlignmentParams
) -> DataFrame:
    """Extend the materialized ``alignments`` to cover the words of all remaining passages in ``words``."""
    regions = materialize_and_clean_up(lambda: _find_candidate_regions(words, params))
    probes = _build_probes(regions, alignments, params)
    postings = _build_postings(regions, probes, params)
    # Aligning with each seed's earliest posting covers large duplicate clusters without an all-pairs comparison.
    first = F.min(F.struct(*_SOURCE_STRETCH, "source_before", "source_after")).alias(
        "first"
    )
    first_postings = postings.groupBy("seed").agg(first).select("seed", "first.*")
    alignments = _append_alignments(
        alignments, skew_join(probes, first_postings, "seed"), regions, params
    )

    probes = _build_probes(regions, alignments, params)
    postings = _prune_postings(postings, probes)
    hot_seeds = _group_hot_seeds(postings)
    rare_postings = skew_join(postings, hot_seeds, "seed", "left_anti")
    alignments = _append_alignments(
        alignments, skew_join(probes, rare_postings, "seed"), regions, params
    )
    members = _collect_group_members(hot_seeds, probes, postings, regions, alignments)
    return alignments.union(
        materialize_and_clean_up(
            lambda: align_hot_seed_groups(members, params, alignments.schema)
        )
    )


def filter_candidate_pairs(
    block: pa.RecordBatch, params: AlignmentParams
) -> pa.RecordBatch:
    """Keep the rows whose ``words`` and ``source_words`` share enough bigrams for a passage."""
    return block.filter(_may_share(block, params))


def _find_candidate_regions(words: DataFrame, params: AlignmentParams) -> DataFrame:
    """Return the candidate regions of all texts as ``_REGION_SCHEMA`` rows."""
    sizes = materialize(words.select(*_DOC, F.length("words").alias("n_bytes")))
    n_buckets = (sizes.agg(F.sum("n_bytes")).first()[0] or 0) // BLOCK_BYTES + 1
    blocks = _assign_block_ids(words, sizes).groupBy("block")

    block_counts = blocks.applyInArrow(
        lambda texts: _count_block_seeds(texts, params, n_buckets),
        f"{_SEED_TOTALS_SCHEMA}, seeds binary",
    )
    totals = materialize(
        block_counts.groupBy("bucket").applyInArrow(
            _aggregate_seed_counts, _SEED_TOTALS_SCHEMA
        )
    )
    cogrouped = blocks.cogroup(totals.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda texts, block_totals: _extract_block_regions(
            texts, block_totals, params, n_buckets
        ),
        _REGION_SCHEMA,
    )


def _assign_block_ids(words: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add a ``block`` id that follows document order, by binary search over the first key of each block."""
    partitioned = sizes.repartitionByRange(
        get_shuffle_partitions(sizes), *_DOC
    ).withColumn("part", F.spark_partition_id())
    cumulative_bytes = F.sum("n_bytes").over(Window.partitionBy("part").orderBy(*_DOC))
    blocks = partitioned.withColumn(
        "within", F.floor(cumulative_bytes / BLOCK_BYTES)
    ).groupBy("part", "within")
    first_keys = np.sort(
        _document_keys(
            blocks.agg(F.min(F.struct(*_DOC)).alias("first"))
            .select("first.*")
            .toArrow()
        )
    )

    def add_block_id(texts: pa.RecordBatch) -> list:
        return [*texts.columns, first_keys.searchsorted(_document_keys(texts), "right")]

    return map_blocks(words, add_block_id, f"{words.schema.toDDL()}, block long")


def _document_keys(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.rec.fromarrays([rows[name].to_numpy() for name in _DOC])


def _count_block_seeds(
    texts: pa.Table, params: AlignmentParams, n_buckets: int
) -> pa.Table:
    """Return one row per bucket with the block's sorted distinct seeds and their document frequencies in the block."""
    _, text_idx, keys = _compute_seed_keys(
        *unpack_binary_column(texts["words"], _WORD_CODE_DTYPE), params, n_buckets
    )
    keys, key_idx = np.unique(keys, return_inverse=True)
    seed_text_pairs = np.sort(key_idx * len(texts) + text_idx)
    counts = np.bincount(
        seed_text_pairs[run_start_mask(seed_text_pairs)] // len(texts)
    ).astype(np.int32)
    bucket_offsets = np.append(np.flatnonzero(run_start_mask(keys >> 32)), len(keys))
    key_columns = {
        "block": np.full(len(bucket_offsets) - 1, texts["block"][0].as_py()),
        "bucket": keys[bucket_offsets[:-1]] >> 32,
    }
    return pa.table(
        key_columns
        | {
            "counts": to_binary_array(counts, bucket_offsets),
            "seeds": to_binary_array(keys.astype(_WORD_CODE_DTYPE), bucket_offsets),
        }
    )


def _aggregate_seed_counts(bucket: pa.Table) -> pa.Table:
    """Replace a bucket's per-block counts with global totals, negated in the first block that contains each seed."""
    bucket = bucket.sort_by("block")
    seeds, offsets = unpack_binary_column(bucket["seeds"], _WORD_CODE_DTYPE)
    _, first_idx, seed_idx = np.unique(seeds, return_index=True, return_inverse=True)
    counts = np.bincount(seed_idx, unpack_binary_column(bucket["counts"], np.int32)[0])
    counts = np.minimum(counts, np.iinfo(np.int32).max).astype(np.int32)[seed_idx]
    counts[first_idx] *= -1
    return pa.table(
        {
            "block": bucket["block"],
            "bucket": bucket["bucket"],
            "counts": to_binary_array(counts, offsets),
        }
    )


def _extract_block_regions(
    texts: pa.Table, totals: pa.Table, params: AlignmentParams, n_buckets: int
) -> pa.Table:
    """Return a block's ``_REGION_SCHEMA`` rows: regions wide enough for a passage or its possibly shorter source."""
    texts = texts.sort_by([(name, "ascending") for name in _DOC])
    codes, offsets = unpack_binary_column(texts["words"], _WORD_CODE_DTYPE)
    positions, text_idx, keys = _compute_seed_keys(codes, offsets, params, n_buckets)
    key_idx = np.unique(keys, return_inverse=True)[1]
    seed_totals = unpack_binary_column(totals.sort_by("bucket")["counts"], np.int32)[0]
    first_text = np.full(len(seed_totals), len(texts))
    np.minimum.at(first_text, key_idx, text_idx)
    counts = np.zeros(len(codes), np.int32)
    counts[positions] = np.where(
        text_idx == first_text[key_idx], seed_totals[key_idx], abs(seed_totals[key_idx])
    )

    is_shared = abs(counts[positions]) > 1
    positions, text_idx = positions[is_shared], text_idx[is_shared]
    min_span = (
        math.floor(params.min_words * (1 - 1 / params.edit_cost)) - params.seed_words
    )
    first, last = _find_dense_runs(
        positions, text_idx, params, min_span, params.in_source(params.max_step)[1]
    )
    starts = positions[first]
    lengths = positions[last] + params.seed_words - positions[first]
    word_idx = concat_ranges(starts, lengths)
    region_offsets = lengths_to_offsets(lengths)
    key_columns = {name: texts[name].take(text_idx[first]) for name in _DOC} | {
        "offset": starts - offsets[text_idx[first]]
    }
    return pa.table(
        key_columns
        | {
            "words": to_binary_array(codes[word_idx], region_offsets),
            "counts": to_binary_array(counts[word_idx], region_offsets),
        }
    )


def _compute_seed_keys(
    codes: np.ndarray, offsets: np.ndarray, params: AlignmentParams, n_buckets: int
) -> tuple[np.ndarray, ...]:
    """Return the position, text index and key of every seed. Key collisions can only overestimate a frequency."""
    positions, text_idx = _list_seed_positions(offsets, params)
    hashes = compute_window_hashes(codes, params.seed_words)[positions]
    return (
        positions,
        text_idx,
        ((hashes % n_buckets) << 32 | hashes >> 32).view(np.int64),
    )


def _list_seed_positions(
    offsets: np.ndarray, params: AlignmentParams
) -> tuple[np.ndarray, np.ndarray]:
    n_seeds = np.maximum(np.diff(offsets) - params.seed_words + 1, 0)
    return concat_ranges(offsets[:-1], n_seeds), np.repeat(
        np.arange(len(n_seeds)), n_seeds
    )


def _find_dense_runs(
    positions: np.ndarray,
    text: np.ndarray,
    params: AlignmentParams,
    min_span: int,
    max_step: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping runs that span ``min_span`` or more and could score >= 0; return first and last seed indices."""
    if not len(positions):
        return positions, positions
    steps = np.diff(positions, prepend=positions[0])
    gains = steps - params.miss_cost * (steps - 1)
    # Penalize each break heavily enough that no run can cross it.
    breaks = np.flatnonzero(run_start_mask(text) | (steps > max_step))
    score_bounds = np.add.reduceat(abs(gains), breaks)
    gains[breaks] = -(score_bounds + np.roll(score_bounds, 1) + params.seed_words + 1)
    scores = gains.cumsum()
    suffix_max = np.maximum.accumulate(scores[::-1])[::-1]
    # The 0.01 is a tolerance for floating-point error.
    last = (-suffix_max).searchsorted(params.seed_words + 0.01 - scores, "right") - 1
    first = np.flatnonzero(positions[last] - positions >= min_span)
    last = np.maximum.accumulate(last[first])
    is_run_start = first > np.append(-1, last)[:-1]
    return first[is_run_start], last[np.roll(is_run_start, -1)]


def _build_probes(
    regions: DataFrame, alignments: DataFrame, params: AlignmentParams
) -> DataFrame:
    """Materialize the ``_SEED_SCHEMA`` rows needed to find every passage with a word not covered by ``alignments``."""
    end = F.col("offset") + F.length("words") / _WORD_CODE_DTYPE.itemsize
    is_covered = F.exists(
        "spans",
        lambda span: (span.start_word <= F.col("offset")) & (span.end_word >= end),
    )
    uncovered = regions.join(_collect_covered_spans(alignments), _DOC, "left").filter(
        F.col("spans").isNull() | ~is_covered
    )
    return materialize(
        map_blocks(
            uncovered, lambda block: _select_probe_seeds(block, params), _SEED_SCHEMA
        )
    )


def _collect_covered_spans(alignments: DataFrame) -> DataFrame:
    spans = alignments.groupBy(*_DOC).agg(
        F.collect_set(F.struct("start_word", "end_word")).alias("spans")
    )
    return broadcast_if_small(spans, alignments.count())


def _select_probe_seeds(block: pa.RecordBatch, params: AlignmentParams) -> list:
    counts, offsets = unpack_binary_column(block["counts"], np.int32)
    positions, text_idx = _list_seed_positions(offsets, params)
    positions, text_idx = (
        values[counts[positions] > 1] for values in (positions, text_idx)
    )
    runs = _find_dense_runs(
        positions, text_idx, params, params.reach[0], params.max_step
    )
    return _select_rarer_seeds(
        block,
        positions,
        text_idx,
        runs,
        params.reach,
        uncovered_word_mask(block, offsets),
        params,
    )


def _build_postings(
    regions: DataFrame, probes: DataFrame, params: AlignmentParams
) -> DataFrame:
    """Materialize the postings that ``probes`` may match. Identical regions are deduplicated, keeping the first."""
    distinct = regions.groupBy("words").agg(
        F.min(F.struct(*_DOC, "offset", "counts")).alias("first")
    )
    distinct = distinct.select("words", "first.*")
    probe_bitmap = probes.sparkSession.sparkContext.broadcast(_build_bitmap(probes))
    seeds = map_blocks(
        distinct,
        lambda block: _select_posting_seeds(block, probe_bitmap.value, params),
        _SEED_SCHEMA,
    )
    seeds = seeds.select(
        "seed",
        *[
            F.col(name).alias(f"source_{name}")
            for name in [*_DOC, "offset", "before", "after"]
        ],
    )
    return materialize(
        skew_join(
            seeds, materialize(probes.select("seed").distinct()), "seed", "left_semi"
        )
    )


def _build_bitmap(seeds: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter of ``seeds`` in 64-bit cells. Its size is capped; it prunes less as it fills."""
    n_cells = min(seeds.count() // 8 + 1, _MAX_BITMAP_WORDS)
    cell = (F.shiftrightunsigned("seed", 32) % n_cells).cast("int").alias("cell")
    bit = F.expr("shiftleft(1L, int(shiftrightunsigned(seed, 58)))")
    cells = seeds.groupBy(cell).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(n_cells, np.uint64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return bitmap


def _select_posting_seeds(
    block: pa.RecordBatch, probe_bitmap: np.ndarray, params: AlignmentParams
) -> list:
    counts, offsets = unpack_binary_column(block["counts"], np.int32)
    positions, text_idx = _list_seed_positions(offsets, params)
    positions, text_idx = (
        values[abs(counts[positions]) > 1] for values in (positions, text_idx)
    )
    is_text_start = run_start_mask(text_idx)
    runs = np.flatnonzero(is_text_start), np.flatnonzero(np.roll(is_text_start, -1))
    distance_range = (
        params.in_source(params.reach[0])[0],
        params.in_source(params.reach[1])[1],
    )
    return _select_rarer_seeds(
        block,
        positions,
        text_idx,
        runs,
        distance_range,
        np.ones(len(counts), bool),
        params,
        probe_bitmap,
    )


def _select_rarer_seeds(
    block: pa.RecordBatch,
    positions: np.ndarray,
    text: np.ndarray,
    runs: tuple[np.ndarray, np.ndarray],
    distance_range: tuple[int, int],
    is_target: np.ndarray,
    params: AlignmentParams,
    bitmap: np.ndarray | None = None,
) -> list:
    """Select the rarer seed of each pair in a run that is ``distance_range`` apart and encloses a target word.

    A seed's count is the same in every text, so texts that share both seeds share a bit on that side.
    Returns ``_SEED_SCHEMA`` columns, without the seeds rejected by the optional ``bitmap`` from ``_build_bitmap``.
    """
    first, last = runs
    starts, ends, text = (
        positions[first],
        positions[last] + params.seed_words,
        text[first],
    )
    positions, run_idx = positions[concat_ranges(first, last - first + 1)], np.repeat(
        np.arange(len(first)), last - first + 1
    )
    codes, offsets = unpack_binary_column(block["words"], _WORD_CODE_DTYPE)
    counts = abs(unpack_binary_column(block["counts"], np.int32)[0][positions])
    bits = np.uint64(1) << (compute_window_hashes(counts.astype(np.uint64), 1) >> 58)

    seeds, candidates = compute_window_hashes(codes, params.seed_words)[
        positions
    ], slice(None)
    if bitmap is not None:
        candidates = np.flatnonzero(
            bitmap[(seeds >> 32) % len(bitmap)] >> (seeds >> 58) & 1
        )
    seeds, seed_pos, seed_counts, run_idx = (
        values[candidates] for values in (seeds, positions, counts, run_idx)
    )

    targets = np.concatenate(
        [[-len(codes)], np.flatnonzero(is_target), [2 * len(codes)]]
    )
    max_before_pos = targets[targets.searchsorted(seed_pos + params.seed_words) - 1]
    min_after_pos = targets[targets.searchsorted(seed_pos)] - params.seed_words + 1
    before = np.maximum(seed_pos - distance_range[1], starts[run_idx]), np.minimum(
        seed_pos - distance_range[0], max_before_pos
    )
    after = np.maximum(seed_pos + distance_range[0], min_after_pos), np.minimum(
        seed_pos + distance_range[1], ends[run_idx] - params.seed_words
    )
    # Break frequency ties by treating the earlier seed as the rarer one.
    side_bits = [
        _union_bits_in_ranges(positions, counts, bits, *side)
        for side in ((*before, seed_counts + 1), (*after, seed_counts))
    ]

    selected = np.flatnonzero(side_bits[0] | side_bits[1])
    seeds = seeds[selected].view(np.int64)
    order = np.lexsort((seeds, run_idx[selected]))
    seeds, selected = seeds[order], selected[order]
    group_starts = np.flatnonzero(run_start_mask(seeds, run_idx[selected]))
    run_idx = run_idx[selected[group_starts]]
    key_columns = [block[name].take(text[run_idx]) for name in [*_DOC, "offset"]]
    run_bounds = [(edges - offsets[text])[run_idx] for edges in (starts, ends)]
    partner_bits = [
        np.bitwise_or.reduceat(side[selected], group_starts).view(np.int64)
        for side in side_bits
    ]
    return [seeds[group_starts], *key_columns, *run_bounds, *partner_bits]


def _union_bits_in_ranges(
    positions: np.ndarray,
    counts: np.ndarray,
    bits: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    min_counts: np.ndarray,
) -> np.ndarray:
    """For each range ``[low, high]``, OR together the ``bits`` of the seeds with a count of at least ``min_counts``."""
    is_run_start = run_start_mask(counts)
    next_change = np.append(np.flatnonzero(is_run_start), len(counts))[
        is_run_start.cumsum()
    ]
    union = np.zeros(len(low), np.uint64)
    active = np.arange(len(low))
    cursor = positions.searchsorted(low)
    stop = positions.searchsorted(high, "right")
    while len(active):
        in_range = cursor < stop
        active = active[in_range]
        cursor = cursor[in_range]
        stop = stop[in_range]
        union[active] |= bits[cursor] * (counts[cursor] >= min_counts[active])
        cursor = next_change[cursor]
    return union


def _prune_postings(postings: DataFrame, probes: DataFrame) -> DataFrame:
    """Materialize the ``postings`` that are compatible with the aggregated ``probes`` of their seed."""
    side_bits = [F.bit_or(side).alias(side) for side in ("before", "after")]
    probe_summary = probes.groupBy("seed").agg(
        *side_bits, F.max(F.struct(*_DOC)).alias("last")
    )
    hits = skew_join(
        postings, probe_summary.select("seed", "before", "after", "last.*"), "seed"
    )
    return materialize(_filter_candidate_hits(hits).select(postings.columns))


def _group_hot_seeds(postings: DataFrame) -> DataFrame:
    """Materialize (seed, crowd) for the seeds with more than ``_HOT_SEED_THRESHOLD`` postings.

    The group id ``crowd`` is the minimum posting hash, so the seeds of one common line usually share a group.
    """
    seeds = postings.groupBy("seed").agg(
        F.count("*").alias("size"), F.min(F.xxhash64(*_SOURCE_STRETCH)).alias("crowd")
    )
    hot_seeds = materialize(
        seeds.filter(F.col("size") > _HOT_SEED_THRESHOLD).drop("size")
    )
    return broadcast_if_small(hot_seeds, hot_seeds.count())


def _collect_group_members(
    hot_seeds: DataFrame,
    probes: DataFrame,
    postings: DataFrame,
    regions: DataFrame,
    alignments: DataFrame,
) -> DataFrame:
    """Build the input of ``align_hot_seed_groups``: the probe excerpts and source regions of each hot seed group."""
    probe_keys = skew_join(probes, hot_seeds, "seed").select(
        "crowd", *_EXCERPT_KEY_COLUMNS
    )
    source_keys = (
        skew_join(postings, hot_seeds, "seed")
        .select("crowd", *_SOURCE_STRETCH)
        .toDF("crowd", *_STRETCH)
    )
    member_keys = materialize(
        probe_keys.unionByName(source_keys, allowMissingColumns=True).distinct()
    )
    members = skew_join(
        member_keys,
        _prefilter_regions(member_keys.select(*_STRETCH), regions),
        _STRETCH,
    )
    is_source = F.col("start").isNull()
    return skew_join(members, _collect_covered_spans(alignments), _DOC, "left").select(
        "crowd",
        is_source.alias("is_source"),
        *_DOC,
        (F.col("offset") + F.coalesce("start", F.lit(0))).alias("offset"),
        F.when(is_source, F.col("words")).otherwise(_excerpt()).alias("words"),
        F.when(~is_source, F.col("spans")).alias("spans"),
    )


def _filter_candidate_hits(hits: DataFrame) -> DataFrame:
    """Keep the ``hits`` whose source document precedes the probe's document and may share a second seed with it."""
    before, after = (
        F.col(side).bitwiseAND(F.col(f"source_{side}")) != 0
        for side in ("before", "after")
    )
    return hits.filter((before | after) & (F.struct(*_SOURCE) < F.struct(*_DOC)))


def _excerpt() -> Column:
    return F.substring(
        "words",
        F.col("start") * _WORD_CODE_DTYPE.itemsize + 1,
        (F.col("end") - F.col("start")) * _WORD_CODE_DTYPE.itemsize,
    )


def _append_alignments(
    alignments: DataFrame, hits: DataFrame, regions: DataFrame, params: AlignmentParams
) -> DataFrame:
    """Align the region pairs in the probe-posting ``hits`` and append the materialized result to ``alignments``."""
    pairs = materialize(
        _filter_candidate_hits(hits)
        .select(*_EXCERPT_KEY_COLUMNS, *_SOURCE_STRETCH)
        .distinct()
    )
    probe_regions = _prefilter_regions(pairs.select(*_STRETCH), regions)
    excerpts = skew_join(pairs, probe_regions, _STRETCH).withColumn("words", _excerpt())
    sources = _prefilter_regions(pairs.select(*_SOURCE_STRETCH), regions).toDF(
        *_SOURCE_STRETCH, "source_words"
    )
    paired = skew_join(excerpts, sources, _SOURCE_STRETCH).withColumn(
        "offset", F.col("offset") + F.col("start")
    )
    paired = paired.select(
        *_DOC, *_SOURCE, "offset", "source_offset", "words", "source_words"
    )
    aligned = map_blocks(
        paired,
        lambda block: rows_to_columns(_align_candidate_pairs(block, params)),
        alignments.schema.toDDL(),
    )
    return alignments.union(materialize(aligned))


def _prefilter_regions(names: DataFrame, regions: DataFrame) -> DataFrame:
    """Select region words to join with the keys in ``names``. For few keys, a broadcast semi-join cuts the shuffle."""
    names = materialize(names.toDF(*_STRETCH).distinct())
    if names.count() <= BROADCAST_ROWS.value(names.sparkSession):
        regions = regions.join(F.broadcast(names), _STRETCH, "left_semi")
    return regions.select(*_STRETCH, "words")


def _align_candidate_pairs(
    block: pa.RecordBatch, params: AlignmentParams
) -> Iterator[tuple]:
    get_seeded_text = lru_cache(None)(
        lambda codes: SeededText(codes, params.seed_words)
    )
    for *pair, offset, source_offset, words, source_words in iter_rows(
        filter_candidate_pairs(block, params)
    ):
        for match in shared_passages(
            get_seeded_text(words), get_seeded_text(source_words), params
        ):
            source_span = (
                source_offset + match.source_start,
                source_offset + match.source_end,
            )
            yield *pair, offset + match.start, offset + match.end, *source_span, match.n_edits


def _may_share(block: pa.RecordBatch, params: AlignmentParams) -> np.ndarray:
    """Flag the pairs where a span of at least ``min_words`` shares enough bigrams with the source for a passage.

    An edit affects at most two bigrams. Hash collisions can only cause false positives.
    """
    sources = block["source_words"].dictionary_encode()
    source_codes, source_offsets = unpack_binary_column(
        sources.dictionary, _WORD_CODE_DTYPE
    )
    codes, offsets = unpack_binary_column(block["words"], _WORD_CODE_DTYPE)
    # Each source gets its own slice of the hash table.
    is_occupied = np.zeros(_SLOTS_PER_WORD * len(source_codes), bool)
    n_slots = _SLOTS_PER_WORD * np.diff(source_offsets)

    def hash_to_slots(words: np.ndarray, source_idx: np.ndarray) -> np.ndarray:
        hashes = (compute_window_hashes(np.append(words, words[-1]), 2) >> 33).view(
            np.int64
        )
        return _SLOTS_PER_WORD * source_offsets[source_idx] + (
            hashes * n_slots[source_idx] >> 31
        )

    is_occupied[
        hash_to_slots(
            source_codes, np.repeat(np.arange(len(n_slots)), np.diff(source_offsets))
        )
    ] = True
    row_idx = np.repeat(np.arange(len(block)), np.diff(offsets))
    is_miss = ~is_occupied[hash_to_slots(codes, sources.indices.to_numpy()[row_idx])]
    # Words i to j score at most 1 + scores[j] - scores[i]. A penalty at each text's end keeps runs from crossing it.
    gains = 1 - params.edit_cost / 2 * is_miss
    score_bounds = np.diff(offsets) * params.edit_cost
    gains[offsets[1:] - 1] = -(score_bounds + np.roll(score_bounds, -1))
    scores = gains.cumsum() - gains
    suffix_max = np.maximum.accumulate(scores[::-1])[::-1][params.min_words - 1 :]
    # The extra 0.01 is a tolerance for floating-point error.
    starts = np.flatnonzero(suffix_max - scores[: len(suffix_max)] >= -1.01)
    return np.bincount(row_idx[starts], minlength=len(block)) > 0
