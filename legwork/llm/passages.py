"""Find exact and near-duplicate passages across documents using seed-chain-align.

1. Seeds are minimizers: word k-mers with the smallest hash among k consecutive k-mers. Each is joined only
   to its first occurrence in the corpus, so a passage in a million documents produces a million rows.
2. Seeds that are contiguous in both documents are merged into anchors, which are exact matches.
3. All of a passage's seeds may resolve to earlier fragments of it. So where shared seeds are dense but no
   single anchor covers them, every window of the minimum passage length is joined as an additional seed.
4. The anchors of each (document, source) pair are chained, and each chain is aligned; see ``chaining``.
   Alignment runs on excerpts. Chains whose alignment reaches an excerpt boundary are deferred to step 5.
5. Steps 1-4 find most duplicate text cheaply. The remainder is searched with every short seed; see ``stretches``.

Words are compared by 32-bit hash and seeds by 64-bit hash.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwork.llm.blocks import (
    BLOCK_BYTES,
    to_binary_array,
    rows_to_columns,
    map_blocks,
    lengths_to_offsets,
    iter_rows,
    run_start_mask,
    unpack_binary_column,
)
from legwork.llm.chaining import (
    Match,
    align_chain,
    build_collinear_chains,
    extension_reaches,
)
from legwork.llm.corpus import select_id_and_text, let, text_key
from legwork.llm.seeded_alignment import AlignmentParams
from legwork.llm.stretches import filter_candidate_pairs, with_remaining_passages
from legwork.llm.words import split_words, compute_window_hashes
from legwork.operators.joins import broadcast_if_small, skew_join
from legwork.scratch import materialize, materialize_and_clean_up, short_lived_shuffles

# Documents are keyed by (doc_id, variant). The variant is 0 unless several rows share the id.
_DOC = ["doc_id", "variant"]
_SOURCE = ["source_doc_id", "source_variant"]
_WORD_CODE_DTYPE = np.dtype(np.uint32)
_SEED_FIELDS = ["seed", *_DOC, "start", "leads", "repeats", "is_shared"]
_SEED_DTYPE = np.dtype(
    {"names": _SEED_FIELDS, "formats": ["i8", "i8", "i8", "i4", "?", "?", "?"]},
    align=True,
)
# Seeds are shuffled as packed ``_SEED_DTYPE`` records, with one row per block and bucket.
_SEED_BUCKET_SCHEMA = "bucket long, seeds binary"
_DOC_PAIR_SCHEMA = "doc_id long, variant long, source_doc_id long, source_variant long"
_SEED_MATCH_SCHEMA = f"seed long, {_DOC_PAIR_SCHEMA}, start int, source_start int, leads boolean, repeats boolean"
_CHAIN_SCHEMA = f"{_DOC_PAIR_SCHEMA}, offset int, source_offset int, source_length int, anchors array<int>, words binary"
_ALIGNMENT_SCHEMA = f"{_DOC_PAIR_SCHEMA}, start_word long, end_word long, source_start_word long, source_end_word long, n_edits long"


@dataclass(frozen=True)
class PassageConfig:
    """Match thresholds and search limits for duplicate passage detection. All lengths are in words."""

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 8
    gap_cost: float = 0.1
    max_drop: float = 20
    # Context initially included beyond a chain's outermost anchors. This doesn't limit passage length.
    flank_words: int = 48

    def __post_init__(self):
        if (
            not 1 <= 2 * self.seed_words - 1 <= self.min_words
            or self.flank_words < self.seed_words
        ):
            raise ValueError(
                "min_words must hold 2 * seed_words - 1 words, and flank_words a seed"
            )
        if not 0 < self.min_identity < 1:
            raise ValueError("min_identity must be between 0 and 1")

    @property
    def edit_cost(self) -> float:
        """The cost per edit at which a non-negative score implies at least ``min_identity``."""
        return round(1 / (1 - self.min_identity), 9)

    @property
    def shape(self) -> AlignmentParams:
        """Alignment parameters with seeds short enough to guarantee a match at ``min_identity`` (4 words at 0.8)."""
        short_seed_words = min(max(int(self.edit_cost) - 1, 1), self.seed_words)
        return AlignmentParams(
            self.min_words, short_seed_words, self.edit_cost, self.max_drop
        )


def find_duplicate_passages(
    docs: DataFrame, config: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return one row per passage that duplicates text from a document with a smaller id.

    Words [start_word, end_word) of ``doc_id`` align to [source_start_word, source_end_word) of
    ``source_doc_id`` with ``n_edits`` single-word edits, and ``identity`` is 1 minus the edits per word.
    Text is split on ASCII whitespace and A-Z is lowercased. The results cover every word of every passage
    that also appears in an earlier document, exactly or with edits; ``AlignmentParams`` defines the
    passage boundaries. Passages nested inside another are dropped.

    Null and empty texts have no passages, and rows with a null id are ignored. Duplicate rows count once.
    Different texts with the same id are separate documents, identified and ordered by ``variant``, which is
    their ``text_key`` (0 for unique ids). Other columns are ignored.
    """
    with short_lived_shuffles(docs.sparkSession):
        encoded_docs = materialize(_encode_words(docs))
        alignments = materialize_and_clean_up(
            lambda: _find_anchored_passages(encoded_docs, config)
        )
        alignments = with_remaining_passages(
            alignments, encoded_docs.drop("n_words"), config.shape
        )
    return _drop_nested_alignments(alignments)


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the passages reported by ``find_duplicate_passages``, and their trailing whitespace, from ``text``.

    All rows and columns of ``docs`` are preserved.
    """
    spans = F.sort_array(F.collect_list(F.struct("start_word", "end_word")))
    spans_by_doc = passages.groupBy(*_DOC).agg(spans.alias("spans"))

    def remove_spans(words: Column) -> Column:
        def slice_gap(end: Column, idx: Column) -> Column:
            next_start = F.coalesce(F.get("spans", idx).start_word, F.size(words))
            return F.slice(words, end + 1, F.greatest(next_start - end, F.lit(0)))

        return F.array_join(
            F.flatten(
                F.transform(F.array_prepend(F.col("spans.end_word"), 0), slice_gap)
            ),
            "",
        )

    df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.struct("*").alias("row")
    )
    df = skew_join(
        _with_variants(df, _find_duplicate_ids(df)), spans_by_doc, _DOC, "left"
    )
    deduplicated_text = let(
        F.regexp_extract_all("text", F.lit(r"(?:^\s*+)?\S++\s*+"), 0), remove_spans
    )
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(deduplicated_text)
    return df.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def _find_duplicate_ids(df: DataFrame) -> DataFrame:
    return materialize(df.groupBy("doc_id").count().filter(F.col("count") > 1))


def _with_variants(df: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    joined = skew_join(
        df, broadcast_if_small(duplicate_ids, duplicate_ids.count()), "doc_id", "left"
    )
    return joined.withColumn(
        "variant", F.when(F.col("count").isNull(), 0).otherwise(text_key())
    ).drop("count")


def _encode_words(docs: DataFrame) -> DataFrame:
    """Return (doc_id, variant, words, n_words) for each distinct document, with words as packed binary hashes."""

    def encode(block: pa.RecordBatch) -> list:
        words = split_words(pc.ascii_lower(block["text"]))
        codes = to_binary_array(words.hashes().astype(_WORD_CODE_DTYPE), words.offsets)
        return [block["doc_id"], block["variant"], codes, np.diff(words.offsets)]

    df = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    duplicate_ids = _find_duplicate_ids(df)
    if duplicate_ids.isEmpty():
        df = df.withColumn("variant", F.lit(0))
    else:
        df = _with_variants(df, duplicate_ids)
        df = df.filter(F.col("variant") == 0).union(
            df.filter(F.col("variant") != 0).distinct()
        )
    return map_blocks(
        df, encode, "doc_id long, variant long, words binary, n_words long"
    )


def _find_anchored_passages(
    encoded_docs: DataFrame, config: PassageConfig
) -> DataFrame:
    """Return the ``_ALIGNMENT_SCHEMA`` rows found by matching long seeds to their first occurrences."""
    n_buckets = (
        encoded_docs.agg(F.sum("n_words")).first()[0] or 0
    ) * _WORD_CODE_DTYPE.itemsize // BLOCK_BYTES + 1
    encoded_docs = encoded_docs.drop("n_words")
    anchors = _build_anchors(
        map_blocks(
            encoded_docs,
            lambda block: _compute_minimizers(block, config, n_buckets),
            _SEED_BUCKET_SCHEMA,
        ),
        config.seed_words,
    )
    anchored_docs = _group_anchors_by_document(anchors, encoded_docs)
    window_seeds = map_blocks(
        anchored_docs,
        lambda block: _find_uncovered_windows(block, config, n_buckets),
        _SEED_BUCKET_SCHEMA,
    )
    anchors = anchors.union(_build_anchors(window_seeds, config.min_words))
    return _align_anchors(
        anchors.filter(F.struct(*_DOC) != F.struct(*_SOURCE)), encoded_docs, config
    )


def _compute_minimizers(
    block: pa.RecordBatch, config: PassageConfig, n_buckets: int
) -> list:
    """Compute a block's minimizer seeds. They leave no gaps, and any shared run of 2k - 1 words contains a shared seed."""
    codes, offsets = unpack_binary_column(block["words"], _WORD_CODE_DTYPE)
    window_size = 2 * config.seed_words - 1
    if len(codes) < window_size:
        return []
    hashes = compute_window_hashes(codes, config.seed_words)
    argmins = _sliding_argmin(hashes, config.seed_words)
    doc_ends = np.repeat(offsets[1:], np.diff(offsets))[: len(argmins)]
    starts = np.flatnonzero(
        np.arange(window_size, window_size + len(argmins)) <= doc_ends
    )
    positions = starts + argmins[starts]
    positions = positions[run_start_mask(positions)]
    return _build_seed_columns(block, offsets, positions, hashes[positions], n_buckets)


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the offset of the first minimum within each sliding window of ``width`` values."""
    minima = values[: len(values) - width + 1].copy()
    argmins = np.zeros(len(minima), np.min_scalar_type(width))
    for shift in range(1, width):
        shifted = values[shift : shift + len(minima)]
        np.maximum(argmins, (shifted < minima) * argmins.dtype.type(shift), out=argmins)
        np.minimum(minima, shifted, out=minima)
    return argmins


def _find_uncovered_windows(
    block: pa.RecordBatch, config: PassageConfig, n_buckets: int
) -> list:
    """Build seeds from ``min_words`` windows whose minimizers may all be shared but that no single anchor covers."""
    codes, offsets = unpack_binary_column(block["words"], _WORD_CODE_DTYPE)
    anchors = block["anchors"].flatten()
    doc_idx = pc.list_parent_indices(block["anchors"]).to_numpy()
    starts, ends = (
        anchors.field(name).to_numpy() + offsets[doc_idx] for name in ("start", "end")
    )

    is_region_start = run_start_mask(doc_idx) | (starts > np.roll(ends, 1))
    margin = config.seed_words - 1
    dense_starts = np.maximum(starts - margin, offsets[doc_idx])[is_region_start]
    dense_ends = np.minimum(ends + margin, offsets[doc_idx + 1])[
        np.roll(is_region_start, -1)
    ]

    is_uncovered = np.zeros(len(codes), bool)
    is_uncovered[_list_window_starts(dense_starts, dense_ends, config.min_words)] = True
    is_uncovered[_list_window_starts(starts, ends, config.min_words)] = False
    positions = np.flatnonzero(is_uncovered)
    return _build_seed_columns(
        block,
        offsets,
        positions,
        compute_window_hashes(codes, config.min_words, positions),
        n_buckets,
    )


def _list_window_starts(
    starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    counts = np.maximum(ends - starts - length + 1, 0)
    return np.arange(counts.sum()) + np.repeat(
        starts - lengths_to_offsets(counts)[:-1], counts
    )


def _build_seed_columns(
    block: pa.RecordBatch,
    offsets: np.ndarray,
    positions: np.ndarray,
    seeds: np.ndarray,
    n_buckets: int,
) -> list:
    """Build the ``_SEED_BUCKET_SCHEMA`` columns for a block.

    Each record is flagged with whether it is the seed's first occurrence in the block (``leads``), whether
    the seed repeats in the block (``repeats``), and whether it does so in another document (``is_shared``).
    """
    doc_idx = offsets.searchsorted(positions, "right") - 1
    doc_ids, variants = (block[name].to_numpy()[doc_idx] for name in _DOC)
    order = np.lexsort((variants, doc_ids, seeds))
    seeds, doc_idx = seeds[order], doc_idx[order]
    is_first = run_start_mask(seeds)
    group_idx = is_first.cumsum() - 1
    first = np.flatnonzero(is_first)[group_idx]
    last = np.flatnonzero(np.roll(is_first, -1))[group_idx]
    starts = positions[order] - offsets[doc_idx]
    flags = [is_first, first != last, doc_idx[first] != doc_idx[last]]
    records = np.zeros(len(seeds), _SEED_DTYPE)
    for name, values in zip(
        _SEED_FIELDS,
        [seeds.view(np.int64), doc_ids[order], variants[order], starts, *flags],
    ):
        records[name] = values

    buckets = np.where(is_first, (seeds >> 32).view(np.int64), order) % n_buckets
    order = buckets.astype(np.min_scalar_type(n_buckets)).argsort(kind="stable")
    bucket_bounds = np.append(
        np.flatnonzero(run_start_mask(buckets[order])), len(order)
    )
    return [
        buckets[order[bucket_bounds[:-1]]],
        to_binary_array(records.take(order), bucket_bounds),
    ]


def _build_anchors(seeds: DataFrame, seed_length: int) -> DataFrame:
    """Merge shared seeds that are contiguous in both document and source into anchors, and materialize the result."""
    doc_window = Window.partitionBy(*_DOC).orderBy("start")
    diagonal = F.struct(*_SOURCE, F.col("source_start") - F.col("start"))
    is_contiguous = F.col("start") <= F.lag("start").over(doc_window) + seed_length
    continues_run = is_contiguous & (F.lag(diagonal).over(doc_window) == diagonal)
    hits = _with_first_occurrence(seeds).withColumn(
        "opens", F.when(continues_run, 0).otherwise(1)
    )
    runs = hits.withColumn("run", F.sum("opens").over(doc_window)).groupBy(
        *_DOC, *_SOURCE, "run"
    )
    bounds = [
        F.min("start").alias("start"),
        (F.max("start") + seed_length).alias("end"),
    ]
    return materialize(
        runs.agg(*bounds, F.min("source_start").alias("source_start")).drop("run")
    )


def _with_first_occurrence(seeds: DataFrame) -> DataFrame:
    """Return the seeds shared by multiple documents, each with the source and start of its first occurrence.

    To avoid skew, only a seed's first occurrence in each block is bucketed by hash, so even a hot seed groups
    just one row per block. Its other occurrences are spread across buckets and get their source from a join.
    """
    matches = materialize(
        seeds.groupBy("bucket").applyInArrow(_match_bucket_seeds, _SEED_MATCH_SCHEMA)
    )
    first_in_block = matches.filter("leads")
    source_cols = [*_SOURCE, "source_start"]
    source_lookup = (
        first_in_block.filter("repeats").select("seed", *source_cols).distinct()
    )
    return first_in_block.unionByName(
        skew_join(
            matches.filter(~F.col("leads")).drop(*source_cols), source_lookup, "seed"
        )
    )


def _match_bucket_seeds(bucket: pa.Table) -> pa.Table:
    """Match a bucket's shared ``leads`` records to their first occurrence, returning ``_SEED_MATCH_SCHEMA`` rows.

    Records without the ``leads`` flag are passed through to be resolved later.
    """
    records = unpack_binary_column(bucket["seeds"], _SEED_DTYPE)[0]
    # Most seeds occur only once, so these two sorts are cheaper than one stable sort by seed.
    order = records["seed"].argsort()
    is_group_start = run_start_mask(records["seed"][order])
    records = records.take(
        order[
            ~(is_group_start & np.roll(is_group_start, -1))
            | (records["is_shared"] | ~records["leads"])[order]
        ]
    )
    records = records.take(
        np.lexsort([records[name] for name in ("variant", "doc_id", "leads", "seed")])
    )

    is_group_start = run_start_mask(records["seed"], records["leads"])
    match_idx = np.flatnonzero(
        ~(is_group_start & np.roll(is_group_start, -1))
        | records["is_shared"]
        | ~records["leads"]
    )
    matches = records.take(match_idx)
    sources = records.take(
        np.flatnonzero(is_group_start)[is_group_start.cumsum()[match_idx] - 1]
    )
    columns = {name: matches[name] for name in [*_DOC, "start", "leads", "repeats"]}
    columns |= {f"source_{name}": sources[name] for name in [*_DOC, "start"]}
    # The hash takes half of a row's bytes, so keep it only where it is needed: seeds that repeat in their block.
    seeds = pa.array(matches["seed"].copy(), mask=~matches["repeats"])
    return pa.table(
        {"seed": seeds} | {name: values.copy() for name, values in columns.items()}
    )


def _group_anchors_by_document(
    anchors: DataFrame, encoded_docs: DataFrame
) -> DataFrame:
    """Return (doc_id, variant, anchors, words) per document. A document has at most two anchors per word."""
    sorted_anchors = F.sort_array(
        F.collect_list(F.struct("start", "end", *_SOURCE, "source_start"))
    )
    return (
        anchors.repartition(*_DOC)
        .groupBy(*_DOC)
        .agg(sorted_anchors.alias("anchors"))
        .join(encoded_docs, _DOC)
    )


def _align_anchors(
    anchors: DataFrame, encoded_docs: DataFrame, config: PassageConfig
) -> DataFrame:
    """Chain ``anchors``, join each chain to its source excerpt and align it with ``_align_chains``."""
    chains = map_blocks(
        _group_anchors_by_document(anchors, encoded_docs),
        lambda block: rows_to_columns(_build_chains(block, config)),
        _CHAIN_SCHEMA,
    )
    # Both sides come directly from a shuffle, so AQE can split the skewed partition of a heavily duplicated source.
    # encoded_docs keeps its column names so that Spark can reuse its shuffle from the previous join.
    join_condition = [
        F.col(f"chain.{source_key}") == F.col(f"source.{doc_key}")
        for source_key, doc_key in zip(_SOURCE, _DOC)
    ]
    first_byte, n_bytes = (
        F.col(name) * _WORD_CODE_DTYPE.itemsize
        for name in ("source_offset", "source_length")
    )
    excerpt = F.substring("source.words", first_byte + 1, n_bytes).alias("source_words")
    joined = (
        chains.alias("chain")
        .join(encoded_docs.alias("source"), join_condition)
        .select("chain.*", excerpt)
    )
    return map_blocks(
        joined,
        lambda block: rows_to_columns(_align_chains(block, config)),
        _ALIGNMENT_SCHEMA,
    )


def _build_chains(block: pa.RecordBatch, config: PassageConfig) -> Iterator[tuple]:
    """Yield one ``_CHAIN_SCHEMA`` row per chain, with its surrounding excerpt and excerpt-relative anchors."""
    anchors = _drop_redundant_anchors(block["anchors"], config.flank_words)
    doc_rows = list(iter_rows(block.drop_columns("anchors")))
    group_starts = np.flatnonzero(run_start_mask(*anchors[:3]))
    matches = list(map(Match, *anchors[3:].tolist()))
    for (row_idx, *source_key), (start, stop) in zip(
        anchors[:3, group_starts].T.tolist(), pairwise([*group_starts, len(matches)])
    ):
        doc_id, variant, words = doc_rows[row_idx]
        for chain in _split_at_gaps(
            build_collinear_chains(matches[start:stop], config.gap_cost),
            2 * config.flank_words,
        ):
            offset = max(chain[0].start - config.flank_words, 0)
            source_offset = max(chain[0].source_start - config.flank_words, 0)
            source_length = chain[-1].source_end + config.flank_words - source_offset
            field_offsets = offset, offset, source_offset, source_offset, 0
            flat_anchors = [
                value - base
                for anchor in chain
                for value, base in zip(anchor, field_offsets)
            ]
            excerpt = words[
                offset
                * _WORD_CODE_DTYPE.itemsize : (chain[-1].end + config.flank_words)
                * _WORD_CODE_DTYPE.itemsize
            ]
            yield doc_id, variant, *source_key, offset, source_offset, source_length, flat_anchors, excerpt


def _drop_redundant_anchors(anchor_lists: pa.ListArray, spacing: int) -> np.ndarray:
    """Return sorted, distinct anchors as (row, source_doc_id, source_variant, start, end, source_start, source_end).

    Repetitive text matches the same source span many times. Only the first and last of such nearby anchors
    are kept, because extending them covers the rest.
    """
    flattened = anchor_lists.flatten()
    pair_keys = [
        pc.list_parent_indices(anchor_lists).to_numpy(),
        *(flattened.field(name).to_numpy() for name in _SOURCE),
    ]
    start, end, source_start = (
        flattened.field(name).to_numpy() for name in ("start", "end", "source_start")
    )
    source_span = source_start, source_start + end - start
    group_keys = [*pair_keys, *source_span, start // spacing]
    order = np.lexsort([start, *group_keys[::-1]])
    is_group_start = run_start_mask(*(key[order] for key in group_keys))
    anchors = np.stack([*pair_keys, start, end, *source_span])[
        :, order[is_group_start | np.roll(is_group_start, -1)]
    ]
    anchors = anchors[:, np.lexsort(anchors[::-1])]
    return anchors[:, run_start_mask(*anchors)]


def _split_at_gaps(
    chains: Iterable[list[Match]], max_gap: int
) -> Iterator[list[Match]]:
    for chain in chains:
        subchain = chain[:1]
        for anchor in chain[1:]:
            if (
                max(
                    anchor.start - subchain[-1].end,
                    anchor.source_start - subchain[-1].source_end,
                )
                > max_gap
            ):
                yield subchain
                subchain = []
            subchain.append(anchor)
        yield subchain


def _align_chains(block: pa.RecordBatch, config: PassageConfig) -> Iterator[tuple]:
    """Yield ``_ALIGNMENT_SCHEMA`` rows for chains whose alignments terminate before the excerpt boundary."""
    n_fields = len(Match._fields)
    costs = (config.edit_cost, config.max_drop)
    for (
        *pair_keys,
        offset,
        source_offset,
        _,
        flat_anchors,
        words,
        source_words,
    ) in iter_rows(filter_candidate_pairs(block, config.shape)):
        chain = [
            Match(*flat_anchors[idx : idx + n_fields])
            for idx in range(0, len(flat_anchors), n_fields)
        ]
        text, source = (
            memoryview(codes).cast(_WORD_CODE_DTYPE.char)
            for codes in (words, source_words)
        )
        left_flank = text[: chain[0].start][::-1], source[: chain[0].source_start][::-1]
        right_flank = text[chain[-1].end :], source[chain[-1].source_end :]
        if any(
            extension_reaches(*flank, config.flank_words, *costs)
            for flank in (left_flank, right_flank)
        ):
            continue
        for start, end, source_start, source_end, n_edits in align_chain(
            chain, text, source, *costs
        ):
            if end - start >= config.min_words:
                source_span = source_offset + source_start, source_offset + source_end
                yield *pair_keys, offset + start, offset + end, *source_span, n_edits


def _drop_nested_alignments(alignments: DataFrame) -> DataFrame:
    sort_keys = [
        "start_word",
        F.desc("end_word"),
        "n_edits",
        *_SOURCE,
        "source_start_word",
        "source_end_word",
    ]
    preceding_rows = (
        Window.partitionBy(*_DOC)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = alignments.withColumn(
        "reached", F.coalesce(F.max("end_word").over(preceding_rows), F.lit(0))
    )
    identity = 1 - F.col("n_edits") / (F.col("end_word") - F.col("start_word"))
    return (
        with_max_end.filter(F.col("end_word") > F.col("reached"))
        .drop("reached")
        .withColumn("identity", identity)
    )
