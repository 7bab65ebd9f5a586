"""Find overlaps between the members of each group by comparing the suffixes of their ordered group lists.

Each member is shuffled to each of its groups (the *lead group*) with the list suffix that follows that group.
Suffixes dominate the shuffle size, so their ids are delta-encoded as varints. Each task sorts them to find
members that share a suffix group, and never enumerates pairs that share none.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.operators.joins import repartition_by_row_count

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of bytes, pairs or matrix cells processed per chunk.
CHUNK_SIZE = 1 << 20
_LOW_32_BITS_MASK = 0xFFFFFFFF
_VARINT_LIMITS = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)


def find_overlaps(
    lists: DataFrame, scope: list[str], emit_group_ids: bool
) -> DataFrame:
    """Return (scope, member, partner, group) for member pairs that share more than ``more_than`` groups.

    ``lists`` is a materialized DataFrame of (scope, member, groups, n_ordinary). The scope must include ``more_than``,
    and all lists must use the same ordering. Each of the first ``n_ordinary`` groups is emitted for pairs that share
    at least ``more_than`` suffix groups. If a pair shares exactly that many, those suffix groups are emitted too.
    Each shared group therefore appears once per pair, except that the groups after ``n_ordinary`` are omitted
    when the pair shares more than ``more_than`` of them.

    If ``emit_group_ids`` is false, the last column is ``n_groups``: the number of groups that the row represents.
    """
    types = dict(lists.dtypes)
    size = F.size("groups")
    key = ["group", *scope]
    base_ddl = ", ".join(f"`{name}` {types[name]}" for name in [*scope, "member"])
    n_leads = F.least("n_ordinary", size - F.col("more_than")).alias("n_leads")
    n_rows = lists.agg(F.sum(n_leads * (1 + size / 64))).first()[0] or 0
    encoded = lists.select(
        *scope, "member", F.col("groups").cast("array<bigint>"), n_leads
    ).mapInArrow(
        lambda batches: map(_encode_delta_varints, batches),
        f"{base_ddl}, groups array<bigint>, n_leads int, packed binary, ends array<int>",
    )
    suffixes = encoded.select(
        "*",
        F.posexplode(F.slice("groups", 1, F.col("n_leads"))).alias("index", "group"),
    )
    suffixes = suffixes.select(
        *key, "member", F.substr("packed", F.get("ends", "index") + 1).alias("later")
    )

    def find_partition_overlaps(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_key(batches, key):
            for left, right, values in _reports(table, key, emit_group_ids):
                pairs = table.select([*scope, "member"]).take(left)
                pairs = pairs.append_column("partner", table["member"].take(right))
                yield from pairs.append_column(
                    value_col, pa.array(values, pa.int64())
                ).to_batches()

    value_col = "group" if emit_group_ids else "n_groups"
    by_group = repartition_by_row_count(suffixes, key, n_rows).sortWithinPartitions(
        *key
    )
    return by_group.mapInArrow(
        find_partition_overlaps,
        f"{base_ddl}, partner {types['member']}, `{value_col}` bigint",
    )


class _SuffixGroupIndex:
    """Inverted index of the suffix groups shared within a lead group. ``seats`` holds its (group, row) postings."""

    def __init__(self, table: pa.Table, key: list[str]):
        self.lead = _group_start_mask(table, key).cumsum() - 1
        row, groups = _decode_delta_varints(table)
        encoded = pa.array(groups).dictionary_encode()
        self.groups = encoded.dictionary.to_numpy()
        postings = np.sort(encoded.indices.to_numpy().astype(np.int64) << 32 | row)
        row = postings & _LOW_32_BITS_MASK
        is_start = _value_change_mask(postings - row + self.lead[row])
        is_shared = ~(is_start & np.roll(is_start, -1))
        self.seats = postings[is_shared]
        self.row = row[is_shared]
        self.bucket = is_start[is_shared].cumsum() - 1
        self.by_row, self.n_seats = np.argsort(self.row), np.bincount(
            self.row, minlength=len(table)
        )

    def counted_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield chunks of (left row, right row, shared suffix group count) for overlapping rows of a lead group."""
        row = self.row
        by_row = self.by_row
        sizes = np.bincount(self.lead)
        n_after = (
            np.bincount(self.bucket).cumsum()[self.bucket] - np.arange(len(row)) - 1
        )
        # Enumeration repeats each pair once per shared group. For dense overlaps, a matrix product is much cheaper.
        is_dense = np.bincount(self.lead[row], n_after, len(sizes)) > sizes**2 + 10_000
        dense_mask = is_dense[self.lead[row[by_row]]]
        sparse = by_row[~dense_mask]
        dense = by_row[dense_mask]
        for chunk in np.split(
            sparse, _cuts(n_after[sparse], _value_change_mask(row[sparse]))
        )[1:]:
            pair_keys = (
                np.repeat(row[chunk], n_after[chunk]) << 32
                | row[_concat_ranges(chunk + 1, n_after[chunk])]
            )
            pairs, counts = np.unique(pair_keys, return_counts=True)
            yield pairs >> 32, pairs & _LOW_32_BITS_MASK, counts
        for dense_group in np.split(
            dense, np.flatnonzero(_value_change_mask(self.lead[row[dense]]))
        )[1:]:
            yield self._party_pairs(dense_group)

    def in_common(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield chunks of (left row, right row, group), with one entry per suffix group shared by a given pair."""
        left, right = np.where(
            self.n_seats[left] <= self.n_seats[right], [left, right], [right, left]
        )
        starts = _lengths_to_offsets(self.n_seats)[left]
        lengths = self.n_seats[left]
        for chunk in np.split(
            np.arange(len(left)), _cuts(lengths, np.ones(len(left), bool))
        )[1:]:
            pair = np.repeat(chunk, lengths[chunk])
            probes = (
                self.seats[self.by_row[_concat_ranges(starts[chunk], lengths[chunk])]]
                - left[pair]
                + right[pair]
            )
            is_match = (
                self.seats.take(self.seats.searchsorted(probes), mode="clip") == probes
            )
            yield left[pair[is_match]], right[pair[is_match]], self.groups[
                probes[is_match] >> 32
            ]

    def _party_pairs(
        self, posting_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, row_indices = np.unique(self.row[posting_indices], return_inverse=True)
        buckets, col_indices = np.unique(
            self.bucket[posting_indices], return_inverse=True
        )
        block_width = min(len(buckets), CHUNK_SIZE // len(rows) + 1)
        block_ids, col_indices = np.divmod(col_indices, block_width)
        counts = np.zeros((len(rows), len(rows)), np.float32)
        for block_id in range(block_ids.max() + 1):
            incidence = np.zeros((len(rows), block_width), np.float32)
            incidence[
                row_indices[block_ids == block_id], col_indices[block_ids == block_id]
            ] = 1
            counts += incidence @ incidence.T
        left, right = np.nonzero(np.triu(counts, 1))
        return rows[left], rows[right], counts[left, right].astype(np.int64)


def _reports(
    table: pa.Table, key: list[str], emit_group_ids: bool
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the output of ``find_overlaps``, with both members given as row indices into ``table``."""
    index = _SuffixGroupIndex(table, key)
    more_than = table["more_than"].to_numpy()
    group = table["group"].to_numpy()
    for left, right, counts in index.counted_pairs():
        is_frequent = counts >= more_than[left]
        left = left[is_frequent]
        right = right[is_frequent]
        counts = counts[is_frequent]
        is_last = counts == more_than[left]
        if emit_group_ids:
            yield left, right, group[left]
            yield from index.in_common(left[is_last], right[is_last])
        else:
            yield left, right, 1 + counts * is_last


def _encode_delta_varints(lists: pa.RecordBatch) -> pa.RecordBatch:
    """Append the group id deltas as unsigned LEB128 varints (``packed``) and each varint's end offset (``ends``)."""
    groups = lists["groups"].flatten().to_numpy().view(np.uint64)
    offsets = _lengths_to_offsets(pc.list_value_length(lists["groups"]).to_numpy())
    deltas = groups - np.roll(groups, 1)
    deltas[offsets[:-1]] = 0
    widths = _VARINT_LIMITS.searchsorted(deltas, "right") + 1
    byte_offsets = _lengths_to_offsets(widths)
    data = (np.repeat(deltas, widths) >> _varint_shifts(widths)).astype(np.uint8) | 0x80
    data[byte_offsets[1:] - 1] &= 0x7F
    buffers = [
        None,
        pa.py_buffer(byte_offsets[offsets].astype(np.int32)),
        pa.py_buffer(data),
    ]
    ends = byte_offsets[1:] - np.repeat(byte_offsets[offsets[:-1]], np.diff(offsets))
    new_cols = [
        pa.Array.from_buffers(pa.binary(), len(lists), buffers),
        pa.ListArray.from_arrays(offsets.astype(np.int32), ends.astype(np.int32)),
    ]
    return pa.record_batch(
        [*lists.columns, *new_cols], [*lists.schema.names, "packed", "ends"]
    )


def _decode_delta_varints(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``later`` into (row indices, group ids). Prefix sums wrap on overflow, matching the encoded deltas."""
    data = np.frombuffer(b"".join(table["later"].to_numpy()), np.uint8)
    byte_offsets = np.append(0, np.flatnonzero(data < 0x80) + 1)
    sums = _lengths_to_offsets(
        ((data & 0x7F).astype(np.uint64) << _varint_shifts(np.diff(byte_offsets))).view(
            np.int64
        )
    )[byte_offsets]
    offsets = byte_offsets.searchsorted(
        _lengths_to_offsets(pc.binary_length(table["later"]).to_numpy())
    )
    row = np.repeat(np.arange(len(table)), np.diff(offsets))
    return row, sums[1:] + (table["group"].to_numpy() - sums[offsets[:-1]])[row]


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: list[str]
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key`` into tables of bounded size, without splitting a key across tables."""
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        is_start = _group_start_mask(table, key)
        bounds = np.union1d(
            _cuts(pc.binary_length(table["later"]).to_numpy(), is_start),
            np.flatnonzero(is_start)[-1:],
        )
        for start, end in zip(bounds, bounds[1:]):
            yield table.slice(start, end - start).combine_chunks()
        pending = table.slice(bounds[-1]).to_batches()
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()


def _group_start_mask(table: pa.Table, key: list[str]) -> np.ndarray:
    return np.logical_or.reduce(
        [_value_change_mask(table[name].to_numpy()) for name in key]
    )


def _cuts(weights: np.ndarray, can_split: np.ndarray) -> np.ndarray:
    """Return start indices of chunks with a total weight of about ``CHUNK_SIZE``, splitting only where ``can_split``."""
    candidates = np.flatnonzero(can_split)
    return candidates[
        _value_change_mask(_lengths_to_offsets(weights)[candidates] // CHUNK_SIZE)
    ]


def _value_change_mask(values: np.ndarray) -> np.ndarray:
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return changes


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, lengths.cumsum(dtype=np.int64))


def _concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    return np.arange(lengths.sum()) + np.repeat(
        starts - _lengths_to_offsets(lengths)[:-1], lengths
    )


def _varint_shifts(widths: np.ndarray) -> np.ndarray:
    return (7 * _concat_ranges(0, widths)).view(np.uint64)
