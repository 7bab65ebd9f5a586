"""Count the distinct members each member shares a group with, without shuffling a group once per member.

Members are hash-partitioned into slices of bounded size and indexed within each slice. A tile is a pair of slices. It
receives the packed member indices of the groups that span both, and counts its pairs locally. Each pair belongs to one
tile, so the counts are additive. A membership is shuffled once per slice that its group spans, at about three bytes.
"""

import math
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwork.operators.joins import repartition_by_row_count
from legwork.scratch import materialize
from legwork.session import SLICE_ROWS, TASK_ROWS

TILES_PER_CORE = 4
_TILE_KEY = ["slice1", "slice2"]
# For each slice of the tile: the member count per group, and the member indices concatenated in group order.
_TILE_PAYLOAD_DDL = "slice1 long, slice2 long, sizes1 binary, numbers1 binary, sizes2 binary, numbers2 binary"
_TILE_PAYLOAD_ARROW_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in _TILE_KEY]
    + [(name + side, pa.binary()) for side in "12" for name in ("sizes", "numbers")]
)
_INDEX_DTYPE = np.dtype("<u4")
_LOW_32_BITS_MASK = 0xFFFFFFFF
_PAIRS_PER_CHUNK = 1 << 18


def count_neighbours(memberships: DataFrame) -> DataFrame:
    """Return (member, n_neighbours) for materialized, distinct (member, group) rows, excluding self-pairs.

    Runtime is quadratic in group size, so filter out large groups first; see ``crowds``.
    """
    spark = memberships.sparkSession
    n_rows = max(memberships.count(), 1)
    min_slices = math.sqrt(2 * TILES_PER_CORE * spark.sparkContext.defaultParallelism)
    n_slices = math.ceil(max(n_rows / SLICE_ROWS.value(spark), min_slices))
    n_batches = math.ceil(n_rows / TASK_ROWS.value(spark))
    indexed = _assign_member_indices(
        memberships, n_rows, n_slices, math.ceil(4 * n_batches / n_slices)
    )

    batches = indexed.drop("member").withColumn(
        "batch", F.pmod(F.xxhash64("group"), F.lit(n_batches))
    )
    payloads = (
        repartition_by_row_count(batches, ["batch"], n_rows)
        .groupBy("batch")
        .applyInArrow(_build_tile_payloads, _TILE_PAYLOAD_DDL)
    )
    tiles = payloads.repartition(math.comb(n_slices + 1, 2), *_TILE_KEY).groupBy(
        *_TILE_KEY
    )
    counts = tiles.applyInArrow(
        _count_tile_neighbours, "slice long, counts binary"
    ).repartition(n_slices, "slice")
    totals = counts.groupBy("slice").applyInArrow(
        _sum_tile_counts, "slice long, number long, n_neighbours long"
    )
    return (
        indexed.drop("group")
        .distinct()
        .join(totals, ["slice", "number"])
        .select("member", "n_neighbours")
    )


def _assign_member_indices(
    memberships: DataFrame, n_rows: int, n_slices: int, buckets_per_slice: int
) -> DataFrame:
    """Materialize (member, group, slice, number). A slice's buckets are sorted separately and get interleaved indices."""
    bucketed = memberships.withColumn(
        "part", F.pmod(F.xxhash64("member"), F.lit(n_slices * buckets_per_slice))
    )
    rank = F.dense_rank().over(Window.partitionBy("part").orderBy("member")) - 1
    index_cols = {
        "slice": F.col("part") % n_slices,
        "number": rank * buckets_per_slice + F.floor(F.col("part") / n_slices),
    }
    return materialize(
        repartition_by_row_count(bucketed, ["part"], n_rows)
        .withColumns(index_cols)
        .drop("part")
    )


def _build_tile_payloads(batch: pa.Table) -> pa.Table:
    """Build one ``_TILE_PAYLOAD_DDL`` row for each tile in which a batch of complete groups has pairs."""
    groups, group_codes = np.unique(batch["group"].to_numpy(), return_inverse=True)
    slices = batch["slice"].to_numpy()
    order = np.argsort(slices * len(groups) + group_codes)
    slices, starts = np.unique(slices[order], return_index=True)
    sizes = [
        np.bincount(codes, minlength=len(groups))
        for codes in np.split(group_codes[order], starts[1:])
    ]
    indices = np.split(
        batch["number"].to_numpy().astype(_INDEX_DTYPE)[order], starts[1:]
    )
    rows = []
    for sides in combinations_with_replacement(range(len(slices)), 2):
        in_both = np.logical_and(*(sizes[side] for side in sides))
        if in_both.any():
            row = [slices[side] for side in sides]
            for side in sides:
                row += [
                    _pack_integers(sizes[side][in_both]),
                    _pack_integers(indices[side][in_both.repeat(sizes[side])]),
                ]
            rows.append(dict(zip(_TILE_PAYLOAD_ARROW_SCHEMA.names, row)))
    return pa.Table.from_pylist(rows, _TILE_PAYLOAD_ARROW_SCHEMA)


def _count_tile_neighbours(tile: pa.Table) -> pa.Table:
    """For each slice of a tile, count each member's distinct neighbours in the other slice, by member index."""
    sizes1, indices1, sizes2, indices2 = (
        np.concatenate([_unpack_integers(values) for values in tile[name]])
        for name in _TILE_PAYLOAD_ARROW_SCHEMA.names[2:]
    )
    counts = [
        np.zeros(int(indices.max()) + 1, np.int64) for indices in (indices1, indices2)
    ]
    starts2 = sizes2.cumsum(dtype=np.int64) - sizes2
    # The high 32 bits hold the member index. The low 32 bits hold a group index or, in ``pairs``, a neighbour index.
    memberships = indices1.astype(np.int64) << 32
    memberships |= np.arange(len(sizes1), dtype=_INDEX_DTYPE).repeat(sizes1)
    memberships.sort()
    cumulative_pairs = np.bincount(indices1, sizes2.repeat(sizes1)).cumsum()
    first_members = np.unique(cumulative_pairs // _PAIRS_PER_CHUNK, return_index=True)[
        1
    ]
    for start, stop in pairwise(
        [*memberships.searchsorted(first_members << 32), len(memberships)]
    ):
        group_codes = memberships[start:stop] & _LOW_32_BITS_MASK
        sizes = sizes2[group_codes].astype(np.int64)
        positions = np.arange(sizes.sum()) + (
            starts2[group_codes] - sizes.cumsum() + sizes
        ).repeat(sizes)
        pairs = np.sort(
            (memberships[start:stop] - group_codes).repeat(sizes) | indices2[positions]
        )
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        np.add.at(counts[0], pairs >> 32, 1)
        np.add.at(counts[1], pairs & _LOW_32_BITS_MASK, 1)
    # A diagonal tile pairs a slice with itself and has identical counts on both sides, so emit them only once.
    by_slice = {
        tile[name][0].as_py(): _pack_integers(values)
        for name, values in zip(_TILE_KEY, counts)
    }
    return pa.table({"slice": list(by_slice), "counts": list(by_slice.values())})


def _sum_tile_counts(counts: pa.Table) -> pa.Table:
    """Sum neighbour counts across all tiles of a slice, subtracting one for each member's self-pair."""
    totals = np.zeros(0, np.int64)
    for values in map(_unpack_integers, counts["counts"]):
        totals = np.pad(totals, (0, max(len(values) - len(totals), 0)))
        totals[: len(values)] += values
    indices = np.flatnonzero(totals)
    slice_ids = pa.repeat(counts["slice"][0], len(indices))
    return pa.table(
        {"slice": slice_ids, "number": indices, "n_neighbours": totals[indices] - 1}
    )


def _pack_integers(values: np.ndarray) -> bytes:
    """Compress small unsigned integers with zstd, byte-shuffling first so that the unused high bytes compress well."""
    planes = (
        values.astype(_INDEX_DTYPE)
        .view(np.uint8)
        .reshape(-1, _INDEX_DTYPE.itemsize)
        .T.tobytes()
    )
    return len(planes).to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack_integers(packed: pa.BinaryScalar) -> np.ndarray:
    data = packed.as_py()
    planes = np.frombuffer(
        pa.decompress(data[4:], int.from_bytes(data[:4], "little"), "zstd"), np.uint8
    )
    return (
        np.stack(planes.reshape(_INDEX_DTYPE.itemsize, -1), axis=1)
        .view(_INDEX_DTYPE)
        .ravel()
    )
