"""Deterministic range partitioning and sorting, with boundaries that depend only on the input rows.

``repartitionByRange`` resamples on every run and balances by row count rather than bytes. Jobs that
guarantee reproducible files or sequences need the same partition boundaries on every run.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from legwork.llm.blocks import ROW_BYTES

# Past this limit, shards grow in size instead. With SAMPLES_PER_SHARD, it bounds the keys collected to the driver.
MAX_SHARDS = 50_000
SAMPLES_PER_SHARD = 32
_SAMPLING_RANGE = 1 << 40
_COPIES_PER_BATCH = 64


def sort_into_shards(
    df: DataFrame, row_sizes: DataFrame, keys: Sequence[str], shard_bytes: int
) -> DataFrame:
    """Sort ``df`` by ``keys`` and add a ``shard`` number, with one shard of about ``shard_bytes`` per partition.

    ``row_sizes`` is a narrow, materialized table with the ``keys`` and ``n_bytes`` of the same rows. Nulls
    sort first. Rows with equal keys must be exact duplicates. Duplicates that fill several shards are
    distributed evenly across them, and ``copies_before`` counts the copies in earlier shards.
    """
    boundaries = _cuts(row_sizes, keys, shard_bytes)
    boundary_keys = F.from_json(
        F.lit(f"[{','.join(boundaries)}]"), ArrayType(row_sizes.select(*keys).schema)
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_keys, index + step - 1) <= F.struct(*keys), index + step
        ).otherwise(index)

    step_sizes = [1 << power for power in range(len(boundaries).bit_length(), -1, -1)]
    sharded = df.withColumn(
        "shard", F.aggregate(F.lit(step_sizes), F.lit(0), binary_search_step)
    )
    sharded = sharded.withColumn("copies_before", F.lit(0).cast("long"))
    if len(set(boundaries)) == len(boundaries):
        return sharded.repartitionById(
            len(boundaries) + 1, "shard"
        ).sortWithinPartitions(*keys)
    rebalanced = _distribute_skewed_keys(sharded, F.struct(*keys), boundary_keys)
    return _explode_copies(
        rebalanced.repartitionById(len(boundaries) + 1, "shard").sortWithinPartitions(
            *keys
        )
    )


def _distribute_skewed_keys(
    sharded: DataFrame, key: Column, boundary_keys: Column
) -> DataFrame:
    """Add ``n_copies``, aggregating rows whose key starts several shards into one row for each of those shards."""
    is_skewed = F.get(boundary_keys, F.col("shard") - 2).eqNullSafe(key)
    skewed_counts = sharded.filter(is_skewed).groupBy(*sharded.columns).count()
    skewed_counts = skewed_counts.withColumn(
        "n_parts", F.size(F.filter(boundary_keys, lambda boundary: boundary == key))
    )
    parts = skewed_counts.withColumn(
        "part", F.explode(F.expr("sequence(0, n_parts - 1)"))
    )
    start = F.expr("count * part DIV n_parts")
    end = F.expr("count * (part + 1) DIV n_parts")
    shard_columns = {
        "shard": F.expr("shard - n_parts + part + 1"),
        "copies_before": start,
        "n_copies": end - start,
    }
    non_skewed = sharded.filter(~is_skewed).withColumn("n_copies", F.lit(1))
    return non_skewed.union(parts.withColumns(shard_columns).select(non_skewed.columns))


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``n_copies`` times, preserving order. Copies are exploded in batches to limit memory use."""
    n_copies = F.col("n_copies")
    step = F.lit(_COPIES_PER_BATCH)
    batch_sizes = F.transform(
        F.sequence(F.lit(0), n_copies - 1, step),
        lambda offset: F.least(n_copies - offset, step),
    )
    copies = F.array_repeat(F.lit(True), n_copies.cast("int"))
    return (
        df.withColumn("n_copies", F.explode(batch_sizes))
        .withColumn("n_copies", F.explode(copies))
        .drop("n_copies")
    )


def _cuts(row_sizes: DataFrame, keys: Sequence[str], shard_bytes: int) -> list[str]:
    """Return the start key of every shard but the first, as JSON. Keys are sampled by hash, weighted by size."""
    weight = F.col("n_bytes").cast("long") + ROW_BYTES
    total_bytes = row_sizes.agg(F.sum(weight)).first()[0] or 0
    n_shards = min(math.ceil(total_bytes / shard_bytes), MAX_SHARDS)
    if n_shards <= 1:
        return []

    # Duplicates share a hash, so sum their weights per key. Sampling per row would select all of them or none.
    hash_fraction = F.pmod(F.xxhash64(*keys), F.lit(_SAMPLING_RANGE)) / _SAMPLING_RANGE
    sample_count = F.floor(
        F.sum(weight) * (n_shards * SAMPLES_PER_SHARD / total_bytes) + hash_fraction
    )
    sampled_keys = (
        row_sizes.groupBy(*keys)
        .agg(sample_count.alias("times"), F.count("*").alias("n_rows"))
        .filter("times > 0")
    )
    sample = (
        sampled_keys.orderBy(*keys)
        .select(F.to_json(F.struct(*keys)), "times", "n_rows")
        .collect()
    )

    samples_per_shard = sum(row.times for row in sample) / n_shards
    boundaries, cumulative_samples, shard = [], 0, 0
    for key, n_samples, n_rows in sample:
        n_full_shards = min(int(n_samples // samples_per_shard), n_rows)
        if n_full_shards > 1 or cumulative_samples // samples_per_shard > shard:
            boundaries += [key] * max(n_full_shards, 1)
            shard = cumulative_samples // samples_per_shard
        cumulative_samples += n_samples
    return boundaries
