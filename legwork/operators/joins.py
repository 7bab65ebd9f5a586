"""Skew-aware equi-joins that distribute hot keys across multiple tasks."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.scratch import materialize
from legwork.session import BROADCAST_ROWS, TASK_ROWS

ROWS_PER_SALT_BUCKET = 256


def skew_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Compute ``left.join(right, keys, how)`` where ``left`` may be arbitrarily skewed on the join keys.

    Adaptive query execution (AQE) splits a skewed join partition and replicates the other side to
    each split, but only if both sides come directly from a shuffle and no downstream step relies on the
    join's partitioning. That rules out the common case of joining rows to an aggregate over the
    same key. Adding one bit of the keys' hash to the join keys gives the join its own partitioning,
    so both conditions always hold. A full hash would also work, but doesn't compress in the shuffle.
    A side that turns out to be small at runtime is still broadcast.

    Only an inner join can also split ``right``. For other join types, its keys should be unique.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    left, right = (
        side.withColumn("_key_bit", F.hash(*keys).bitwiseAND(1))
        for side in (left, right)
    )
    return left.join(right, [*keys, "_key_bit"], how).drop("_key_bit")


def salted_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str]
) -> DataFrame:
    """Inner join two materialized DataFrames, salting keys that have few input rows but a large fan-out.

    AQE detects skew from input size, so it would leave such a key in a single task. Instead, each key's
    rows in ``left`` are hashed into salt buckets, and its rows in ``right`` are replicated to every bucket.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    skewed_keys = find_skewed_keys(left, keys)
    salted, replicated = (
        skew_join(side, skewed_keys, keys, "left").fillna(1, ["_n_pieces"])
        for side in (left, right)
    )
    salted = salted.withColumn("_piece", F.pmod(F.xxhash64(*left.columns), "_n_pieces"))
    replicated = replicated.withColumn(
        "_piece", F.explode(F.expr("sequence(0, _n_pieces - 1)"))
    )
    join_keys = [*keys, "_piece"]
    return (
        salted.repartition(get_shuffle_partitions(left), *join_keys)
        .join(replicated, join_keys)
        .drop("_piece", "_n_pieces")
    )


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize (keys, _n_pieces) for keys with over ``ROWS_PER_SALT_BUCKET`` rows, with a broadcast hint if small."""
    bucket_counts = df.groupBy(*keys).agg(
        F.ceil(F.count("*") / ROWS_PER_SALT_BUCKET).alias("_n_pieces")
    )
    skewed_keys = materialize(bucket_counts.filter(F.col("_n_pieces") > 1))
    return broadcast_if_small(skewed_keys, skewed_keys.count())


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count. Passing it to ``repartition`` prevents AQE coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: float
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``n_rows`` to bound task size.

    AQE sizes partitions by compressed bytes and never adds any, so it can give one task millions of narrow rows.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    return df.repartition(
        n_cores * max(math.ceil(n_rows / TASK_ROWS.value(spark) / n_cores), 1), *keys
    )


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``n_rows``, its maximum row count, is within ``BROADCAST_ROWS``."""
    return F.broadcast(df) if n_rows <= BROADCAST_ROWS.value(df.sparkSession) else df
