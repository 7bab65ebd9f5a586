"""Top-k rankings. Each task computes a local top k first, so a ranking never shuffles a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows with a 1-based rank in ``place``. ``order_by`` must break all ties."""
    top_k = df.orderBy(*order_by).limit(k)
    return top_k.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def top_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], k: int | Column
) -> DataFrame:
    """Return the first ``k`` rows per key, sorted by ``order_by``, with a 1-based rank in ``place``.

    For a constant ``k`` of up to 1000, Spark applies the limit in each task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ascending ``order_by``, nulls first. Uses an aggregation to support streaming."""
    value_cols = [
        name for name in df.columns if name not in key and name not in order_by
    ]
    last_rows = df.groupBy(*key).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("_last")
    )
    return last_rows.select(
        *[name if name in key else f"_last.{name}" for name in df.columns]
    )
