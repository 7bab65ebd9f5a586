"""Exact distinct counts at several aggregation levels at once."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.operators.joins import repartition_by_row_count


def count_distinct_by_cell(
    df: DataFrame,
    finest: Sequence[str],
    spread: Callable[[DataFrame], DataFrame],
    cell: Sequence[str],
    counts: Mapping[str, str],
) -> DataFrame:
    """Return ``n_rows`` and distinct non-null id counts per ``cell``. ``counts`` maps output names to id columns.

    ``spread`` expands each row with the ``finest`` columns into one row per cell it contributes to.
    Grouping sets would shuffle every row once per level and id column. Instead, rows are pre-aggregated
    to the finest grain, which also bounds the rows per id, and are expanded only after repartitioning
    by id, so deduplicating them needs no further shuffle.
    """
    n_rows = df.count()

    def count_distinct_ids(name: str, id_column: str) -> DataFrame:
        preaggregated = repartition_by_row_count(
            df.groupBy(*finest, id_column).count(), [id_column], n_rows
        )
        per_id = (
            spread(preaggregated)
            .groupBy(*cell, id_column)
            .agg(F.sum("count").alias("n_rows"))
        )
        return per_id.groupBy(*cell).agg(
            F.sum("n_rows").alias("n_rows"), F.count(id_column).alias(name)
        )

    count_dfs = [
        count_distinct_ids(name, id_column) for name, id_column in counts.items()
    ]
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), count_dfs
    )
    return unioned.groupBy(*cell).agg(
        *[F.max(name).alias(name) for name in ["n_rows", *counts]]
    )
