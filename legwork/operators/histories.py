"""Skew-tolerant window functions over the ordered history of each key.

``Window.partitionBy(key)`` sorts all rows of a key in one task, which is fine for nearly all keys.
The few hot keys are handled separately and range-partitioned into segments at sampled boundaries.
The window then runs within each segment, and the state it needs from other segments comes from a
carry table with one row per segment.
"""

import copy
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from legwork.operators.joins import repartition_by_row_count
from legwork.operators.ranking import top_per_key
from legwork.scratch import checkpoint, materialize
from legwork.session import HOT_KEY_ROWS, TASK_ROWS

SAMPLES_PER_PARTITION = 16
# Bounds every broadcast in this module: the segment boundaries, and the carry tables with one row per segment.
MAX_SAMPLE_SIZE = 100_000

_WindowColumns = Mapping[str, Callable[[WindowSpec], Column]]


class History:
    """The distinct rows of each key in ascending ``order``, nulls first.

    Each window method adds columns and returns a new history; use ``rows`` or ``summarize`` for the result.
    Rows of ordinary (non-hot) keys are shuffled once, regardless of how many columns are added. Keys
    must not be null, and ``order`` must uniquely identify each distinct row of a key. The input is
    read up to three times, so materialize it first if it is expensive to compute.
    """

    def __init__(self, df: DataFrame, key: Sequence[str], order: Sequence[str]):
        self.key, self._order = list(key), list(order)
        self._segment = [*key, "_segment"]
        self._within_key = Window.partitionBy(*key).orderBy(*order)
        self._within_segment = Window.partitionBy(*self._segment).orderBy(*order)
        self._across_segments = Window.partitionBy(*key).orderBy("_segment")
        ordinary_df, self._hot = _split_hot_keys(df, self.key, self._order)
        # The window sort makes duplicates adjacent, so dropping them here is far cheaper than a distinct.
        is_duplicate = F.row_number().over(self._within_key) > F.rank().over(
            self._within_key
        )
        self._ordinary = (
            ordinary_df.withColumn("_is_copy", is_duplicate)
            .filter("NOT _is_copy")
            .drop("_is_copy")
        )

    @property
    def rows(self) -> DataFrame:
        """All rows, including the added columns."""
        return self.summarize(lambda df: df)

    def summarize(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply a transformation that processes each key independently.

        The result equals ``transform(history.rows)``, but the rows of ordinary keys are still
        partitioned by key, so grouping them further needs no shuffle.
        """
        result = transform(self._ordinary)
        return (
            result
            if self._hot is None
            else result.unionByName(transform(self._hot.drop("_segment")))
        )

    def running_count(self, name: str, condition: Column | None = None) -> "History":
        """Add a running count of the rows matching ``condition`` (default: all), including the current row."""
        match_count = F.count(F.lit(1) if condition is None else F.when(condition, 1))

        def cumulative_count(window: WindowSpec) -> Column:
            return match_count.over(window.rowsBetween(Window.unboundedPreceding, 0))

        def build_carry(hot_df: DataFrame) -> DataFrame:
            preceding_total = F.sum("_total").over(_before(self._across_segments))
            totals = hot_df.groupBy(*self._segment).agg(match_count.alias("_total"))
            return totals.withColumn("_carry", F.coalesce(preceding_total, F.lit(0)))

        return self._extend(
            {name: cumulative_count},
            {name: lambda window: cumulative_count(window) + F.col("_carry")},
            build_carry,
        )

    def first_known(self, name: str, value: Column) -> "History":
        """Add each key's first non-null ``value`` to all of its rows."""

        def first_value(window: WindowSpec) -> Column:
            return F.first(value, ignorenulls=True).over(_with_unbounded_frame(window))

        def build_carry(hot_df: DataFrame) -> DataFrame:
            first_values = hot_df.groupBy(*self._segment).agg(
                F.min_by(value, self._position_of(value)).alias("_first")
            )
            return first_values.withColumn(
                "_carry",
                F.first("_first", ignorenulls=True).over(
                    _with_unbounded_frame(self._across_segments)
                ),
            )

        return self._extend(
            {name: first_value}, {name: lambda _window: F.col("_carry")}, build_carry
        )

    def last_before(self, name: str, value: Column) -> "History":
        """Add the last non-null ``value`` strictly before the current row."""

        def last_value(window: WindowSpec) -> Column:
            return F.last(value, ignorenulls=True).over(_before(window))

        def build_carry(hot_df: DataFrame) -> DataFrame:
            last_values = hot_df.groupBy(*self._segment).agg(
                F.max_by(value, self._position_of(value)).alias("_last")
            )
            return last_values.withColumn(
                "_carry",
                F.last("_last", ignorenulls=True).over(_before(self._across_segments)),
            )

        return self._extend(
            {name: last_value},
            {name: lambda window: F.coalesce(last_value(window), "_carry")},
            build_carry,
        )

    def lags(self, names: Sequence[str], value: Column) -> "History":
        """Add one lag of ``value`` per entry in ``names``: offset 1 for the first, 2 for the second, and so on."""

        def make_lag(offset: int) -> Callable[[WindowSpec], Column]:
            return F.lag(value, offset).over

        def make_lag_with_carry(offset: int) -> Callable[[WindowSpec], Column]:
            return lambda window: F.coalesce(
                make_lag(offset)(window),
                F.get("_carry", offset - F.row_number().over(window)),
            )

        def build_carry(hot_df: DataFrame) -> DataFrame:
            """Collect the last values preceding each segment, most recent first."""
            last_rows = top_per_key(
                hot_df,
                self._segment,
                [F.desc_nulls_last(name) for name in self._order],
                len(names),
            )
            tail = F.sort_array(
                F.collect_list(F.struct("place", value.alias("value")))
            )["value"]
            preceding_tails = F.collect_list("_tail").over(
                self._across_segments.rowsBetween(-len(names), -1)
            )
            tails = last_rows.groupBy(*self._segment).agg(tail.alias("_tail"))
            return tails.withColumn("_carry", F.flatten(F.reverse(preceding_tails)))

        offsets = {name: offset for offset, name in enumerate(names, start=1)}
        return self._extend(
            {name: make_lag(offset) for name, offset in offsets.items()},
            {name: make_lag_with_carry(offset) for name, offset in offsets.items()},
            build_carry,
        )

    def _position_of(self, value: Column) -> Column:
        return F.when(value.isNotNull(), F.struct(*self._order))

    def _extend(
        self,
        over_key: _WindowColumns,
        over_segment: _WindowColumns,
        build_carry: Callable[[DataFrame], DataFrame],
    ) -> "History":
        """Add the ``over_key`` columns for ordinary keys and the ``over_segment`` ones, which read ``_carry``, for hot keys."""
        extended = copy.copy(self)
        columns = {
            name: build_column(self._within_key)
            for name, build_column in over_key.items()
        }
        extended._ordinary = self._ordinary.withColumns(columns)
        if self._hot is not None:
            carry_df = F.broadcast(
                build_carry(self._hot).select(*self._segment, "_carry")
            )
            columns = {
                name: build_column(self._within_segment)
                for name, build_column in over_segment.items()
            }
            extended._hot = (
                self._hot.join(carry_df, self._segment, "left")
                .withColumns(columns)
                .drop("_carry")
            )
        return extended


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _split_hot_keys(
    df: DataFrame, key: list[str], order: list[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of ordinary keys, and the distinct rows of hot keys with their ``_segment`` (None if no key is hot)."""
    sampled = checkpoint(_sample_range_boundaries(df, key, order))
    max_boundaries_expr = F.max(F.when(F.col("is_hot"), F.size("_cuts")))
    max_boundaries, n_rows = sampled.agg(
        max_boundaries_expr, F.try_divide(F.sum("n_drawn"), F.max("last_draw"))
    ).first()

    def repartition_if_large(ordinary_df: DataFrame) -> DataFrame:
        is_large = (n_rows or 0) > TASK_ROWS.value(df.sparkSession)
        return (
            repartition_by_row_count(ordinary_df, key, n_rows)
            if is_large
            else ordinary_df
        )

    if max_boundaries is None:
        return repartition_if_large(df), None

    boundaries = sampled.filter("is_hot").select(*key, "_cuts")
    hot_keys = F.broadcast(boundaries.select(*key))
    hot_df = (
        df.join(hot_keys, key, "left_semi")
        .distinct()
        .join(F.broadcast(boundaries), key)
        .withColumn("_segment", F.lit(0))
    )
    # Binary search for the number of boundaries at or before the row, unrolled so that it stays in
    # generated code and reads the broadcast array in place.
    segment = F.col("_segment")
    for step in (2**power for power in reversed(range(max_boundaries.bit_length()))):
        reached_boundary = F.get("_cuts", segment + (step - 1)) <= F.struct(*order)
        hot_df = hot_df.withColumn(
            "_segment", segment + F.when(reached_boundary, step).otherwise(0)
        )
    return repartition_if_large(df.join(hot_keys, key, "left_anti")), materialize(
        hot_df.drop("_cuts")
    )


def _sample_range_boundaries(
    df: DataFrame, key: list[str], order: list[str]
) -> DataFrame:
    """Return the keys in a fixed-size uniform sample, with ``is_hot`` and their sorted range boundaries as ``_cuts``.

    The sample grows with the number of shuffle partitions, so a segment is a small fraction of an
    average partition at any scale. Sampling affects only the partitioning, never the result.
    The ``n_drawn`` sampled rows are those with a random value up to ``last_draw``, which gives an
    estimate of the table's row count.
    """
    spark = df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with_random = df.select(
        *key, F.struct(*order).alias("position"), F.rand(seed=0).alias("draw")
    )
    # Prefilter to keep the input of the final top-k step smaller than an average partition.
    prefiltered = with_random.filter(F.col("draw") < 1 / (2 * n_partitions))
    sample = prefiltered.orderBy("draw").limit(
        min(SAMPLES_PER_PARTITION * n_partitions, MAX_SAMPLE_SIZE)
    )
    n_sampled = F.count("*")
    is_hot = (n_sampled >= SAMPLES_PER_PARTITION // 4) & (
        n_sampled >= F.max("draw") * HOT_KEY_ROWS.value(spark)
    )
    stats = [
        is_hot.alias("is_hot"),
        n_sampled.alias("n_drawn"),
        F.max("draw").alias("last_draw"),
    ]
    return sample.groupBy(*key).agg(
        F.sort_array(F.collect_set("position")).alias("_cuts"), *stats
    )
