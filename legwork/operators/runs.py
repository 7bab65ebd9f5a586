"""Run statistics (gaps and islands). A run is the consecutive rows between resets in a key's ordered history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwork.operators.histories import History


def summarize_runs(
    history: History, value_cols: Sequence[str], reset: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Summarize each key's runs, where a run's size is its count of distinct non-null values in ``value_cols``.

    A row where ``reset`` is true ends a run and is not part of any run. Returns one row per key: ``longest_run``
    is the largest size, ``current_run`` is the size of the run containing the key's last row, and
    ``n_runs`` is the number of runs. Each is 0 if there is no such run. The columns in ``keep`` must have
    one value per key and are passed through to the output.
    """
    key = [*history.key, *keep]
    is_reset = reset.eqNullSafe(True)

    def aggregate_runs(numbered: DataFrame) -> DataFrame:
        # Keep each reset as one row with a null value so that keys with only resets aren't dropped.
        value = F.explode_outer(F.when(~is_reset, F.array(*value_cols)))
        sizes = (
            numbered.select(
                *key, "run_no", is_reset.alias("is_reset"), value.alias("value")
            )
            .groupBy(*key, "run_no")
            .agg(
                F.count_distinct("value").alias("size"),
                F.min("is_reset").alias("is_empty"),
            )
        )
        return sizes.groupBy(*key).agg(
            F.max("size").alias("longest_run"),
            F.max_by("size", "run_no").alias("current_run"),
            F.count_if(~F.col("is_empty")).alias("n_runs"),
        )

    return history.running_count("run_no", is_reset).summarize(aggregate_runs)


def summarize_segments(
    history: History, value_cols: Sequence[str], reset: Column
) -> DataFrame:
    """Compute partial aggregates of history segments, such as one day of a key, for ``merge_segment_summaries``.

    Returns one row per key of ``history``: the distinct values before its first reset (``head``) and after its
    last (``tail``, null if there is no reset), and the size of its largest run (``best``).
    """
    is_reset = reset.eqNullSafe(True)

    def aggregate_segments(numbered: DataFrame) -> DataFrame:
        value = F.explode_outer(F.when(~is_reset, F.array(*value_cols)))
        runs = numbered.select(*history.key, "run_no", value.alias("value")).groupBy(
            *history.key, "run_no"
        )
        runs = runs.agg(F.collect_set("value").alias("seen"))
        return runs.groupBy(*history.key).agg(
            F.coalesce(
                F.max(F.when(F.col("run_no") == 0, F.col("seen"))), F.array()
            ).alias("head"),
            F.when(F.max("run_no") > 0, F.max_by("seen", "run_no")).alias("tail"),
            F.max(F.size("seen")).alias("best"),
        )

    return history.running_count("run_no", is_reset).summarize(aggregate_segments)


def merge_segment_summaries(
    summaries: DataFrame, key: Sequence[str], order_by: str
) -> DataFrame:
    """Merge ``summarize_segments`` output, sorted by ``order_by``, into ``longest_run`` and ``current_run`` per key."""
    n_resets = F.count("tail").over(
        Window.partitionBy(*key)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_runs = F.posexplode(F.array_compact(F.array("head", "tail"))).alias(
        "is_tail", "seen"
    )
    runs = (
        summaries.withColumn("n_resets", n_resets)
        .select("*", boundary_runs)
        .withColumn("value", F.explode_outer("seen"))
    )
    runs = runs.groupBy(*key, (F.col("n_resets") + F.col("is_tail")).alias("run_no"))
    sizes = runs.agg(
        F.count_distinct("value").alias("size"), F.max("best").alias("best")
    )
    longest = F.max(F.greatest("size", "best"))
    current = F.max_by("size", "run_no")
    return sizes.groupBy(*key).agg(
        longest.alias("longest_run"), current.alias("current_run")
    )
