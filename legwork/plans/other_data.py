"""The pair and run reports applied to non-travel datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.operators.cooccurrence import find_shared_groups
from legwork.operators.histories import History
from legwork.operators.joins import skew_join
from legwork.operators.runs import summarize_runs
from legwork.sources.tables import read_table


def parts_ordered_together(
    spark: SparkSession, data_dir: str, more_than: int = 1
) -> DataFrame:
    """Find part pairs that share more than ``more_than`` orders, with their first and last shared order dates."""
    shared_orders = find_shared_groups(
        read_table(spark, data_dir, "lineitem"), "l_partkey", "l_orderkey", more_than
    )
    orders = read_table(spark, data_dir, "orders")
    order_days = orders.select(
        F.col("o_orderkey").alias("group"), F.to_date("o_orderdate").alias("day")
    )
    return (
        skew_join(shared_orders, order_days, "group", "left")
        .groupBy(F.col("member1").alias("part1_id"), F.col("member2").alias("part2_id"))
        .agg(
            F.count("*").alias("n_together"),
            F.min("day").alias("first_together"),
            F.max("day").alias("last_together"),
        )
        .filter(F.col("n_together") > more_than)
    )


def longest_event_run(
    spark: SparkSession, data_dir: str, reset_type: str = "error"
) -> DataFrame:
    """Find each user's maximum number of distinct event types in a run with no ``reset_type`` event."""
    events = read_table(spark, data_dir, "events").filter(
        F.isnotnull("user_id") & F.isnotnull("ts")
    )
    history = History(events, ["user_id"], ["ts", "event_id", "event_type"])
    runs = summarize_runs(history, ["event_type"], F.col("event_type") == reset_type)
    return runs.select("user_id", "longest_run", "n_runs")
